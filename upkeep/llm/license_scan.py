"""License notices in texts, found by an exact set-similarity join with notice templates.

A text is cut into blocks: for a template of ``n`` words, stretches of ``2 * n``
words that start every ``n`` words, so any ``n`` words in a row lie in one block.
A block matches when it contains at least ``CONTAINMENT`` of the template's
distinct words.  Every matching block is found, yet few are compared:

* prefix filter: with words ordered from rare to frequent over all texts, a match
  must hold one of the template's few rarest words;
* length filter: a block with fewer distinct template words than needed is out;
* positional filter: the first common word's place in both orders bounds how many
  common words can follow.

Words that occur in no template cannot add to a match and are left aside.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTAINMENT = 0.9

#: Phrases that name a license outright, and its label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Customary notices and the opening sentences of well-known licenses.
LICENSE_NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

#: Bytes of a word stay (``0-9``, ``a-z``, all beyond ASCII), ``A-Z`` are lower-cased, others part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

_MATCH = T.StructType([T.StructField("label", T.StringType()), T.StructField("containment", T.DoubleType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
_ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("phrases", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first", T.LongType())]))),
    T.StructField("notices", T.ArrayType(_MATCH)),
])


def text_words(text: str | bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, lower-cased in ``A-Z`` only."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_WORD_BYTES).split()


class Template(NamedTuple):
    """A notice's label, word count, and distinct words from rare to frequent with their ranks."""

    label: str
    size: int
    ranks: dict[bytes, int]
    needed: int


def word_counts(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of the ``wanted`` words occurs in all texts; the result is no larger than ``wanted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(w for w in text_words(text.as_py()) if w in wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}


def ordered_templates(notices: list[tuple[str, str]], counts: dict[bytes, int], containment: float) -> list[Template]:
    found = []
    for label, notice in notices:
        words = text_words(notice)
        by_rarity = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        needed = math.ceil(containment * len(by_rarity) - 1e-9)
        found.append(Template(label, len(words), {w: i for i, w in enumerate(by_rarity)}, needed))
    return found


def rare_words(templates: list[Template]) -> dict[bytes, list[Template]]:
    """The words of which a matching block must hold one, with their templates."""
    found: dict[bytes, list[Template]] = {}
    for t in templates:
        for word, rank in t.ranks.items():
            if rank <= len(t.ranks) - t.needed:
                found.setdefault(word, []).append(t)
    return found


def matching_blocks(words: list[bytes], rare: dict[bytes, list[Template]], order: dict[bytes, int]) -> list[tuple[float, int, int, int, str]]:
    """Share and number of common words, first and last common word, and label of each matching block."""
    found, blocks = [], {}
    for i in [i for i, w in enumerate(words) if w in rare]:
        for t in rare[words[i]]:
            for k in {max(i // t.size - 1, 0), i // t.size}:
                blocks[id(t), k] = t
    for (_, k), t in blocks.items():
        start = k * t.size
        block = words[start : start + 2 * t.size]
        known = sorted({w for w in block if w in order}, key=order.__getitem__)
        if len(known) < t.needed:
            continue
        place = next(i for i, w in enumerate(known) if w in t.ranks)
        if min(len(t.ranks) - t.ranks[known[place]], len(known) - place) < t.needed:
            continue
        common = sum(w in t.ranks for w in known)
        if common >= t.needed:
            at = [start + i for i, w in enumerate(block) if w in t.ranks]
            found.append((common / len(t.ranks), common, at[0], at[-1], t.label))
    return found


def best_matches(found: list[tuple[float, int, int, int, str]]) -> list[dict]:
    """Matches that no fuller match overlaps, by place."""
    kept: list[tuple[float, int, int, int, str]] = []
    taken: set[int] = set()
    for m in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[3], m[4])):
        places = range(m[2], m[3] + 1)
        if taken.isdisjoint(places):
            taken.update(places)
            kept.append(m)
    return [{"label": m[4], "containment": m[0], "first": m[2], "last": m[3]} for m in sorted(kept, key=lambda m: m[2])]


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[dict]:
    """Label and first word of every place where the words of a phrase stand in a row."""
    text, found = b" %b " % b" ".join(words), []
    for phrase, label in phrases.items():
        at, word, seen = text.find(phrase), 0, 0
        while at >= 0:
            word += text.count(b" ", seen, at)
            seen = at
            found.append({"label": label, "first": word})
            at = text.find(phrase, at + 1)
    return sorted(found, key=lambda p: (p["first"], p["label"]))


def scan_licenses(
    docs: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    phrases: dict[str, str] = LICENSE_PHRASES,
    notices: list[tuple[str, str]] = LICENSE_NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """The ``keep`` columns of every row, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists label and first word of every place where a phrase stands
    word for word.  ``notices`` lists the matches with a notice template: label,
    share of the template's words found, and first and last word; where matches
    overlap, the fullest counts.  Words are numbered from 0.

    Null and empty texts have no word and empty lists.  Repeated rows are handled
    one by one.  A ``keep`` column that has the name of an added one is replaced.
    The templates are a parameter and travel to every task; keep them to notices.
    """
    wanted = {w for _, notice in notices for w in text_words(notice)}
    counts = word_counts(docs, wanted)
    templates = ordered_templates(notices, counts, containment)
    order = {w: i for i, w in enumerate(sorted(wanted, key=lambda w: (counts.get(w, 0), w)))}
    rare = rare_words(templates)
    spaced = {b" %b " % b" ".join(text_words(p)): label for p, label in phrases.items()}
    names = [c for c in keep if c not in _ADDED.names]
    types = pa.struct(
        [
            ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
            ("notices", pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))),
        ]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).cast(pa.binary()):
                words = text_words(text.as_py())
                rows.append({"n_words": len(words), "phrases": phrase_places(words, spaced), "notices": best_matches(matching_blocks(words, rare, order))})
            added = pa.array(rows, types)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *added.flatten()], names=[*names, *_ADDED.names])

    schema = T.StructType([docs.schema[c] for c in names] + _ADDED.fields)
    return docs.select(docs["text"].alias("_text"), *names).mapInArrow(scan, schema)
