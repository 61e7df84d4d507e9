"""Periodic runs of words: passages that repeat one stretch of words over and over.

A run is a stretch of a text whose words recur every ``period`` words, as long as
possible and with the smallest period.  Runs are read off a dictionary of basic
factors: for every length 1, 2, 4, ... each place gets the name of the factor
(that many words) that starts there, made from two names of the length before.

Within a run of four periods or more, every factor that is at least one and less
than two periods long comes back after exactly one period, twice at least.  So at
each length the next occurrences within twice that length are looked up; where
they advance by equal steps, the step is a period.  Neighbouring places with the
same step belong to one run and extend it up to its last word.  Each period has
one length at which it counts, so no run is found twice.

Only places whose factor occurs three times in its text go on to the next length,
so texts without repetition cost one sort of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from upkeep.llm.words import slices

MIN_REPEATS = 4
MIN_WORDS = 6
SEPARATORS = " \t\n\x0b\f\r"

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ADDED = {"n_words": (T.LongType(), pa.int64()), "runs": (T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in _RUN])), pa.list_(_RUN)), "collapsed": (T.StringType(), pa.string())}


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs of consecutive texts, by start, then period.

    ``words`` holds the number of every word and ``text`` that of its text.
    """
    place = np.arange(len(words))
    names = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    size, found = 1, [np.zeros((3, 0), np.int64)]
    while len(place):
        order = np.argsort(names, kind="stable")
        at, new = place[order], np.ones(len(place) + 1, bool)
        new[1:-1] = names[order][1:] != names[order][:-1]
        step = np.zeros(len(at) + 1, np.int64)
        step[:-2] = np.where(new[1:-1], 0, np.diff(at))
        steady = (step[:-1] == step[1:]) & (step[:-1] <= size) & (2 * step[:-1] > size)
        i, period = at[steady], step[:-1][steady]
        order = np.argsort(i)
        i, period = i[order], period[order]
        opens = np.flatnonzero(np.append(True, (np.diff(i) != 1) | (np.diff(period) != 0))) if len(i) else i
        start, q = i[opens], period[opens]
        found.append(np.stack([start, np.diff(np.append(opens, len(i))) - 1 + 2 * q + size, q]))

        bounds = np.flatnonzero(new)
        often = np.repeat(np.diff(bounds) > 2, np.diff(bounds))
        name = np.full(len(words) + size, -1)
        name[at[often]] = (np.cumsum(new[:-1]) - 1)[often]
        place = np.sort(at[often])
        place = place[name[place + size] >= 0]
        names = name[place] * len(bounds) + name[place + size]
        size *= 2
    start, length, q = np.concatenate(found, axis=1)
    long = (length >= min_words) & (length >= min_repeats * q)
    start, length, q = start[long], length[long], q[long]
    order = np.lexsort((q, start))
    return start[order], length[order], q[order]


def _collapse(texts: pa.Array, min_words: int, min_repeats: int) -> list[pa.Array]:
    """The added columns for a slice of texts."""
    split = pc.split_pattern_regex(pc.utf8_trim(texts.fill_null(""), SEPARATORS), "[ \t-\r]+")
    text, words = np.asarray(pc.list_parent_indices(split)), split.flatten()
    solid = np.asarray(pc.not_equal(words, ""))
    text, words = text[solid], words.filter(pa.array(solid))
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    numbers = np.asarray(words.dictionary_encode().indices, dtype=np.int64)
    start, length, period = find_runs(numbers, text, min_words, min_repeats)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0

    owner = text[start]
    runs = pa.StructArray.from_arrays([start - bounds[owner], length, period], fields=list(_RUN))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), runs)
    kept_bounds = np.append(0, np.cumsum(kept))[bounds]
    left = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept)))
    collapsed = pc.if_else(texts.is_valid(), pc.binary_join(left, " "), None)
    return [pa.array(np.diff(bounds)), runs, collapsed]


def periodic_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The ``keep`` columns of every row, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists each run's ``start`` (words count from 0), ``length`` and
    ``period`` in words, by start, then period; a run has ``min_words`` words and
    ``min_repeats`` periods (four or more) at least.  ``collapsed`` is the text
    with only the first period of each run, its words joined by single spaces.

    A null or empty text has no word and no run; its ``collapsed`` is null or
    empty.  Repeated rows are handled one by one.  A ``keep`` column that has the
    name of an added one is replaced.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"runs of fewer than {MIN_REPEATS} periods cannot be found")
    names = [c for c in keep if c not in _ADDED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
            for a, b in slices(np.append(0, np.cumsum(sizes))):
                added = _collapse(texts.slice(a, b - a), min_words, min_repeats)
                yield pa.RecordBatch.from_arrays([c.slice(a, b - a) for c in batch.columns[1:]] + added, names=[*names, *_ADDED])

    schema = T.StructType([docs.schema[c] for c in names] + [T.StructField(c, kind) for c, (kind, _) in _ADDED.items()])
    text = docs["text"].alias("_text")
    return docs.select(text, *names).mapInArrow(run, schema)
