"""Groups of words that differ by one letter, found in a trie over letter counts.

Inserting, deleting or replacing one code point changes a word's letter counts by
one more of one letter, one less of one letter, or both.  Words are arranged in a
trie by the counts of successive letter groups.  A depth-first search carries each
word down all branches whose counts differ within a budget of one surplus and one
deficit, and the words in the leaves that it reaches are compared letter by letter.

The top of the trie is a table.  Its nodes are the counts of four large letter
groups, and every word goes to its own node and, of each pair of nodes within the
budget, from the first to the second.  So every pair of near words meets in one
node exactly.  Nodes with very many words are split into blocks of stored words by
blocks of arriving words.  Below, each task searches the trie of single letters
of one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.sources.scratch import Scratch

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10

#: Letter groups below the top: code points modulo this.  The four groups of the top join every fourth of them.
GROUPS = 32
TOP_GROUPS = 4
#: Words of one node that one task stores, and that it looks up.
BLOCK_WORDS = 100_000
#: Trie nodes with at most this many words are leaves.
LEAF_WORDS = 128
_LOOKUPS = 4096


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the letter runs of all texts, ``A-Z`` lower-cased, with at least that length and count."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(rf"({LETTERS[:-1]}{{{min_length},}})"), F.lit(1))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _top_counts(word: Column) -> list[Column]:
    """How many letters of each top group a word has."""
    points = [chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)]]
    groups = ["".join(c for c in points if ord(c) % TOP_GROUPS == g) for g in range(TOP_GROUPS)]
    return [F.length(word) - F.length(F.translate(word, letters, "")) for letters in groups]


def _shifts() -> list[tuple[int, ...]]:
    """No change, one letter more in a group, or one more in a group and one less in a later one."""
    unit = np.eye(TOP_GROUPS, dtype=int)
    found = [unit[0] * 0, *unit] + [unit[i] - unit[j] for i in range(TOP_GROUPS) for j in range(i + 1, TOP_GROUPS)]
    return [tuple(int(x) for x in s) for s in found]


def _letter_counts(words: list[str]) -> np.ndarray:
    """Counts of each word's letter groups, modulo 256."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * GROUPS + points % GROUPS, minlength=len(words) * GROUPS)
    return counts.reshape(len(words), GROUPS).astype(np.uint8)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(a) + 1 == len(b) and a[at:] == b[at + 1 :]


def _unary(counts: np.ndarray) -> np.ndarray:
    """Two integers per word with a bit for each of the first four letters of every group; bits differ at most as often as counts."""
    bits = (np.uint64(1) << np.minimum(counts, 4).astype(np.uint64)) - np.uint64(1)
    places = np.arange(0, 64, 4, dtype=np.uint64)
    return np.stack([(bits[:, :16] << places).sum(1, dtype=np.uint64), (bits[:, 16:] << places).sum(1, dtype=np.uint64)])


def _search(stored: np.ndarray, looked_up: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``looked_up``, row of ``stored``) that may differ by one surplus and one deficit at most; none of those is left out."""
    levels = np.argsort(-stored.astype(np.float32).var(axis=0), kind="stable")
    stored, looked_up = stored[:, levels], looked_up[:, levels]
    order = np.lexsort(stored.T[::-1])
    stored = np.ascontiguousarray(stored[order])
    (low, high), (own_low, own_high) = _unary(stored), _unary(looked_up)
    for first in range(0, len(looked_up), _LOOKUPS):
        rows = np.arange(first, min(first + _LOOKUPS, len(looked_up)))
        # A branch: its words lo..hi, its level, and the rows that reach it with what they have spent.
        branches = [(0, len(stored), 0, rows, np.zeros((2, len(rows)), bool))]
        while branches:
            lo, hi, level, rows, spent = branches.pop()
            if level == GROUPS or hi - lo <= LEAF_WORDS:
                for at in range(lo, hi, LEAF_WORDS):
                    end = min(at + LEAF_WORDS, hi)
                    change = np.bitwise_count(own_low[rows, None] ^ low[at:end]) + np.bitwise_count(own_high[rows, None] ^ high[at:end])
                    row, leaf = np.nonzero(change <= 2)
                    yield rows[row], order[at + leaf]
                continue
            counts = stored[lo:hi, level]
            bounds = np.append(np.flatnonzero(np.append(True, counts[1:] != counts[:-1])), hi - lo)
            own = looked_up[rows, level]
            for a, b in zip(bounds[:-1], bounds[1:]):
                change = (counts[a] - own).astype(np.int8)
                fits = (change == 0) | ((change == 1) & ~spent[0]) | ((change == -1) & ~spent[1])
                if fits.any():
                    now = spent[:, fits] | np.stack([change[fits] == 1, change[fits] == -1])
                    branches.append((lo + a, lo + b, level + 1, rows[fits], now))


def _halves(words: list[str]) -> np.ndarray:
    """Length, and hashes of the first and last letters that an edit elsewhere leaves alone.

    With the longer of two near words ``n`` long, either the first or the last
    ``(n - 1) // 2`` letters agree.  The first two hashes are for partners no
    longer than the word, the others for partners with one letter more.
    """
    found = []
    for w in words:
        n = len(w)
        k, m = (n - 1) // 2, n // 2
        found.append((n, hash(w[:k]), hash(w[n - k :]), hash(w[:m]), hash(w[n - m :])))
    return np.array(found, np.int64).reshape(-1, 5).T


def _may_be_near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which columns of two :func:`_halves` tables can be one edit apart."""
    longer = a[0] - b[0]
    first = np.where(longer < 0, a[3], a[1]) == np.where(longer > 0, b[3], b[1])
    last = np.where(longer < 0, a[4], a[2]) == np.where(longer > 0, b[4], b[2])
    return (first | last) & (np.abs(longer) <= 1)


def _near_pairs(block: pa.Table) -> pa.Table:
    """Both directions of all near pairs between a block's stored words and those looked up."""
    at_home = np.asarray(block["stored"])
    parts = [block.filter(pa.array(at_home)), block.filter(pa.array(~at_home))]
    stored, looked_up = (p["word"].to_pylist() for p in parts)
    n_stored, n_looked_up = (np.asarray(p["n"]) for p in parts)
    same_node = np.asarray(parts[1]["same_node"])
    found: list[tuple[int, int]] = []
    if stored and looked_up:
        stored_halves, own_halves = _halves(stored), _halves(looked_up)
        for rows, leaves in _search(_letter_counts(stored), _letter_counts(looked_up)):
            near = _may_be_near(own_halves[:, rows], stored_halves[:, leaves])
            for i, j in zip(rows[near].tolist(), leaves[near].tolist()):
                # Words of one node meet in both orders; one of them counts.
                if (not same_node[i] or looked_up[i] < stored[j]) and one_edit_apart(looked_up[i], stored[j]):
                    found.append((i, j))
    i, j = np.array(found, np.int64).reshape(-1, 2).T
    a, b = parts[1]["word"].take(i), parts[0]["word"].take(j)
    one_way = pa.table({"word": a, "near": b, "near_n": n_stored[j]})
    return pa.concat_tables([one_way, pa.table({"word": b, "near": a, "near_n": n_looked_up[i]})])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of distinct words of ``words`` (``word, n``) that are one edit apart."""
    counts = words.select("word", "n", F.array(*_top_counts(F.col("word"))).alias("node"))
    sizes = counts.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
    shifts = F.array(*[F.array(*map(F.lit, s)) for s in _shifts()])
    arrive = counts.select("word", "n", F.col("node").alias("from"), F.explode(shifts).alias("shift"))
    arrive = arrive.select("word", "n", F.zip_with("from", "shift", lambda a, b: a + b).alias("node"), (F.array_max("shift") == 0).alias("same_node"))

    # Words fall into a block of their own by hash and meet all blocks of the other side.
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    stored = counts.join(sizes, "node").select("node", own.alias("s"), F.explode(every).alias("l"), F.lit(True).alias("stored"), F.lit(True).alias("same_node"), "word", "n")
    arrive = arrive.join(sizes, "node").select("node", F.explode(every).alias("s"), own.alias("l"), F.lit(False).alias("stored"), "same_node", "word", "n")
    met = stored.unionByName(arrive)
    return met.groupBy("node", "s", "l").applyInArrow(_near_pairs, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, ``n`` occurrences).

    Returns ``word, n, n_near, form, form_n, root``.  Words are near when one
    inserted, deleted or replaced code point turns one into the other; ``n_near``
    counts them.  ``form`` is the near word with the most occurrences (ties: the
    first in code-point order) if it has ``ratio`` times those of the word or
    more, else null.  ``root`` is where following the forms ends: the word itself
    if it has none.

    Null words are left out and rows that repeat a word are added up.  An empty
    table gives none.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.save(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")
    )
    found = scratch.save(found, "forms")

    # Each pass doubles the steps that a word has followed; counts grow with every step, so passes are few.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ahead = scratch.save(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        links = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
