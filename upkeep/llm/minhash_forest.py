"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its distinct word shingles.  Each of ``TREES`` trees
orders all documents by a sequence of MinHash values.  In such an order the
documents next to each other are those with the longest common prefixes, so the
depth at which two documents are told apart adapts to how crowded their region
is.  Neighbours whose signatures agree closely enough are candidates; every
candidate is confirmed on the full shingle sets.

Each document brings its best candidate per order, which ties most groups
together, so the candidates of a large group grow with its members.

This looks at a few neighbours only.  What it leaves is searched in full:
documents whose keys in some order start with the same ``RUN_DEPTH`` values form a
run, and the documents of all runs that hold several groups are joined on their
rarest shingles.  A link of similarity s shares no run with probability
``(1 - s**RUN_DEPTH)**TREES``, 1e-5 at 0.8; the join itself loses none.  Text that
many documents share, such as a template, makes no candidates by itself.

Documents with equal sets are one node from the start, so large groups of copies
cost one row each.  The orders are range-partitioned with the document id as tie
breaker, which splits crowded regions over tasks; neighbours across a partition
border are compared in a second, small step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.operators.components import connected_components
from upkeep.sources.scratch import Scratch
from upkeep.llm.words import mix, words

TREES = 16
DEPTH = 12
HASHES = TREES * DEPTH
WINDOW = 12
RUN_DEPTH = 3
PARITY_WORDS = 8  # 64-bit words with the parities of a set's shingles over as many buckets as they have bits
SHINGLE_BITS = np.uint64(12)  # a slice holds at most 2**12 texts; the other 52 bits tell shingles apart

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.default_rng(12).integers(0, 1 << 32, HASHES, dtype=np.uint32)
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first text index, set bounds, and the sorted shingle hashes of all sets.

    A text with fewer words than ``size`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for w in words(texts):
        counts = np.bincount(w.text, minlength=w.n_texts)
        first = np.cumsum(counts) - counts
        n = len(w.hash)
        total = np.zeros(n, np.uint64)
        last = np.repeat(first + counts, counts)
        for k in range(size):
            at = np.arange(n) + k
            inside = at < last
            total = np.where(inside, mix(total * np.uint64(3) + w.hash[np.minimum(at, n - 1)]), total) if n else total
        place = np.arange(n) - first[w.text]
        whole = (place + size <= counts[w.text]) | ((place == 0) & (counts[w.text] < size))
        keys = (w.text[whole].astype(np.uint64) << (np.uint64(64) - SHINGLE_BITS)) | (total[whole] >> SHINGLE_BITS)
        keys.sort()
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        text = (keys >> (np.uint64(64) - SHINGLE_BITS)).astype(np.int64)
        bounds = np.searchsorted(text, np.arange(w.n_texts + 1))
        yield w.first_text, bounds, keys << SHINGLE_BITS


def _fixed(rows: np.ndarray) -> pa.Array:
    """A binary column with one value per row of a 2-d byte array."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _parities(shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Per set, whether each bucket holds an odd number of its shingles; sets differ in at least as many shingles as bits."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount(np.repeat(np.arange(len(counts)) * bits, counts) + (mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=len(counts) * bits) & 1
    values = np.packbits(odd.astype(bool)).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * PARITY_WORDS, values)


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """doc_id, set size, set identity, MinHash values and parities of every document."""
    for batch in batches:
        ids = batch.column(0)
        for first, bounds, shingles in shingle_sets(batch.column(1), size):
            n = len(bounds) - 1
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            mins = np.zeros((n, HASHES), np.uint32)
            sums = np.zeros((n, 2), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                x = (shingles >> np.uint64(32)).astype(np.uint32)
                for j in range(HASHES):
                    mins[full, j] = np.minimum.reduceat(x * _FACTORS[j] + _OFFSETS[j], starts)
                sums[full, 0] = np.add.reduceat(mix(shingles), starts)
                sums[full, 1] = np.bitwise_xor.reduceat(mix(shingles + np.uint64(99)), starts)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, n), pa.array(counts, pa.int64()), _fixed(sums.view(np.uint8)), _fixed(mins.view(np.uint8)), _parities(shingles, counts)],
                ["doc_id", "n_shingles", "set_key", "mins", "parity"],
            )


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree: the sort key, and a one-bit sketch of all values."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        mins = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, HASHES)
        sketch = _fixed(np.packbits((mins >> np.uint32(16)) & np.uint32(1) != 0, axis=1))
        low = (mins & np.uint32(0xFFFF)).astype(">u2")
        for t in range(TREES):
            key = np.ascontiguousarray(low[:, t * DEPTH : (t + 1) * DEPTH]).view(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, t, np.int32)), _fixed(key), sketch, batch.column(0)], ["tree", "key", "sketch", "doc_id"]
            )


def _agreement(sketch: np.ndarray, other: np.ndarray) -> np.ndarray:
    return HASHES - _BITS[sketch ^ other].sum(axis=1)


def _close(a: np.ndarray, b: np.ndarray, agree: np.ndarray) -> pa.RecordBatch:
    columns = [np.minimum(a, b), np.maximum(a, b), agree.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "agree"])


def agreement_bounds(similarity: float) -> tuple[float, float]:
    """Sketch agreement that a pair at ``similarity`` exceeds by 5 deviations, and one that only closer pairs reach."""

    def spread(p: float) -> float:
        return 5 * (HASHES * p * (1 - p)) ** 0.5

    p, high = (1 + similarity) / 2, (1 + similarity + 0.6 * (1 - similarity)) / 2
    return HASHES * p - spread(p), HASHES * high


def _neighbours(trees: np.ndarray, sketches: np.ndarray, ids: np.ndarray, new_from: int, bounds: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    """The closest neighbour of each row at ``new_from`` or beyond in one ordered run.

    Each row looks back over up to ``WINDOW`` neighbours, and no further than the
    first that agrees so closely that it stands for those behind it.
    """
    done = np.zeros(len(ids), bool)
    done[:new_from] = True
    closest, back = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for k in range(1, min(WINDOW, len(ids) - 1) + 1):
        later = np.flatnonzero(~done[k:]) + k
        later = later[trees[later] == trees[later - k]]
        agree = _agreement(sketches[later], sketches[later - k])
        better = (agree >= bounds[0]) & (agree > closest[later])
        closest[later[better]], back[later[better]] = agree[better], k
        done[later[agree >= bounds[1]]] = True
    hit = np.flatnonzero(back)
    if len(hit):
        yield _close(ids[hit - back[hit]], ids[hit], closest[hit])


def _scan(batches: Iterator[pa.RecordBatch], bounds: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    """Candidates within a sorted partition, then its first and last rows with ``edge`` set."""
    part = _partition_id()
    head, tail, seen = [], None, 0

    def columns(batch):
        n = batch.num_rows
        sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(n, HASHES // 8)
        return [np.asarray(batch.column(0)), sketches, np.asarray(batch.column(3))]

    def rows(a, b, agree, edge=None):
        n = len(a)
        none = pa.nulls(n, pa.int64())
        trees, places, sketches = edge or (pa.nulls(n, pa.int32()), none, pa.nulls(n, pa.binary()))
        columns = [a, b, agree, trees, pa.array(np.full(n, part, np.int64)), places, sketches]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "agree", "tree", "part", "place", "sketch"])

    for batch in batches:
        if not batch.num_rows:
            continue
        now = columns(batch)
        if seen < WINDOW:
            head.append((seen, [x[: WINDOW - seen] for x in now]))
        joined = now if tail is None else [np.concatenate([x, y]) for x, y in zip(tail, now)]
        for pairs in _neighbours(*joined, len(joined[0]) - batch.num_rows, bounds):
            yield rows(*pairs.columns)
        tail = [x[-WINDOW:] for x in joined]
        seen += batch.num_rows
    if tail is not None:
        ends = [(max(seen - WINDOW, 0), [x[-min(WINDOW, seen) :] for x in tail])]
        places = {}
        for first, (trees, sketches, ids) in head + ends:
            for i in range(len(ids)):
                places[first + i] = (trees[i], sketches[i].tobytes(), ids[i])
        at = sorted(places)
        ids = pa.array([places[i][2] for i in at], pa.int64())
        trees, sketches = (pa.array([places[i][c] for i in at], t) for c, t in ((0, pa.int32()), (1, pa.binary())))
        edge = (trees, pa.array(at, pa.int64()), sketches)
        yield rows(ids, pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.int32()), edge)


def _partition_id() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _border(batches: Iterator[pa.RecordBatch], bounds: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    """Candidates among the partitions' first and last rows, in global order."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches).sort_by([("part", "ascending"), ("place", "ascending")])
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES // 8)
        yield from _neighbours(table["tree"].to_numpy(), sketches, table["a"].to_numpy(), 0, bounds)


def _items(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle: doc_id, home, set size, shingle."""
    for batch in batches:
        ids, homes = np.asarray(batch.column(0)), np.asarray(batch.column(2))
        for first, bounds, shingles in shingle_sets(batch.column(1), size):
            counts = np.diff(bounds)
            at = np.repeat(np.arange(first, first + len(counts)), counts)
            columns = [ids[at], homes[at], np.repeat(counts, counts), shingles.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "home", "size", "shingle"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """doc_id and the whole shingle set as sorted 64-bit values."""
    for batch in batches:
        for first, bounds, shingles in shingle_sets(batch.column(1), size):
            values = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(values)), pa.array(values, pa.binary())], ["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets share at least ``percent`` hundredths of their union."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= percent * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _candidates(nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b``: each node with its closest neighbour in every order."""
    bounds = agreement_bounds(percent / 100)
    ordered = (
        nodes.select("node", "mins")
        .mapInArrow(_tree_rows, "tree int, key binary, sketch binary, doc_id long")
        .repartitionByRange("tree", "key", "doc_id")
        .sortWithinPartitions("tree", "key", "doc_id")
    )
    found = ordered.mapInArrow(partial(_scan, bounds=bounds), "a long, b long, agree int, tree int, part long, place long, sketch binary")
    found = scratch.save(found, "neighbours")
    borders = found.where("place IS NOT NULL").coalesce(1).mapInArrow(partial(_border, bounds=bounds), "a long, b long, agree int").select("a", "b")
    pairs = found.where("place IS NULL").select("a", "b").union(borders).where("a != b")
    pairs = scratch.save(pairs.distinct(), "neighbours")
    scratch.drop(found)
    return pairs


def _runs(nodes: DataFrame) -> DataFrame:
    """``run, node`` for every run of at least two nodes."""
    values = [F.substring("mins", 1 + 4 * DEPTH * t, 4 * RUN_DEPTH) for t in range(TREES)]
    rows = nodes.select("node", F.explode(F.array(*(F.xxhash64(F.lit(t), v) for t, v in enumerate(values)))).alias("run"))
    shared = rows.groupBy("run").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    return rows.join(shared.select("run"), "run", "left_semi").select("run", "node")


def _unsettled(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, home`` of the nodes that share a run with a node of another group."""
    rows = runs.join(groups.withColumnRenamed("id", "node"), "node", "left").select("run", "node", F.coalesce("component_id", "node").alias("home"))
    mixed = rows.groupBy("run").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low != high")
    return rows.join(mixed.select("run"), "run", "left_semi").select("node", "home").distinct()


def _rest(open_nodes: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b``: every pair of ``open_nodes`` of different ``home`` that can be similar enough.

    Shingles that stand in one home only come first in each set, the others follow
    from rare to common.  Linked sets then share a shingle near the front of both,
    and the places of their first shared shingle bound how many more they share.  So
    do the parities of both sets, which tell most pairs just below the limit apart.
    """
    items = texts.join(open_nodes.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "text", "home").mapInArrow(partial(_items, size=size), "node long, home long, size long, shingle long")
    items = scratch.save(items, "shingles")
    shared = items.groupBy("shingle").agg(F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")).where("low != high")
    sets = items.join(shared.select("shingle", "n"), "shingle").groupBy("node", "home", "size")
    sets = sets.agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("common"))
    front = F.floor(F.col("size") * (100 - percent) / 100) + 1 - F.col("size") + F.size("common")
    sets = sets.where(front > 0).select("node", "home", "size", F.size("common").alias("left"), F.posexplode(F.slice("common", 1, front.cast("int"))).alias("place", "item"))
    fronts = sets.select("item.shingle", "node", "home", "size", (F.col("left") - F.col("place")).alias("left"))
    fronts = scratch.save(fronts.join(nodes.select("node", "parity"), "node"), "fronts")
    scratch.drop(items)

    # The largest home of a shingle is compared with the other homes only, never with itself.
    homes = fronts.groupBy("shingle", "home").agg(F.count("*").alias("n")).groupBy("shingle")
    homes = homes.agg(F.max_by("home", F.struct("n", "home")).alias("largest"), F.count("*").alias("homes")).where("homes > 1")
    x = fronts.join(homes, "shingle").where("home != largest").drop("homes").alias("x")
    first = (F.col("y.home") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node"))
    total = F.col("x.size") + F.col("y.size")
    apart = reduce(add, (F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)))
    enough = F.least(F.least("x.left", "y.left") * 2, total - apart) * (100 + percent) >= 2 * percent * total
    pairs = x.join(fronts.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.home") != F.col("y.home")) & first & enough)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """The candidates whose full shingle sets are similar enough."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = texts.join(involved, "doc_id", "left_semi").mapInArrow(partial(_sets, size=size), "doc_id long, shingles binary")
    sets = scratch.save(sets.groupBy("doc_id", F.xxhash64("shingles")).agg(F.first("shingles").alias("shingles")), "sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    links = both.select("a", "b", "x", "y").mapInArrow(partial(_confirm, percent=percent), "a long, b long")
    links = scratch.save(links, "confirmed")
    scratch.drop(sets)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` hundredths or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id, kept``: the set's size, the
    smallest document id reachable over links, and whether that is the document
    itself.  Null, empty and blank texts have an empty set and link with nothing.
    Rows that repeat a ``doc_id`` stay, each with its own set size, and share a
    component when their texts match.  Rows with a null ``doc_id`` are left out.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = texts.mapInArrow(partial(_signatures, size=shingle_words), "doc_id long, n_shingles long, set_key binary, mins binary, parity array<long>")
    signed = scratch.save(signed, "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("set_key", "n_shingles")
    nodes = nodes.agg(F.min("doc_id").alias("node"), F.first("mins").alias("mins"), F.first("parity").alias("parity"))
    nodes = scratch.save(nodes, "nodes")

    near = _candidates(nodes, percent, scratch)
    runs = scratch.save(_runs(nodes), "runs")
    involved = near.select(F.explode(F.array("a", "b")).alias("doc_id")).union(runs.select("node")).distinct()
    texts = scratch.save(texts.join(involved, "doc_id", "left_semi"), "texts")  # all later steps read these only

    links = _confirmed(near, texts, shingle_words, percent, scratch)
    groups = scratch.save(connected_components(links, scratch), "groups")

    open_nodes = scratch.save(_unsettled(runs, groups), "unsettled")
    rest = scratch.save(_rest(open_nodes, nodes, texts, shingle_words, percent, scratch), "candidates")
    links = _confirmed(rest, texts, shingle_words, percent, scratch)
    groups = connected_components(links.union(groups.select("id", "component_id")), scratch)

    node_groups = nodes.select("set_key", "n_shingles", "node").join(groups.withColumnRenamed("id", "node"), "node", "left")
    node_groups = node_groups.select("set_key", "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(node_groups, ["set_key", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
