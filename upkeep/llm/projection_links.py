"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are sorted on many random lines.  Two vectors collide on a line when one
lies in the window around the other.  Vectors with a high cosine collide on
nearly all lines, others on about half of them, so the pairs with enough
collisions are the candidates, and each candidate's cosine is computed in double
precision.  Window and count are calibrated: a pair at the threshold reaches the
count with a probability above 0.999.

Counting over all pairs would grow with the square of the table.  Pairs are
therefore counted within regions: the sides on which vectors fall of the middle
of a few more lines.  Each of several tables has its own lines, and their number
is set so that a pair at the threshold shares a region in at least one table with
a probability above ``RECALL``.  A pair counts in the first table that joins it.

Equal vectors are one node.  A crowded region is cut into blocks, and each pair
of blocks is a group of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.operators.components import connected_components
from upkeep.sources.scratch import Scratch

RECALL = 0.999
REGION_ROWS = 256
BLOCK_ROWS = 1500
LINES = 32
WINDOW_DEVIATIONS = 2.0
CHUNK = 128


def plan_tables(rows: int, cosine: float) -> tuple[int, int]:
    """Lines per region code, and tables, for a number of vectors."""
    bits = max(0, math.ceil(math.log2(max(rows, 1) / REGION_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def least_collisions(cosine: float) -> tuple[float, int]:
    """Half the window's width, and the collisions that a pair at the threshold reaches with probability 0.999."""
    inside = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
    missed, count = 0.0, 0
    while True:
        missed += math.comb(LINES, count) * inside**count * (1 - inside) ** (LINES - count)
        if missed > 0.001:
            return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * cosine), count
        count += 1


@lru_cache(maxsize=4)
def _lines(size: int, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(17)
    return rng.normal(size=(size, LINES)), rng.normal(size=(size, max(bits * tables, 1)))


def _regions(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """One row per vector and table with the region code there, and the codes of all tables."""
    for batch in batches:
        for i in range(batch.num_rows):
            vector = np.asarray(batch.column(2)[i].values, np.float64)
            unit = vector / np.linalg.norm(vector)
            if bits:
                sides = (unit @ _lines(len(unit), bits, tables)[1] > 0).reshape(tables, bits)
                codes = sides @ (1 << np.arange(bits, dtype=np.int64))
            else:
                codes = np.zeros(tables, np.int64)
            codes += len(vector) << 40  # vectors of different lengths never meet
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(tables, dtype=np.int32)),
                    pa.array(codes),
                    pa.array([batch.column(0)[i].as_py()] * tables, pa.int64()),
                    pa.array([batch.column(1)[i].as_py()] * tables, pa.int64()),
                    pa.array([codes.tobytes()] * tables, pa.binary()),
                    pa.array([vector.tobytes()] * tables, pa.binary()),
                ],
                ["tab", "code", "node", "copies", "codes", "vector"],
            )


def link_group(table: pa.Table, cosine: float) -> pa.Table:
    """Links among the vectors of one region, or between two blocks of it.

    Returns per vector the copies it links with for the first time, and the
    smallest node that links connect it with inside the group.
    """
    window, least = least_collisions(cosine)
    tab, i, j = (table[c][0].as_py() for c in ("tab", "i", "j"))
    node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.int64).reshape(len(node), -1)
    x = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(node), -1)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    places = (x @ _lines(x.shape[1], 0, 1)[0]).astype(np.float32)
    rows, others = np.flatnonzero(own == i), np.flatnonzero(own == j)
    links, low = np.zeros(len(node), np.int64), node.copy()
    found = []
    for a in range(0, len(rows), CHUNK):
        r = rows[a : a + CHUNK]
        hits = np.zeros((len(r), len(others)), np.uint8)
        for k in range(LINES):
            hits += np.abs(places[r, k][:, None] - places[others, k]) <= window
        p, q = np.nonzero(hits >= least)
        p, q = r[p], others[q]
        keep = p < q if i == j else p != q
        p, q = p[keep], q[keep]
        for b in range(0, len(p), 20_000):
            s, t = p[b : b + 20_000], q[b : b + 20_000]
            new = (codes[s] == codes[t]).argmax(axis=1) == tab
            s, t = s[new], t[new]
            near = np.einsum("ij,ij->i", x[s], x[t]) >= cosine
            found.append((s[near], t[near]))
    s, t = (np.concatenate(c) if found else np.zeros(0, np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    np.add.at(links, s, copies[t])
    np.add.at(links, t, copies[s])
    while len(s):
        before = low.copy()
        np.minimum.at(low, s, before[t])
        np.minimum.at(low, t, before[s])
        if (low == before).all():
            break
    some = links > 0
    return pa.table({"node": node[some], "links": links[some], "low": low[some]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Vectors linked by a cosine of ``cosine`` or more, computed in double precision.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); other columns
    are ignored.  Returns per row ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable over links) and
    ``kept`` (whether that is the row itself).  Vectors that are null, empty, all
    zero, or hold a null or non-finite number link with nothing, as do vectors of
    different lengths.  Equal vectors link with each other.  Rows with a null
    vec_id are left out; an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.col("v")).alias("v"))
    nodes = scratch.save(rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")

    bits, tables = plan_tables(nodes.count(), cosine)
    schema = "tab int, code long, node long, copies long, codes binary, vector binary"
    regions = nodes.select("node", "copies", "v").mapInArrow(partial(_regions, bits=bits, tables=tables), schema)
    regions = scratch.save(regions, "regions")
    crowded = regions.groupBy("tab", "code").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    placed = regions.join(scratch.save(crowded, "crowded"), ["tab", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("i", F.least("own", "with")).withColumn("j", F.greatest("own", "with"))

    def link(table: pa.Table) -> pa.Table:
        return link_group(table, cosine)

    found = placed.groupBy("tab", "code", "i", "j").applyInArrow(link, "node long, links long, low long")
    found = scratch.save(found, "links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")), scratch)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(counts, "node", "left").join(groups.withColumnRenamed("id", "node"), "node", "left")
    known = known.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    out = rows.join(known, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
