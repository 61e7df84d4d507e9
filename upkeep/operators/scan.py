"""Running (prefix) aggregates that stay spread out when one key is hot.

A running sum or max ``over (partition by key order by t)`` puts every row of a
key in one task; a machine holding a third of a trace would then be sorted by a
single executor.  :func:`running` splits each key's ordered rows into chunks
(a column that is monotone in the order, usually a time bucket) and computes:

1. the running aggregate inside each (key, chunk), a window over one chunk;
2. one total per (key, chunk), a partially aggregated ``groupBy``;
3. the running aggregate of chunk totals over earlier chunks of the key, a
   window over at most one row per chunk;
4. the combination of the two, joined on (key, chunk).

Sums and maxima are associative, so the result equals the single-window
answer.  Each task holds one chunk; the chunk table has one row per non-empty
(key, chunk), which for a time bucket is bounded by the trace span.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``op`` is 'sum' or 'max' of ``col``.

    ``exclusive`` leaves the current row out (rows strictly before it).
    """

    name: str
    op: str
    col: str
    exclusive: bool = False


def _agg(op: str, c: Column) -> Column:
    return F.sum(c) if op == "sum" else F.max(c)


def running(
    df: DataFrame, keys: list[str], chunk: str, order: list[str], specs: list[Running]
) -> DataFrame:
    """Add the running aggregates in ``specs`` to ``df``.

    ``keys`` may be empty for one sequence over all rows.  ``chunk`` must be
    non-decreasing along ``order`` within a key; ``order`` must be a total
    order for the result to be deterministic.
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = df.select(
        "*",
        *[
            _agg(s.op, F.col(s.col)).over(before if s.exclusive else upto).alias(f"_l_{s.name}")
            for s in specs
        ],
    )
    totals = df.groupBy(*part).agg(
        *[_agg(s.op, F.col(s.col)).alias(f"_t_{s.name}") for s in specs]
    )
    wc = (
        Window.partitionBy(*keys).orderBy(chunk)
        if keys
        else Window.orderBy(chunk)
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[_agg(s.op, F.col(f"_t_{s.name}")).over(wc).alias(f"_o_{s.name}") for s in specs]
    )
    joined = local.join(offsets, part, "inner")
    out = []
    for s in specs:
        lo, off = F.col(f"_l_{s.name}"), F.col(f"_o_{s.name}")
        if s.op == "sum":
            val = F.coalesce(off, F.lit(0)) + F.coalesce(lo, F.lit(0))
            if s.exclusive:
                val = F.when(off.isNull() & lo.isNull(), F.lit(None)).otherwise(val)
        else:
            val = F.greatest(off, lo)
        out.append(val.alias(s.name))
    drop = [f"_{p}_{s.name}" for s in specs for p in ("l", "o")]
    return joined.select(*[c for c in joined.columns if c not in drop], *out)
