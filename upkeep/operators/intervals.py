"""Interval algebra over up intervals: union, gaps, ratios, calendar splits, overlaps.

No machine's intervals are ever gathered into one task:

* union (merging) works on each machine's weeks by themselves and then moves only
  one or two rows per machine and week: the intervals that reach across weeks;
* every merged interval knows where the one before it ended, so gaps need no join;
* overlaps follow from a sweep over interval endpoints (a chunked running sum,
  :mod:`upkeep.operators.scan`): the active count before each start gives the
  overlapping pairs, and the integral of C(active, 2) gives the overlapping
  seconds, without listing any pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SECONDS_PER_DAY, day_start_s, utc_day
from .scan import Running, running

BUCKET_S = 3600.0
MERGE_BUCKET_S = 7.0 * SECONDS_PER_DAY


def _chunk(t: Column | str, bucket_s: float = BUCKET_S) -> Column:
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / bucket_s)


def merged_intervals(up: DataFrame, keys=("node_id",), bucket_s: float = MERGE_BUCKET_S) -> DataFrame:
    """Union of each key's up intervals as maximal merged intervals.

    Input: ``keys``, event_id, start_s, end_s; rows with one event_id are copies
    and count once.  Intervals that overlap or touch merge.  Columns: ``keys``,
    merged_start_s, merged_end_s, pieces, previous_end_s (the end of the key's
    merged interval before this one, null for its first).

    The intervals that start in one bucket are merged first.  What earlier
    buckets reach into this one can only extend over its first islands, and only
    its last island can reach beyond it, so just these are joined across buckets.
    """
    keys = list(keys)
    part = [*keys, "_chunk"]
    iv = up.select(*keys, "event_id", "start_s", "end_s", _chunk("start_s", bucket_s).alias("_chunk"))

    order = Window.partitionBy(*part).orderBy("start_s", "event_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    islands = iv.select(
        *part,
        "start_s",
        "end_s",
        F.max("end_s").over(earlier).alias("_before"),
        (~F.lag("event_id").over(order).eqNullSafe(F.col("event_id"))).cast("int").alias("_new"),
        F.lead("event_id").over(order).isNull().alias("_last"),
        "event_id",
    )
    starts = F.coalesce(F.col("start_s") > F.col("_before"), F.lit(True))
    islands = islands.withColumn("_island", F.sum(starts.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    islands = islands.groupBy(*part, "_island").agg(
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("_new").alias("pieces"),
        F.max(F.when(starts, F.col("_before"))).alias("_before"),
        F.max("_last").alias("_last"),
    )

    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    reached = iv.groupBy(*part).agg(F.max("end_s").alias("_end"))
    reached = reached.select(*part, F.max("_end").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_reached"))
    islands = islands.join(reached, part).select(
        *part,
        "start_s",
        "end_s",
        "pieces",
        "_island",
        "_last",
        F.coalesce(F.col("start_s") > F.col("_reached"), F.lit(True)).alias("_opens"),
        F.greatest("_before", "_reached").alias("_before"),
    )

    # Islands within a bucket stay as they are, in slots of their own; slot 0 gathers the others per key.
    slot = F.when(F.col("_opens") & ~F.col("_last"), F.col("_island")).otherwise(0).alias("_slot")
    columns = [F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("pieces").alias("pieces")]
    before = F.max(F.when(F.col("_opens"), F.col("_before"))).alias("_before")
    islands = islands.groupBy(*part, slot, "_opens").agg(*columns, before)
    in_order = Window.partitionBy(*keys, "_place").orderBy("_chunk", "_slot", "_opens")
    islands = islands.withColumn("_place", F.when(F.col("_slot") > 0, F.col("_chunk"))).withColumn(
        "_group", F.sum(F.col("_opens").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = islands.groupBy(*keys, "_place", "_group").agg(*columns, before)
    return merged.select(
        *keys,
        F.col("start_s").alias("merged_start_s"),
        F.col("end_s").alias("merged_end_s"),
        "pieces",
        F.col("_before").alias("previous_end_s"),
    )


def downtime_gaps(merged: DataFrame, keys=("node_id",)) -> DataFrame:
    """Each period between consecutive merged intervals of a key."""
    return merged.where("previous_end_s IS NOT NULL").select(
        *keys,
        F.col("previous_end_s").alias("gap_start_s"),
        F.col("merged_start_s").alias("gap_end_s"),
        (F.col("merged_start_s") - F.col("previous_end_s")).alias("gap_s"),
    )


def availability_ratio(merged: DataFrame, keys=("node_id",)) -> DataFrame:
    """Share of each key's observed span covered by its merged uptime."""
    agg = merged.groupBy(*keys).agg(
        F.sum(F.col("merged_end_s") - F.col("merged_start_s")).alias("union_uptime_s"),
        F.min("merged_start_s").alias("first_start_s"),
        F.max("merged_end_s").alias("last_end_s"),
    )
    span = F.col("last_end_s") - F.col("first_start_s")
    return agg.select(
        *keys,
        "union_uptime_s",
        "first_start_s",
        "last_end_s",
        span.alias("span_s"),
        F.when(span != 0, F.col("union_uptime_s") / span).alias("availability"),
    )


def mtbf_mttr(merged: DataFrame) -> DataFrame:
    """Mean up-period and down-period lengths per machine."""
    return merged.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("up_periods"),
        F.avg(F.col("merged_end_s") - F.col("merged_start_s")).alias("mean_up_s"),
        F.count("previous_end_s").alias("down_periods"),
        F.avg(F.col("merged_start_s") - F.col("previous_end_s")).alias("mean_down_s"),
    )


def day_pieces(merged: DataFrame, keys=("node_id",)) -> DataFrame:
    """Split merged intervals at UTC midnights: one row per key, interval and day.

    Columns: ``keys``, day, piece_start_s, piece_end_s (positive length only).
    """
    keys = list(keys)
    days = F.sequence(utc_day("merged_start_s"), utc_day("merged_end_s"))
    df = merged.select(*keys, "merged_start_s", "merged_end_s", F.explode(days).alias("day"))
    d0 = day_start_s("day")
    ps = F.greatest(F.col("merged_start_s"), d0)
    pe = F.least(F.col("merged_end_s"), d0 + SECONDS_PER_DAY)
    df = df.select(*keys, "day", ps.alias("piece_start_s"), pe.alias("piece_end_s"))
    return df.where(F.col("piece_end_s") > F.col("piece_start_s"))


def daily_uptime(merged: DataFrame, keys=("node_id",)) -> DataFrame:
    """Uptime seconds per key and UTC day."""
    p = day_pieces(merged, keys)
    return p.groupBy(*keys, "day").agg(
        F.sum(F.col("piece_end_s") - F.col("piece_start_s")).alias("uptime_s")
    )


def uptime_in_window(merged: DataFrame, from_s: float, to_s: float) -> DataFrame:
    """Merged uptime of each machine inside [from_s, to_s), intervals clipped at the edges."""
    lo = F.greatest(F.col("merged_start_s"), F.lit(float(from_s)))
    hi = F.least(F.col("merged_end_s"), F.lit(float(to_s)))
    clipped = merged.where(
        (F.col("merged_end_s") > from_s) & (F.col("merged_start_s") < to_s)
    ).select("node_id", (hi - lo).alias("len"))
    return (
        clipped.where(F.col("len") > 0)
        .groupBy("node_id")
        .agg(F.sum("len").alias("uptime_s"))
    )


def overlapping_intervals(up: DataFrame, bucket_s: float = BUCKET_S) -> DataFrame:
    """Per machine, overlapping pairs of up intervals and their total overlap in seconds.

    Sweep over endpoints ordered by time, ends before starts at equal times (a
    touch is no overlap): the active count before a start is the number of
    earlier intervals it overlaps; the overlap seconds are the integral of
    C(active, 2), summed exactly in decimal arithmetic.
    """
    pos = up.where(F.col("end_s") > F.col("start_s"))
    ends = pos.select("node_id", "event_id", F.col("end_s").alias("t"), F.lit(0).alias("kind"))
    starts = pos.select("node_id", "event_id", F.col("start_s").alias("t"), F.lit(1).alias("kind"))
    ep = starts.unionByName(ends).withColumn("delta", F.when(F.col("kind") == 1, 1).otherwise(-1))
    ep = ep.withColumn("_chunk", _chunk("t", bucket_s))
    ep = running(
        ep,
        ["node_id"],
        "_chunk",
        ["t", "kind", "event_id"],
        [Running("_before", "sum", "delta", exclusive=True)],
    )
    kb = F.coalesce(F.col("_before"), F.lit(0)).cast("long")
    ka = kb + F.col("delta")
    pairs_before = kb * (kb - 1) / 2
    pairs_after = ka * (ka - 1) / 2
    t_dec = F.col("t").cast("decimal(38,6)")
    contrib = t_dec * (pairs_before - pairs_after).cast("decimal(20,0)")
    agg = ep.groupBy("node_id").agg(
        F.sum(F.when(F.col("kind") == 1, kb)).alias("overlapping_pairs"),
        F.sum(contrib).alias("_overlap"),
    )
    return agg.where(F.col("overlapping_pairs") > 0).select(
        "node_id",
        F.col("overlapping_pairs").cast("long").alias("overlapping_pairs"),
        F.col("_overlap").cast("double").alias("overlap_s"),
    )


def longest_active_streak(up: DataFrame) -> DataFrame:
    """Longest run of consecutive active UTC days per machine.

    A machine has at most one row per calendar day here, so the per-machine
    window is bounded by the trace span, not by its number of events.
    """
    days = up.select("node_id", utc_day("start_s").alias("day")).distinct()
    w = Window.partitionBy("node_id").orderBy("day")
    islands = days.withColumn(
        "_island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    )
    runs = islands.groupBy("node_id", "_island").agg(
        F.count(F.lit(1)).alias("len"), F.min("day").alias("start")
    )
    best = runs.groupBy("node_id").agg(
        F.max_by(F.struct("len", "start"), F.struct(F.col("len"), F.negative(F.unix_date("start")))).alias("b"),
        F.sum("len").alias("active_days"),
    )
    return best.select(
        "node_id",
        F.col("b.len").cast("long").alias("streak_days"),
        F.col("b.start").alias("streak_start"),
        F.col("active_days").cast("long").alias("active_days"),
    )
