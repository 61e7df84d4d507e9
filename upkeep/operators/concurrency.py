"""How many machines are up at once: the step function and its daily peaks.

The count over all machines is one global running sum over time.  It is
computed per hour bucket plus the offsets of earlier buckets
(:mod:`upkeep.operators.scan`), so only the table of bucket totals, one row per
hour of the trace span, is ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SECONDS_PER_DAY, day_start_s, utc_day
from .scan import Running, running

BUCKET_S = 3600.0


def concurrent_up_machines(merged: DataFrame, bucket_s: float = BUCKET_S) -> DataFrame:
    """Rows (at_s, machines_up) at every instant where the number of machines up changes.

    Input: merged intervals per machine (disjoint, non-touching), read as
    half-open [start, end); zero-length ones are ignored.
    """
    pos = merged.where(F.col("merged_end_s") > F.col("merged_start_s"))
    steps = pos.select(F.col("merged_start_s").alias("at_s"), F.lit(1).alias("d")).unionByName(
        pos.select(F.col("merged_end_s").alias("at_s"), F.lit(-1).alias("d"))
    )
    net = steps.groupBy("at_s").agg(F.sum("d").alias("net")).where(F.col("net") != 0)
    net = net.withColumn("_chunk", F.floor(F.col("at_s") / bucket_s))
    out = running(net, [], "_chunk", ["at_s"], [Running("machines_up", "sum", "net")])
    return out.select("at_s", F.col("machines_up").cast("long").alias("machines_up"))


def peak_concurrency_per_day(merged: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """Per UTC day, the largest number of machines up and the first instant it holds.

    Days run from the date of the earliest merged start to that of the latest
    merged end.  The count carried into a day is the value of the last step
    before its midnight, carried along the (small) day table.
    """
    if steps is None:
        steps = concurrent_up_machines(merged)
    bounds = merged.agg(
        utc_day(F.min("merged_start_s")).alias("lo"), utc_day(F.max("merged_end_s")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    s = steps.withColumn("day", utc_day("at_s"))
    best = s.groupBy("day").agg(
        F.max("machines_up").alias("in_max"),
        F.min_by("at_s", F.struct(F.negative("machines_up"), F.col("at_s"))).alias("in_at"),
        F.max_by("machines_up", "at_s").alias("last_value"),
        F.min("at_s").alias("first_at"),
    )
    d = days.join(best, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("carry", F.last("last_value", ignorenulls=True).over(w))
    d0 = day_start_s("day")
    has_step_at_midnight = F.coalesce(F.col("first_at") == d0, F.lit(False))
    carry = F.when(has_step_at_midnight, F.lit(None)).otherwise(F.coalesce("carry", F.lit(0)))
    peak = F.greatest(F.coalesce("in_max", F.lit(0)), F.coalesce(carry, F.lit(0)))
    first = F.when(
        carry.isNotNull() & (carry >= F.coalesce("in_max", F.lit(-1))), d0
    ).otherwise(F.col("in_at"))
    return d.select(
        "day", peak.cast("long").alias("peak_machines"), first.cast("double").alias("first_peak_at_s")
    )
