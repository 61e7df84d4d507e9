"""How often a long computation should save its state on machines that go down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

SPLIT = 16


def best_checkpoint_interval(merged: DataFrame, cost_s: int = 60) -> DataFrame:
    """Per platform, the seconds between saves that keep the most work.

    Input: merged up intervals with platform_id.  During an up period of ``L``
    whole seconds a computation works ``c`` seconds, saves for ``cost_s``
    seconds, and so on; it keeps ``c * floor(L / (c + cost_s))`` seconds.
    Returns ``platform_id, up_time_s, interval_s, kept_s``; ties go to the smaller
    interval, and where no interval keeps anything it is null and ``kept_s`` 0.

    Every whole ``c`` competes, but few are tried.  Over a range of intervals the
    number of saves is greatest at the lower end, which bounds what the range can
    keep.  Ranges that cannot reach the best interval found so far are dropped,
    the others split, until single seconds are left.  Each step is one partially
    aggregated pass over the distinct lengths.
    """
    scratch = Scratch(merged.sparkSession, "checkpoint-intervals")
    length = F.col("merged_end_s").cast("long") - F.col("merged_start_s").cast("long")
    lengths = merged.groupBy("platform_id", length.alias("length_s")).agg(F.count("*").alias("n"))
    lengths = scratch.save(lengths, "lengths")
    totals = lengths.groupBy("platform_id").agg(F.sum(F.col("length_s") * F.col("n")).alias("up_time_s"), F.max("length_s").alias("longest"))

    # The first ranges double in width up to the longest up period.
    doublings = F.sequence(F.lit(0), F.floor(F.log2("longest")).cast("int"))
    ranges = totals.where(F.col("longest") > cost_s).select("platform_id", F.explode(doublings).alias("i"))
    ranges = ranges.select("platform_id", F.pow(F.lit(2), "i").cast("long").alias("low"), (F.pow(F.lit(2), F.col("i") + 1) - 1).cast("long").alias("high"))
    per_platform = Window.partitionBy("platform_id")
    while True:
        width = F.ceil((F.col("high") - F.col("low") + 1) / SPLIT)
        ranges = ranges.select("platform_id", "high", width.alias("width"), F.explode(F.sequence("low", "high", width)).alias("low"))
        ranges = ranges.select("platform_id", "low", F.least("high", F.col("low") + F.col("width") - 1).alias("high"))
        tried = lengths.join(scratch.save(ranges, "ranges"), "platform_id").where(F.col("length_s") >= F.col("low") + cost_s)
        saves = F.sum(F.col("n") * F.floor(F.col("length_s") / (F.col("low") + cost_s)))
        tried = tried.groupBy("platform_id", "low", "high").agg(saves.alias("saves")).withColumn("kept_s", F.col("low") * F.col("saves"))
        tried = tried.withColumn("best", F.max("kept_s").over(per_platform)).where(F.col("high") * F.col("saves") >= F.col("best"))
        ranges = scratch.save(tried.select("platform_id", "low", "high", "kept_s"), "open-ranges")
        if not ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0]:
            break

    best = ranges.groupBy("platform_id").agg(F.max(F.struct("kept_s", F.negative("low").alias("low"))).alias("best"))
    return totals.join(best, "platform_id", "left").select(
        "platform_id", "up_time_s", F.negative("best.low").alias("interval_s"), F.coalesce("best.kept_s", F.lit(0)).cast("long").alias("kept_s")
    )
