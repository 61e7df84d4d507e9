"""Learned views of machine availability: behavior classes and next-day forecasts.

Both use Spark's own distributed learners on one row per machine or machine-day.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SECONDS_PER_DAY, seconds_to_timestamp
from ..sources.scratch import Scratch

#: Parts of the local week: name, whether on Saturday and Sunday, first and last hour.
WEEK_PARTS = [
    ("workday_night", False, 0, 7),
    ("workday_day", False, 8, 17),
    ("workday_evening", False, 18, 23),
    ("weekend_night", True, 0, 7),
    ("weekend_day", True, 8, 17),
    ("weekend_evening", True, 18, 23),
]
PART_NAMES = [p[0] for p in WEEK_PARTS]
HOURS_PER_WEEK = [sum(2 if weekend else 5 for _ in range(first, last + 1)) for _, weekend, first, last in WEEK_PARTS]
CLUSTERS = 6
SEED = 11


def weekly_profile(merged: DataFrame, platforms: DataFrame) -> DataFrame:
    """Share of each part of the local week during which a machine is up, from its first to its last uptime.

    ``merged`` holds merged intervals by platform_id and node_id.  Every interval is
    cut at the local starts of the week's parts; one that runs across a clock change
    counts an hour more or less.  Machines seen for less than a week
    have shares of the time they were seen, at most 1.
    """
    zones = platforms.select("platform_id", "time_zone")
    up = merged.where("merged_end_s > merged_start_s").join(F.broadcast(zones), "platform_id")
    start, end = (F.unix_micros(F.from_utc_timestamp(seconds_to_timestamp(c), F.col("time_zone"))) / 1e6 for c in ("merged_start_s", "merged_end_s"))
    up = up.select("platform_id", "node_id", "merged_start_s", "merged_end_s", start.alias("s"), end.alias("e"))
    days = F.sequence(F.floor(F.col("s") / SECONDS_PER_DAY), F.floor(F.col("e") / SECONDS_PER_DAY))
    cut = up.select("platform_id", "node_id", "s", "e", F.explode(days).alias("day"))

    def inside(weekend: bool, first: int, last: int) -> Column:
        midnight = F.col("day") * SECONDS_PER_DAY
        spent = F.least("e", midnight + (last + 1) * 3600) - F.greatest("s", midnight + first * 3600)
        # Day 0, 1970-01-01, was a Thursday.
        return F.when((F.pmod(F.col("day") + 3, F.lit(7)) >= 5) == F.lit(weekend), F.greatest(spent, F.lit(0.0))).otherwise(0.0)

    spent = cut.groupBy("platform_id", "node_id").agg(*[F.sum(inside(*part)).alias(name) for name, *part in WEEK_PARTS])
    seen = up.groupBy("platform_id", "node_id").agg((F.max("merged_end_s") - F.min("merged_start_s")).alias("seen_s"))
    weeks = F.greatest(F.col("seen_s") / (7 * SECONDS_PER_DAY), F.lit(1.0))
    shares = [F.least(F.col(n) / (weeks * h * 3600), F.lit(1.0)).alias(n) for n, h in zip(PART_NAMES, HOURS_PER_WEEK)]
    return spent.join(seen, ["platform_id", "node_id"]).select("platform_id", "node_id", *shares)


def behavior_name(parts: dict[str, float]) -> str:
    """What machines with these shares of the week are typically used as."""
    day, night, evening, weekend = parts["workday_day"], parts["workday_night"], parts["workday_evening"], parts["weekend_day"]
    if min(parts.values()) >= 0.7:
        return "server"
    if day >= 1.5 * max(night, weekend) and day >= 0.15:
        return "office desktop"
    if evening >= 1.5 * max(night, day) and evening >= 0.1:
        return "home machine"
    if max(parts.values()) < 0.15:
        return "rarely up"
    return "volunteer"


def machine_behavior_clusters(merged: DataFrame, platforms: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Every machine's behavior class from its weekly availability.

    Machines are clustered by their shares of the local week's parts; a cluster is
    named after its centre, so several clusters can share a name.  Columns:
    platform_id, node_id, cluster, behavior and the shares.  Machines without uptime
    have no row.  Results are the same for the same rows and partitioning.
    """
    merged = Scratch(merged.sparkSession, "behavior").save(merged, "merged")  # read twice
    profile = weekly_profile(merged, platforms).persist()
    features = VectorAssembler(inputCols=PART_NAMES, outputCol="_features").transform(profile)
    if features.isEmpty():
        return profile.select("platform_id", "node_id", F.lit(0).alias("cluster"), F.lit("").alias("behavior"), *PART_NAMES)
    model = KMeans(k=clusters, seed=SEED, featuresCol="_features", predictionCol="cluster", maxIter=50).fit(features)
    names = [behavior_name(dict(zip(PART_NAMES, c))) for c in model.clusterCenters()]
    behavior = F.get(F.array(*map(F.lit, names)), F.col("cluster"))
    return model.transform(features).select("platform_id", "node_id", "cluster", behavior.alias("behavior"), *PART_NAMES)


LAGS = [1, 2, 3, 7, 14]
HELD_OUT_DAYS = 28


def forecast_features(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per machine and day, from its 15th day on to the day after the last one of the trace.

    ``share`` is the day's uptime share, null for the day to come; the other columns
    describe the days before, the weekday and the machine.
    """
    last = daily.agg(F.max("day").alias("last"))
    span = daily.groupBy("node_id").agg(F.min("day").alias("first")).join(F.broadcast(last))
    grid = span.select("node_id", "last", F.explode(F.sequence("first", F.date_add("last", 1))).alias("day"))
    share = F.when(F.col("day") <= F.col("last"), F.coalesce(F.col("uptime_s") / SECONDS_PER_DAY, F.lit(0.0)))
    series = grid.join(daily, ["node_id", "day"], "left").select("node_id", "day", "last", share.alias("share"))
    order = Window.partitionBy("node_id").orderBy("day")
    mean = {n: F.avg("share").over(order.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in (7, 28)}
    # The same weekday in the four weeks before.
    weekday = sum((F.coalesce(F.lag("share", 7 * k).over(order), F.lag("share", 7).over(order)) for k in range(1, 5)), F.lit(0.0)) / 4
    series = series.select("*", *[F.lag("share", k).over(order).alias(f"lag_{k}") for k in LAGS], *mean.values(), weekday.alias("same_weekday"))
    cores = catalog.select("node_id", F.log1p(F.coalesce("cores", F.lit(1)).cast("double")).alias("log_cores"))
    weekend = (F.weekday("day") >= 5).cast("double").alias("weekend")
    return series.where(f"lag_{LAGS[-1]} IS NOT NULL").join(cores, "node_id", "left").select("*", weekend).fillna(0.0, ["log_cores"])


def availability_forecast(daily: DataFrame, catalog: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Predicted uptime share of every machine for the last days of the trace and the day after.

    The model learns from all days before the last ``held_out_days``, so its errors on
    those show what to expect of the day to come.  Columns: node_id, day,
    predicted_share (0 to 1), last_week_share (the simple guess: the same day a week
    earlier) and actual_share, null for the day to come.  Machines seen for fewer than
    15 days, and traces shorter than that before the split, have no rows.
    """
    daily = Scratch(daily.sparkSession, "forecast").save(daily, "daily")  # read three times
    rows = forecast_features(daily, catalog).persist()
    inputs = [f"lag_{k}" for k in LAGS] + ["mean_7", "mean_28", "same_weekday", "log_cores", "weekend", "weekend_use", "idle_7", "idle_28"]
    idle = {f"idle_{n}": (F.col(f"mean_{n}") == 0).cast("double") for n in (7, 28)}
    rows = rows.withColumns(idle | {"weekend_use": F.col("weekend") * (F.col("same_weekday") - F.col("mean_7"))})
    rows = VectorAssembler(inputCols=inputs, outputCol="_features").transform(rows)
    split = F.date_sub("last", held_out_days)
    past, later = rows.where(F.col("day") <= split), rows.where(F.col("day") > split)
    columns = ["node_id", "day", "predicted_share", F.col("lag_7").alias("last_week_share"), F.col("share").alias("actual_share")]
    if past.isEmpty():
        return later.limit(0).withColumn("predicted_share", F.lit(0.0)).select(*columns)
    model = LinearRegression(featuresCol="_features", labelCol="share", predictionCol="_raw", regParam=1e-4, solver="normal").fit(past)
    bounded = F.least(F.greatest(F.col("_raw"), F.lit(0.0)), F.lit(1.0))
    return model.transform(later).withColumn("predicted_share", bounded).select(*columns)
