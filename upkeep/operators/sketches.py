"""Approximate aggregates with bounded memory per task.

* distinct machines per day: HyperLogLog++ (``approx_count_distinct``);
* interval-length quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* frequent flappers: mergeable Misra-Gries summaries built per partition with
  vectorized pandas counting (``mapInPandas``), then summed per machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import utc_day
from .events import event_dedup, up_intervals
from .rollups import closed_intervals

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10000
MG_COUNTERS = 2000


def approx_distinct_machines_per_day(events: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    up = up_intervals(events, dedup=False).select("node_id", utc_day("start_s").alias("day"))
    return up.groupBy("day").agg(
        F.approx_count_distinct("node_id", rsd).cast("long").alias("machines_estimate")
    )


def approx_interval_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    ev = closed_intervals(events).withColumn("d", F.col("end_s") - F.col("start_s"))
    q = F.percentile_approx("d", [0.01, 0.5, 0.99], accuracy)
    agg = ev.groupBy("platform_id", "event_type").agg(
        F.count(F.lit(1)).alias("intervals"), q.alias("q")
    )
    return agg.select(
        "platform_id",
        "event_type",
        "intervals",
        F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p99"),
    )


MG_SCHEMA = T.StructType(
    [T.StructField("node_id", T.LongType()), T.StructField("count", T.LongType())]
)


def misra_gries(batches: Iterator[pd.DataFrame], k: int = MG_COUNTERS) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary of ``node_id`` with at most ``k`` counters.

    Each Arrow batch is counted exactly, added to the running summary, and the
    summary is cut back to ``k`` counters by subtracting the (k+1)-th largest
    count.  Every count is an underestimate by at most (partition rows)/(k+1).
    """
    summary = pd.Series(dtype="int64")
    for b in batches:
        counts = b["node_id"].value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({"node_id": summary.index.astype("int64"), "count": summary.values})


def frequent_flappers_approx(
    events: DataFrame, min_share: float = 0.01, k: int = MG_COUNTERS
) -> DataFrame:
    """Machines with at least ``min_share`` of all down events, with estimated counts.

    Summed partition summaries undercount any machine by at most N/(k+1); with
    k = 2000 that is below 0.0005 N, so reporting estimates of at least
    (min_share - 1/(k+1)) N keeps every machine at ``min_share``, and no machine
    whose true share is below ``min_share - 1/(k+1)`` can reach that estimate.
    """
    down = event_dedup(events.where(F.col("event_type") == 0)).select("node_id")
    n = down.count()
    summaries = down.mapInPandas(lambda it: misra_gries(it, k), MG_SCHEMA)
    est = summaries.groupBy("node_id").agg(F.sum("count").alias("down_events_estimate"))
    cut = n * (min_share - 1.0 / (k + 1))
    return est.where(F.col("down_events_estimate") >= cut).select(
        "node_id", F.col("down_events_estimate").cast("long")
    )
