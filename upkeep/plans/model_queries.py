"""Approximate aggregates and fitted models, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import behavior, fits, hidden_states, sketches
from ..operators.events import up_intervals
from ..operators.intervals import daily_uptime, merged_intervals
from ..sources.tables import read_table


def approx_distinct_machines_per_day_query(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_machines_per_day(read_table(spark, d, "node_events"))


def approx_interval_quantiles_query(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_interval_quantiles(read_table(spark, d, "node_events"))


def frequent_flappers_approx_query(spark: SparkSession, d: str) -> DataFrame:
    return sketches.frequent_flappers_approx(read_table(spark, d, "node_events"))


def weibull_fit_uptime_query(spark: SparkSession, d: str) -> DataFrame:
    return fits.weibull_fit_uptime(read_table(spark, d, "node_events"))


def _merged_by_platform(spark: SparkSession, d: str) -> DataFrame:
    return merged_intervals(up_intervals(read_table(spark, d, "node_events"), dedup=False), ["platform_id", "node_id"])


def availability_hmm_fit_query(spark: SparkSession, d: str) -> DataFrame:
    return hidden_states.availability_hmm_fit(read_table(spark, d, "node_events"))


def machine_behavior_clusters_query(spark: SparkSession, d: str) -> DataFrame:
    return behavior.machine_behavior_clusters(_merged_by_platform(spark, d), read_table(spark, d, "platforms"))


def availability_forecast_query(spark: SparkSession, d: str) -> DataFrame:
    daily = daily_uptime(merged_intervals(up_intervals(read_table(spark, d, "node_events"), dedup=False)))
    return behavior.availability_forecast(daily, read_table(spark, d, "node_catalog"))
