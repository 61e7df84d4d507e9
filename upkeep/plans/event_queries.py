"""Typed-event queries, each a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` holds ``node_events``, ``event_corrections``, ``node_catalog``,
``platforms`` and the trace tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import concurrency as cc
from ..operators import events as ev
from ..operators import intervals as iv
from ..operators import rollups as ru
from ..operators import series
from ..operators.checkpoints import best_checkpoint_interval
from ..operators.cofailures import machines_failing_together
from ..operators.trace import trace_ingest
from ..session import work_path
from ..sources.tables import TRACE_TABLES, read_table, trace_lines
from .jobs import unified_archive_job, write_table

AS_OF_DEFAULT = "2022-06-30 00:00:00"
WINDOW_FROM_S = 1640995200.0
WINDOW_TO_S = 1648771200.0
#: Events per bucket of the stored event table.  A task merges and sorts whole buckets.
BUCKET_ROWS = 1_000_000


def _events(spark, d):
    return read_table(spark, d, "node_events")


def _corrections(spark, d):
    return read_table(spark, d, "event_corrections")


def _catalog(spark, d):
    return read_table(spark, d, "node_catalog")


def _platforms(spark, d):
    return read_table(spark, d, "platforms")


def _merged(spark, d):
    return iv.merged_intervals(ev.up_intervals(_events(spark, d), dedup=False))


def event_dedup_query(spark: SparkSession, d: str) -> DataFrame:
    """Events without re-delivered copies, stored as a table."""
    return write_table(ev.event_dedup(_events(spark, d)), work_path(spark, "events"))


def apply_event_corrections_query(spark: SparkSession, d: str) -> DataFrame:
    """The stored event table after all corrections were merged into it."""
    events = _events(spark, d)
    buckets = max(spark.sparkContext.defaultParallelism, -(-events.count() // BUCKET_ROWS))
    table = ev.event_table(spark, work_path(spark, "event-table"), buckets=buckets)
    ev.merge_events(table, events)
    ev.merge_corrections(table, _corrections(spark, d))
    return table.read().select("event_id", *ev.VALUE_COLUMNS, "corrected")


def unified_event_archive_query(spark: SparkSession, d: str) -> DataFrame:
    """Clean events of both text traces and the corrected typed events, stored beside a quarantine table."""
    typed = ev.apply_event_corrections(_events(spark, d), _corrections(spark, d))
    numeric, hosts = (trace_ingest(trace_lines(spark, d, (t,))) for t in TRACE_TABLES)
    events, _ = unified_archive_job(numeric, hosts, typed, _catalog(spark, d), work_path(spark, "event-archive"))
    return events


def events_as_of_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.events_as_of(_events(spark, d), _corrections(spark, d), AS_OF_DEFAULT)


def correction_impact_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.correction_impact(_events(spark, d), _corrections(spark, d))


def merged_uptime_query(spark: SparkSession, d: str) -> DataFrame:
    return _merged(spark, d).select("node_id", "merged_start_s", "merged_end_s", "pieces")


def downtime_gaps_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.downtime_gaps(_merged(spark, d))


def availability_ratio_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.availability_ratio(_merged(spark, d))


def mtbf_mttr_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.mtbf_mttr(_merged(spark, d))


def daily_uptime_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.daily_uptime(_merged(spark, d))


def uptime_in_window_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.uptime_in_window(_merged(spark, d), WINDOW_FROM_S, WINDOW_TO_S)


def overlapping_intervals_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.overlapping_intervals(ev.up_intervals(_events(spark, d)))


def longest_active_streak_query(spark: SparkSession, d: str) -> DataFrame:
    return iv.longest_active_streak(ev.up_intervals(_events(spark, d)))


def concurrent_up_machines_query(spark: SparkSession, d: str) -> DataFrame:
    return cc.concurrent_up_machines(_merged(spark, d))


def peak_concurrency_per_day_query(spark: SparkSession, d: str) -> DataFrame:
    return cc.peak_concurrency_per_day(_merged(spark, d))


def state_transition_counts_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.state_transition_counts(_events(spark, d))


def machine_lifetimes_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.machine_lifetimes(_events(spark, d))


def machine_churn_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.machine_churn(ev.machine_lifetimes(_events(spark, d)))


def late_events_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.late_events(_events(spark, d))


def orphan_events_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.orphan_events(_events(spark, d), _catalog(spark, d))


def silent_nodes_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.silent_nodes(
        _catalog(spark, d),
        _events(spark, d),
        trace_lines(spark, d, ("trace_lines",)),
        trace_lines(spark, d, ("host_trace_lines",)),
    )


def negative_intervals_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.negative_intervals(_events(spark, d))


def still_up_at_trace_end_query(spark: SparkSession, d: str) -> DataFrame:
    return ev.still_up_at_trace_end(_events(spark, d))


def uptime_by_platform_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.uptime_by_platform(_events(spark, d), _platforms(spark, d))


def uptime_survival_curve_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.uptime_survival_curve(_events(spark, d), _platforms(spark, d))


def uptime_rollup_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.uptime_rollup(_events(spark, d), _catalog(spark, d))


def top_machines_by_uptime_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.top_machines_by_uptime(_events(spark, d))


def uptime_rank_within_platform_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.uptime_rank_within_platform(_events(spark, d))


def interval_length_histogram_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.interval_length_histogram(_events(spark, d))


def monthly_active_machines_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.monthly_active_machines(_events(spark, d))


def end_reason_summary_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.end_reason_summary(_events(spark, d))


def correlated_failure_bursts_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.correlated_failure_bursts(_events(spark, d))


def qualified_machines_by_platform_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.qualified_machines_by_platform(_events(spark, d))


def platform_availability_quantiles_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.platform_availability_quantiles(_events(spark, d))


def capacity_availability_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.capacity_availability(_events(spark, d), _catalog(spark, d))


def weekly_availability_trend_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.weekly_availability_trend(_events(spark, d))


def hourly_availability_profile_query(spark: SparkSession, d: str) -> DataFrame:
    return ru.hourly_availability_profile(_events(spark, d), _platforms(spark, d))


def machine_uptime_rhythm_query(spark: SparkSession, d: str) -> DataFrame:
    return series.machine_uptime_rhythm(_merged(spark, d))


def uptime_change_points_query(spark: SparkSession, d: str) -> DataFrame:
    return series.uptime_change_points(daily_uptime_query(spark, d))


def machines_failing_together_query(spark: SparkSession, d: str) -> DataFrame:
    return machines_failing_together(ev.up_intervals(_events(spark, d)))


def best_checkpoint_interval_query(spark: SparkSession, d: str) -> DataFrame:
    """Per platform, how often a long computation should save its state."""
    return best_checkpoint_interval(ru.platform_merged(_events(spark, d)))
