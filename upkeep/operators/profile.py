"""Per-machine uptime aggregates and the availability thresholds.

All aggregates are built-in and decomposable, so Spark computes them with a
partial (map-side) aggregation before the shuffle: a machine that holds a
large share of the trace costs one partial row per task, never one task
holding all its intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 300
MIN_AVG_S = 3600.0


def total_uptime(intervals: DataFrame) -> DataFrame:
    """Total uptime per numeric machine: sum of trunc(end) - trunc(start).

    Input: machine_id, start_s, end_s.  Columns: machine_id, total_uptime_s.
    """
    duration = F.col("end_s").cast("long") - F.col("start_s").cast("long")
    return intervals.groupBy("machine_id").agg(F.sum(duration).alias("total_uptime_s"))


def machine_profile(up_lines: DataFrame, key="machine") -> DataFrame:
    """Availability profile per machine before thresholds.

    Input: key, start_s, end_s, with both times null for an unreadable interval
    (the machine still gets a row).  Durations are trunc(end - start) in
    double; an active day is a distinct trunc(start / 86400).
    """
    keys = [key] if isinstance(key, str) else list(key)
    s, e = F.col("start_s"), F.col("end_s")
    per_day = up_lines.groupBy(*keys, (s / 86400).cast("long").alias("day")).agg(
        F.sum((e - s).cast("long")).alias("total"),
        F.min(s.cast("long")).alias("first"),
        F.max(e.cast("long")).alias("last"),
    )
    prof = per_day.groupBy(*keys).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total_uptime_s"),
        F.count("day").alias("active_days"),
        F.min("first").alias("first_start_s"),
        F.greatest(F.coalesce(F.max("last"), F.lit(0)), F.lit(0)).cast("long").alias("last_end_s"),
    )
    avg = F.coalesce(
        F.try_divide(F.col("total_uptime_s").cast("double"), F.col("active_days")), F.lit(0.0)
    )
    return prof.withColumn("avg_s_per_day", avg.cast("double"))


def qualifies(min_days: int = MIN_DAYS, min_avg_s: float = MIN_AVG_S) -> Column:
    return (F.col("active_days") >= min_days) & (F.col("avg_s_per_day") >= min_avg_s)


def available_machines(profile: DataFrame, min_days=MIN_DAYS, min_avg_s=MIN_AVG_S) -> DataFrame:
    """Machines meeting both thresholds (inclusive), hours per active day as a double."""
    key = profile.columns[0]
    return profile.where(qualifies(min_days, min_avg_s)).select(
        key,
        (F.col("avg_s_per_day") / 3600).alias("avg_hours_per_day"),
        "active_days",
        "first_start_s",
        "last_end_s",
    )


def rejected_machine_count(profile: DataFrame, min_days=MIN_DAYS, min_avg_s=MIN_AVG_S) -> DataFrame:
    """One row: the number of profiled machines failing a threshold (0 on no input)."""
    return profile.agg(
        F.count_if(~qualifies(min_days, min_avg_s)).cast("long").alias("rejected_machines")
    )


def active_day_calendar(durations: DataFrame) -> DataFrame:
    """Per machine and start day, the intervals starting that day and their uptime.

    Input: the rows of :func:`upkeep.operators.trace.interval_durations`.
    """
    return durations.groupBy("machine", "start_day").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("duration_difference_s").cast("long").alias("uptime_s"),
    )


def report_line(report: DataFrame) -> DataFrame:
    """Render the availability report value of each machine as text.

    The hours use Spark's double-to-text rendering: shortest round-trip digits,
    at least one fraction digit, scientific form from 10^7.
    """
    line = F.concat(
        F.col("machine"),
        F.lit("\t"),
        F.col("machine"),
        F.lit(" | Tempo medio: "),
        F.col("avg_hours_per_day").cast("string"),
        F.lit(" horas/dia | Dias ativos: "),
        F.col("active_days").cast("string"),
        F.lit(" | Tempo de inicio: "),
        F.col("first_start_s").cast("string"),
        F.lit(" | Tempo de fim: "),
        F.col("last_end_s").cast("string"),
    )
    return report.select("machine", line.alias("report_line"))


def rejected_message(count: int) -> str:
    """The report's side line naming the number of rejected machines."""
    return f"Maquinas fora do intervalo: {count}"


def site_availability(
    profile: DataFrame, catalog: DataFrame, min_days=MIN_DAYS, min_avg_s=MIN_AVG_S
) -> DataFrame:
    """Per catalog site, machines profiled, qualified and rejected, and their uptime.

    A profiled machine matches the catalog row with exactly its node_name;
    unmatched machines fall in site null.
    """
    sites = catalog.groupBy("node_name").agg(F.min("site").alias("site"))
    joined = profile.join(sites, profile["machine"] == sites["node_name"], "left")
    ok = qualifies(min_days, min_avg_s)
    return joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count_if(ok).alias("qualified"),
        F.count_if(~ok).alias("rejected"),
        F.sum("total_uptime_s").cast("long").alias("total_uptime_s"),
    )
