"""Typed availability events: deduplication, corrections and event-level checks.

``node_events`` rows sharing an ``event_id`` are re-delivered copies of one
event.  Deduplication is an aggregation keyed by ``event_id`` (partially
aggregated, so copies collapse before the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import epoch_seconds, machine_id, month_of
from ..functions.tokens import field, strip_ws
from ..operators.scan import Running, running
from ..operators.trace import data_lines
from ..sources.keyed_table import BUCKETS, KeyedTable

EVENT_COLUMNS = [
    "event_id",
    "node_id",
    "platform_id",
    "node_name",
    "event_type",
    "start_s",
    "end_s",
    "end_reason",
    "logged_at",
]
VALUE_COLUMNS = ["node_id", "event_type", "start_s", "end_s", "end_reason"]
ACTIONS = ("update", "delete", "insert")
SEQ_BUCKET_S = 3600.0


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event_id with the event's columns unchanged (copies are equal)."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])


def up_intervals(events: DataFrame, dedup: bool = True) -> DataFrame:
    """Closed up intervals: event_type 1, end_s not null and end_s >= start_s, one per event_id."""
    up = events.where(
        (F.col("event_type") == 1) & F.col("end_s").isNotNull() & (F.col("end_s") >= F.col("start_s"))
    )
    return event_dedup(up) if dedup else up


def normalized_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with action trimmed and lower-cased; unknown actions dropped."""
    action = F.lower(strip_ws(F.col("action")))
    return corrections.withColumn("action", action).where(F.col("action").isin(*ACTIONS))


def last_corrections(corrections: DataFrame) -> DataFrame:
    """The correction that counts per event_id: latest corrected_at, ties to the higher id."""
    c = normalized_corrections(corrections)
    order = F.struct("corrected_at", "correction_id")
    last = F.max_by(F.struct("action", *VALUE_COLUMNS), order)
    return c.groupBy("event_id").agg(last.alias("c")).select("event_id", "c.*")


def apply_event_corrections(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current events: updates and inserts upsert the correction's values, deletes remove.

    A full outer join on event_id.  ``events`` may be an earlier result of this
    function: its ``corrected`` marks stay, and applying the same corrections
    again gives the same rows.
    """
    before = F.col("corrected") if "corrected" in events.columns else F.lit(False)
    ev = events.select("event_id", *VALUE_COLUMNS, before.alias("corrected")).dropDuplicates(["event_id"])
    last = last_corrections(corrections)
    e = ev.alias("e")
    c = last.alias("c")
    j = e.join(c, F.col("e.event_id") == F.col("c.event_id"), "full_outer")
    corrected = F.col("c.action").isNotNull()
    out = j.where(~F.coalesce(F.col("c.action") == "delete", F.lit(False))).select(
        F.coalesce(F.col("e.event_id"), F.col("c.event_id")).alias("event_id"),
        *[
            F.when(corrected, F.col(f"c.{v}")).otherwise(F.col(f"e.{v}")).alias(v)
            for v in VALUE_COLUMNS
        ],
        (corrected | F.coalesce(F.col("e.corrected"), F.lit(False))).alias("corrected"),
    )
    return out


STORED_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("event_type", T.IntegerType()),
    T.StructField("start_s", T.DoubleType()),
    T.StructField("end_s", T.DoubleType()),
    T.StructField("end_reason", T.StringType()),
    T.StructField("corrected", T.BooleanType()),
    T.StructField("corrected_at", T.TimestampType()),
    T.StructField("correction_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])


def event_table(spark: SparkSession, path: str, buckets: int = BUCKETS) -> KeyedTable:
    """The stored event table under ``path``: one row per event, its latest correction in force."""
    return KeyedTable(spark, path, STORED_EVENT, ["event_id"], order=("corrected_at", "correction_id"), removed="deleted", buckets=buckets)


def merge_events(table: KeyedTable, events: DataFrame) -> int:
    """Add delivered events to a stored event table; copies count once and corrected events stay corrected."""
    never = [F.lit(None).cast(STORED_EVENT[c].dataType).alias(c) for c in ("corrected_at", "correction_id")]
    return table.merge(events.select("event_id", *VALUE_COLUMNS, F.lit(False).alias("corrected"), *never, F.lit(False).alias("deleted")))


def merge_corrections(table: KeyedTable, corrections: DataFrame) -> int:
    """Apply corrections to a stored event table in place.

    Per event the latest correction holds, whatever order they are merged in;
    merging the same ones again changes nothing.
    """
    c = normalized_corrections(corrections)
    return table.merge(c.select("event_id", *VALUE_COLUMNS, F.lit(True).alias("corrected"), "corrected_at", "correction_id", (F.col("action") == "delete").alias("deleted")))


def _utc_timestamp(moment: str | dt.datetime) -> Column:
    """A moment without an offset is read as UTC, whatever the session's time zone."""
    when = dt.datetime.fromisoformat(str(moment))
    when = when.replace(tzinfo=dt.timezone.utc) if when.tzinfo is None else when
    return F.timestamp_micros(F.lit((when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def events_as_of(events: DataFrame, corrections: DataFrame, as_of) -> DataFrame:
    """The corrected event table as known at ``as_of`` (a timestamp or ISO text in UTC)."""
    ts = as_of if isinstance(as_of, Column) else _utc_timestamp(as_of)
    return apply_event_corrections(
        events.where(F.col("logged_at") <= ts), corrections.where(F.col("corrected_at") <= ts)
    )


def _uptime_per_node(ev: DataFrame, name: str) -> DataFrame:
    up = ev.where(
        (F.col("event_type") == 1) & F.col("end_s").isNotNull() & (F.col("end_s") >= F.col("start_s"))
    )
    return up.groupBy("node_id").agg(F.sum(F.col("end_s") - F.col("start_s")).alias(name))


def correction_impact(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per machine, total uptime before and after the corrections, where they differ."""
    before = _uptime_per_node(event_dedup(events), "before_s")
    after = _uptime_per_node(apply_event_corrections(events, corrections), "after_s")
    corrected = normalized_corrections(corrections).select("node_id", "event_id")
    was = events.select("node_id", "event_id").join(corrected.select("event_id").distinct(), "event_id", "left_semi")
    # A correction that moves an event changes both its old and its new machine.
    changed = (
        corrected.unionByName(was)
        .distinct()
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("events_changed"))
    )
    j = before.join(after, "node_id", "full_outer").select(
        "node_id",
        F.coalesce("before_s", F.lit(0.0)).alias("before_s"),
        F.coalesce("after_s", F.lit(0.0)).alias("after_s"),
    )
    j = j.where(F.col("before_s") != F.col("after_s"))
    return j.join(changed, "node_id", "left").select(
        "node_id",
        "before_s",
        "after_s",
        (F.col("after_s") - F.col("before_s")).alias("delta_s"),
        F.coalesce("events_changed", F.lit(0)).cast("long").alias("events_changed"),
    )


def machine_lifetimes(events: DataFrame) -> DataFrame:
    """Per machine: distinct events, first and last seen, whether still open, lifetime in days."""
    ev = event_dedup(events)
    last = F.coalesce(F.col("end_s"), F.col("start_s"))
    agg = ev.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("start_s").alias("first_seen_s"),
        F.max(last).alias("last_seen_s"),
        F.max(F.col("end_s").isNull()).alias("still_open"),
    )
    return agg.withColumn(
        "lifetime_days", (F.col("last_seen_s") - F.col("first_seen_s")) / 86400.0
    )


def late_events(events: DataFrame, min_lateness_s: float = 86400.0) -> DataFrame:
    """Events logged more than ``min_lateness_s`` after their end."""
    ev = event_dedup(events.where(F.col("end_s").isNotNull()))
    lateness = epoch_seconds("logged_at") - F.col("end_s")
    return ev.select(
        "event_id", "node_id", "platform_id", "end_s", "logged_at", lateness.alias("lateness_s")
    ).where(F.col("lateness_s") > min_lateness_s)


def orphan_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Machines with events but no catalog row."""
    per_node = event_dedup(events).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("start_s").alias("first_start_s"),
        F.max("start_s").alias("last_start_s"),
    )
    return per_node.join(catalog.select("node_id"), "node_id", "left_anti")


def silent_nodes(
    catalog: DataFrame, events: DataFrame, numeric_lines: DataFrame, host_lines: DataFrame
) -> DataFrame:
    """Registered machines seen in no trace: typed events, numeric or host-name text trace."""
    ids_from_text = (
        data_lines(numeric_lines)
        .select(machine_id(field("t", 1)).alias("node_id"))
        .where(F.col("node_id").isNotNull())
    )
    seen_ids = events.select("node_id").unionByName(ids_from_text).distinct()
    hosts = data_lines(host_lines).select(field("t", 1).alias("node_name")).distinct()
    out = catalog.join(seen_ids, "node_id", "left_anti").join(hosts, "node_name", "left_anti")
    return out.select("node_id", "node_name", "platform_id", "registered_at")


def negative_intervals(events: DataFrame) -> DataFrame:
    """Events whose end lies before their start, with the clock skew."""
    ev = event_dedup(events.where(F.col("end_s") < F.col("start_s")))
    return ev.select(
        "event_id",
        "node_id",
        "event_type",
        "start_s",
        "end_s",
        (F.col("start_s") - F.col("end_s")).alias("skew_s"),
    )


def still_up_at_trace_end(events: DataFrame) -> DataFrame:
    """Machines with open up events: how many, and the latest open start."""
    ev = event_dedup(events.where((F.col("event_type") == 1) & F.col("end_s").isNull()))
    return ev.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("open_events"), F.max("start_s").alias("open_since_s")
    )


def numbered_per_node(df: DataFrame, bucket_s: float = SEQ_BUCKET_S) -> DataFrame:
    """Add ``seq``, each node's 1-based position in (start_s, event_id) order.

    Computed with a chunked running count so a hot node is spread over tasks;
    consecutive rows can then be paired with an equi-join on (node_id, seq).
    """
    chunked = df.withColumn("_chunk", F.floor(F.col("start_s") / bucket_s)).withColumn(
        "_one", F.lit(1)
    )
    out = running(
        chunked, ["node_id"], "_chunk", ["start_s", "event_id"], [Running("seq", "sum", "_one")]
    )
    return out.drop("_chunk", "_one")


def state_transition_counts(events: DataFrame) -> DataFrame:
    """Per platform, counts and probabilities of moving between event types."""
    ev = event_dedup(events.where(F.col("event_type").isNotNull()))
    ev = numbered_per_node(ev.select("event_id", "node_id", "platform_id", "event_type", "start_s"))
    prev = ev.select(
        "node_id", (F.col("seq") + 1).alias("seq"), F.col("event_type").alias("from_type")
    )
    pairs = ev.join(prev, ["node_id", "seq"]).select(
        "platform_id", "from_type", F.col("event_type").alias("to_type")
    )
    counts = pairs.groupBy("platform_id", "from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    totals = counts.groupBy("platform_id", "from_type").agg(F.sum("transitions").alias("_all"))
    return counts.join(totals, ["platform_id", "from_type"]).select(
        "platform_id",
        "from_type",
        "to_type",
        "transitions",
        (F.col("transitions") / F.col("_all")).alias("probability"),
    )


def machine_churn(lifetimes: DataFrame) -> DataFrame:
    """Per UTC month: machines arriving, departing (not still open) and present.

    present(m) = #(first month <= m) - #(last month < m); both counts are
    running sums over the month table, one row per month of the trace span.
    """
    lt = lifetimes.select(
        month_of("first_seen_s").alias("m_first"), month_of("last_seen_s").alias("m_last"), "still_open"
    )
    bounds = lt.agg(F.min("m_first").alias("lo"), F.max("m_last").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    arrivals = lt.groupBy(F.col("m_first").alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))
    departures = (
        lt.where(~F.col("still_open"))
        .groupBy(F.col("m_last").alias("month"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    ends = lt.groupBy(F.col("m_last").alias("month")).agg(F.count(F.lit(1)).alias("_ends"))
    m = (
        months.join(arrivals, "month", "left")
        .join(departures, "month", "left")
        .join(ends, "month", "left")
        .fillna(0, ["arrivals", "departures", "_ends"])
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    present = F.sum("arrivals").over(upto) - F.coalesce(F.sum("_ends").over(before), F.lit(0))
    return m.select(
        "month",
        F.col("arrivals").cast("long"),
        F.col("departures").cast("long"),
        present.cast("long").alias("present"),
    )
