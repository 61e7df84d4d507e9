"""One clean event table from text traces and typed events, every input row accounted for.

Text events name their machine by number or by host name; the catalog gives host
names their number.  A row joins the archive when its machine, type and times are
known and in order.  All others go to a quarantine with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import machine_id
from .trace import machine_norm_key


def _finite(seconds: str) -> Column:
    c = F.col(seconds)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def rejection() -> Column:
    """First reason why a row cannot join the archive, else null."""
    return (
        F.when(F.col("node_id").isNull(), "unknown_machine")
        .when(F.col("type").isNull(), "bad_type")
        .when(~_finite("start_s"), "bad_start")
        .when(~_finite("end_s"), "bad_end")
        .when(F.col("end_s") < F.col("start_s"), "end_before_start")
    )


def archive_candidates(numeric: DataFrame, hosts: DataFrame, typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every input row with its machine's ``node_id``, its ``type`` (0, 1 or null) and the ``reason`` to reject it.

    ``numeric`` and ``hosts`` are text events as ``trace_ingest`` types them, with
    machines as numbers and as host names; ``typed`` are corrected events.  A host
    is the machine with the smallest ``node_id`` whose name equals it but for case,
    trailing dots and leading zeros.
    """
    names = catalog.groupBy(machine_norm_key(F.col("node_name")).alias("_key")).agg(F.min("node_id").alias("node_id"))
    by_name = hosts.withColumn("_key", machine_norm_key(F.col("machine"))).join(names, "_key", "left").drop("_key")
    by_number = numeric.withColumn("node_id", machine_id("machine"))
    known = F.when(F.col("event_type").isin("0", "1"), F.col("event_type"))
    text = by_number.unionByName(by_name)
    text = text.select("source_table", "trace_file", "line_no", "event_id", "machine", "event_type", "start_s", "end_s", "node_id", known.cast("int").alias("type"))
    rows = typed.select(
        F.lit("node_events").alias("source_table"),
        F.lit(None).cast("string").alias("trace_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("event_id").cast("string").alias("event_id"),
        F.col("node_id").cast("string").alias("machine"),
        F.col("event_type").cast("string").alias("event_type"),
        "start_s",
        "end_s",
        "node_id",
        F.when(F.col("event_type").isin(0, 1), F.col("event_type")).alias("type"),
    )
    return text.unionByName(rows).withColumn("reason", rejection())


def archive_events(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per event of the accepted candidates, with its machine's platform and the number of rows behind it.

    Rows equal in machine, type and times are one event, whatever table and event
    id they came with.
    """
    accepted = candidates.where("reason IS NULL")
    events = accepted.groupBy("node_id", F.col("type").alias("event_type"), "start_s", "end_s").agg(F.count(F.lit(1)).alias("source_rows"))
    found = events.join(catalog.select("node_id", "platform_id"), "node_id", "left")
    return found.select("node_id", "platform_id", "event_type", "start_s", "end_s", "source_rows")


def quarantined_events(candidates: DataFrame) -> DataFrame:
    """The rejected candidates as they came, with their source and reason."""
    return candidates.where("reason IS NOT NULL").drop("node_id", "type")
