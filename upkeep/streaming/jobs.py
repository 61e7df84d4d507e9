"""Structured Streaming versions of the availability jobs.

Each function takes a streaming DataFrame, a result path and a checkpoint
path, runs until the input available now is processed (``availableNow``) and
returns the current result table.  State lives in the checkpoint, so a stopped
run started again with the same paths resumes without loss or duplication.

* :func:`uptime_stream` adds each batch's uptime per machine to a stored table
  with one row per machine.
* :func:`availability_stream` keeps running per-machine aggregates of a text trace
  and merges the machines that changed into such a table.
* :func:`node_state_stream` merges each machine's latest event into such a table.
* :func:`windowed_uptime_stream` and :func:`flapping_alert_stream` aggregate
  typed events per machine and hourly window, and write each window once, when
  it is closed.  A row counts only when it was logged at most one day after its
  window ended, a rule that reads only the row.
* :func:`incremental_trace_ingest` turns delivered trace files into the typed
  event table with Spark's exactly-once file sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import seconds_to_timestamp
from ..operators.profile import MIN_AVG_S, MIN_DAYS, qualifies
from ..operators.trace import lenient_up_lines, quarantine_lines, strict_up_intervals, trace_ingest
from ..sources.text import EXPORTED_SCHEMA, numbered_exported_lines, path_exists
from ..sources.keyed_table import KeyedTable, merge_batches

# Size of the files in one micro-batch.  Every batch also commits all state and updates the
# result table, so small files share one.
BATCH_BYTES = 512 << 20
WINDOW_S = 3600
ALLOWED_LATENESS_S = 86400
# How long to wait for rows of a window when they may arrive in any order: until the input is declared complete.
ANY_ORDER = "36500 days"
# Windows of a machine that are kept and closed together then: few enough events to rewrite when one is added.
SPAN_S = 28 * 86400
# When rows arrive in logged_at order, a window's deadline is at most 25 hours after any earlier row's.
LOGGED_ORDER = "26 hours"
END_OF_INPUT = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _run_windows(query_writer, spark: SparkSession, checkpoint: str) -> None:
    """Run with about two state partitions for each core, if the session has more shuffle partitions.

    Every batch loads and commits every partition, and Spark never joins small ones
    of a state.  A checkpoint keeps the number that it began with.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(min(int(previous), 2 * spark.sparkContext.defaultParallelism)))
    try:
        _run(query_writer, checkpoint)
    finally:
        spark.conf.set(key, previous)


def uptime_stream(lines: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Running total uptime per numeric machine over a stream of trace lines (``value``).

    The stored table is the stream's only state: each batch adds its totals to it once.
    """
    iv = strict_up_intervals(lines)
    duration = F.col("end_s").cast("long") - F.col("start_s").cast("long")
    out = iv.select("machine_id", duration.alias("total_uptime_s"))
    table = KeyedTable(lines.sparkSession, target, out.schema, ["machine_id"], added=("total_uptime_s",))

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("machine_id").agg(F.sum("total_uptime_s").alias("total_uptime_s"))
        table.merge(totals, version=int(batch_id))

    _run(out.writeStream.foreachBatch(add), checkpoint)
    return table.read()


def availability_stream(
    lines: DataFrame, target: str, checkpoint: str, min_days=MIN_DAYS, min_avg_s=MIN_AVG_S
) -> DataFrame:
    """Machine profile with a ``qualifies`` flag, kept current over a stream of trace lines.

    One streaming aggregation per machine; active days are the size of the
    machine's set of start days (at most one entry per calendar day).
    """
    up = lenient_up_lines(lines)
    s, e = F.col("start_s"), F.col("end_s")
    agg = up.groupBy("machine").agg(
        F.coalesce(F.sum((e - s).cast("long")), F.lit(0)).cast("long").alias("total_uptime_s"),
        F.size(F.collect_set((s / 86400).cast("long"))).cast("long").alias("active_days"),
        F.min(s.cast("long")).alias("first_start_s"),
        F.greatest(F.coalesce(F.max(e.cast("long")), F.lit(0)), F.lit(0)).cast("long").alias("last_end_s"),
    )
    avg = F.coalesce(
        F.try_divide(F.col("total_uptime_s").cast("double"), F.col("active_days")), F.lit(0.0)
    )
    prof = agg.withColumn("avg_s_per_day", avg.cast("double"))
    prof = prof.withColumn("qualifies", qualifies(min_days, min_avg_s))
    table = KeyedTable(lines.sparkSession, target, prof.schema, ["machine"])
    _run(prof.writeStream.outputMode("update").foreachBatch(merge_batches(table)), checkpoint)
    return table.read()


def _deadlines(spark: SparkSession, checkpoint: str, rows: list) -> str:
    """Add deadlines of no event to the folder beside ``checkpoint`` that the windowed streams also read."""
    folder = checkpoint.rstrip("/") + "-end"
    if rows or not path_exists(spark, folder):
        spark.createDataFrame(rows, "deadline timestamp").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _closed_windows(events: DataFrame, checkpoint: str, delay: str) -> DataFrame:
    """The events of each machine and hourly window, given once, when the watermark passes the window's deadline.

    Columns: node_id, window_start and ``found``, an array of events with their length_s
    in which copies of an event count once.  Rows logged after the deadline, a day after
    the window's end, are left out.

    The stream keeps one array of events for each machine and span of time, and nothing
    else: telling copies apart in a step of its own would keep every event a second time.
    A span is one window, or ``SPAN_S`` when no window can close before the input is
    complete: most windows have one event, and an entry for each would cost more to
    load and commit than the events do.
    """
    span = SPAN_S if delay == ANY_ORDER else WINDOW_S
    w = F.floor(F.col("start_s") / WINDOW_S) * WINDOW_S
    df = events.withColumn("_w", w).withColumn("deadline", seconds_to_timestamp(w + WINDOW_S + ALLOWED_LATENESS_S))
    df = df.where(F.col("logged_at") <= F.col("deadline")).where("node_id IS NOT NULL")
    first = F.floor(F.col("_w") / span) * span
    df = df.select(
        "node_id", "_w", seconds_to_timestamp(first + span + ALLOWED_LATENESS_S).alias("deadline"), "event_id", (F.col("end_s") - F.col("start_s")).alias("length_s")
    )
    spark = events.sparkSession
    end = spark.readStream.schema("deadline timestamp").parquet(_deadlines(spark, checkpoint, []))
    df = df.unionByName(end, allowMissingColumns=True).withWatermark("deadline", delay)
    event = F.when(F.col("node_id").isNotNull(), F.struct("event_id", "length_s", "_w"))
    # A filter on node_id would be applied before the watermark and hide the end of the input from it.
    found = df.groupBy("node_id", "deadline").agg(F.collect_set(event).alias("found"))
    found = found.select("node_id", "found", F.explode(F.array_distinct("found._w")).alias("_w"))
    return found.select("node_id", seconds_to_timestamp("_w").alias("window_start"), F.filter("found", lambda event: event._w == F.col("_w")).alias("found"))


def _append(out: DataFrame, target: str, checkpoint: str, complete: bool) -> DataFrame:
    """Write the windows that are closed, and with ``complete`` then all others too."""
    spark = out.sparkSession
    writer = out.writeStream.outputMode("append").format("parquet").option("path", target)
    _run_windows(writer, spark, checkpoint)
    if complete:
        _deadlines(spark, checkpoint, [(END_OF_INPUT,)])
        _run_windows(writer, spark, checkpoint)
    return spark.read.schema(out.schema).parquet(target)


def windowed_uptime_stream(events: DataFrame, target: str, checkpoint: str, delay: str = ANY_ORDER, complete: bool = True) -> DataFrame:
    """Hourly uptime per machine from a stream of typed events, each window appended once.

    A window is written when its deadline lies more than ``delay`` before the latest
    one seen.  With the default, rows may arrive in any order, and windows are
    written at the end of a run with ``complete``, which declares that no rows
    follow.  Runs before the last set ``complete=False``.
    """
    up = events.where((F.col("event_type") == 1) & F.col("end_s").isNotNull() & (F.col("end_s") >= F.col("start_s")))
    out = _closed_windows(up, checkpoint, delay)
    uptime = F.aggregate("found", F.lit(0.0), lambda total, event: total + event.length_s)
    out = out.select("node_id", "window_start", F.size("found").cast("long").alias("intervals"), uptime.alias("uptime_s"))
    return _append(out, target, checkpoint, complete)


def flapping_alert_stream(events: DataFrame, target: str, checkpoint: str, threshold: int = 5, delay: str = ANY_ORDER, complete: bool = True) -> DataFrame:
    """Machines with at least ``threshold`` counted down events in one clock hour, each alert appended once.

    ``delay`` and ``complete`` are those of :func:`windowed_uptime_stream`.
    """
    out = _closed_windows(events.where(F.col("event_type") == 0), checkpoint, delay)
    out = out.select("node_id", "window_start", F.size("found").cast("long").alias("down_events"))
    return _append(out.where(F.col("down_events") >= threshold), target, checkpoint, complete)


def node_state_stream(events: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Each machine's latest event (largest start_s, ties to the larger event_id), in a stored table.

    The table is the stream's only state: a row replaces its machine's stored one
    only when it is later.
    """
    out = events.where(F.col("event_type").isNotNull()).select(
        "node_id", "event_id", "event_type", F.col("start_s").alias("since_s"), F.col("end_s").alias("until_s")
    )
    table = KeyedTable(events.sparkSession, target, out.schema, ["node_id"], order=("since_s", "event_id"))
    _run(out.writeStream.foreachBatch(merge_batches(table)), checkpoint)
    return table.read()


def incremental_trace_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest delivered trace files into the typed event table, exactly once per file.

    ``landing`` holds files laid out as ``source_table=<t>/trace_file=<f>/``.  A batch
    takes ``BATCH_BYTES`` of them, or at most ``max_files_per_batch`` files if given.
    Each file is read whole (one trace file per row) and split into numbered
    lines.  Committed files are recorded in the checkpoint; rows go to
    ``target`` and bad lines to ``quarantine`` through the file sink, whose
    commit log makes every batch exactly-once.
    """
    size = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    files = spark.readStream.schema(EXPORTED_SCHEMA).options(**size).text(landing, wholetext=True)
    lines = numbered_exported_lines(files)
    rows = trace_ingest(lines)
    _run(rows.writeStream.format("parquet").option("path", target), checkpoint + "/rows")
    bad = quarantine_lines(lines)
    _run(bad.writeStream.format("parquet").option("path", quarantine), checkpoint + "/quarantine")
    return spark.read.parquet(target)


