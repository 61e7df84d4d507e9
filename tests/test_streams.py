"""Streaming jobs: final results equal the batch results, across restarts and batch sizes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from upkeep.functions.tokens import fields_single_separator
from upkeep.operators import events as ev
from upkeep.operators import trace as tr
from upkeep.plans import jobs
from upkeep.plans import stream_queries as sq
from upkeep.sources.tables import table_path
from upkeep.sources.text import export_trace_files, read_exported_trace, split_numbered
from upkeep.streaming import jobs as sj

from .compare import assert_same_rows


def split_table(src_path, folder, parts, order=None):
    """Write a table as several Parquet files, the way a collector would deliver it."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src_path)
    if order is not None:
        table = table.take(order(table.num_rows))
    n = table.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:04d}.parquet"))


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_uptime_stream_restart_equals_batch(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="upkeep-stream-")
    staging = os.path.join(base, "staging")
    split_table(table_path(d, "trace_lines"), staging, 4)
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    schema = spark.read.parquet(table_path(d, "trace_lines")).schema
    target, ckpt = os.path.join(base, "result"), os.path.join(base, "ckpt")
    files = sorted(os.listdir(staging))
    for i, name in enumerate(files):
        os.link(os.path.join(staging, name), os.path.join(landing, name))
        if i % 2 == 1 or i == len(files) - 1:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
            out = sj.uptime_stream(stream.select("value"), target, ckpt)
    batch = jobs.total_uptime_result(spark, spark.read.parquet(table_path(d, "trace_lines")))
    assert_same_rows(rows(out, ["machine_id", "total_uptime_s"]), rows(batch, ["machine_id", "total_uptime_s"]))


def test_availability_stream_equals_profile(spark, data_root):
    d = os.path.join(data_root, "odd")
    base = tempfile.mkdtemp(prefix="upkeep-stream-")
    folder = os.path.join(base, "in")
    split_table(table_path(d, "host_trace_lines"), folder, 3)
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = sj.availability_stream(stream.select("value"), base + "/result", base + "/ckpt")
    from upkeep.operators import profile as prof

    expected = prof.machine_profile(tr.lenient_up_lines(spark.read.parquet(folder)))
    expected = expected.withColumn("qualifies", prof.qualifies())
    cols = expected.columns
    assert_same_rows(rows(out, cols), rows(expected, cols))


def _windowed_batch(events, event_filter, aggs):
    e = ev.event_dedup(events).where(event_filter)
    w = F.floor(F.col("start_s") / 3600) * 3600
    e = e.withColumn("_w", w).where(
        F.unix_micros("logged_at") / 1e6 <= F.col("_w") + 3600 + 86400
    )
    return e.groupBy("node_id", F.timestamp_seconds("_w").alias("window_start")).agg(*aggs)


def test_windowed_streams_equal_batch_in_any_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    base = tempfile.mkdtemp(prefix="upkeep-stream-")
    folder = os.path.join(base, "in")
    import numpy as np

    rng = np.random.default_rng(7)
    split_table(table_path(d, "node_events"), folder, 5, order=lambda n: rng.permutation(n))
    events = spark.read.parquet(folder)
    schema = events.schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(folder)

    up_filter = (F.col("event_type") == 1) & F.col("end_s").isNotNull() & (F.col("end_s") >= F.col("start_s"))
    got = sj.windowed_uptime_stream(stream(), base + "/w", base + "/wc")
    want = _windowed_batch(
        events, up_filter, [F.count(F.lit(1)).alias("intervals"), F.sum(F.col("end_s") - F.col("start_s")).alias("uptime_s")]
    )
    cols = ["node_id", "window_start", "intervals", "uptime_s"]
    assert_same_rows(rows(got, cols), rows(want, cols))

    alerts = sj.flapping_alert_stream(stream(), base + "/f", base + "/fc", threshold=2)
    want = _windowed_batch(events, F.col("event_type") == 0, [F.count(F.lit(1)).alias("down_events")])
    want = want.where(F.col("down_events") >= 2)
    cols = ["node_id", "window_start", "down_events"]
    assert_same_rows(rows(alerts, cols), rows(want, cols))

    state = sj.node_state_stream(stream(), base + "/s", base + "/sc")
    latest = (
        ev.event_dedup(events)
        .where(F.col("event_type").isNotNull())
        .groupBy("node_id")
        .agg(F.max(F.struct("start_s", "event_id", "event_type", "end_s")).alias("s"))
        .select("node_id", "s.event_id", "s.event_type", F.col("s.start_s").alias("since_s"), F.col("s.end_s").alias("until_s"))
    )
    cols = ["node_id", "event_id", "event_type", "since_s", "until_s"]
    assert_same_rows(rows(state, cols), rows(latest, cols))


def test_export_round_trip_and_incremental_ingest(spark, data_root):
    # Line numbers are positions in the files, so the round trip needs a table
    # whose files are numbered 1..n without gaps or copies.
    d = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="upkeep-ingest-")
    lines = spark.read.parquet(table_path(d, "host_trace_lines")).select(
        F.lit("host_trace_lines").alias("source_table"), "trace_file", "line_no", "value"
    )
    files = sorted(r[0] for r in lines.select("trace_file").distinct().collect())
    half = files[: len(files) // 2]
    landing = base + "/landing"
    export_trace_files(lines.where(F.col("trace_file").isin(half)), landing, mode="append")
    back = read_exported_trace(spark, landing)
    cols = ["source_table", "trace_file", "line_no", "value"]
    assert_same_rows(rows(back, cols), rows(lines.where(F.col("trace_file").isin(half)), cols))
    args = (landing, base + "/events", base + "/quarantine", base + "/ckpt")
    sj.incremental_trace_ingest(spark, *args, max_files_per_batch=2)
    sj.incremental_trace_ingest(spark, *args, max_files_per_batch=2)
    export_trace_files(lines.where(~F.col("trace_file").isin(half)), landing, mode="append")
    out = sj.incremental_trace_ingest(spark, *args, max_files_per_batch=3)
    want = tr.trace_ingest(lines)
    assert_same_rows(rows(out, want.columns), rows(want, want.columns))
    quarantined = spark.read.parquet(base + "/quarantine")
    qcols = ["source_table", "trace_file", "line_no", "reason", "value"]
    assert_same_rows(rows(quarantined, qcols), rows(tr.quarantine_lines(lines), qcols))


def write_small_files(folder, n=8):
    """Trace and event tables of ``n`` files, each with one up interval of 10 seconds and one down event."""
    logged = dt.datetime(1970, 1, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(n):
        start = 100.0 * i
        events = [dict(event_id=2 * i + kind, node_id=7, event_type=kind, start_s=start, end_s=start + 10, logged_at=logged) for kind in (0, 1)]
        tables = {"node_events": pa.Table.from_pylist(events).cast(pa.schema([
            ("event_id", pa.int64()), ("node_id", pa.int64()), ("event_type", pa.int32()),
            ("start_s", pa.float64()), ("end_s", pa.float64()), ("logged_at", pa.timestamp("us", "UTC")),
        ]))}
        for name, machine in (("trace_lines", "7"), ("host_trace_lines", "desk")):
            tables[name] = pa.table({"value": [f"{i} {machine} 1 {start} {start + 10}"]})
        for name, table in tables.items():
            os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
            pq.write_table(table, f"{folder}/{name}.parquet/part-{i}.parquet")


FIRST_HOUR = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (sq.availability_stream_query, ["machine", "total_uptime_s", "active_days"], [("7", 80, 1), ("desk", 80, 1)]),
        (sq.flapping_alert_stream_query, ["node_id", "window_start", "down_events"], [(7, FIRST_HOUR, 8)]),
        (sq.uptime_stream_query, ["machine_id", "total_uptime_s"], [(7, 80)]),
        (sq.windowed_uptime_stream_query, ["node_id", "window_start", "intervals", "uptime_s"], [(7, FIRST_HOUR, 8, 80.0)]),
    ],
)
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, query, columns, expected):
    write_small_files(tmp_path)
    monkeypatch.setattr(sq, "_paths", lambda *_: (f"{tmp_path}/result", f"{tmp_path}/checkpoint"))
    out = query(spark, str(tmp_path))
    assert_same_rows(rows(out, columns), expected)
    # One batch for the files, and with windows others that only move the watermark.
    assert len([f for f in os.listdir(tmp_path / "checkpoint" / "commits") if f.isdigit()]) <= 4


def test_files_are_split_once_not_once_per_line(spark):
    texts = {"a": "x\r\n\ny\n", "b": "", "c": "\n", "d": "z", "e": "u\n\n", "f": None}
    lines = split_numbered(spark.createDataFrame(list(texts.items()), "trace_file string, value string"))
    expected = [("a", 1, "x\r"), ("a", 2, ""), ("a", 3, "y"), ("c", 1, ""), ("d", 1, "z"), ("e", 1, "u"), ("e", 2, "")]
    assert_same_rows(rows(lines, ["trace_file", "line_no", "value"]), expected)
    per_line = lines._jdf.queryExecution().optimizedPlan().toString().split("Generate ")[0]
    assert "split(" not in per_line


def test_uptime_stream_keeps_its_totals_only_in_the_table(spark, tmp_path):
    write_small_files(tmp_path)
    lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", 3).parquet(f"{tmp_path}/trace_lines.parquet")
    out = sj.uptime_stream(lines, f"{tmp_path}/result", f"{tmp_path}/checkpoint")
    assert_same_rows(rows(out, ["machine_id", "total_uptime_s"]), [(7, 80)])
    # The last batch runs again, as after a stop between the merge and its commit.
    commits = tmp_path / "checkpoint" / "commits"
    last = max(commits.glob("[0-9]*")).name
    for name in (last, f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    out = sj.uptime_stream(lines, f"{tmp_path}/result", f"{tmp_path}/checkpoint")
    assert_same_rows(rows(out, ["machine_id", "total_uptime_s"]), [(7, 80)])
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_every_whitespace_character_ends_a_field(spark):
    texts = ["a b\tc\nd\x0be\ff\rg", " a  b \t\r\n", "", " \t", "a b c", None]
    split = spark.createDataFrame([(t,) for t in texts], "value string").select(fields_single_separator("value").alias("t"))
    assert [r.t for r in split.collect()] == [list("abcdefg"), ["", "a", "", "b"], [""], [""], ["a b c"], None]


@pytest.mark.parametrize("query, column", [(sq.flapping_alert_stream_query, "down_events"), (sq.windowed_uptime_stream_query, "intervals")])
def test_windowed_streams_keep_events_once(spark, tmp_path, monkeypatch, query, column):
    write_small_files(tmp_path)
    copied = tmp_path / "node_events.parquet" / "part-3.parquet"
    copied.with_name("part-3-again.parquet").write_bytes(copied.read_bytes())
    monkeypatch.setattr(sq, "_paths", lambda *_: (f"{tmp_path}/result", f"{tmp_path}/checkpoint"))
    assert_same_rows(rows(query(spark, str(tmp_path)), ["node_id", "window_start", column]), [(7, FIRST_HOUR, 8)])
    assert os.listdir(tmp_path / "checkpoint" / "state") == ["0"]


def test_windows_of_a_machine_share_a_state_entry(spark, tmp_path):
    logged = dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)
    schema = "event_id long, node_id long, event_type int, start_s double, end_s double, logged_at timestamp"
    spark.createDataFrame([(i, 7, 1, 3600.0 * i, 3600.0 * i + 10, logged) for i in range(5)], schema).write.parquet(f"{tmp_path}/in")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        found = []
        for complete in (False, True):
            stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
            found.append(sj.windowed_uptime_stream(stream, f"{tmp_path}/result", f"{tmp_path}/checkpoint", complete=complete).count())
            if not complete:
                assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 1
        assert found == [0, 5]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    state = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(state) == 2 * spark.sparkContext.defaultParallelism
