"""Text inputs in subfolders, unaggregated output, and corrections that move events; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from upkeep.operators.events import apply_event_corrections, correction_impact, events_as_of, negative_intervals
from upkeep.operators.trace import uptime_input_violations
from upkeep.plans.jobs import availability_job, read_total_uptime_output, total_uptime_job, trace_ingest_job
from upkeep.streaming.jobs import flapping_alert_stream

EVENT = "event_id long, node_id long, platform_id int, node_name string, event_type int, start_s double, end_s double, end_reason string, logged_at timestamp"
CORRECTION = "correction_id long, event_id long, node_id long, action string, event_type int, start_s double, end_s double, end_reason string, corrected_at timestamp"


def trace(tmp_path):
    (tmp_path / "in" / "2021" / "07").mkdir(parents=True)
    (tmp_path / "in" / "a.log").write_text("1 7 1 0 10\n")
    (tmp_path / "in" / "2021" / "07" / "b.log").write_text("2 7 1 20 25 \n3 8 0 x y\n4 8 1 1.5 3\n")
    (tmp_path / "in" / "_c.log").write_text("5 9 1 0 10\n")
    return str(tmp_path / "in")


def test_jobs_read_subfolders(spark, tmp_path):
    source = trace(tmp_path)
    total_uptime_job(spark, source, str(tmp_path / "total"), 2)
    rows = read_total_uptime_output(spark, str(tmp_path / "total")).collect()
    assert sorted(map(tuple, rows)) == [(7, 15), (8, 2)]
    assert availability_job(spark, source, str(tmp_path / "report"), 1).rejected_machines == 2


def test_zero_files_writes_up_events(spark, tmp_path):
    source = trace(tmp_path)
    total_uptime_job(spark, source, str(tmp_path / "total"), 0)
    assert availability_job(spark, source, str(tmp_path / "report"), 0).rejected_machines == 0
    for out in ("total", "report"):
        lines = [r[0] for r in spark.read.text(str(tmp_path / out)).collect()]
        assert sorted(lines) == ["7\t0:10", "7\t20:25", "8\t1.5:3"]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["in", "report", "total"]


def test_out_of_range_time_is_a_violation(spark):
    lines = spark.createDataFrame([("t", "f", 1, "1 7 1 0 1e300"), ("t", "f", 2, "1 7 1 0 1e3")], "source_table string, trace_file string, line_no long, value string")
    assert [(r.line_no, r.reason) for r in uptime_input_violations(lines).collect()] == [(1, "bad_time")]


def test_as_of_is_utc_in_any_session_zone(spark):
    logged = dt.datetime(2022, 1, 1, 12, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(1, 1, 1, None, 1, 0.0, 5.0, None, logged)], EVENT)
    none = spark.createDataFrame([], CORRECTION)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert events_as_of(events, none, "2022-01-01 11:59:59").count() == 0
            assert events_as_of(events, none, "2022-01-01 12:00:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_moved_event_counts_for_both_machines(spark):
    at = dt.datetime(2022, 1, 1)
    events = spark.createDataFrame([(1, 10, 1, None, 1, 0.0, 5.0, None, at)], EVENT)
    moves = spark.createDataFrame([(1, 1, 20, " Update", 1, 0.0, 5.0, None, at)], CORRECTION)
    rows = {r.node_id: (r.before_s, r.after_s, r.events_changed) for r in correction_impact(events, moves).collect()}
    assert rows == {10: (5.0, 0.0, 1), 20: (0.0, 5.0, 1)}


def test_event_filters_reach_the_scan(spark, tmp_path):
    at = dt.datetime(2022, 1, 1)
    rows = [(1, 10, 1, None, 1, 9.0, 5.0, None, at)] * 2 + [(2, 10, 1, None, 1, 1.0, 5.0, None, at)]
    spark.createDataFrame(rows, EVENT).write.parquet(str(tmp_path / "events"))
    found = negative_intervals(spark.read.parquet(str(tmp_path / "events")))
    assert [r.event_id for r in found.select(F.col("event_id")).collect()] == [1]
    assert "IsNotNull(end_s)" in found._jdf.queryExecution().executedPlan().toString()


def test_corrections_can_be_applied_again(spark):
    at = dt.datetime(2022, 1, 1)
    events = spark.createDataFrame([(i, 10, 1, None, 1, 0.0, 5.0, None, at) for i in (1, 2, 3)], EVENT)
    fixes = [(1, 1, 10, "update", 1, 0.0, 9.0, None, at), (2, 2, 10, "DELETE", None, None, None, None, at), (3, 4, 11, "insert", 0, 1.0, 2.0, "x", at)]
    once = apply_event_corrections(events, spark.createDataFrame(fixes, CORRECTION))
    rows = sorted((r.event_id, r.end_s, r.corrected) for r in once.collect())
    assert rows == [(1, 9.0, True), (3, 5.0, False), (4, 2.0, True)]
    for again in (fixes, []):
        twice = apply_event_corrections(once, spark.createDataFrame(again, CORRECTION))
        assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_ingest_stores_events_and_quarantine(spark, tmp_path):
    texts = ["# header", "", "1 7 1 0 10", "2 7 1 n/a 10", "3 7 1"]
    lines = spark.createDataFrame([("t", "f", i + 1, v) for i, v in enumerate(texts)], "source_table string, trace_file string, line_no long, value string")
    trace_ingest_job(lines, str(tmp_path / "events"), str(tmp_path / "quarantine"))
    events = spark.read.parquet(str(tmp_path / "events")).orderBy("line_no").collect()
    assert [(r.line_no, r.start_s, r.end_s) for r in events] == [(3, 0.0, 10.0), (4, None, 10.0)]
    bad = spark.read.parquet(str(tmp_path / "quarantine")).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(4, "bad_start"), (5, "short")]


def test_alert_stream_without_down_events_is_empty(spark, tmp_path):
    at = dt.datetime(1970, 1, 1)
    spark.createDataFrame([(1, 10, 1, None, 1, 0.0, 5.0, None, at)], EVENT).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(EVENT).parquet(str(tmp_path / "in"))
    found = flapping_alert_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert found.columns == ["node_id", "window_start", "down_events"] and found.count() == 0
