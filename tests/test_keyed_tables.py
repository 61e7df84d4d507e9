"""Stored tables with one row per key, windows written once, and the unified archive; all rows are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from upkeep.operators import events as ev
from upkeep.plans import event_queries as eq
from upkeep.plans.jobs import total_uptime_job, unified_archive_job
from upkeep.sources.keyed_table import KeyedTable
from upkeep.streaming import jobs as sj

from .test_inputs_and_corrections import CORRECTION, EVENT

AT = dt.datetime(2022, 1, 1)
STATE = "k long, name string, at long, gone boolean"


def rows(df):
    return sorted(map(tuple, df.collect()))


def state_table(spark, path, **options):
    return KeyedTable(spark, str(path), spark.createDataFrame([], STATE).schema, ["k", "name"], buckets=4, **options)


def test_merge_keeps_one_row_per_key(spark, tmp_path):
    rng = random.Random(2)
    expected = {}
    for step in range(6):
        # Another object each time, as after a restart.
        table = state_table(spark, tmp_path / "t", order=("at",), removed="gone")
        changes = [(k, rng.choice(["a", None]), rng.randrange(50) * 10 + step, rng.random() < 0.2) for k in rng.sample(range(30), 12)]
        for k, name, at, gone in changes:
            if at >= expected.get((k, name), (-1,))[0]:
                expected[k, name] = (at, gone)
        df = spark.createDataFrame(changes, STATE)
        table.merge(df)
        live = sorted((k, name or "", at) for (k, name), (at, gone) in expected.items() if not gone)
        for _ in range(2):
            assert sorted((r.k, r.name or "", r.at) for r in table.read().collect()) == live
            table.merge(df)


def test_merge_again_after_a_stop_starts_from_the_version_before(spark, tmp_path, monkeypatch):
    table = state_table(spark, tmp_path / "t")
    table.merge(spark.createDataFrame([(1, "a", 1, None), (2, "a", 1, None)], STATE), version=0)
    before = rows(table.read())
    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_publish", lambda *a: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            table.merge(spark.createDataFrame([(1, "a", 7, None)], STATE), version=1)
    assert rows(state_table(spark, tmp_path / "t").read()) == before
    for value in (8, 9):  # the second merge of version 1 replaces the first
        state_table(spark, tmp_path / "t").merge(spark.createDataFrame([(value, "a", value, None)], STATE), version=1)
    assert rows(state_table(spark, tmp_path / "t").read()) == [*before, (9, "a", 9, None)]


def test_merge_leaves_other_buckets_alone_and_removes_its_own_old_files(spark, tmp_path):
    table = state_table(spark, tmp_path / "t")
    assert table.read().count() == 0
    table.merge(spark.range(40).selectExpr("id", "'a'", "id", "false").toDF("k", "name", "at", "gone"))
    first = table._content()["folders"]
    for at in (100, 101, 102):
        table.merge(spark.createDataFrame([(3, "a", at, False)], STATE))
    assert len(set(table._content()["folders"].items()) & set(first.items())) == 3
    assert len(list((tmp_path / "t" / "data").glob("*/bucket=*"))) == 5  # the last but one stays for a repeated batch
    table.merge(spark.createDataFrame([], STATE))
    assert table.read().count() == 40


def test_stored_corrections_hold_in_any_order(spark, tmp_path):
    events = spark.createDataFrame([(i, 10, 1, None, 1, 0.0, float(i), None, AT) for i in range(1, 7)] * 2, EVENT)
    later = AT + dt.timedelta(days=1)
    fixes = [
        (1, 1, 10, "update", 1, 0.0, 9.0, None, AT), (2, 1, 10, " Delete", None, None, None, None, later), (3, 2, 10, "DELETE", None, None, None, None, AT),
        (4, 2, 11, "insert", 0, 1.0, 2.0, "x", AT), (5, 8, 11, "insert", 0, 1.0, 2.0, "x", AT), (6, 9, 1, "delete", None, None, None, None, AT), (7, 3, 1, "mend", 1, 0.0, 1.0, None, AT),
    ]
    expected = rows(ev.apply_event_corrections(events, spark.createDataFrame(fixes, CORRECTION)))
    for name, batches in {"all": [fixes], "one by one": [[f] for f in reversed(fixes)], "again": [fixes, fixes[:3], fixes]}.items():
        table = ev.event_table(spark, str(tmp_path / name), buckets=3)
        ev.merge_events(table, events)
        for batch in batches:
            ev.merge_corrections(table, spark.createDataFrame(batch, CORRECTION))
        ev.merge_events(table, events)  # a repeated delivery undoes no correction
        assert rows(table.read().select("event_id", *ev.VALUE_COLUMNS, "corrected")) == expected


def deliver(spark, folder, events):
    spark.createDataFrame(events, EVENT).coalesce(1).write.mode("append").parquet(str(folder))


def test_windows_close_once_across_stops(spark, tmp_path):
    rng = random.Random(6)
    day = 86400
    events = []
    for i in range(400):
        start = day * 400 + rng.randrange(10 * day)
        logged = start + rng.choice([60, 7200, 3 * day])
        events.append((i, rng.randrange(3), 1, None, rng.choice([0, 1]), float(start), start + 50.0, None, dt.datetime.fromtimestamp(logged, dt.timezone.utc)))
    events.sort(key=lambda e: e[8])
    counted = {}
    for e in events:
        window = int(e[5] // 3600) * 3600
        if e[4] == 1 and e[8].timestamp() <= window + 3600 + day:
            counted[e[1], window] = counted.get((e[1], window), 0) + 1

    def run(complete, delay):
        stream = spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / delay / "in"))
        found = sj.windowed_uptime_stream(stream, str(tmp_path / delay / "out"), str(tmp_path / delay / "state"), delay, complete)
        return [(r.node_id, r.s, r.intervals) for r in found.withColumn("s", F.unix_seconds("window_start")).collect()]

    for delay, order in ((sj.LOGGED_ORDER, lambda e: e[8]), (sj.ANY_ORDER, lambda e: rng.random())):
        ordered = sorted(events, key=order)
        seen = []
        for part in range(3):
            deliver(spark, tmp_path / delay / "in", ordered[part::3] if delay == sj.ANY_ORDER else ordered[part * 134 : part * 134 + 134])
            found = run(part == 2, delay)
            assert set(seen) <= set(found)  # nothing that was written changes
            seen = found
            if part == 1:
                assert (len(found) > 20) == (delay == sj.LOGGED_ORDER)
        assert sorted(found) == sorted((n, w, c) for (n, w), c in counted.items())
        assert sorted(run(True, delay)) == sorted(found)


def test_archive_accounts_for_every_row(spark, tmp_path):
    ingested = "source_table string, trace_file string, line_no long, event_id string, machine string, event_type string, start_s double, end_s double, extra_fields int"
    numeric = [("t", "f", i, "1", m, k, s, e, 0) for i, (m, k, s, e) in enumerate([
        ("7", "1", 0.0, 5.0), ("007", "1", 0.0, 5.0), ("+7", "0", 0.0, 5.0), ("x7", "1", 0.0, 5.0), ("7", "01", 0.0, 5.0), ("7", "1", None, 5.0), ("7", "1", 6.0, 5.0), ("99", "1", -0.0, 5.0),
    ])]
    hosts = [("h", "f", i, "1", m, "1", 0.0, 5.0, 0) for i, m in enumerate(["WS-a.", "ws-A", "ws-b", "büro"])]
    typed = [(1, 7, 1, 0.0, 5.0, None, False), (2, 7, 1, 0.0, None, None, False), (3, 7, None, 0.0, 5.0, None, True), (4, 7, 1, 0.0, float("inf"), None, False), (5, 7, 1, 0.0, 5.0, "again", False)]
    catalog = spark.createDataFrame([(7, "n7", 1), (20, "Ws-A", 3), (12, "ws-a..", 4), (30, "büro", 5)], "node_id long, node_name string, platform_id int")
    corrected = "event_id long, node_id long, event_type int, start_s double, end_s double, end_reason string, corrected boolean"
    inputs = [spark.createDataFrame(numeric, ingested), spark.createDataFrame(hosts, ingested), spark.createDataFrame(typed, corrected)]
    events, bad = unified_archive_job(*inputs, catalog, str(tmp_path / "archive"))
    found = {tuple(r) for r in events.collect()}
    assert found == {(7, 1, 1, 0.0, 5.0, 4), (7, 1, 0, 0.0, 5.0, 1), (99, None, 1, 0.0, 5.0, 1), (12, 4, 1, 0.0, 5.0, 2), (30, 5, 1, 0.0, 5.0, 1)}
    reasons = sorted((r.source_table, r.machine, r.reason) for r in bad.collect())
    assert reasons == [("h", "ws-b", "unknown_machine"), ("node_events", "7", "bad_end"), ("node_events", "7", "bad_end"), ("node_events", "7", "bad_type"), ("t", "7", "bad_start"), ("t", "7", "bad_type"), ("t", "7", "end_before_start"), ("t", "x7", "unknown_machine")]
    assert sum(r[5] for r in found) + len(reasons) == len(numeric) + len(hosts) + len(typed)


def test_patterns_skip_hidden_folders(spark, tmp_path):
    for name in ("a", "_tmp", ".stage", "b/_c", "b/d"):
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "x.log").write_text("1 7 1 0 10\n")
    total_uptime_job(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"), 1)
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["7\t20"]
    with pytest.raises(FileNotFoundError):
        total_uptime_job(spark, str(tmp_path / "in" / "_*"), str(tmp_path / "none"), 1)


def test_event_table_gets_more_buckets_for_more_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(eq, "BUCKET_ROWS", 10, raising=False)
    monkeypatch.setattr(eq, "work_path", lambda *_: f"{tmp_path}/table")
    events = spark.createDataFrame([(i, 1, 1, None, 1, 0.0, 1.0, None, AT) for i in range(400)], EVENT)
    events.write.parquet(f"{tmp_path}/node_events.parquet")
    spark.createDataFrame([], CORRECTION).write.parquet(f"{tmp_path}/event_corrections.parquet")
    assert eq.apply_event_corrections_query(spark, str(tmp_path)).count() == 400
    assert json.loads(next((tmp_path / "table" / "versions").glob("0*")).read_text())["buckets"] == 40
