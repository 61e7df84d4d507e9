"""The two text jobs and the trace parsers on small traces built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from upkeep.operators import profile as prof
from upkeep.operators import trace as tr
from upkeep.plans import jobs

SMALL_TRACE = [
    "# id machine type start end",
    "1 7 1 100 400",
    "2 7 0 400 500",
    "3 7 1 500 1500",
    "4 10 1 86399 172801 extra columns",
    "5 9 0 0 50",
    "6 2 1 10",
    "",
    "#7 7 1 0 999",
    "8 2 01 0 5",
    "9 2 1 0.9 2.1",
    "10 2 1 0.3 2.3",
]

FAILURES = (PySparkException, Py4JJavaError)


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def total(spark, values):
    return sorted(tuple(r) for r in jobs.total_uptime_result(spark, lines_df(spark, values)).collect())


def profile(spark, values):
    df = prof.machine_profile(tr.lenient_up_lines(lines_df(spark, values)))
    return sorted(
        (r.machine, r.total_uptime_s, r.active_days, r.first_start_s, r.last_end_s)
        for r in df.collect()
    )


def test_small_trace_both_rules(spark):
    assert total(spark, SMALL_TRACE) == [(2, 4), (7, 1300), (10, 86402)]
    assert profile(spark, SMALL_TRACE) == [
        ("10", 86402, 1, 86399, 172801),
        ("2", 2, 1, 0, 2),
        ("7", 1300, 1, 100, 1500),
    ]
    p = prof.machine_profile(tr.lenient_up_lines(lines_df(spark, SMALL_TRACE)))
    assert prof.available_machines(p).count() == 0
    assert prof.rejected_machine_count(p).first()[0] == 3


TOTAL_CASES = [
    (["e 007 1 0 10", "e 7 1 0 5"], [(7, 15)]),
    ([" e 7 1"], []),
    (["e 7  1 0 10"], []),
    (["e 7 1 0 "], []),
    (["e\t7\t1\t0\t10"], [(7, 10)]),
    (["e 7 1.0 0 10"], []),
    (["e 7 0 abc 10"], []),
    (["e 7 1 10 4"], [(7, -6)]),
    (["e 7 1 0 10", "e 7 1 0 10"], [(7, 20)]),
    (["e 7 1 -100 -50"], [(7, 50)]),
    (["e 7 1 1e3 2e3"], [(7, 1000)]),
    (["e 7 1 0 10\r"], [(7, 10)]),
    ([], []),
]


@pytest.mark.parametrize("values,expected", TOTAL_CASES)
def test_total_uptime_edge_cases(spark, values, expected):
    assert total(spark, values) == expected


@pytest.mark.parametrize(
    "values",
    [
        ["e node-a 1 0 10"],
        ["e node-a 0 0 10"],
        [" e 7 1 0 10"],
        ["e  7 1 0 10"],
        ["e 7 1  0 10"],
        ["e 7 1 0  10"],
        ["e 7 1 abc 10"],
        ["e 7 1 10:20 99"],
        ["e 7 1 NaN 10"],
    ],
)
def test_total_uptime_fails_on_unreadable_lines(spark, values):
    with pytest.raises(FAILURES):
        total(spark, values)


PROFILE_CASES = [
    (["e 007 1 0 10", "e 7 1 0 5"], [("007", 10, 1, 0, 10), ("7", 5, 1, 0, 5)]),
    (["e node-a 1 0 10"], [("node-a", 10, 1, 0, 10)]),
    (["e node-a 0 0 10"], []),
    ([" e 7 1"], []),
    (["e  7 1 0 10"], [("7", 10, 1, 0, 10)]),
    (["e 7  1 0 10"], [("7", 10, 1, 0, 10)]),
    (["e 7 1  0 10"], [("7", 10, 1, 0, 10)]),
    (["e 7 1 0  10"], [("7", 10, 1, 0, 10)]),
    (["e 7 1 0 "], []),
    (["e\t7\t1\t0\t10"], [("7", 10, 1, 0, 10)]),
    (["e 7 1.0 0 10"], []),
    (["e 7 1 abc 10"], [("7", 0, 0, None, 0)]),
    (["e 7 1 5 abc", "e 7 1 86400 86410"], [("7", 10, 1, 86400, 86410)]),
    (["e 7 0 abc 10"], []),
    (["e 7 1 10 4"], [("7", -6, 1, 10, 4)]),
    (["e 7 1 0 10", "e 7 1 0 10"], [("7", 20, 1, 0, 10)]),
    (["e 7 1 -100 -50"], [("7", 50, 1, -100, 0)]),
    (["e 7 1 1e3 2e3"], [("7", 1000, 1, 1000, 2000)]),
    (["e 7 1 10:20 99"], [("7", 0, 0, None, 0)]),
    (["e 7 1 NaN 10"], [("7", 0, 0, None, 0)]),
    (["e 7 1 Infinity 10"], [("7", 0, 0, None, 0)]),
    (["e 7 1 1e300 1e301"], [("7", 0, 0, None, 0)]),
    ([], []),
]


@pytest.mark.parametrize("values,expected", PROFILE_CASES)
def test_profile_edge_cases(spark, values, expected):
    assert profile(spark, values) == expected


def test_profile_fails_on_leading_whitespace(spark):
    with pytest.raises(FAILURES):
        profile(spark, [" e 7 1 0 10"])


def threshold_trace():
    out = []
    for d in range(300):
        out.append(f"e ok 1 {d * 86400} {d * 86400 + 3600}")
        out.append(f"e twice 1 {d * 86400} {d * 86400 + 2700}")
        out.append(f"e twice 1 {d * 86400 + 43200} {d * 86400 + 45900}")
        end_low = 3599 if d == 0 else 3600
        out.append(f"e low 1 {d * 86400} {d * 86400 + end_low}")
        out.append(f"e off 0 {d * 86400} {d * 86400 + 7200}")
    for d in range(299):
        out.append(f"e few 1 {d * 86400} {d * 86400 + 7200}")
    out.append("e long 1 0 34560000")
    out.append("e bad 1 abc 10")
    return out


def test_thresholds_and_report_text(spark):
    src = lines_df(spark, threshold_trace())
    p = jobs.availability_profile(spark, src)
    report = prof.report_line(prof.available_machines(p))
    lines = sorted(r.report_line for r in report.collect())
    assert lines == [
        "ok\tok | Tempo medio: 1.0 horas/dia | Dias ativos: 300 | Tempo de inicio: 0 | Tempo de fim: 25837200",
        "twice\ttwice | Tempo medio: 1.5 horas/dia | Dias ativos: 300 | Tempo de inicio: 0 | Tempo de fim: 25879500",
    ]
    assert prof.rejected_machine_count(p).first()[0] == 4
    higher = prof.available_machines(p, min_days=301).count()
    assert higher == 0
    assert prof.available_machines(p).count() + prof.rejected_machine_count(p).first()[0] == p.count()


def _read_parts(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [open(os.path.join(folder, f)).read().splitlines() for f in parts]


def test_total_uptime_job_files(spark):
    base = tempfile.mkdtemp(prefix="upkeep-job-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w") as f:
        f.write("\n".join(SMALL_TRACE[:6]) + "\n")
    with open(os.path.join(src, "b.log"), "w") as f:
        f.write("\n".join(SMALL_TRACE[6:]) + "\n")
    with open(os.path.join(src, "_ignored.log"), "w") as f:
        f.write("1 99 1 0 1000\n")
    out = os.path.join(base, "out")
    jobs.total_uptime_job(spark, src, out, 2)
    files = _read_parts(out)
    assert 1 <= len(files) <= 2
    seen = []
    for lines in files:
        keys = [int(line.split("\t")[0]) for line in lines]
        assert keys == sorted(keys)
        seen.extend(lines)
    assert sorted(seen) == ["10\t86402", "2\t4", "7\t1300"]
    with pytest.raises(FileExistsError):
        jobs.total_uptime_job(spark, src, out, 2)
    back = sorted(tuple(r) for r in jobs.read_total_uptime_output(spark, out).collect())
    assert back == [(2, 4), (7, 1300), (10, 86402)]


def test_total_uptime_job_failure_leaves_no_output(spark):
    base = tempfile.mkdtemp(prefix="upkeep-job-")
    out = os.path.join(base, "out")
    with pytest.raises(FAILURES):
        jobs.total_uptime_job(spark, lines_df(spark, ["e node-a 1 0 10"]), out, 2)
    assert not os.path.exists(out)


def test_availability_job_files(spark):
    base = tempfile.mkdtemp(prefix="upkeep-job-")
    out = os.path.join(base, "out")
    run = jobs.availability_job(spark, lines_df(spark, threshold_trace()), out, 1)
    assert run.rejected_machines == 4
    assert run.message == "Maquinas fora do intervalo: 4"
    (lines,) = _read_parts(out)
    assert [line.split("\t")[0] for line in lines] == ["ok", "twice"]


def test_up_interval_extract_keeps_raw_text(spark):
    rows = spark.createDataFrame(
        [("t", "f", i + 1, v) for i, v in enumerate(SMALL_TRACE)],
        "source_table string, trace_file string, line_no long, value string",
    )
    got = [(r.line_no, r.machine, r.interval) for r in tr.up_interval_extract(rows).collect()]
    assert got == [
        (2, "7", "100:400"),
        (4, "7", "500:1500"),
        (5, "10", "86399:172801"),
        (11, "2", "0.9:2.1"),
        (12, "2", "0.3:2.3"),
    ]


def test_interval_durations_rounding(spark):
    rows = spark.createDataFrame(
        [("t", "f", 1, "9 2 1 0.9 2.1"), ("t", "f", 2, "10 2 1 0.3 2.3")],
        "source_table string, trace_file string, line_no long, value string",
    )
    got = sorted(
        (r.line_no, r.duration_endpoints_s, r.duration_difference_s)
        for r in tr.interval_durations(rows).collect()
    )
    assert got == [(1, 2, 1), (2, 2, 1)]


def test_quality_and_quarantine(spark):
    # Made-up trace lines covering each kind of dirt.
    values = [
        "# header",
        "",
        "   ",
        " # stray",
        "1 7 1 100",
        "2 7 1 100 200",
        "3 7 0 100 200",
        "4 7 2 100 200",
        "5 7 1 n/a 200",
        "6 7 0 100 -",
        " 7 7 1 100 200",
    ]
    rows = spark.createDataFrame(
        [("t", "f", i + 1, v) for i, v in enumerate(values)],
        "source_table string, trace_file string, line_no long, value string",
    )
    q = tr.trace_line_quality(rows).first()
    assert (q.lines, q.blank_lines, q.comment_lines, q.short_lines) == (11, 2, 2, 1)
    assert (q.up_lines, q.down_lines, q.other_type_lines, q.unreadable_time_lines) == (3, 2, 1, 2)
    bad = sorted((r.line_no, r.reason) for r in tr.malformed_trace_lines(rows).collect())
    assert bad == [(5, "short"), (8, "bad_type"), (9, "bad_start"), (10, "bad_end"), (11, "leading_whitespace")]
    quarantined = sorted((r.line_no, r.reason) for r in tr.quarantine_lines(rows).collect())
    assert quarantined == [(5, "short"), (9, "bad_start"), (10, "bad_end")]
    ingested = sorted((r.line_no, r.start_s, r.end_s, r.extra_fields) for r in tr.trace_ingest(rows).collect())
    assert [x[0] for x in ingested] == [6, 7, 8, 9, 10, 11]
    assert ingested[3] == (9, None, 200.0, 0)
    violations = sorted((r.line_no, r.reason) for r in tr.uptime_input_violations(rows).collect())
    assert violations == [(9, "bad_time"), (11, "empty_first_field")]


def test_key_variants_and_duplicates(spark):
    values = ["1 WS-A 1 0 10", "2 ws-a. 1 0 10", "3 007 1 0 1", "4 7 1 0 1", "5 0 1 0 1", "5 0 1 0 1"]
    rows = spark.createDataFrame(
        [("t", "f", i + 1, v) for i, v in enumerate(values)],
        "source_table string, trace_file string, line_no long, value string",
    )
    got = sorted((r.machine, r.norm_key, r.lines) for r in tr.machine_key_variants(rows).collect())
    assert got == [("007", "7", 1), ("7", "7", 1), ("WS-A", "ws-a", 1), ("ws-a.", "ws-a", 1)]
    dups = [(r.value, r.copies, r.first_line_no) for r in tr.duplicate_trace_lines(rows).collect()]
    assert dups == [("5 0 1 0 1", 2, 5)]
