"""Calendar, concurrency, sketch and fit queries against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from upkeep.operators import concurrency as cc
from upkeep.operators import events as ev
from upkeep.operators import fits, rollups, sketches
from upkeep.operators import intervals as iv
from upkeep.sources.tables import read_table

from .compare import assert_same_rows

DAY = 86400


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return {
        "events": read_table(spark, d, "node_events"),
        "platforms": read_table(spark, d, "platforms"),
        "catalog": read_table(spark, d, "node_catalog"),
    }


def merged_by(tables, keys):
    up = ev.up_intervals(tables["events"])
    m = iv.merged_intervals(up, keys=keys)
    return [r.asDict() for r in m.collect()]


def test_peak_concurrency_per_day(tables):
    merged = iv.merged_intervals(ev.up_intervals(tables["events"]))
    steps = sorted((r.at_s, r.machines_up) for r in cc.concurrent_up_machines(merged).collect())
    rows = merged.collect()
    lo = math.floor(min(r.merged_start_s for r in rows) / DAY)
    hi = math.floor(max(r.merged_end_s for r in rows) / DAY)
    expected = []
    i, current = 0, 0
    for d in range(lo, hi + 1):
        start, end = d * DAY, (d + 1) * DAY
        while i < len(steps) and steps[i][0] <= start:
            current = steps[i][1]
            i += 1
        candidates = [(float(start), current)]
        j = i
        while j < len(steps) and steps[j][0] < end:
            candidates.append(steps[j])
            j += 1
        peak = max(v for _, v in candidates)
        first = min(t for t, v in candidates if v == peak)
        expected.append((dt.date(1970, 1, 1) + dt.timedelta(days=d), peak, first))
    got = [tuple(r) for r in cc.peak_concurrency_per_day(merged).collect()]
    assert_same_rows(got, expected)


def test_hourly_profile_by_stepping_hours(tables):
    zones = {r.platform_id: r.time_zone for r in tables["platforms"].collect()}
    per = defaultdict(lambda: [0.0] * 24)
    for r in merged_by(tables, ("platform_id", "node_id")):
        tz = ZoneInfo(zones.get(r["platform_id"], "UTC"))
        a, b = r["merged_start_s"], r["merged_end_s"]
        t = a
        while t < b:
            nxt = min(b, (math.floor(t / 900) + 1) * 900.0)
            local = dt.datetime.fromtimestamp(t, dt.timezone.utc).astimezone(tz)
            per[r["platform_id"]][local.hour] += nxt - t
            t = nxt
    expected = []
    for p, hours in per.items():
        total = sum(hours)
        expected.extend((p, h, hours[h], hours[h] / total) for h in range(24))
    got = rollups.hourly_availability_profile(tables["events"], tables["platforms"])
    assert_same_rows([tuple(r) for r in got.collect()], expected, rel=1e-7, abs_tol=1e-3)


def test_weekly_trend_and_capacity(tables):
    merged = merged_by(tables, ("platform_id", "node_id"))
    weeks = defaultdict(float)
    week_nodes = defaultdict(set)
    days = defaultdict(float)
    for r in merged:
        a, b = r["merged_start_s"], r["merged_end_s"]
        for w in range(math.floor((math.floor(a / DAY) + 3) / 7), math.floor((math.floor(b / DAY) + 3) / 7) + 1):
            w0 = (w * 7 - 3) * DAY
            length = min(b, w0 + 7 * DAY) - max(a, w0)
            if length > 0:
                weeks[(r["platform_id"], w)] += length
                week_nodes[(r["platform_id"], w)].add(r["node_id"])
        for d in range(math.floor(a / DAY), math.floor(b / DAY) + 1):
            length = min(b, (d + 1) * DAY) - max(a, d * DAY)
            if length > 0:
                days[(r["platform_id"], r["node_id"], d)] += length
    expected = []
    for p in {k[0] for k in weeks}:
        ws = [k[1] for k in weeks if k[0] == p]
        prev = None
        for w in range(min(ws), max(ws) + 1):
            u = weeks.get((p, w), 0.0)
            expected.append(
                (p, dt.date(1970, 1, 1) + dt.timedelta(days=w * 7 - 3), u, len(week_nodes.get((p, w), ())), None if prev is None else u - prev)
            )
            prev = u
    got = rollups.weekly_availability_trend(tables["events"])
    assert_same_rows([tuple(r) for r in got.collect()], expected, rel=1e-7, abs_tol=1e-3)

    cores = {r.node_id: r.cores for r in tables["catalog"].collect()}
    cap = defaultdict(lambda: [0, 0.0, 0.0])
    for (p, n, d), u in days.items():
        c = cap[(p, d)]
        c[0] += 1
        if cores.get(n) is not None:
            c[1] += u * cores[n]
        else:
            c[2] += u
    expected = [(p, dt.date(1970, 1, 1) + dt.timedelta(days=d), m, cs, uu) for (p, d), (m, cs, uu) in cap.items()]
    got = rollups.capacity_availability(tables["events"], tables["catalog"])
    assert_same_rows([tuple(r) for r in got.collect()], expected, rel=1e-7, abs_tol=1e-3)


def test_uptime_in_window_and_streak(tables):
    merged = merged_by(tables, ("node_id",))
    lo, hi = 1640995200.0, 1648771200.0
    per = defaultdict(float)
    for r in merged:
        length = min(r["merged_end_s"], hi) - max(r["merged_start_s"], lo)
        if length > 0:
            per[r["node_id"]] += length
    got = iv.uptime_in_window(iv.merged_intervals(ev.up_intervals(tables["events"])), lo, hi)
    assert_same_rows([tuple(r) for r in got.collect()], list(per.items()), rel=1e-9, abs_tol=1e-4)

    days = defaultdict(set)
    for r in ev.up_intervals(tables["events"]).collect():
        days[r.node_id].add(math.floor(r.start_s / DAY))
    expected = []
    for n, ds in days.items():
        s = sorted(ds)
        best_len, best_start, run_len, run_start = 0, None, 0, None
        for i, d in enumerate(s):
            if i and d == s[i - 1] + 1:
                run_len += 1
            else:
                run_len, run_start = 1, d
            if run_len > best_len:
                best_len, best_start = run_len, run_start
        expected.append((n, best_len, dt.date(1970, 1, 1) + dt.timedelta(days=best_start), len(s)))
    got = iv.longest_active_streak(ev.up_intervals(tables["events"]))
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_sketches_within_their_bounds(tables):
    up = ev.up_intervals(tables["events"]).collect()
    exact = defaultdict(set)
    for r in up:
        exact[math.floor(r.start_s / DAY)].add(r.node_id)
    for r in sketches.approx_distinct_machines_per_day(tables["events"]).collect():
        true = len(exact[(r.day - dt.date(1970, 1, 1)).days])
        assert abs(r.machines_estimate - true) <= max(0.05 * true, 1)

    closed = rollups.closed_intervals(tables["events"]).collect()
    groups = defaultdict(list)
    for r in closed:
        groups[(r.platform_id, r.event_type)].append(r.end_s - r.start_s)
    for r in sketches.approx_interval_quantiles(tables["events"]).collect():
        xs = np.sort(np.array(groups[(r.platform_id, r.event_type)]))
        n = len(xs)
        assert r.intervals == n
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            lo = np.searchsorted(xs, v, "left") + 1
            hi = np.searchsorted(xs, v, "right")
            target = math.ceil(q * n)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9

    down = ev.event_dedup(tables["events"]).where("event_type = 0").collect()
    counts = defaultdict(int)
    for r in down:
        counts[r.node_id] += 1
    total = len(down)
    got = {r.node_id: r.down_events_estimate for r in sketches.frequent_flappers_approx(tables["events"]).collect()}
    for n, c in counts.items():
        if c >= 0.01 * total:
            assert n in got
        if c < 0.009 * total:
            assert n not in got
    for n, e in got.items():
        assert abs(e - counts[n]) <= 0.001 * total


def test_weibull_solves_the_likelihood_equation(tables):
    rows = fits.weibull_fit_uptime(tables["events"]).collect()
    assert rows
    xs = defaultdict(list)
    for r in ev.up_intervals(tables["events"]).collect():
        if r.end_s - r.start_s > 0:
            xs[r.platform_id].append(r.end_s - r.start_s)
    for r in rows:
        x = np.array(xs[r.platform_id])
        k = r.shape
        lx = np.log(x)
        w = np.exp(k * (lx - lx.mean()))
        g = (w * lx).sum() / w.sum() - 1 / k - lx.mean()
        assert abs(g) < 1e-9
        scale = np.mean(x ** k) ** (1 / k)
        assert math.isclose(r.scale, scale, rel_tol=1e-9)
        ll = np.mean(np.log(k / scale) + (k - 1) * np.log(x / scale) - (x / scale) ** k)
        assert math.isclose(r.mean_log_likelihood, ll, rel_tol=1e-9)
        assert r.intervals == len(x)
