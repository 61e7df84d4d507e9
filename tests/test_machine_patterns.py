"""Change points, rhythms, joint failures and fitted models against brute force or planted patterns, on made-up events."""

import datetime as dt
import math
import tracemalloc
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from upkeep.operators import behavior, hidden_states, series
from upkeep.operators.events import up_intervals
from upkeep.operators.intervals import daily_uptime, merged_intervals

from .test_inputs_and_corrections import EVENT

DAY = 86400
MONDAY = 4 * DAY + 52 * 7 * DAY * 50
AT = dt.datetime(2022, 1, 1)


def events(spark, rows):
    """Rows are (node_id, event_type, start_s, end_s) and perhaps a platform."""
    return spark.createDataFrame([(i, r[0], r[4] if len(r) > 4 else 1, None, r[1], float(r[2]), None if r[3] is None else float(r[3]), None, AT) for i, r in enumerate(rows)], EVENT)


def cuts_by_trial(x, penalty):
    """Every way to cut the series, in exact arithmetic."""
    n = len(x)
    x = [Fraction(v) for v in x]
    best = None
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            cost = sum(Fraction(penalty) + sum(v * v for v in x[a:b]) - sum(x[a:b]) ** 2 / (b - a) for a, b in zip(bounds, bounds[1:]))
            if best is None or (cost, k, cuts) < best:
                best = (cost, k, cuts)
    return [0, *best[2]]


def test_cuts_match_brute_force():
    rng = np.random.default_rng(1)
    for i in range(150):
        # Few distinct values give many ties.
        x = rng.integers(0, 3, rng.integers(1, 10)) / 2
        penalty = [0.5, 0.25, 0.125][i % 3]
        assert series.best_cuts(x, penalty) == cuts_by_trial(x, penalty), x


def test_change_points_cover_the_series(spark):
    rows = [(1, 1, d * DAY, d * DAY + (DAY if d < 20 else DAY / 4)) for d in range(60) if d != 40] + [(2, 1, 5 * DAY, 9 * DAY), (3, 0, 0, DAY)]
    found = series.uptime_change_points(daily_uptime(merged_intervals(up_intervals(events(spark, rows))))).orderBy("node_id", "first_day").collect()
    day = [(r.node_id, (r.first_day - dt.date(1970, 1, 1)).days, (r.last_day - dt.date(1970, 1, 1)).days, r.days) for r in found]
    assert day == [(1, 0, 19, 20), (1, 20, 59, 40), (2, 5, 8, 4)]
    assert [r.mean_share for r in found] == pytest.approx([1.0, 0.25 * 39 / 40, 1.0])


def rhythm_by_definition(intervals):
    first = min(s for s, _ in intervals)
    last = max(e for _, e in intervals)
    week = 7 * DAY
    begin = (first - 4 * DAY) // week * week + 4 * DAY
    weeks = int(-((begin - last) // week))
    x = [sum(max(0, min(e, begin + (t + 1) * 3600) - max(s, begin + t * 3600)) for s, e in intervals) for t in range(168 * weeks)]
    t = np.arange(len(x))
    power = [abs(np.sum(np.array(x) * np.exp(-2j * np.pi * k * t / len(x)))) ** 2 for k in range(14 * weeks + 1)]

    def strength(k):
        around = [power[j] for j in range(len(power)) if k / 2 <= j <= 2 * k and j % weeks]
        return (power[k] + 1) / (sum(around) / len(around) + 1) if around else None

    return weeks, strength(7 * weeks), strength(weeks)


def test_rhythm_matches_its_definition(spark):
    rng = np.random.default_rng(3)
    machines = {
        1: [(MONDAY + d * DAY + 9 * 3600, MONDAY + d * DAY + 17.5 * 3600) for d in range(28) if d % 7 < 5],
        2: [(MONDAY + 100.5 + s, MONDAY + s + 9000.25) for s in np.cumsum(rng.integers(10_000, 90_000, 40)).tolist()],
        3: [(MONDAY, MONDAY + 7 * DAY)],
        4: [(MONDAY - 10, MONDAY + 30 * DAY), (MONDAY + 31 * DAY, MONDAY + 31 * DAY + 3600)],
    }
    rows = [(m, 1, s, e) for m, parts in machines.items() for s, e in parts] + [(5, 1, MONDAY, MONDAY)]
    merged = merged_intervals(up_intervals(events(spark, rows)))
    found = {r.node_id: tuple(r)[1:] for r in series.machine_uptime_rhythm(merged).collect()}
    assert set(found) == set(machines)
    for m, parts in machines.items():
        for value, expected in zip(found[m], rhythm_by_definition(parts)):
            assert value == (expected if expected is None else pytest.approx(expected, rel=1e-4)), m
    assert found[1][1] > 50 and found[2][1] < 20 and found[3][1:] == (None, None)


def failing_by_definition(rows, alpha):
    fails, starts, ends = defaultdict(set), defaultdict(lambda: math.inf), defaultdict(lambda: -math.inf)
    for node, kind, s, e, platform in rows:
        if kind == 1 and e is not None and e >= s:
            m = (platform, node)
            fails[m].add(int(e // 300))
            starts[m], ends[m] = min(starts[m], s), max(ends[m], e)
    links = defaultdict(set)
    for a, b in combinations(sorted(fails), 2):
        if a[0] != b[0]:
            continue
        n = sum(m[0] == a[0] for m in fails)
        windows = range(int(max(starts[a], starts[b]) // 300), int(min(ends[a], ends[b]) // 300) + 1)
        total, in_a, in_b = (defaultdict(int) for _ in range(3))
        for k in windows:
            hour = k // 12 % 168
            total[hour] += 1
            in_a[hour] += k in fails[a]
            in_b[hour] += k in fails[b]
        mean = sum(in_a[h] * in_b[h] / total[h] for h in total)
        shared = len(fails[a] & fails[b])
        below = sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(shared))
        if 1 - below < alpha / (n * (n - 1) / 2):
            links[a].add(b)
            links[b].add(a)
    for m in fails:
        group, todo = {m}, [m]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        yield (*m, len(fails[m]), len(links[m]), min(x[1] for x in group))


def planted_sequences(rng, machines=40, length=120):
    """Machines that flap for a while, then run for long, and so on."""
    rows = []
    for node in range(machines):
        t, state = MONDAY, int(rng.integers(2))
        for i in range(length):
            state = state if rng.random() < 0.9 else 1 - state
            kind = i % 2
            seconds = math.exp(rng.normal([[5, 4], [9, 11]][state][kind], 0.4))
            rows.append((node, kind, t, t + seconds))
            t += seconds
    return rows


def test_hidden_states_recover_planted_ones(spark):
    rows = planted_sequences(np.random.default_rng(2)) + [(7, None, 0, 1), (7, 1, 5, None), (8, 1, 0, 0, 2)]
    found = {(r.platform_id, r.state): r for r in hidden_states.availability_hmm_fit(events(spark, rows)).collect()}
    assert set(found) == {(1, 0), (1, 1), (2, 0), (2, 1)}
    short, long = found[1, 0], found[1, 1]
    assert [math.log(x) for x in (short.down_s, short.up_s, long.down_s, long.up_s)] == pytest.approx([5, 4, 9, 11], abs=0.1)
    assert [short.next_state[0], long.next_state[1]] == pytest.approx([0.9, 0.9], abs=0.03)
    assert [short.up_spread, long.down_spread] == pytest.approx([0.4, 0.4], abs=0.05)


def test_likelihood_never_falls_and_equals_all_paths():
    rng = np.random.default_rng(4)
    sizes = np.array([5, 3, 1])
    types, lengths = rng.integers(0, 2, (3, 5)), rng.normal(5, 2, (3, 5))
    model = hidden_states.Model(np.array([0.3, 0.7]), np.array([[0.8, 0.2], [0.4, 0.6]]), np.array([0.5, 0.9]), np.array([[3.0, 4], [6, 7]]), np.array([[1.0, 2], [1, 0.5]]))
    total = 0.0
    for row, n in enumerate(sizes):
        paths = []
        for path in np.ndindex(*[2] * n):
            p = model.start[path[0]] * math.prod(model.change[a, b] for a, b in zip(path, path[1:]))
            for t, s in enumerate(path):
                k = types[row, t]
                z = (lengths[row, t] - model.mean[s, k]) / model.spread[s, k]
                p *= (model.up[s] if k else 1 - model.up[s]) * math.exp(-z * z / 2) / model.spread[s, k] / math.sqrt(2 * math.pi)
            paths.append(p)
        total += math.log(sum(paths))
    stats, fit = hidden_states.expected_counts(model, types, lengths, sizes)
    assert fit == pytest.approx(total)
    assert stats[:, 0].sum() == pytest.approx(3) and stats[:, 1:3].sum() == pytest.approx(6)
    for _ in range(30):
        model = hidden_states.next_model(stats)
        stats, now = hidden_states.expected_counts(model, types, lengths, sizes)
        assert now >= fit - 1e-6
        fit = now


def test_planted_behaviors_are_found_again(spark):
    rng = np.random.default_rng(6)
    rows, planted = [], {}
    for node in range(90):
        planted[node] = ["server", "office desktop", "home machine"][node % 3]
        for d in range(56):
            midnight = MONDAY + d * DAY + 5 * 3600  # New York in winter
            late = float(rng.integers(0, 3600))
            if planted[node] == "server":
                rows.append((node, 1, midnight + late / 10, midnight + DAY))
            elif planted[node] == "home machine":
                rows.append((node, 1, midnight + 18 * 3600 + late, midnight + 23 * 3600))
            elif d % 7 < 5:
                rows.append((node, 1, midnight + 8 * 3600 + late, midnight + 18 * 3600 - late))
    platforms = spark.createDataFrame([(1, "America/New_York")], "platform_id int, time_zone string")
    merged = merged_intervals(up_intervals(events(spark, rows)), ["platform_id", "node_id"])
    found = behavior.machine_behavior_clusters(merged, platforms, clusters=3).collect()
    assert {r.node_id: r.behavior for r in found} == planted
    assert len({(r.cluster, r.behavior) for r in found}) == 3
    assert all(0 <= r[n] <= 1 for r in found for n in behavior.PART_NAMES)
    assert behavior.machine_behavior_clusters(merged.limit(0), platforms).count() == 0


def test_forecast_beats_last_week(spark):
    rng = np.random.default_rng(7)
    rows = []
    for node in range(25):
        usual = rng.random(7)
        for d in range(120):
            share = float(np.clip(usual[d % 7] + rng.normal(0, 0.2), 0, 1))
            rows.append((node, dt.date(2022, 1, 3) + dt.timedelta(d), share * DAY))
    daily = spark.createDataFrame([*rows, (99, dt.date(2022, 5, 1), 5.0)], "node_id long, day date, uptime_s double")
    catalog = spark.createDataFrame([(1, 4), (2, None)], "node_id long, cores int")
    found = behavior.availability_forecast(daily, catalog)
    days = found.groupBy("node_id").agg(F.count("*").alias("n"), F.count("actual_share").alias("known"), F.max("day").alias("last")).collect()
    assert {tuple(r) for r in days} == {(n, 29, 28, dt.date(2022, 5, 3)) for n in range(25)}
    error = found.agg(*[F.avg(F.abs(F.col(c) - F.col("actual_share"))) for c in ("predicted_share", "last_week_share")]).first()
    assert error[0] < 0.85 * error[1]
    assert behavior.availability_forecast(daily.where("day < '2022-01-20'"), catalog).count() == 0


def test_series_of_a_batch_are_unpacked_one_at_a_time():
    steps = [{"hour": h, "step": 0.5} for h in range(500)]
    batch = pa.RecordBatch.from_pylist([{"node_id": n, "steps": steps} for n in range(300)])
    tracemalloc.start()
    try:
        assert sum(len(r["steps"]) for r in series.one_by_one(batch)) == 300 * 500
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()
