"""Uptime of single machines as series of days and hours: change points and rhythms.

Series are built by aggregation, so a machine with very many intervals arrives in
a task as one number per day or hour of the trace at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import SECONDS_PER_DAY

HOUR_S = 3600
WEEK_HOURS = 168
#: 1970-01-05 00:00 UTC was a Monday.
MONDAY_HOUR = 96


def hourly_steps(merged: DataFrame, keys=("node_id",)) -> DataFrame:
    """Per key, ``first_s`` and ``last_s`` of its uptime and ``steps``: by how much hourly uptime changes at an hour.

    An interval that covers many hours adds four steps, not a row per hour: its
    part of the first hour, the full hours up to the last, and its part of that.
    Adding up the steps gives the uptime seconds of every hour since 1970.
    """
    s, e = F.col("merged_start_s"), F.col("merged_end_s")
    first, last = F.floor(s / HOUR_S), F.floor(e / HOUR_S)
    head = F.least(e, (first + 1) * HOUR_S) - s
    tail = F.when(last > first, e - last * HOUR_S).otherwise(0.0)
    full = F.when(last > first, F.lit(float(HOUR_S))).otherwise(0.0)
    steps = F.array(
        F.struct(first.alias("hour"), head.alias("step")),
        F.struct((first + 1).alias("hour"), (full - head).alias("step")),
        F.struct(F.greatest(last, first + 1).alias("hour"), (tail - full).alias("step")),
        F.struct((F.greatest(last, first + 1) + 1).alias("hour"), (-tail).alias("step")),
    )
    rows = merged.where(e > s).select(*keys, "merged_start_s", "merged_end_s", F.explode(steps).alias("x"))
    hours = rows.groupBy(*keys, "x.hour").agg(F.sum("x.step").alias("step"), F.min("merged_start_s").alias("s"), F.max("merged_end_s").alias("e"))
    return hours.groupBy(*keys).agg(F.min("s").alias("first_s"), F.max("e").alias("last_s"), F.collect_list(F.struct("hour", "step")).alias("steps"))


def one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as Python values, of which only one row's exist at a time."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def hourly_uptime(steps: list[dict], first_hour: int, n: int) -> np.ndarray:
    """Uptime seconds of ``n`` hours from ``first_hour`` on, from the steps of :func:`hourly_steps`."""
    change = np.zeros(n + 2)
    np.add.at(change, [min(x["hour"] - first_hour, n + 1) for x in steps], [x["step"] for x in steps])
    return np.clip(np.cumsum(change)[:n], 0, HOUR_S)


def rhythm_strength(power: np.ndarray, k: int, weeks: int) -> float | None:
    """Power at ``k`` cycles against the mean around it, multiples of the weekly cycle left out."""
    j = np.arange(-(-k // 2), 2 * k + 1)
    around = power[j[j % weeks != 0]]
    return float((power[k] + 1) / (around.mean() + 1)) if len(around) else None


def machine_uptime_rhythm(merged: DataFrame) -> DataFrame:
    """How strongly each machine's uptime follows a daily and a weekly rhythm.

    The spectrum of its hourly uptime over whole weeks, from Monday 00:00 UTC, is
    compared at one cycle a day and one a week with the frequencies around them.
    Uptime without rhythm gives strengths around 1.  A strength is null where there
    are no frequencies to compare with, as for a single week.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in one_by_one(batch):
                first = (int(r["first_s"] // HOUR_S) - MONDAY_HOUR) // WEEK_HOURS
                last = -int(-(r["last_s"] / HOUR_S - MONDAY_HOUR) // WEEK_HOURS)
                weeks = max(last - first, 1)
                uptime = hourly_uptime(r["steps"], first * WEEK_HOURS + MONDAY_HOUR, weeks * WEEK_HOURS)
                power = np.abs(np.fft.rfft(uptime)) ** 2
                rows.append((r["node_id"], weeks, rhythm_strength(power, 7 * weeks, weeks), rhythm_strength(power, weeks, weeks)))
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["node_id", "weeks", "daily_strength", "weekly_strength"])

    return hourly_steps(merged).mapInArrow(measure, "node_id long, weeks long, daily_strength double, weekly_strength double")


def best_cuts(x: np.ndarray, penalty: float, tie: float = 1e-9) -> list[int]:
    """Starts of the segments with the smallest sum of penalties and squared deviations from segment means.

    Ties go to fewer segments, then to the earlier first cut, then the next.  Works
    from the end: the best cut of a rest of the series builds on shorter rests.  An
    end that is worse than a cut right here by its deviations alone can never
    become best for a longer rest and is dropped.
    """
    n = len(x)
    total, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    best, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        cost = np.maximum(spread, 0) + best[ends]
        least = cost.min()
        tied = ends[cost <= least + tie]
        tied = tied[count[tied] == count[tied].min()]
        best[i], following[i], count[i] = least + penalty, tied.min(), count[tied[0]] + 1
        ends = np.append(ends[cost <= best[i] + tie], i)
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def uptime_change_points(daily: DataFrame, penalty: float = 0.5) -> DataFrame:
    """The periods between lasting changes of each machine's daily uptime.

    ``daily`` has node_id, day and uptime_s; days without a row inside a machine's
    series count as 0.  A new period must lower the squared deviations from the
    periods' mean shares by more than ``penalty``.  Columns: node_id, first_day,
    last_day (inclusive), days, mean_share.
    """
    series = daily.groupBy("node_id").agg(F.collect_list(F.struct(F.unix_date("day").alias("day"), "uptime_s")).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in one_by_one(batch):
                day = np.array([d["day"] for d in r["days"]])
                share = np.zeros(day.max() - day.min() + 1)
                share[day - day.min()] = [d["uptime_s"] / SECONDS_PER_DAY for d in r["days"]]
                starts = best_cuts(share, penalty)
                for a, b in zip(starts, [*starts[1:], len(share)]):
                    rows.append((r["node_id"], int(day.min()) + a, int(day.min()) + b - 1, b - a, float(share[a:b].mean())))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            columns[1:3] = [c.cast(pa.date32()) for c in columns[1:3]]
            yield pa.RecordBatch.from_arrays(columns, names=["node_id", "first_day", "last_day", "days", "mean_share"])

    return series.mapInArrow(cut, "node_id long, first_day date, last_day date, days long, mean_share double")
