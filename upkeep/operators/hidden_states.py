"""A hidden-state model of availability, fitted per platform by expectation-maximization.

Each machine's events, in time order, are seen as coming from a hidden state that
changes from one event to the next.  A state says how likely an event is an up
interval and how long up and down intervals last (log-normal).  An iteration sends
the current parameters, a few numbers per platform, to all sequences; tasks run the
forward and backward passes and return expected counts, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import event_dedup, numbered_per_node

STATES = 2
#: Longer sequences are fitted in parts of this many events, so no task holds a whole busy machine.
PART_EVENTS = 500
MIN_SPREAD = 0.05
MAX_ITERATIONS = 200
TOLERANCE = 1e-5


class Model(NamedTuple):
    """Start and transition probabilities, chance of an up event, and mean and spread of log lengths by state and type."""

    start: np.ndarray
    change: np.ndarray
    up: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def event_sequences(events: DataFrame) -> DataFrame:
    """``platform_id``, ``types`` and ``lengths`` (log seconds, 1 at least) of each machine's closed events in time order."""
    closed = events.where(F.col("event_type").isin(0, 1) & (F.col("end_s") >= F.col("start_s")))
    numbered = numbered_per_node(event_dedup(closed).select("event_id", "node_id", "platform_id", "event_type", "start_s", "end_s"))
    length = F.log(F.greatest(F.col("end_s") - F.col("start_s"), F.lit(1.0)))
    part = F.floor((F.col("seq") - 1) / PART_EVENTS)
    ordered = F.sort_array(F.collect_list(F.struct("seq", F.col("event_type").alias("type"), length.alias("length")))).alias("x")
    return numbered.groupBy("platform_id", "node_id", part.alias("part")).agg(ordered).select("platform_id", F.col("x.type").alias("types"), F.col("x.length").alias("lengths"))


def expected_counts(model: Model, types: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float]:
    """Forward and backward passes over sequences, one per row, of ``sizes`` events.

    Returns, per state, expected starts, changes to each state, and for down and up
    events their number, sum and sum of squares of log lengths; and the log-likelihood.
    """
    n, longest = types.shape
    k = len(model.start)
    seen = np.arange(longest) < sizes[:, None]
    z = (lengths[:, :, None] - model.mean.T[types]) / model.spread.T[types]
    log_p = -0.5 * z * z - np.log(model.spread.T[types]) + np.log(np.where(types[:, :, None] == 1, model.up, 1 - model.up))
    peak = log_p.max(axis=2)
    p = np.where(seen[:, :, None], np.exp(log_p - peak[:, :, None]), 1.0)

    forward, scale = np.empty((n, longest, k)), np.empty((n, longest))
    belief = np.broadcast_to(model.start, (n, k))
    for t in range(longest):
        here = belief * p[:, t]
        scale[:, t] = here.sum(axis=1)
        forward[:, t] = here / scale[:, t, None]
        belief = forward[:, t] @ model.change
    backward = np.ones((n, longest, k))
    changes = np.zeros((k, k))
    for t in range(longest - 2, -1, -1):
        after = p[:, t + 1] * backward[:, t + 1] / scale[:, t + 1, None]
        after[~seen[:, t + 1]] = 0
        changes += model.change * (forward[:, t].T @ after)
        backward[:, t] = np.where(seen[:, t + 1, None], after @ model.change.T, 1.0)
    weight = forward * backward * seen[:, :, None]
    stats = [weight[:, 0].sum(axis=0)[:, None], changes]
    for kind in (0, 1):
        w = weight * (types == kind)[:, :, None]
        stats += [np.stack([w.sum((0, 1)), (w * lengths[:, :, None]).sum((0, 1)), (w * lengths[:, :, None] ** 2).sum((0, 1))], axis=1)]
    return np.concatenate(stats, axis=1), float(((np.log(scale) + peak) * seen).sum() - 0.5 * np.log(2 * np.pi) * sizes.sum())


def next_model(stats: np.ndarray) -> Model:
    """The most likely parameters for expected counts; a little weight everywhere keeps probabilities above zero."""
    k = len(stats)
    small = 1e-9
    start = stats[:, 0] + small
    change = stats[:, 1 : 1 + k] + small
    down, up = stats[:, 1 + k : 4 + k], stats[:, 4 + k :]
    n = np.stack([down[:, 0], up[:, 0]], axis=1) + small
    mean = np.stack([down[:, 1], up[:, 1]], axis=1) / n
    spread = np.sqrt(np.maximum(np.stack([down[:, 2], up[:, 2]], axis=1) / n - mean**2, MIN_SPREAD**2))
    return Model(start / start.sum(), change / change.sum(axis=1, keepdims=True), n[:, 1] / n.sum(axis=1), mean, spread)


def first_model(row, states: int) -> Model:
    """States that start apart: from short to long intervals around the platform's mean."""
    offsets = np.linspace(-1, 1, states)[:, None] if states > 1 else np.zeros((1, 1))
    mean = np.array([row.mean_0 or 0.0, row.mean_1 or 0.0])
    spread = np.maximum(np.array([row.spread_0 or 1.0, row.spread_1 or 1.0]), MIN_SPREAD)
    stay = np.full((states, states), 0.2 / max(states - 1, 1)) + np.eye(states) * (0.8 - 0.2 / max(states - 1, 1))
    up = min(max(row.up, 0.01), 0.99)
    return Model(np.full(states, 1 / states), stay / stay.sum(axis=1, keepdims=True), np.full(states, up), mean + offsets * spread, np.tile(spread, (states, 1)))


def _iterate(sequences: DataFrame, models: dict[int, Model]) -> dict[int, tuple[np.ndarray, float]]:
    """Expected counts and log-likelihood per platform over all its sequences."""
    some = next(iter(models.values()))
    width = 7 + len(some.start)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            platform = np.asarray(batch["platform_id"])
            sizes = np.diff(np.asarray(batch["types"].offsets))
            flat = [np.asarray(batch[c].flatten()) for c in ("types", "lengths")]
            begins = np.append(0, np.cumsum(sizes))
            # Sequences of similar length share a block, so little of it is padding.
            order = np.lexsort((sizes, platform))
            for p, model in models.items():
                rows = order[platform[order] == p]
                for a in range(0, len(rows), 256):
                    block = rows[a : a + 256]
                    place = np.arange(sizes[block].max())
                    at = np.minimum(begins[block][:, None] + place, len(flat[0]) - 1)
                    stats, fit = expected_counts(model, flat[0][at], flat[1][at], sizes[block])
                    sums[p] = sums.get(p, 0) + np.append(stats.ravel(), fit)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], names=["platform_id", "stats"])

    parts = sequences.where(F.col("platform_id").isin(list(models))).mapInArrow(count, "platform_id int, stats array<double>")
    n = width * len(some.start) + 1
    summed = parts.groupBy("platform_id").agg(F.array(*[F.sum(F.get("stats", F.lit(i))) for i in range(n)]).alias("stats"))
    return {r.platform_id: (np.array(r.stats[:-1]).reshape(len(some.start), width), r.stats[-1]) for r in summed.collect()}


def availability_hmm_fit(events: DataFrame, states: int = STATES) -> DataFrame:
    """Hidden states of machine availability per platform.

    One row per platform and state, states by the typical length of their up intervals:
    ``start_share`` of sequences that begin in it, ``next_state`` probabilities,
    ``up_share`` of its events, median ``up_s`` and ``down_s`` with the spreads of
    their logarithms, and the platform's ``log_likelihood`` per event and ``iterations``.
    Fitting stops when an iteration gains less than ``TOLERANCE`` per event; the
    likelihood never falls.  Open events and events of other types are left out; a
    platform without events has no row.
    """
    sequences = event_sequences(events).persist(StorageLevel.MEMORY_AND_DISK)
    spark = events.sparkSession
    try:
        each = sequences.select("platform_id", F.explode(F.arrays_zip("types", "lengths")).alias("x")).select("platform_id", "x.*")
        of = {k: F.when(F.col("types") == k, F.col("lengths")) for k in (0, 1)}
        first = each.groupBy("platform_id").agg(
            F.count("*").alias("n"), F.avg("types").alias("up"), *[F.avg(of[k]).alias(f"mean_{k}") for k in of], *[F.stddev_pop(of[k]).alias(f"spread_{k}") for k in of]
        )
        starts = {r.platform_id: r for r in first.collect()}
        active = {p: first_model(r, states) for p, r in starts.items()}
        done: dict[int, tuple[Model, float, int]] = {}
        fits: dict[int, float] = {}
        for i in range(1, MAX_ITERATIONS + 1):
            if not active:
                break
            for p, (stats, fit) in _iterate(sequences, active).items():
                fit /= starts[p].n
                if i == MAX_ITERATIONS or fit - fits.get(p, -np.inf) < TOLERANCE:
                    done[p] = (active.pop(p), fit, i)
                else:
                    active[p], fits[p] = next_model(stats), fit
    finally:
        sequences.unpersist()
    rows = []
    for p, (m, fit, i) in sorted(done.items()):
        order = np.argsort(m.mean[:, 1], kind="stable")
        for state, s in enumerate(order):
            lengths = [float(x) for x in (np.exp(m.mean[s, 1]), m.spread[s, 1], np.exp(m.mean[s, 0]), m.spread[s, 0])]
            rows.append((p, state, float(m.start[s]), m.change[s, order].tolist(), float(m.up[s]), *lengths, float(fit), i))
    schema = "platform_id int, state int, start_share double, next_state array<double>, up_share double, up_s double, up_spread double, down_s double, down_spread double, log_likelihood double, iterations int"
    return spark.createDataFrame(rows, schema)
