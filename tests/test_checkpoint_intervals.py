"""The best interval between saves equals a trial of every whole second."""

from __future__ import annotations

import random

from upkeep.operators.checkpoints import best_checkpoint_interval

MERGED = "platform_id int, node_id long, merged_start_s double, merged_end_s double"


def plain_best(lengths, cost_s):
    kept = {c: c * sum(n // (c + cost_s) for n in lengths) for c in range(1, max(lengths) + 1)} if max(lengths) else {}
    best = max(kept, key=lambda c: (kept[c], -c), default=None)
    return (best, kept[best]) if best and kept[best] else (None, 0)


def test_every_interval_competes(spark):
    pick = random.Random(8)
    lengths = {
        1: [int(pick.expovariate(1 / 900)) for _ in range(300)],
        2: [pick.randrange(4000) for _ in range(40)],
        3: [70],
        4: [60, 12, 0],  # too short to save anything
        5: [610, 610, 1220],  # many intervals come close
        6: [0],
    }
    rows = [(p, i, 100.7, 100.2 + n + 0.5) for p, all_of in lengths.items() for i, n in enumerate(all_of)]
    found = best_checkpoint_interval(spark.createDataFrame(rows, MERGED), cost_s=60).collect()
    expected = {p: (sum(all_of), *plain_best(all_of, 60)) for p, all_of in lengths.items()}
    assert {r.platform_id: (r.up_time_s, r.interval_s, r.kept_s) for r in found} == expected


def test_no_up_periods(spark):
    assert best_checkpoint_interval(spark.createDataFrame([], MERGED)).count() == 0
