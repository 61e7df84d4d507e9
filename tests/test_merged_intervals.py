"""Merged intervals equal a plain sweep, however the intervals lie across buckets."""

from __future__ import annotations

import random

from upkeep.operators import intervals as iv


def plain_merge(rows):
    out = []
    for node in sorted({r[0] for r in rows}):
        previous, current = None, None
        for _, _, start, end in sorted({r for r in rows if r[0] == node}, key=lambda r: r[2]):
            if current and start <= current[1]:
                current = (current[0], max(current[1], end), current[2] + 1)
                continue
            if current:
                out.append((node, *current, previous))
                previous = current[1]
            current = (start, end, 1)
        out.append((node, *current, previous))
    return sorted(out, key=lambda r: r[:2])


def test_intervals_within_and_across_buckets(spark):
    pick = random.Random(5)
    rows = []
    for event in range(900):
        start = float(pick.randrange(3000))
        length = pick.choice([0, 1, 2, 3, 9, 9, 40, 250 if event % 40 == 0 else 4])
        rows.append((event % 6, event, start, start + length))
    rows += rows[::7]  # copies count once
    rows += [(7, 1000, 0.0, 5000.0), *((7, 1001 + i, 10.0 * i, 10.0 * i + 1) for i in range(300))]
    up = spark.createDataFrame(rows, "node_id long, event_id long, start_s double, end_s double")
    for bucket_s in (7.0, 100.0, 1e6):
        found = iv.merged_intervals(up, bucket_s=bucket_s)
        got = found.select("node_id", "merged_start_s", "merged_end_s", "pieces", "previous_end_s").collect()
        assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == plain_merge(rows)


def test_no_intervals(spark):
    up = spark.createDataFrame([], "node_id long, event_id long, start_s double, end_s double")
    assert iv.merged_intervals(up).count() == 0
