"""Count windows of any size and slide against a plain model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import count_windows as windows
from eventide.plans.actions import last_actions
from eventide.plans.ticks import tick_gaps

SHAPES = [(3, 2), (1, 1), (4, 4), (6, 4), (2, 7), (5, 1), (12, 18)]


@pytest.fixture(scope="module")
def ticks():
    pick = random.Random(6)
    return [(pick.choice(["a", "a", "a", "b", "c"]), pick.randrange(0, 400_000, 50), k) for k in range(500)] + [
        ("single", 5, 900)]


@pytest.mark.parametrize("block_runs", [1000, 1])
@pytest.mark.parametrize("size,slide", SHAPES)
def test_tick_gaps_equal_model(spark, monkeypatch, ticks, size, slide, block_runs):
    monkeypatch.setattr(windows.count_windows, "__defaults__", (block_runs,))
    found = tick_gaps(spark.createDataFrame(ticks, "key string, ts long, line_id long"), size, slide)
    expected = []
    for key in {key for key, _, _ in ticks}:
        ordered = sorted((ts, line_id) for k, ts, line_id in ticks if k == key)
        for end in range(slide, len(ordered) + 1, slide):
            times = [ts for ts, _ in ordered[max(0, end - size):end]]
            gaps = [b - a for a, b in zip(times, times[1:])]
            expected.append((key, end // slide, ordered[end - 1][1], len(times), times[0], times[-1],
                             max(gaps, default=None), sum(gaps) / len(gaps) if gaps else None))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("size,slide", SHAPES[:4])
def test_last_actions_equal_model(spark, ticks, size, slide):
    users = {"a": 1, "b": 2, "c": 3, "single": 4}
    rows = [(line_id, users[key], ts, random.Random(ts).choice(["pay", None])) for key, ts, line_id in ticks]
    found = last_actions(spark.createDataFrame(rows, "event_seq long, user_id long, ts long, action string"),
                         size, slide)
    expected = []
    for user in users.values():
        ordered = sorted((ts, seq, action) for seq, u, ts, action in rows if u == user)
        for end in range(slide, len(ordered) + 1, slide):
            texts = [f"{action or 'null'}..{ts}" for ts, _, action in ordered[max(0, end - size):end]]
            expected.append((user, end // slide, ordered[end - 1][1], "".join(texts)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_runs_are_summed_up_before_windows(spark):
    rows = spark.range(1, 101).select(F.lit("k").alias("key"), F.col("id").alias("pos"))
    found = windows.count_windows(rows, ["key"], "pos", 40, 20, {"n": F.count(F.lit(1))})
    assert {r.window_no: [x.n for x in r.runs] for r in found.collect()} == {
        1: [20], 2: [20, 20], 3: [20, 20], 4: [20, 20], 5: [20, 20]}
