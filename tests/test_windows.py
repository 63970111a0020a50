"""Event-time windows, the window function path and late-data replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans.ticks import (
    WINDOW_SUMMARY_SCHEMA, apply_to_windows, mark_late_ticks, summarize_window, tick_windows,
)
from eventide.streaming.replay import with_batch_watermark

T = 1586489566000


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [("01", T + 1000 * i) for i in range(8)]
    return spark.createDataFrame(rows, "key string, ts long")


def test_tumbling_windows(ticks):
    got = sorted(tuple(r) for r in tick_windows(ticks).collect())
    assert got == [
        ("01", 1586489564000, 1586489568000, 2, 1586489566000, 1586489567000),
        ("01", 1586489568000, 1586489572000, 4, 1586489568000, 1586489571000),
        ("01", 1586489572000, 1586489576000, 2, 1586489572000, 1586489573000),
    ]


def test_window_function_sees_whole_windows(ticks):
    out = apply_to_windows(ticks, summarize_window, WINDOW_SUMMARY_SCHEMA).collect()
    got = sorted((r.window_start, r["count"], r.first_ts, r.last_ts, r.max_gap_ms) for r in out)
    assert got == [(1586489564000, 2, 1586489566000, 1586489567000, 1000),
                   (1586489568000, 4, 1586489568000, 1586489571000, 1000),
                   (1586489572000, 2, 1586489572000, 1586489573000, 1000)]


def test_late_lines_against_fixed_batches(spark):
    """Batches [1, 13], [14], [2, 9, 15] (seconds) with 4 s windows and a
    3 s delay: 2 falls in the closed window [0, 4) and is dropped; 9 is
    behind the watermark but its window [8, 12) is still open, so it counts."""
    rows = [(i, f"k,{s * 1000}", b) for i, (s, b) in enumerate(
        [(1, 0), (13, 0), (14, 1), (2, 2), (9, 2), (15, 2)])]
    lines = spark.createDataFrame(rows, "line_id long, line string, minute long").withColumn(
        "arrival_time", F.timestamp_seconds(F.col("minute") * 60)).drop("minute")
    marked = {r.ts // 1000: (r.dropped, r.watermark) for r in mark_late_ticks(lines).collect()}
    assert marked[2] == (True, 11000)
    assert marked[9] == (False, 11000)
    assert not any(d for s, (d, _) in marked.items() if s != 2)


def test_batch_watermark_skips_batches_without_times(spark):
    df = spark.createDataFrame([(0, 10), (1, None), (2, 5)], "b long, ts long")
    got = {r.b: r.watermark for r in
           with_batch_watermark(df, F.col("b"), F.col("ts"), 3).collect()}
    assert got == {0: None, 1: 7, 2: 7}
