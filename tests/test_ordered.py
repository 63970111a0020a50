"""Balanced ordered scans against a plain Python model.

Random events with tied times and a dominant key, scanned with block widths
from one millisecond (almost every row its own block, so nearly every answer
crosses a block boundary) to wider than the whole time range (one block).
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.ordered import (
    Ordering, number_rows, prefix_sums, sessions, with_next, with_next_where, with_previous,
)


def _events(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = 7 if rnd.random() < 0.4 else rnd.randint(1, 6)
        ts = rnd.randint(0, 60) * rnd.choice([1, 5, 100])
        kind = rnd.choice(["a", "b", "c", None])
        value = rnd.choice([None, rnd.randint(-5, 9)])
        rows.append((seq, key, ts, kind, value))
    rnd.shuffle(rows)
    return rows


def _by_key(rows):
    keys = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        keys.setdefault(r[1], []).append(r)
    return keys


WIDTHS = [1, 7, 10_000_000]


@pytest.fixture(scope="module")
def events(spark):
    rows = _events(11)
    df = spark.createDataFrame(rows, "seq long, k long, ts long, kind string, v long")
    return rows, df


@pytest.mark.parametrize("width", WIDTHS)
def test_prefix_sums_and_numbering(events, width):
    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    got = {r.seq: (r.pos, r.total) for r in
           prefix_sums(number_rows(df, o), o, {"total": F.col("v")}).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        total = 0
        for i, r in enumerate(key_rows, start=1):
            total += r[4] or 0
            want[r[0]] = (i, total)
    assert got == want


@pytest.mark.parametrize("width", WIDTHS)
def test_next_and_previous(events, width):
    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    nxt = {r.seq: (r.next_seq, r.next_kind) for r in
           with_next(df, o, ["seq", "kind"]).collect()}
    prv = {r.seq: (r.prev_seq, r.prev_kind) for r in
           with_previous(df, o, ["seq", "kind"]).collect()}
    want_n, want_p = {}, {}
    for key_rows in _by_key(rows).values():
        for i, r in enumerate(key_rows):
            n = key_rows[i + 1] if i + 1 < len(key_rows) else None
            p = key_rows[i - 1] if i > 0 else None
            want_n[r[0]] = (n[0], n[3]) if n else (None, None)
            want_p[r[0]] = (p[0], p[3]) if p else (None, None)
    assert nxt == want_n
    assert prv == want_p


@pytest.mark.parametrize("width", WIDTHS)
def test_next_where(events, width):
    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    got = {r.seq: r.b_seq for r in
           with_next_where(df, o, F.col("kind") == "b", ["seq"], prefix="b_").collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        for i, r in enumerate(key_rows):
            later = [x for x in key_rows[i + 1:] if x[3] == "b"]
            want[r[0]] = later[0][0] if later else None
    assert got == want


@pytest.mark.parametrize("width", WIDTHS)
def test_sessions(events, width):
    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    got = {r.seq: r.session_no for r in sessions(df, o, "ts", 5).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        no, prev = 0, None
        for r in key_rows:
            if prev is None or r[2] - prev > 5:
                no += 1
            want[r[0]] = no
            prev = r[2]
    assert got == want


def test_hot_key_spreads_over_blocks(spark):
    """A scan of one dominant key is not planned as one window partition:
    the row-level window is partitioned by key and block."""
    df = spark.range(0, 5000).select(F.lit(1).alias("k"), (F.col("id") * 1000).alias("ts"),
                                     F.col("id").alias("seq"))
    out = number_rows(df, Ordering(["k"], ["ts", "seq"]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_blk" in plan
    assert sorted(r.pos for r in out.collect()) == list(range(1, 5001))


@pytest.mark.parametrize("width", WIDTHS)
def test_previous_rows_and_positions(events, width):
    from eventide.operators.ordered import with_previous_rows

    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    got = {r.seq: (r.pos, r.prev1_seq, r.prev2_seq, r.prev3_kind) for r in
           with_previous_rows(df, o, ["seq", "kind"], 3).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        for i, r in enumerate(key_rows):
            def back(j, field):
                return key_rows[i - j][field] if i - j >= 0 else None
            want[r[0]] = (i + 1, back(1, 0), back(2, 0), back(3, 3))
    assert got == want


@pytest.mark.parametrize("width", WIDTHS)
def test_session_start_flags(events, width):
    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    out = sessions(df, o, "ts", 5).collect()
    firsts = {}
    for r in sorted(out, key=lambda r: (r.k, r.ts, r.seq)):
        firsts.setdefault((r.k, r.session_no), r.seq)
    assert {r.seq for r in out if r.session_no_start} == set(firsts.values())


@pytest.mark.parametrize("width", [1, 2, 10_000])
def test_null_order_values_sort_first(spark, width):
    # A row with no time is kept and comes first in its key, as nulls do in
    # an ascending order.
    df = spark.createDataFrame([(1, None, 0), (1, 5, 1), (1, 3, 2), (2, None, 3), (2, 7, 4)],
                               "id long, ts long, seq long")
    o = Ordering(["id"], ["ts", "seq"], width_ms=width)
    assert {r.seq: r.pos for r in number_rows(df, o).collect()} == {0: 1, 2: 2, 1: 3,
                                                                      3: 1, 4: 2}
    nxt = {r.seq: r.next_seq for r in with_next(df, o, ["seq"]).collect()}
    assert nxt == {0: 2, 2: 1, 1: None, 3: 4, 4: None}
    prev = {r.seq: r.prev_seq for r in with_previous(df, o, ["seq"]).collect()}
    assert prev == {0: None, 2: 0, 1: 2, 3: None, 4: 3}


def test_neighbour_scan_reads_its_input_once(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.createDataFrame([(i % 3, i * 7, i, "x") for i in range(300)],
                          "id long, ts long, seq long, tag string").write.parquet(path)
    df = spark.read.parquet(path).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    out = with_next(df, Ordering(["id"], ["ts", "seq"], width_ms=50), ["seq"])
    out.collect()
    # the block summaries read the rows' shuffle instead of a second scan
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("width", WIDTHS)
def test_key_totals_and_running_maxima(events, width):
    rows, df = events
    o = Ordering(["k"], ["ts", "seq"], width_ms=width)
    out = prefix_sums(df, o, {"total": F.col("v")}, maxes={"top": F.col("v")},
                      key_totals=True)
    got = {r.seq: (r.total_total, r.top) for r in out.collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        whole = sum(r[4] or 0 for r in key_rows)
        top = None
        for r in key_rows:
            if r[4] is not None:
                top = r[4] if top is None else max(top, r[4])
            want[r[0]] = (whole, top)
    assert got == want
