"""Pattern plans on the example inputs of the original jobs, boundary cases
and a brute-force model of the n-or-more rule."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.ordered import Ordering
from eventide.operators.patterns import (
    followed_by, match_select, next_pattern, nth_qualifying, times_or_more,
)
from eventide.operators.rules import rules_in_force

T0 = 1597905234000
O = Ordering(["id"], ["ts", "seq"])


def at(n):
    return T0 + 1000 * n


def _df(spark, rows, schema="id long, state string, ts long"):
    rows = [(*r, i) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, schema + ", seq long")


def test_consecutive_failures(spark):
    rows = [(1, "fail", at(0)), (1, "success", at(1)), (2, "fail", at(2)), (2, "fail", at(3)),
            (2, "fail", at(4)), (3, "fail", at(5)), (3, "success", at(6))]
    fail = F.col("state") == "fail"
    got = next_pattern(_df(spark, rows), O, fail, fail, 5000, "ts", ["ts"]).collect()
    assert sorted((r.id, r.ts, r.next_ts) for r in got) == [(2, at(2), at(3)), (2, at(3), at(4))]


@pytest.mark.parametrize("rows,expected", [
    ([(1, "fail", 0), (1, "fail", 5000)], 0),                      # limit is strict
    ([(1, "fail", 0), (1, "success", 1), (1, "fail", 2)], 0),      # any event breaks it
    ([(1, "fail", 0), (1, None, 1), (1, "fail", 2)], 0),           # also a null state
    ([(1, "fail", 0), (1, "fail", 0), (1, "fail", 0)], 2),         # ties by arrival
])
def test_next_boundaries(spark, rows, expected):
    fail = F.col("state") == "fail"
    assert next_pattern(_df(spark, rows), O, fail, fail, 5000, "ts", ["ts"]).count() == expected


def test_unpaid_orders(spark):
    rows = [(1, "create", at(0)), (1, "pay", at(1)), (2, "create", at(2)), (2, "pay", at(3)),
            (3, "create", at(5))]
    out = followed_by(_df(spark, rows), O, F.col("state") == "create", F.col("state") == "pay",
                      600_000, "ts", ["ts"], prefix="pay_").collect()
    got = sorted((r.id, r.status, r.timeout_ts) for r in out)
    assert got == [(1, "matched", None), (2, "matched", None), (3, "timeout", at(605))]


def test_one_pay_completes_several_creates(spark):
    rows = [(1, "create", 0), (1, "create", 1000), (1, "pay", 2000), (1, "pay", 3000)]
    out = followed_by(_df(spark, rows), O, F.col("state") == "create", F.col("state") == "pay",
                      600_000, "ts", ["ts"], prefix="pay_").collect()
    assert sorted((r.ts, r.pay_ts) for r in out) == [(0, 2000), (1000, 2000)]


def test_pay_exactly_at_limit_times_out(spark):
    rows = [(1, "create", 0), (1, "pay", 600_000)]
    out = followed_by(_df(spark, rows), O, F.col("state") == "create", F.col("state") == "pay",
                      600_000, "ts", ["ts"], prefix="pay_").collect()
    assert [r.status for r in out] == ["timeout"]


PAY_SCHEMA = "id long, money double, ts long"


def test_five_or_more_payments(spark):
    rows = [(100, float(m), at(i)) for i, m in enumerate([0, 100, 200, 300, 400, 500])]
    rows += [(101, 0.0, at(6)), (101, 100.0, at(7))]
    df = _df(spark, rows, PAY_SCHEMA)
    out = times_or_more(df, O, F.col("money") > 0, 5, 86_400_000, "ts").collect()
    assert [(r.id, r.ts, r.window_events, r.matches, r.last_ts) for r in out] == [
        (100, at(1), 5, 1, at(5))]
    short = nth_qualifying(df, O, F.col("money") > 0, 5, 86_400_000, "ts", ["ts"]).collect()
    assert [(r.ts, r.end_ts) for r in short] == [(at(1), at(5))]


def test_six_qualifying_give_three_matches(spark):
    rows = [(1, 1.0, i) for i in range(6)]
    out = times_or_more(_df(spark, rows, PAY_SCHEMA), O, F.col("money") > 0, 5, 1000, "ts")
    assert out.agg(F.sum("matches")).first()[0] == 3


def test_times_or_more_against_model(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, -1.0, 0.0, 1.0, 2.0]),
             rnd.randint(0, 300)) for _ in range(600)]
    df = _df(spark, rows, PAY_SCHEMA)
    for width in (1, 50, 10_000):
        o = Ordering(["id"], ["ts", "seq"], width_ms=width)
        got = {r.seq: (r.window_events, r.last_ts) for r in
               times_or_more(df, o, F.col("money") > 0, 5, 40, "ts").collect()}
        want = {}
        q = sorted([(r[0], r[2], i) for i, r in enumerate(rows) if (r[1] or 0) > 0])
        for j, (k, ts, seq) in enumerate(q):
            ends = [x for x in q[j:] if x[0] == k and x[1] - ts < 40]
            if len(ends) >= 5:
                want[seq] = (len(ends), ends[-1][1])
        assert got == want


def test_nth_qualifying_against_model(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, -1.0, 0.0, 1.0, 2.0]),
             rnd.randint(0, 300)) for _ in range(600)]
    df = _df(spark, rows, PAY_SCHEMA)
    q = sorted([(r[0], r[2], i) for i, r in enumerate(rows) if (r[1] or 0) > 0])
    for n in (1, 2, 5):
        want = {}
        for j, (k, ts, seq) in enumerate(q):
            later = [x for x in q[j:] if x[0] == k]
            if len(later) >= n and later[n - 1][1] - ts < 40:
                want[seq] = (later[n - 1][2], later[n - 1][1])
        for width in (1, 50, 10_000):
            o = Ordering(["id"], ["ts", "seq"], width_ms=width)
            got = {r.seq: (r.end_seq, r.end_ts) for r in
                   nth_qualifying(df, o, F.col("money") > 0, n, 40, "ts", ["seq"]).collect()}
            assert got == want, (n, width)


def test_match_select_binds_steps(spark):
    rows = [(2, "fail", at(2)), (2, "fail", at(3))]
    fail = F.col("state") == "fail"
    out = match_select(_df(spark, rows), O, [("first", fail), ("second", fail)], 5000, "ts",
                       ["seq", "state", "ts"]).collect()
    assert len(out) == 1
    assert [e.seq for e in out[0]["first"]] == [0] and [e.seq for e in out[0]["second"]] == [1]


@pytest.mark.parametrize("contiguity,steps,width", [
    ("followed_by", "ab", 50), ("followed_by", "abc", 1), ("followed_by", "abca", 30),
    ("followed_by", "aabbc", 10_000), ("followed_by", "abcab", 7), ("next", "ab", 20), ("next", "aab", 1),
    ("next", "abab", 10_000)])
def test_chains_against_model(spark, contiguity, steps, width):
    rnd = random.Random(len(steps))
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["a", "b", "b" if contiguity == "next" else "c", "a", None]),
             rnd.randint(0, 300)) for _ in range(400)]
    named = [(f"s{i}", F.col("state") == state) for i, state in enumerate(steps)]
    found = match_select(_df(spark, rows), Ordering(["id"], ["ts", "seq"], width_ms=width), named, 40, "ts",
                         ["seq", "state"], contiguity).collect()
    got = {r.seq: ([r[name][0].seq for name, _ in named], r.match_start, r.match_end) for r in found}
    expected = {}
    for key in (1, 2, 3):
        events = sorted((ts, seq, state) for seq, (k, state, ts) in enumerate(rows) if k == key)
        for start, (ts, seq, state) in enumerate(events):
            chain, at = [], start
            for wanted in steps:
                if contiguity == "followed_by" and chain:
                    at = next((k for k in range(at, len(events)) if events[k][2] == wanted), len(events))
                if at >= len(events) or events[at][2] != wanted:
                    break
                chain.append(events[at])
                at += 1
            if len(chain) == len(steps) and chain[-1][0] - ts < 40:
                expected[seq] = ([e[1] for e in chain], ts, chain[-1][0])
    assert got == expected and expected


def test_rule_in_force(spark):
    actions = [(1001, "login", 1), (1003, "pay", 2), (1002, "car", 3), (1001, "logout", 4),
               (1003, "car", 5), (1002, "logout", 6)]
    ev = spark.createDataFrame(actions, "user_id long, action string, ts long")
    rules = spark.createDataFrame([(1, "login", "logout", 0), (2, "car", "logout", 5)],
                                  "rule_id long, first_action string, second_action string, "
                                  "valid_from long")
    got = sorted((r.ts, r.rule_id) for r in rules_in_force(ev, rules, "ts").collect())
    assert got == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2)]


def test_rule_in_force_against_model(spark):
    rnd = random.Random(21)
    rules = [(i, f"a{i}", f"b{i}", rnd.randint(0, 50) * 3_600_000 + rnd.choice([0, 7]))
             for i in range(1, 12)]
    events = [(rnd.randint(-3_600_000, 60 * 3_600_000),) for _ in range(300)]
    ev = spark.createDataFrame(events, "ts long")
    rt = spark.createDataFrame(rules, "rule_id long, first_action string, "
                                      "second_action string, valid_from long")

    def model(ts):
        live = [r for r in sorted(rules, key=lambda r: (r[3], r[0])) if r[3] <= ts]
        return live[-1][0] if live else None

    want = sorted((t, model(t)) for (t,) in events if model(t) is not None)
    got = sorted((r.ts, r.rule_id) for r in rules_in_force(ev, rt, "ts").collect())
    assert got == want
