"""Alerts and reports on rows written by hand, and against plain models."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from eventide.plans import actions, payments, signins, text

DAY = 86_400_000
LOGINS = "event_seq long, user_id long, state string, ts long, source_ip string"
ACTIONS = "event_seq long, user_id long, action string, ts long"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_account_takeover(spark, tmp_path):
    states = ["fail", "fail", "fail", "success", "fail", "fail", None, "fail", "fail", "fail", "fail", "success"]
    logins = [(k, 1, state, 1000 * k, f"ip{k}") for k, state in enumerate(states)]
    logins += [(20 + k, 2, state, 1000 * k, None) for k, state in enumerate(["fail", "fail", "success"])]
    write(spark, tmp_path, "login_events", logins, LOGINS)
    write(spark, tmp_path, "user_actions", [
        (7, 1, "pay", 2999), (9, 1, "view", 11_500), (8, 1, "pay", 20_000), (5, 1, "pay", 20_000),
        (1, 2, "pay", 2500)], ACTIONS)
    found = sorted(map(tuple, signins.account_takeover_alert(spark, str(tmp_path)).collect()))
    assert found == [(3, 1, 3000, "ip3", 3, 0, 5, 20_000), (11, 1, 11_000, "ip11", 4, 7000, 5, 20_000)]
    late = signins.account_takeover_alert(spark, str(tmp_path), within_ms=17_000)  # the limit is strict
    assert [r.success_seq for r in late.collect()] == [11]


def test_payment_spikes_equal_model(spark):
    pick = random.Random(7)
    rows = [(k, pick.choice("aab"), pick.choice([None, 0.0, -3.0, 1e15, 0.01, 0.02, 0.09]), pick.randrange(10 ** 7))
            for k in range(600)]
    found = payments.payment_spikes(spark.createDataFrame(rows, "event_seq long, uid string, money double, ts long"))
    expected = {}
    for uid in "ab":
        paid = [(seq, money) for ts, seq, money in sorted((ts, seq, money) for seq, u, money, ts in rows
                                                          if u == uid and (money or 0) > 0)]
        for k in range(10, len(paid)):
            mean = sum(money for _, money in paid[k - 10:k]) / 10
            if paid[k][1] > 5 * mean:
                expected[paid[k][0]] = mean
    got = {r.event_seq: r.mean_before for r in found.collect()}
    assert got.keys() == expected.keys() and expected
    assert all(abs(got[k] - expected[k]) <= 1e-9 * expected[k] for k in got)


def test_retention(spark):
    days = {1: [0, 0, 2], 2: [0, 1, 2], 3: [2]}
    rows = [(k, user, "view", day * DAY + 5) for k, (user, day) in enumerate(
        (user, day) for user, active in days.items() for day in active)]
    found = actions.user_retention(spark.createDataFrame(rows, ACTIONS)).collect()
    first, third = dt.date(1970, 1, 1), dt.date(1970, 1, 3)
    assert sorted(map(tuple, found)) == [(first, 0, 2, 2, 1.0), (first, 1, 1, 2, 0.5), (first, 2, 2, 2, 1.0),
                                         (third, 0, 1, 1, 1.0)]


def test_funnel(spark):
    steps = ["login", "car", "login", "view", "pay", "car", "pay"]
    rows = [(k, 1, step, 60_000 * k) for k, step in enumerate(steps)]
    rows += [(10, 2, "login", 0), (11, 2, "view", 1_800_000), (12, 3, "login", DAY)]
    found = actions.visit_funnel(spark.createDataFrame(rows, ACTIONS)).collect()
    assert sorted(map(tuple, found)) == [(dt.date(1970, 1, 1), 3, 2, 2, 2, 300_000.0),
                                         (dt.date(1970, 1, 2), 1, 0, 0, 0, None)]


def test_words_count_as_one_however_they_are_spelt(spark, tmp_path):
    lines = ["Hello, HELLO　hello ¿café?", unicodedata.normalize("NFD", "Café don't ...") + "\t--", None, ""]
    write(spark, tmp_path, "text_lines", [(line,) for line in lines], "line string")
    found = text.normalized_word_count(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("café", 2, 2), ("don't", 1, 1), ("hello", 3, 3)]
    own = text.normalized_word_count(spark, str(tmp_path), split=list, key_of=lambda c: c if c in "Ht" else "")
    assert sorted(map(tuple, own.collect())) == [("H", 2, 1), ("t", 1, 1)]
