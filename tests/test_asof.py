"""As-of joins against a plain search of all earlier rows."""

from __future__ import annotations

import random

import pytest

from eventide.operators.asof import join_latest
from eventide.operators.rules import rules_in_force


@pytest.mark.parametrize("keys", [[7], range(300)])
def test_latest_event_equals_search(spark, keys):
    pick = random.Random(3)
    span = 10 ** 7 if len(keys) == 1 else 40_000

    def rows(n):
        return [(k, pick.choice(keys), pick.randrange(0, span, 500), pick.choice([None, "x", "y"])) for k in range(n)]

    events, asked = rows(700), rows(900)
    schema = "seq long, k long, ts long, address string"
    found = join_latest(spark.createDataFrame(asked, schema), spark.createDataFrame(events, schema),
                        ["k"], "ts", "seq", ["seq", "address"], prefix="latest_")
    expected = []
    for row in asked:
        earlier = [(ts, seq, address) for seq, key, ts, address in events if key == row[1] and ts <= row[2]]
        latest = max(earlier, key=lambda e: e[:2], default=(None, None, None))
        expected.append((*row, *latest[1:]))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rule_in_force_equals_search(spark):
    pick = random.Random(4)
    hour = 3_600_000
    rules = [(k, pick.randrange(2 * hour, 90 * hour, hour // 4), f"a{k}") for k in range(12)]
    rules += [(90, rules[0][1], "tie"), (91, 5 * hour, "start of an hour")]
    events = [(k, pick.choice([None, pick.randrange(-hour, 99 * hour), 5 * hour, rules[0][1]])) for k in range(400)]
    found = rules_in_force(spark.createDataFrame(events, "event_seq long, ts long"),
                           spark.createDataFrame(rules, "rule_id long, valid_from long, first_action string"), "ts")
    expected = []
    for seq, ts in events:
        started = [(start, rule, name) for rule, start, name in rules if ts is not None and start <= ts]
        if started:
            start, rule, name = max(started)
            expected.append((seq, ts, rule, start, name))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
