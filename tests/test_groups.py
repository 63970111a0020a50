"""Linked groups, open visits and rebuilt days against plain models."""

from __future__ import annotations

import random

import pytest

from eventide.operators.components import linked_groups
from eventide.plans import actions, signins
from helpers import norm


def groups_of(members):
    """Smallest linked node of each node, by merging sets."""
    group = {node: {node} for node, _ in members}
    owner = {}
    for node, link in members:
        if link is not None:
            merged = group[node] | group[owner.setdefault(link, node)]
            for other in merged:
                group[other] = merged
    return {node: min(linked) for node, linked in group.items()}


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_linked_groups_equal_merged_sets(spark, shape):
    pick = random.Random(3)
    names = list(range(200))
    pick.shuffle(names)
    if shape == "random":
        members = [(pick.choice(names), pick.choice([None, *map(str, range(130))])) for _ in range(220)]
    elif shape == "chain":
        members = [(names[k + side], f"l{k}") for k in range(150) for side in (0, 1)]
    else:
        members = [(node, "hub") for node in names[:150]] + [(names[160], None), (names[160], None)]
    found = linked_groups(spark.createDataFrame(members, "node long, link string")).collect()
    assert len(found) == len({node for node, _ in members})
    assert dict(found) == groups_of(members)


def test_account_groups_count_accounts_and_addresses(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (4, "c"), (5, None)]
    found = signins.account_groups(spark.createDataFrame(rows, "user_id long, source_ip string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1), (5, 5, 1, 0)]


def test_visits_per_minute_equal_count_of_every_moment(spark):
    pick = random.Random(5)
    visits = [(start, start + pick.choice([0, 1, 59_999, 60_000, 200_000])) for start in
              [pick.choice([60_000 * pick.randrange(-5, 40), pick.randrange(0, 2_400_000)]) for _ in range(60)]]
    visits += [(3_000_000, 3_400_000), (3_000_000 - 60_000, 3_000_000 - 1)]
    expected = []
    moments = {t for visit in visits for t in visit}
    for minute in range(-10 * 60_000, 4_000_000, 60_000):
        end = minute + 60_000
        held = [v for v in visits if v[0] < end and v[1] >= minute]
        if held:
            peak = max(sum(a <= t <= b for a, b in held) for t in {minute, *(t for t in moments if minute <= t < end)})
            expected.append((minute, len(held), sum(minute <= a < end for a, _ in held), peak))
    found = actions.visits_per_minute(spark.createDataFrame(visits, "first long, last long")).collect()
    assert sorted(map(tuple, found)) == expected


def test_daily_activity_is_the_same_in_parts_and_delivered_again(spark, data_root, tmp_path):
    tables = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(1200)
              for name in ("login_events", "user_actions")}
    rows = {name: table.collect() for name, table in tables.items()}

    def land(base, name, part):
        (spark.createDataFrame(part, tables[name].schema).coalesce(1).write.mode("append")
         .parquet(f"{base}/{name}.parquet"))

    for name in tables:
        land(tmp_path / "whole", name, rows[name])
        random.Random(1).shuffle(rows[name])
    expected = sorted(tuple(map(norm, row)) for row in signins.account_daily_activity(
        spark, str(tmp_path / "whole")).collect())
    for start, end in ((0, 500), (400, 1200)):  # a hundred events come twice
        for name in tables:
            land(tmp_path / "parts", name, rows[name][start:end])
        found = signins.account_daily_activity(spark, str(tmp_path / "parts"), str(tmp_path / "state"))
    assert sorted(tuple(map(norm, row)) for row in found.collect()) == expected and expected
