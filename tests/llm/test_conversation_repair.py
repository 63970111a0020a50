"""Repairs against an exhaustive search, and whole tables against a plain model."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from eventide.llm import conversation_repair, repair_grammar as grammar

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """(cost, audit) of all sensible edits of a few turns; up to three insertions at each gap."""
    edits = []
    for initial, fault in turns:
        options = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            more = 3 if fault == "truncated" else 0
            options += [(more, "K", initial), (3 + more, "R", "u"), (3 + more, "R", "a")]
        edits.append(options)
    inserts = [(3 * n, "I" * n, "".join(roles)) for n in range(4) for roles in product("ua", repeat=n)]
    for chosen in product(inserts, *[x for options in edits for x in (options, inserts)]):
        if WELL_FORMED.fullmatch("".join(roles for _, _, roles in chosen)):
            yield sum(cost for cost, _, _ in chosen), "".join(audit for _, audit, _ in chosen)


def repair_of(turns):
    return grammar.cheapest(grammar.combine([grammar.turn_cells(*turn) for turn in turns]))


def test_cheapest_repair_equals_exhaustive_search():
    kinds = list(product("suax", [None, "truncated", "blank"]))
    cases = [[a] for a in kinds] + list(product(kinds, repeat=2))
    for turns in cases:
        assert repair_of(turns) == min(every_repair(turns)), turns


def test_every_cut_gives_the_same_cells():
    pick = random.Random(1)
    turns = [(pick.choice("suax"), pick.choice([None, None, "truncated", "blank"])) for _ in range(40)]
    whole = grammar.combine([grammar.turn_cells(*turn) for turn in turns])
    for cut in (1, 7, 39):
        parts = [grammar.combine([grammar.turn_cells(*turn) for turn in part]) for part in (turns[:cut], turns[cut:])]
        assert grammar.join(*parts) == whole


def repaired_plainly(turns):
    """The expected row of one conversation; turns are (turn, role, text) in order."""
    numbers = [t for t, _, _ in turns if t is not None]
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = repair_of([(role[:1], fault) for (_, role, _), fault in zip(turns, faults)])
    kept, rest = [], iter(turns)
    for edit in audit:
        turn = ("", "", "") if edit == "I" else next(rest)
        if edit != "D":
            kept.append((edit, turn))
    lines = []
    for k, (edit, (_, role, text)) in enumerate(kept):
        role = role if edit == "K" else "user" if (len(kept) - k) % 2 == 0 else "assistant"
        lines.append(f"{role}:{text}")
    assert WELL_FORMED.fullmatch("".join(line[0] for line in lines))
    initials = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("piece_bits", [12, 2])
def test_report_equals_model(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)
    # Made-up chat turns, many of them broken on purpose.
    pick = random.Random(5)
    rows = []
    for conv_id in [*range(40), None]:
        for turn in range(pick.choice([1, 2, 5, 9, 60])):
            role = pick.choice(["system"] + ["user", "assistant"] * 5 + ["tool", None])
            rows.append((conv_id, pick.choice([turn, turn, turn + 3]), role,
                         pick.choice(["Hi.", "Why?", "so", "é! \n", " \t", "", None, "Yes." * 2000, f"No {turn}."])))
    rows += [(41, None, "user", "Hello."), (42, 7, None, None), *[(43, 1, "user", "Again.")] * 30]
    conversations = spark.createDataFrame([(*row, 1, "clash") for row in rows],
                                          "conv_id long, turn long, role string, text string, row int, fault string")
    found = {row[0]: tuple(row[1:]) for row in conversation_repair.repair_report(spark, conversations).collect()}
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [(turn, role or "", text or "") for c, turn, role, text in rows if c == conv_id]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2][:64]))
        expected[conv_id] = repaired_plainly(turns)
    assert found == expected


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(spark, empty).count() == 0
