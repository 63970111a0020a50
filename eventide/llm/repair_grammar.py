"""The cheapest edits that make a sequence of turns a well-formed conversation.

A conversation is well-formed when it is empty, or has a system turn or none and
then user and assistant turns in pairs.  The grammar is in Chomsky normal form:
the symbol (p, q) stands for turns that lead from state p to state q, where a
state is the last turn so far, and it has the rules (p, q) -> (p, r) (r, q), and
one terminal for each edit of a turn.  A cell holds, for each symbol of a span,
the lowest (cost, audit); the audit lists the edits, K(eep), D(elete), R(ename
the role) and I(nsert).

Every way to cut a span in two gives the same cell, as the symbols meet in a
state and not in a subtree.  So spans are combined bottom-up in doubling length,
one cut each, and a long conversation can be parsed in pieces.  Among equal
costs the smallest audit stays the smallest when both get the same neighbour:
an audit that starts with another one has more insertions and so costs more.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = range(4)
# (state before, initial of a turn's role, state after) of all well-formed steps.
STEPS = ((START, "s", SYSTEM), (START, "u", USER), (SYSTEM, "u", USER), (ASSISTANT, "u", USER),
         (USER, "a", ASSISTANT))
LEGAL_NEIGHBOURS = ("su", "ua", "au")
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

Cells = dict[tuple[int, int], tuple[int, str]]


def add(cells: Cells, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cells or (cost, audit) < cells[symbol]:
        cells[symbol] = cost, audit


def join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together."""
    cells: Cells = {}
    for (before, state), (cost, audit) in left.items():
        for after in range(4):
            if (state, after) in right:
                more, rest = right[state, after]
                add(cells, (before, after), cost + more, audit + rest)
    return cells


@lru_cache(None)
def inserted() -> Cells:
    """Cells of no turn at all: nothing, or any number of inserted user and assistant turns."""
    cells: Cells = {(state, state): (0, "") for state in range(4)}
    once = dict(cells)
    for before, initial, after in STEPS:
        if initial != "s":
            add(once, (before, after), INSERT, "I")
    while (more := join(cells, once)) != cells:
        cells = more
    return cells


@lru_cache(None)
def turn_cells(initial: str, fault: str | None) -> Cells:
    """Cells of one turn, with insertions on both sides.  Blank and repeated turns must go."""
    cells: Cells = {(state, state): (DELETE, "D") for state in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        for before, role, after in STEPS:
            if role == initial:
                add(cells, (before, after), extra, "K")
            elif role != "s":
                add(cells, (before, after), extra + RENAME, "R")
    return join(join(inserted(), cells), inserted())


def combine(spans: Sequence[Cells]) -> Cells:
    """Cells of neighbouring spans together, bottom-up by length."""
    spans = list(spans) or [inserted()]
    while len(spans) > 1:
        spans = [join(*spans[at:at + 2]) if at + 1 < len(spans) else spans[at]
                 for at in range(0, len(spans), 2)]
    return spans[0]


def cheapest(cells: Cells) -> tuple[int, str]:
    """(cost, audit) of the best well-formed conversation."""
    return min(cells[START, state] for state in (START, ASSISTANT) if (START, state) in cells)


def roles_after(audit: str) -> list[str | None]:
    """New role of each turn that stays; None where a turn keeps its role.

    The number of turns settles whether the first is a system turn, and so the rest.
    """
    edits = audit.replace("D", "")
    odd = len(edits) % 2
    return [None if edit == "K" else ("user", "assistant")[(k - odd) % 2] for k, edit in enumerate(edits)]
