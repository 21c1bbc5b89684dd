"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. The cheapest edits are found by depth-first branch and bound over
the turns, with a bound on what the turns still to come must cost and, for every turn and
role before it, the cheapest way found so far to get there.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import WHITE_SPACE

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What each edit costs, and what a turn that was cut off costs unless it is deleted.
COST, CUT_OFF = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}, 5
#: The role that may follow each last role; "" is the beginning.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: A turn that has to go.
GONE = "-"

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
RESULT_TYPE = pa.struct([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                         ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _edits(turn: str, last: str) -> list[tuple[str, int, str]]:
    """Edits of one turn after the role ``last``, in alphabetical order: letter, cost and the last role then."""
    edits = [(DELETE, COST[DELETE], last)]
    if turn != GONE:
        initial, extra, wanted = turn.lower(), CUT_OFF * turn.isupper(), NEXT[last]
        if initial == wanted or (initial == "s" and last == ""):
            edits.append((KEEP, COST[KEEP] + extra, initial))
        if initial != wanted:
            edits.append((REROLE, COST[REROLE] + extra, wanted))
    return edits


def _bounds(turns: str) -> list[dict[str, int]]:
    """For each turn and last role, the least cost of this turn and all later ones if the conversation could end anywhere."""
    bounds = [dict.fromkeys(NEXT, 0)]
    for turn in reversed(turns):
        later = bounds[-1]
        now = {last: min(cost + later[then] for _, cost, then in _edits(turn, last)) for last in NEXT}
        # After two inserted turns no more can follow than before them, so one is enough.
        bounds.append({last: min(now[last], COST[INSERT] + now[NEXT[last]]) for last in NEXT})
    return bounds[::-1]


def _within_reach(turns: str, bounds: list[dict[str, int]]) -> int:
    """The cost of the edits found by always following the bounds, completed by inserted turns."""
    at, last, total = 0, "", 0
    while at < len(turns):
        ways = [(cost + bounds[at + 1][then], cost, then, at + 1) for _, cost, then in _edits(turns[at], last)]
        ways.append((COST[INSERT] + bounds[at][NEXT[last]], COST[INSERT], NEXT[last], at))
        _, cost, last, at = min(ways, key=lambda way: (way[0], -way[3]))
        total += cost
    return total + COST[INSERT] * {"": 0, "a": 0, "u": 1, "s": 2}[last]


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the alphabetically first among equals.

    ``turns`` has one character a turn: the initial of its role (``s``, ``u``, ``a``, or ``x``
    for any other), in upper case if the turn was cut off, or ``-`` if it has to go.
    """
    bounds = _bounds(turns)
    reached: dict[tuple[int, str], int] = {}
    incumbent, steps = _within_reach(turns, bounds) + 1, None
    # A node is the next turn, the last role, the cost so far and the edits so far as a linked list. Edits are
    # tried in alphabetical order, so a later way to the same place must be cheaper to be better.
    stack = [(0, "", 0, None)]
    while stack:
        at, last, cost, path = stack.pop()
        if cost + bounds[at][last] >= incumbent or cost >= reached.get((at, last), incumbent):
            continue
        reached[at, last] = cost
        if at == len(turns) and last in ("", "a"):
            incumbent, steps = cost, path
            continue
        edits = [(letter, price, then, at + 1) for letter, price, then in _edits(turns[at], last)] if at < len(turns) else []
        edits.append((INSERT, COST[INSERT], NEXT[last], at))
        for letter, price, then, following in sorted(edits, reverse=True):
            stack.append((following, then, cost + price, (letter, path)))
    letters = []
    while steps:
        letter, steps = steps
        letters.append(letter)
    return incumbent, "".join(reversed(letters))


def repair(turns: list[int | None], roles: list[str], texts: list[str]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    seen, signs, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        signs.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    cost, audit = cheapest_edits("".join(signs))

    repaired, last, given = [], "", zip(roles, texts)
    for letter in audit:
        role, text = (None, "") if letter == INSERT else next(given)
        if letter != DELETE:
            last = role[0] if letter == KEEP else NEXT[last]
            repaired.append({"role": role if letter == KEEP else ROLES[last], "text": text})
    numbers = {t for t in turns if t is not None}
    return {**faults, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a[:1] + b[:1] not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "repaired": repaired}


def _repaired(turns: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.Array:
    return pa.array(map(repair, turns.to_pylist(), roles.to_pylist(), texts.to_pylist()), RESULT_TYPE)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", withdrawn: Column | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns are taken by number, those without a number first, and by role and text
    where numbers are equal. A null role or text counts as one space, and a null id as a
    conversation of its own. Rows where ``withdrawn`` holds name their conversation but are
    none of its turns; one without turns has no faults and needs no edits. An empty table
    gives an empty result. A conversation with all its texts is one row of the result, so
    it has to fit into one.

    ``audit`` has a letter per edit, in order: K keeps a turn, R gives it the role that is
    due, D deletes it and I inserts an empty one.
    """
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    live = F.lit(True) if withdrawn is None else ~F.coalesce(withdrawn, F.lit(False))
    rows = turns.select(F.col(id_col).alias("id"), F.when(live, F.struct(F.col("turn").cast("long").alias("turn"), part("role"), part("text"))).alias("said"))
    # Withdrawn turns are null here, which collect_list leaves out; sort_array puts null turn numbers first.
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return whole.select(F.col("id").alias(id_col), F.arrow_udf(_repaired, RESULT)("said.turn", "said.role", "said.text").alias("found")).select(id_col, "found.*")


def repaired_digest(repaired: Column) -> Column:
    """SHA-256 of the repaired turns, a line ``role:text`` for each."""
    lines = F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return F.sha2(F.concat_ws("\n", lines), 256)
