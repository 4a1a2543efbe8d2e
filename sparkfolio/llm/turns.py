"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. Turns can be kept, given another role, deleted or inserted, each at a
price. The edits form a lattice: a node is a number of turns used up and the role seen last.
Dijkstra's algorithm runs from both ends at once; where the two searches meet, all crossings
of equal cost are kept, so that the first of the cheapest edit sequences in ASCII order can
be read off.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Which role may follow which: by the initial of the last turn kept ("" at the start), the next one's.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWS)
#: A conversation may end here.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

SHOWN = re.compile(r"[^\x20\x09-\x0D]")


class Turn(NamedTuple):
    initial: str
    must_go: bool
    truncated: bool


def steps(turns: list[Turn], at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits that can follow once ``at`` turns are used up: (letter, cost, turns used up then, state then)."""
    new = [r for r in FOLLOWS[state] if r in ROLES]  # one at most: the role is never a choice
    if at < len(turns):
        turn = turns[at]
        yield "D", DELETE, at + 1, state
        if not turn.must_go:
            extra = TRUNCATED * turn.truncated
            if turn.initial and turn.initial in FOLLOWS[state]:
                yield "K", extra, at + 1, turn.initial
            for role in new:
                yield "R", REROLE + extra, at + 1, role
    for role in new:
        yield "I", INSERT, at, role


def steps_back(turns: list[Turn], at: int, state: str) -> Iterator[tuple[int, int, str]]:
    """Edits that lead here: (cost, turns used up before, state before)."""
    for before in STATES:
        for used in (at - 1, at):
            if used >= 0:
                for _, cost, then, reached in steps(turns, used, before):
                    if (then, reached) == (at, state):
                        yield cost, used, before


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest edits; of ties, the first in ASCII order."""
    start, ends = (0, ""), [(len(turns), s) for s in ENDS]
    ahead, back = {start: 0}, dict.fromkeys(ends, 0)
    ahead_heap, back_heap = [(0, *start)], [(0, *e) for e in ends]
    heapq.heapify(back_heap)
    best = min((0 for e in ends if e == start), default=float("inf"))
    # A cheapest path may cross anywhere, so both searches go on until no path as cheap is left.
    while ahead_heap and back_heap and ahead_heap[0][0] + back_heap[0][0] <= best:
        forward = ahead_heap[0][0] <= back_heap[0][0]
        heap, costs, others = (ahead_heap, ahead, back) if forward else (back_heap, back, ahead)
        cost, at, state = heapq.heappop(heap)
        if cost > costs[at, state]:
            continue
        edges = ((c, t, s) for _, c, t, s in steps(turns, at, state)) if forward else steps_back(turns, at, state)
        for price, then, reached in edges:
            node, total = (then, reached), cost + price
            if total < costs.get(node, float("inf")):
                costs[node] = total
                heapq.heappush(heap, (total, *node))
                best = min(best, total + others.get(node, float("inf")))
    # From every crossing, follow the forward search back: its nodes on cheapest paths.
    open_nodes = [n for n, cost in ahead.items() if cost + back.get(n, float("inf")) == best]
    on_path = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for price, used, before in steps_back(turns, *node):
            if ahead.get((used, before), float("inf")) + price == ahead[node] and (used, before) not in on_path:
                on_path.add((used, before))
                open_nodes.append((used, before))
    # The letters decide the way, so the least letter at every node gives the least sequence.
    letters, node, cost = [], start, 0
    while cost < best or node not in ends:
        letter, price, *node = min(
            s for s in steps(turns, *node)
            if (s[2:] in on_path and cost + s[1] == ahead[s[2:]]) or cost + s[1] + back.get(s[2:], float("inf")) == best)
        node, cost = tuple(node), cost + price
        letters.append(letter)
    return best, "".join(letters)


def faults(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none."""
    seen, found = set(), []
    for role, text in rows:
        shown = SHOWN.search(text)
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return found


def repaired(rows: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a sequence of edits leaves."""
    out, state, left = [], "", iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = next(ROLES[r] for r in FOLLOWS[state] if r in ROLES)
        state = role[0]
        out.append((role, text))
    return out


REPAIRED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role string, text string>>"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    for batch in batches:
        found = []
        for turns in batch.column(2):
            rows = [(t["role"], t["text"]) for t in turns.as_py()]
            kinds, initials = faults(rows), [role[:1] for role, _ in rows]
            cost, letters = cheapest_edits([Turn(i, k in ("blank", "duplicate"), k == "truncated") for i, k in zip(initials, kinds)])
            illegal = sum(b not in FOLLOWS.get(a, "") or not a or not b for a, b in zip(initials, initials[1:]))
            found.append((*(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters, [{"role": r, "text": t} for r, t in repaired(rows, letters)]))
        columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 7, types)]
        yield pa.record_batch([batch.column(0), batch.column(1), *columns], names=["conv_id", "gaps", *(f.split()[0] for f in REPAIRED.split(", ")[:7])])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repairs conversations given as rows (conv_id, turn, role, text): one row for each conv_id.

    Turns are taken by number, null first; of equal numbers, by role and text. Null roles and
    texts count as one blank. Returns gaps (turn numbers that are missing), how many turns are
    blank, duplicate (same role and text as an earlier one) or truncated (no closing mark), by
    the first fault of each, illegal (neighbours whose roles may not follow each other), cost
    and audit (the edits' initials), and the ``repaired`` turns. Other columns are ignored; an
    empty table gives no rows. A conversation is one row of the result, so it must fit in one.
    """
    blank = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.filter("turns.turn", lambda t: t.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long")
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, gaps long, {REPAIRED}"
    return talks.select("conv_id", gaps.alias("gaps"), F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")).mapInArrow(_repair, schema)
