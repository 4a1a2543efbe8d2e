"""Cheapest repairs against all edit sequences, on conversations made up for the test."""

import random
import re

from sparkfolio.llm import turns


def least(rows, limit):
    """Cost and edits by trying every sequence of edits up to ``limit`` insertions."""
    best = (10**9, "")

    def walk(i, roles, cost, letters, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if inserted < limit:
            for role in "ua":
                walk(i, roles + role, cost + 5, letters + "I", inserted + 1)
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            walk(i + 1, roles, cost + 2, letters + "D", inserted)
            if not must_go:
                walk(i + 1, roles + initial, cost + 5 * truncated, letters + "K", inserted)
                for role in "ua":
                    walk(i + 1, roles + role, cost + 1 + 5 * truncated, letters + "R", inserted)

    walk(0, "", 0, "", 0)
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for _ in range(400):
        rows = [turns.Turn(rng.choice("suauaua x"), rng.random() < 0.15, rng.random() < 0.3) for _ in range(rng.randrange(6))]
        assert turns.cheapest_edits(rows) == least(rows, 2), rows


def test_long_conversation():
    """One user turn too many: the last one goes."""
    rows = [turns.Turn("ua"[i % 2], False, False) for i in range(20_001)]
    assert turns.cheapest_edits(rows) == (2, "K" * 20_000 + "D")


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, None, "user", "First?"), (2, 3, "user", "First?"), (2, 5, "assistant", "no end"), (2, 6, "assistant", None),
        (3, 1, None, "."), (4, None, "assistant", "Only this."), (4, None, "assistant", "Only this."),
        (None, 1, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in turns.repair_conversations(table).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Hi.")]),
        2: (1, 1, 1, 1, 2, 8, "DDDD", []),
        3: (0, 0, 0, 0, 0, 2, "D", []),
        4: (0, 0, 1, 0, 1, 4, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "RR", [("user", "Me."), ("assistant", "Who?")]),
    }
    assert turns.repair_conversations(table.limit(0)).count() == 0
