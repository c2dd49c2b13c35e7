"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from carecohort.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def _cheapest(turns):
    """The cheapest edits of turns (role, text, fault), found by trying all of them."""

    @cache
    def best(at, last, inserted):
        following = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def then(cost, edit, lines, rest):
            options.append((cost + rest[0], edit + rest[1], lines + rest[2]))

        if inserted < 2:
            then(5, "I", (f"{following}:",), best(at, following[0], inserted + 1))
        if at < len(turns):
            role, text, fault = turns[at]
            then(2, "D", (), best(at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                then(1 + cut, "R", (f"{following}:{text}",), best(at + 1, following[0], 0))
                if role[:1] == following[0] or (role[:1] == "s" and last == ""):
                    then(cut, "K", (f"{role}:{text}",), best(at + 1, role[0], 0))
        return min(options, default=(1 << 40, "", ()))

    return best(0, "", 0)


def _plain(conv_id, rows):
    rows = sorted(((t, r or " ", x or " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        ending = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else None
        turns.append((role, text, fault))
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = _cheapest(tuple(turns))
    return (conv_id, gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_equal_to_a_search_over_all_edits(spark):
    rng = random.Random(5)
    texts = ["Hello.", "Why?", "cut off", "", " \t", None, "Été!", "Go on. "]
    roles = ["user", "assistant", "system", "tool", "user", "assistant", None, "useful"]
    rows = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(9))] for c in range(150)}
    turns = spark.createDataFrame([(c, *r, "x") for c, own in rows.items() for r in own], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in rows], "conv_id long")
    got = sorted(map(tuple, conversations.repair_report(turns, ids).collect()))
    assert got == [_plain(c, own) for c, own in rows.items()]


def test_repaired_turns_are_returned(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hi?"), (1, 2, "assistant", "Yes."), (1, 3, "user", "Thanks."), (1, 5, "user", "")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    plans = conversations.repair_plans(turns, turns)
    assert plans.first().audit == "KRKDD"
    got = [tuple(r) for r in conversations.repaired_turns(turns, plans).collect()]
    assert got == [(1, "system", "Be brief.", "keep"), (1, "user", "Hi?", "rerole"), (1, "assistant", "Yes.", "keep")]


@pytest.mark.parametrize("turns", [9000])
def test_a_long_conversation_among_short_ones(spark, turns):
    rows = [(None, t, ("user", "assistant")[t % 2], f"Turn {t}.", "x") for t in range(turns)] + [(3, 0, "user", "Alone.", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conversations.repair_report(table, table).collect()}
    assert got[None].audit == "K" * turns and got[None].cost == 0
    assert got[None].repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[:-1]).encode()).hexdigest()
    assert (got[3].cost, got[3].audit) == (2, "D")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(none, none).count() == 0
