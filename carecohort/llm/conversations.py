"""Repair the structure of chat conversations with the fewest edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, ending with the assistant.
Each turn is read as one symbol: its role's initial, and whether it is blank, a repeat of an earlier turn, or cut off.
A conversation's symbols are its signature, and conversations with equal signatures need equal edits.

Different signatures share their endings: sorted by their reversed text, each one extends an ending of the one before it.
That walk goes through an automaton with one node per different ending, and the cheapest edits from a node to the end are
worked out once for each node and grammar state, for all conversations together.

Edits: Keep costs 0, Rerole to user or assistant 1, Delete 2 (a must for blank and repeated turns), Insert an empty turn 5; a
cut-off turn that stays adds 5.  An audit lists the edits' initials in order; of equally cheap ones the ASCII-least counts.

Odd input: a null role or text counts as one space.  Turns are taken by number, nulls first, then by role and text.
Rows without conv_id are one conversation.  A conversation without turns needs no edits.  An empty table gives no rows.
One conversation's turns pass through one task in order, as its single hash asks; the task holds one byte a turn, no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecohort.llm.tables import store

SPACES = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the user or assistant turn that may come next.
NEXT = [USER, USER, ASSISTANT, USER]
NEVER = 1 << 40
BLOCK = 4096


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]


def mark_turns(turns: DataFrame) -> DataFrame:
    """Add to each turn its place, first fault (blank, duplicate, truncated or null), and whether its role may follow the last."""
    known = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    # One shuffle: rows parted by conversation serve both windows.
    inside = Window.partitionBy("conv_id").orderBy(*_order())
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    ending = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(ending == "", "blank").when(F.col("_seen") > 1, "duplicate").when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(inside), initial)
    return (
        known.repartition("conv_id")
        .withColumn("_seen", seen)
        .withColumn("fault", fault)
        .withColumn("place", F.row_number().over(inside))
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .drop("_seen")
    )


def signatures(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Per conversation its signature, the counts of its faults, and the turn numbers missing between its first and last.

    A signature has one letter a turn: x for turns that must go, else the role's initial (o if not s, u or a), in capitals
    if the turn is cut off.  ``conv_ids`` names every conversation to report, also those without turns.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    marked = mark_turns(turns).withColumn("symbol", symbol)
    first_of_turn = F.lag("turn").over(Window.partitionBy("conv_id").orderBy(*_order()))
    marked = marked.withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(first_of_turn))

    def joined(order: str, text: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "").alias(text)

    faults = ["blank", "duplicate", "truncated"]
    # Letters are joined in blocks first, so even a very long conversation is never gathered turn by turn.
    blocks = marked.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        joined("place", "symbol"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.count_if("new_turn").alias("numbers"),
        F.count_if("illegal").alias("illegal"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults],
    )
    counts = ["numbers", "illegal", *faults]
    none = conv_ids.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("block"), F.lit("").alias("symbol"))
    return (
        blocks.unionByName(none, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(joined("block", "symbol"), F.min("low").alias("low"), F.max("high").alias("high"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
        .select(
            "conv_id",
            F.col("symbol").alias("signature"),
            F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
            *faults,
            "illegal",
        )
    )


def _with_inserts(best: list[tuple[int, str]]) -> tuple[tuple[int, ...], str]:
    """Let turns be inserted first; two of them at most, since a third leads back to a state that was there for less."""
    for _ in range(2):
        best = [min(best[s], (INSERT + best[NEXT[s]][0], "I")) for s in range(4)]
    return tuple(c for c, _ in best), "".join(e for _, e in best)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(symbol: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Cost to the end from each grammar state, and the first edit to make, given the costs ``after`` this turn."""
    role, cut = symbol.lower(), CUT_OFF if symbol.isupper() else 0
    best = []
    for state in range(4):
        edits = [(DELETE + after[state], "D")]
        if symbol != "x":
            edits.append((REROLE + cut + after[NEXT[state]], "R"))
            if role == "s" and state == START:
                edits.append((cut + after[SYSTEM], "K"))
            elif role == ("a" if state == USER else "u"):
                edits.append((cut + after[NEXT[state]], "K"))
        best.append(min(edits))
    return _with_inserts(best)


# The end of every conversation: sound if nothing came or the assistant spoke last.
END = _with_inserts([(0, "."), (NEVER, "."), (NEVER, "."), (0, ".")])


def plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of each signature; they come sorted by their reversed text.

    ``path`` holds the automaton's nodes for the endings of the current signature, the shortest first.  A node has its costs,
    less the smallest, that smallest cost, and the first edit from each grammar state.
    """
    path, before = [(END[0], 0, END[1])], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column("backwards").to_pylist():
            shared, most = 0, min(len(before), len(backwards))
            while shared < most and before[shared] == backwards[shared]:
                shared += 1
            del path[shared + 1 :]
            for symbol in backwards[shared:]:
                after, base, _ = path[-1]
                found, edits = cheapest_edits(symbol, after)
                least = min(found)
                path.append((tuple(c - least for c in found), base + least, edits))
            before = backwards
            costs.append(path[-1][1] + path[-1][0][START])
            audits.append(_follow(path, backwards))
        yield pa.record_batch({"signature": pa.array([s[::-1] for s in batch.column("backwards").to_pylist()], pa.string()),
                               "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string())})


def _follow(path: list, backwards: str) -> str:
    """Edits from the first turn to the end, as the nodes name them."""
    state, node, audit = START, len(backwards), []
    while (edit := path[node][2][state]) != ".":
        audit.append(edit)
        if edit == "K" and backwards[node - 1] in "sS":
            state = SYSTEM
        elif edit != "D":
            state = NEXT[state]
        node -= edit != "I"
    return "".join(audit)


def repair_plans(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Per conversation the counts of its faults, the cost of its cheapest repair, and that repair's audit."""
    found = store(signatures(turns, conv_ids), "conversation-signatures")
    backwards = found.select(F.reverse("signature").alias("backwards")).distinct()
    plans = (
        backwards.repartitionByRange("backwards")
        .sortWithinPartitions("backwards")
        .mapInArrow(plan_repairs, "signature string, cost long, audit string")
    )
    return store(found.join(plans, "signature").drop("signature"), "conversation-repairs")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes first, to its turns; yields the turns that stay, in order."""
    conv_id, audit, at, last = None, "", 0, ""
    ids, roles, texts, edits = [], [], [], []

    def put(role: str, text: str, edit: str) -> None:
        ids.append(conv_id), roles.append(role), texts.append(text), edits.append(edit)

    def insert() -> None:
        nonlocal at, last
        while at < len(audit) and audit[at] == "I":
            last = "assistant" if last[:1] == "u" else "user"
            put(last, "", "insert")
            at += 1

    def taken() -> pa.RecordBatch:
        out = {"conv_id": pa.array(ids, kind), "role": pa.array(roles, pa.string()), "text": pa.array(texts, pa.string())}
        out["edit"] = pa.array(edits, pa.string())
        for column in (ids, roles, texts, edits):
            column.clear()
        return pa.record_batch(out)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")))
        for owner, plan, role, text in rows:
            if plan is not None:
                conv_id, audit, at, last = owner, plan, 0, ""
            else:
                edit = audit[at]
                at += 1
                if edit == "K":
                    last = role
                    put(role, text, "keep")
                elif edit == "R":
                    last = "assistant" if last[:1] == "u" else "user"
                    put(last, text, "rerole")
            insert()
        yield taken()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after repair: conv_id, role, text and edit (keep, rerole or insert) per turn.

    A conversation's turns lie next to each other, in order, in one partition.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repair, f"conv_id {kind}, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each run of rows of one conversation, as ``role:text`` lines."""
    current, running, kind = None, None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        ids, hashes = [], []
        for owner, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if running is None or owner != current:
                if running is not None:
                    ids.append(current), hashes.append(running.hexdigest())
                current, running = owner, hashlib.sha256(f"{role}:{text}".encode())
            else:
                running.update(f"\n{role}:{text}".encode())
        yield pa.record_batch({"conv_id": pa.array(ids, kind), "sha256": pa.array(hashes, pa.string())})
    if running is not None:
        yield pa.record_batch({"conv_id": pa.array([current], kind), "sha256": pa.array([running.hexdigest()], pa.string())})


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair, and the hash of the repaired ``role:text`` lines."""
    plans = repair_plans(turns, conv_ids)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, plans).mapInArrow(_digest, f"conv_id {kind}, sha256 string").withColumnRenamed("conv_id", "_id")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return joined.select("conv_id", *counts, "audit", F.coalesce("sha256", empty).alias("repaired_sha256"))
