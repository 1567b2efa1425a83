"""Repairs the structure of conversations with the fewest edits.

A whole conversation is nothing, or pairs of a user's and an assistant's turn, after an optional
system turn.  Turns that are blank or repeat an earlier one must go; others may be kept, given
another role or deleted, and empty turns may be inserted, each at a price.

The repair is a generalised LR parse.  Every edit that the role grammar allows shifts a role
onto a stack, stacks share what lies below, and stacks with equal tops merge into the cheapest
(ties: the first list of edits in ASCII order).  A top alone decides what may follow, so a piece
of a conversation can be parsed from every possible top before the pieces before it are known.
Conversations are cut into pieces of at most ``PIECE_TURNS`` turns, which tasks parse on their
own; only the short summaries of one conversation's pieces are chained in order.

Defined results: turns are taken in the order of ``turn`` (nulls first), then role and text.
A null role or text is one space.  A null conv_id is a conversation of its own.  Rows that repeat
all columns are turns of their own, so the later ones go.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import written
from cartwright.llm.grouping import runs

RETAG_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
PIECE_TURNS = 1000

BLANK = r"\x20\x09-\x0D"
ROLE_INITIALS = "sua"
FOLLOWING_ROLES = {"su", "ua", "au"}
FULL_ROLES = {"u": "user", "a": "assistant"}

# The role grammar  all: nothing | s pairs | pairs;  pairs: u a | pairs u a  as an LR automaton.
# States: 0 start, 1 after s, 2 and 5 after u, 3 and 6 a pair to reduce, 4 after pairs.
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}}
REDUCE_SYMBOLS = {3: 2, 6: 3}
AFTER_PAIRS = 4
COMPLETE = (0, 4)
#: One stack, linked from the top down, for every top that a piece can start from.
STACKS = {0: (0, None), 1: (1, (0, None)), 2: (2, (0, None)), 4: (4, (0, None)), 5: (5, (4, (0, None)))}


def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a role, with complete pairs reduced, or None where the grammar forbids it."""
    state = SHIFT[stack[0]].get(role)
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE_SYMBOLS:
        for _ in range(REDUCE_SYMBOLS[state]):
            stack = stack[1]
        stack = (AFTER_PAIRS, stack)
    return stack


def merge(tops: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    """Add a stack to ``tops`` unless one with its top is as good; returns whether it was added."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def with_insertions(tops: dict) -> dict:
    """``tops`` and all that insertions make of them."""
    tops, waiting = dict(tops), list(tops)
    while waiting:
        cost, audit, stack = tops[waiting.pop()]
        for role in FULL_ROLES:
            after = shifted(stack, role)
            if merge(tops, after, cost + INSERT_COST, audit + "I"):
                waiting.append(after[0])
    return tops


def parsed(tops: dict, turns: str) -> dict:
    """The cheapest stack of each top after ``turns``, one hexadecimal digit each (see ``turn_code``)."""
    for turn in turns:
        role, fault = divmod(int(turn, 16), 4)
        after: dict = {}
        for cost, audit, stack in with_insertions(tops).values():
            merge(after, stack, cost + DELETE_COST, audit + "D")
            if fault < 2:
                price = cost + fault * TRUNCATED_COST
                own = ROLE_INITIALS[role: role + 1]
                merge(after, shifted(stack, own), price, audit + "K")
                for other in FULL_ROLES.keys() - own:
                    merge(after, shifted(stack, other), price + RETAG_COST, audit + "R")
        tops = after
    return tops


@lru_cache(maxsize=50_000)
def summary(turns: str) -> dict[int, dict[int, tuple[int, str]]]:
    """For every top a piece can start from: the tops it can end with, their cost and edits."""
    return {top: {end: found[:2] for end, found in parsed({top: (0, "", stack)}, turns).items()}
            for top, stack in STACKS.items()}


def edited_roles(top: int, turns: str, audit: str) -> list[str | None]:
    """The full role that each edit of ``audit`` sets; None for turns that are kept or deleted."""
    roles, stack, left = [], STACKS[top], iter(turns)
    for edit in audit:
        own = "" if edit == "I" else ROLE_INITIALS[int(next(left), 16) // 4:][:1]
        if edit == "D":
            roles.append(None)
            continue
        role = own if edit == "K" else next(r for r in FULL_ROLES if r in SHIFT[stack[0]])
        stack = shifted(stack, role)
        roles.append(None if edit == "K" else FULL_ROLES[role])
    return roles


def turn_code(role: Column, text: Column, repeated: Column) -> Column:
    """A hexadecimal digit for a turn: four times its role (s, u, a, other) plus its first fault
    (none, truncated, blank, duplicate)."""
    initial = F.left(role, F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    fault = (F.when(~text.rlike(f"[^{BLANK}]"), 2).when(repeated, 3)
             .when(text.rlike(rf"[.!?][{BLANK}]*+\z"), 0).otherwise(1))
    return F.lower(F.hex(kind + fault))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(talk, conv_id, turn, role, text, at): all turns in order, numbered by ``at`` within each written block."""
    order = ["talk", "turn", "role", "text"]
    turns = conversations.select(
        F.coalesce(F.concat(F.lit(":"), F.col("conv_id").cast("string")), F.lit("")).alias("talk"), "conv_id",
        F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return written(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "repair-turns")


def pieces(turns: DataFrame) -> DataFrame:
    """The codes of up to ``PIECE_TURNS`` consecutive turns of one conversation per row."""
    said = turns.select("talk", "conv_id", "turn", "role", "at", F.xxhash64("role", "text").alias("said"),
                        F.xxhash64("text", "role").alias("said_too"), turn_code(
                            F.col("role"), F.col("text"), F.lit(False)).alias("code"))
    again = (said.groupBy("talk", "said", "said_too").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = F.col("at") > F.col("first_at")
    blank = F.conv("code", 16, 10).cast("int") % 4 == 2
    repeated = F.lower(F.hex(F.conv("code", 16, 10).cast("int").bitwiseOR(F.lit(3))))
    coded = said.join(again, ["talk", "said", "said_too"], "left").withColumn(
        "code", F.when(later & ~blank, repeated).otherwise(F.col("code")))
    entries = F.array_sort(F.collect_list(F.struct("at", "code")))
    return (coded.groupBy("talk", F.expr(f"at div {PIECE_TURNS}").alias("piece"))
            .agg(F.max("conv_id").alias("conv_id"), entries.alias("entries"), F.min("turn").alias("low"),
                 F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("n_turns"))
            .select("talk", "piece", "conv_id", "entries.at", F.array_join("entries.code", "").alias("turns"),
                    "low", "high", "n_turns"))


def cheapest_path(conversation: list[str]) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost and edits of the best repair of a conversation's pieces, and each piece's first top and edits."""
    tops, origins = {0: (0, "")}, []
    for turns in conversation:
        after: dict[int, tuple[int, str, int]] = {}
        for top, (cost, audit) in tops.items():
            for end, (more, edits) in summary(turns)[top].items():
                after[end] = min(after.get(end, (cost + more, audit + edits, top)), (cost + more, audit + edits, top))
        origins.append({end: top for end, (_, _, top) in after.items()})
        tops = {end: found[:2] for end, found in after.items()}
    cost, audit, top, closing = min(
        (cost + more, audit + edits, top, edits) for top, (cost, audit) in tops.items()
        for end, (more, edits, _) in with_insertions({top: (0, "", STACKS[top])}).items() if end in COMPLETE)
    path = []
    for turns, origin in zip(reversed(conversation), reversed(origins)):
        start = origin[top]
        path.append((start, summary(turns)[start][top][1] + closing))
        top, closing = start, ""
    return cost, audit, path[::-1]


PLAN_SCHEMA = ("talk string, conv_id long, step long, edit string, new_role string, at long, gaps long, blank long, "
               "duplicate long, truncated long, illegal long, cost long, audit string")


def plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit (``step`` is not null) and one for each conversation, from its sorted pieces."""
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64())
                        for c in PLAN_SCHEMA.split(", ")])
    rows: list[dict] = []
    for group in runs(batches, "talk"):
        talk, conv_id = group.column("talk")[0].as_py(), group.column("conv_id")[0].as_py()
        turns = group.column("turns").to_pylist()
        cost, audit, path = cheapest_path(turns)
        step = 0
        for own, at, (top, edits) in zip(turns, group.column("at"), path):
            places = iter(at.as_py())
            for edit, role in zip(edits, edited_roles(top, own, edits)):
                rows.append({"talk": talk, "conv_id": conv_id, "step": step, "edit": edit, "new_role": role,
                             "at": None if edit == "I" else next(places)})
                step += 1
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        codes = "".join(turns)
        faults = [sum(codes.count(f"{4 * role + fault:x}") for role in range(4)) for fault in range(4)]
        roles = codes.translate({ord(f"{i:x}"): (ROLE_INITIALS + "?")[i // 4] for i in range(16)})
        numbered = [x for x in zip(*(group.column(c).to_pylist() for c in ("low", "high", "n_turns"))) if x[2]]
        distinct = sum(n for _, _, n in numbered) - sum(a[1] == b[0] for a, b in zip(numbered, numbered[1:]))
        rows.append({"talk": talk, "conv_id": conv_id, "cost": cost, "audit": audit,
                     "gaps": numbered[-1][1] - numbered[0][0] + 1 - distinct if numbered else 0,
                     "truncated": faults[1], "blank": faults[2], "duplicate": faults[3],
                     "illegal": len(roles) - 1 - sum(roles.count(pair) for pair in FOLLOWING_ROLES)})
    yield pa.RecordBatch.from_pylist(rows, schema)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repairs of all conversations, and their repaired turns.

    The first has a row per conversation: conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated (turns by first fault), illegal (neighbours whose roles can't follow each other), cost,
    and audit: the initials of the edits Keep, Rerole, Delete and Insert in order.  The second has
    the turns that result: conv_id, step, role, text.
    """
    turns = ordered_turns(conversations)
    plan = written(pieces(turns).repartition("talk").sortWithinPartitions("talk", "piece")
                   .mapInArrow(plan_repairs, PLAN_SCHEMA), "repair-plan")
    ledger = plan.where("step is null").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    inserted = plan.where("edit = 'I'").select("conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    stay = plan.where("edit in ('K', 'R')").select("conv_id", "step", "new_role", "at")
    stay = stay.join(turns.select("at", "role", "text"), "at").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text")
    return ledger, stay.unionByName(inserted)


def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each group's lines, joined by newlines, from rows (talk, line) in order."""
    last, digest = None, None
    names = ["talk", "sha256"]
    for batch in batches:
        done = []
        for talk, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if talk == last:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = talk, sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], names=names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], names=names)


def with_fingerprints(ledger: DataFrame, turns: DataFrame) -> DataFrame:
    """``ledger`` with ``repaired_sha256``: the hash of each conversation's repaired ``role:text`` lines.

    Lines stream through the task that hashes them, so a conversation of any length needs no memory.
    """
    talk = F.coalesce(F.concat(F.lit(":"), F.col("conv_id").cast("string")), F.lit("")).alias("talk")
    lines = (turns.select(talk, F.concat("role", F.lit(":"), "text").alias("line"), "step").repartition("talk")
             .sortWithinPartitions("talk", "step").select("talk", "line"))
    hashes = lines.mapInArrow(hash_lines, "talk string, sha256 string")
    return ledger.withColumn("talk", talk).join(hashes, "talk", "left").drop("talk").withColumn(
        "repaired_sha256", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("sha256")
