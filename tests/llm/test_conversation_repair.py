"""Conversation repairs against a search through all edits."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from cartwright.llm import conversation_repair

FULL = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Every way to edit the turns that costs no more than deleting them all, and the best of them."""
    seen, faults = set(), []
    for turn in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        faults.append("gone" if not letters or turn in seen else "" if letters[-1] in ".!?" else "cut")
        seen.add(turn)
    results = []

    def edit(at: int, cost: int, audit: str, lines: list[str]) -> None:
        if cost > 3 * len(turns):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            results.append((cost, audit, lines))
        for role in FULL.values():
            edit(at, cost + 2, audit + "I", [*lines, f"{role}:"])
        if at == len(turns):
            return
        role, text = turns[at]
        edit(at + 1, cost + 3, audit + "D", lines)
        if faults[at] != "gone":
            price = cost + (faults[at] == "cut")
            edit(at + 1, price, audit + "K", [*lines, f"{role}:{text}"])
            for other in FULL.values():
                edit(at + 1, price + 2, audit + "R", [*lines, f"{other}:{text}"])

    edit(0, 0, "", [])
    return min(results)


def repaired(spark, rows: list[tuple]) -> dict:
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ledger, turns = conversation_repair.repair(frame)
    result = conversation_repair.with_fingerprints(ledger, turns).collect()
    assert len(result) == len({r[0] for r in rows})
    return {r["conv_id"]: r for r in result}


def test_repairs_are_the_cheapest(spark):
    # Conversations made up for the test, with faults of every kind.
    rng = random.Random(11)
    rows = [(conv, turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
             rng.choice(["Hi.", "Why?", "I am", "", " \t", "So! "]))
            for conv in range(150) for turn in range(rng.randint(1, 4))]
    got = repaired(spark, rows)
    for conv, row in got.items():
        cost, audit, lines = cheapest([(r[2], r[3]) for r in rows if r[0] == conv])
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert row["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()


def test_nulls_repeats_and_gaps(spark):
    # Made-up turns.
    got = repaired(spark, [(1, 5, "user", "Yes."), (1, 5, "user", "Yes."), (1, 9, "assistant", None), (1, None, None, "x"),
                           (None, None, "user", "Hello there")])
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (3, 1, 1, 1, 2)
    assert (one["cost"], one["audit"]) == cheapest([(" ", "x"), ("user", "Yes."), ("user", "Yes."), ("assistant", " ")])[:2]
    assert got[None]["audit"] == "D" and got[None]["gaps"] == 0  # as dear as keeping it and adding an answer


def test_long_conversation_is_parsed_in_pieces(spark):
    # Made-up turns: pairs with every tenth answer missing, and one line that comes back at the end.
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5000) if i % 20 != 7]
    rows.append((7, 5001, "user", "Line 0."))
    row = repaired(spark, rows)[7]
    assert (row["gaps"], row["duplicate"], row["illegal"]) == (251, 1, 250)
    assert row["cost"] == 250 * 2 + 3 and row["audit"].count("I") == 250 and row["audit"].endswith("D")


@pytest.mark.parametrize("turns", ["", "1", "5966", "0" * 5, "4848a9f3"])
def test_pieces_give_the_same_as_the_whole(turns):
    whole = conversation_repair.cheapest_path([turns])[:2]
    for cut in range(len(turns)):
        assert conversation_repair.cheapest_path([turns[:cut], turns[cut:]])[:2] == whole


def test_empty_table(spark):
    assert repaired(spark, []) == {}
