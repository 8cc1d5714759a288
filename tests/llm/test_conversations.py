"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from ratingflow.llm.conversations import BLANKS, conversation_repairs, repaired_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, code string, edit string"
NUMBERS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def made_up_turns() -> list[tuple]:
    r = random.Random(8)
    texts = ["Yes.", "Why?", "cut off", "", " \t", "Done!  ", "a.b", None]
    rows = [(conv, r.choice([None, *range(12)]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             r.choice([*texts, f"Answer {k}."] if r.random() < 0.5 else [f"Answer {k}."]))
            for conv in [None, *range(60)] for k in range(r.choice([1, 2, 5, 9]))]
    rows += [(77, 3, "user", "The same.")] * 500 + [(77, k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(10, 3010)]
    return [row + ("x", None) for row in rows]


def plainly_repaired(rows: list[tuple]) -> tuple:
    """Least cost, then least edits, by a search from the first row on."""
    rows = [(t is not None, t or 0, " " if role is None else role, " " if text is None else text) for _, t, role, text, *_ in rows]
    rows.sort(key=lambda x: (*x[:3], hashlib.sha256(f"{len(x[2])}:{x[2]}{x[3]}".encode()).digest()))
    faults, seen = "", set()
    for _, _, role, text in rows:
        bare = text.strip(BLANKS)
        faults += "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = [role[:1] for _, _, role, _ in rows]
    heap, done = [(0, "", 0, "", None)], set()
    while True:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(heap, (cost + 5, edits + "I", at, due, (lines, f"{name}:")))
        if at < len(rows):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, lines))
            if faults[at] in "-t":
                cost += 5 * (faults[at] == "t")
                role, text = rows[at][2:]
                heapq.heappush(heap, (cost + 1, edits + "R", at + 1, due, (lines, f"{name}:{text}")))
                if initials[at] == due or (initials[at] == "s" and not last):
                    heapq.heappush(heap, (cost, edits + "K", at + 1, initials[at], (lines, f"{role}:{text}")))
    said = []
    while lines:
        lines, line = lines
        said.append(line)
    turns = {t for known, t, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits,
            hashlib.sha256("\n".join(reversed(said)).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(5).cache()


def test_repairs_equal_a_search_over_all_edits(turns):
    found = {r.conv_id: tuple(r[c] for c in [*NUMBERS, "audit", "repaired_sha256"]) for r in repaired_conversations(turns).collect()}
    rows = made_up_turns()
    short = [c for c in found if c != 77]
    assert found == {conv: plainly_repaired([row for row in rows if row[0] == conv]) for conv in [*short, 77]}


def test_repaired_turns_alternate_and_end_with_the_assistant(turns):
    rows = repaired_turns(turns, conversation_repairs(turns)).orderBy("conv_id", "position").collect()
    said: dict = {}
    for row in rows:
        assert row.position == len(said.setdefault(row.conv_id, ""))
        said[row.conv_id] += row.role[0]
    assert all(s.removeprefix("s") == "ua" * (len(s) // 2) for s in said.values())


def test_no_turns_give_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
