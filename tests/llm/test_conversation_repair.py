"""Repairs against every possible sequence of edits, and sequences compared as
plain strings. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from stayscope.llm import audit_trail, conversation_repair
from stayscope.llm.audit_trail import Step, letters, precedes, settle
from stayscope.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, removed boolean, fault int, cost string"
BLANKS = " \t\n\x0b\x0c\r"


def first_faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        ink = text.strip(BLANKS)
        out.append("blank" if not ink else "duplicate" if (role, text) in seen else None if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """Search over (cost, edits) in ascending order until one repair is legal."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, turns = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in turns)
        if len(turns) > len(rows) + 3 or not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, edits + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, turns))
            if faults[at] not in ("blank", "duplicate"):
                extra = int(faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 2, edits + "R", at + 1, (*turns, (new, text))))


def report(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = first_faults(rows)
    cost, audit, repaired = cheapest(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest())


def made_up(pick):
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", None], ["Yes.", "No!", "And then", "é?", " \n", "", "Why? \t", None]
    turns = [pick.choice([None, *range(7)]) for _ in range(pick.randint(1, 6))]
    return [(turn, pick.choice(roles), pick.choice(texts)) for turn in turns]


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repairs_equal_exhaustive_search(spark):
    pick = random.Random(11)
    talks = {i: made_up(pick) for i in range(250)}
    rows = [(i, *row, False, 1, "x") for i, talk in talks.items() for row in talk]
    pick.shuffle(rows)
    assert found(repair_conversations(spark.createDataFrame(rows, TURNS))) == {i: report(t) for i, t in talks.items()}


def test_removed_rows_leave_their_conversation(spark):
    rows = [(1, 0, "user", "Hi.", True, 0, ""), (2, 0, "user", "Hi.", True, 0, ""), (2, 0, "user", "Hi.", None, 0, ""), (None, 3, "user", "Hi.", False, 0, "")]
    results = found(repair_conversations(spark.createDataFrame(rows, TURNS)))
    assert results[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert results[2] == results[None] == report([(0, "user", "Hi.")])
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversation_is_settled_on_the_way(spark, monkeypatch):
    pick = random.Random(2)
    rows = [(i, pick.choice(["user", "assistant"]), f"{i}{pick.choice('.,')}") for i in range(9000)]
    whole = conversation_repair.Conversation()
    monkeypatch.setattr(conversation_repair, "SETTLE_ROWS", 10**9)
    for turn, role, text in rows:
        whole.add(turn, role, text, None if text[-1] == "." else "truncated")
    talk = spark.createDataFrame([(1, *row) for row in rows], "conv_id int, turn int, role string, text string")
    assert found(repair_conversations(talk)) == {1: whole.report()}


@pytest.mark.parametrize("base", [1_000_003, 0])
def test_order_of_sequences(base, monkeypatch):
    """With base 0 only the last letter counts, so hashes collide all the time."""
    monkeypatch.setattr(audit_trail, "_BASE", base)
    pick = random.Random(1)
    steps = [Step(None)]
    for _ in range(300):
        steps.append(Step(pick.choice(steps[-20:]), pick.choice("DIK")))
    for _ in range(3000):
        a, b = pick.choice(steps), pick.choice(steps)
        assert precedes(a, b) == (letters(a) < letters(b))
    ends = steps[-5:]
    done, rest = settle(ends)
    assert [done + letters(s) for s in rest] == [letters(s) for s in ends]
