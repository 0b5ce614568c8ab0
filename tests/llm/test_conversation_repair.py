"""Conversation repair against exhaustive search. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from listpulse.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, edit int"


def judged(rows: list[tuple]) -> list[tuple]:
    """``(role, text, fault)`` of one conversation's ``(turn, role, text)``, in order."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, out = set(), []
    for _, _, role, text in rows:
        written = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not written else "duplicate" if (role, text) in seen else None if written[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Best-first search over all edits: cost, letters, and the repaired conversation."""
    heap, limit = [(0, "", 0, "", ())], len(turns) * 2 + 4
    while heap:
        cost, audit, at, roles, lines = heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        for role in ("user", "assistant"):
            if len(roles) < limit and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at == len(turns):
            continue
        own, text, fault = turns[at]
        heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
        if fault in ("blank", "duplicate"):
            continue
        for letter, role, extra in (("K", own, 0), ("R", "user", 3), ("R", "assistant", 3)):
            if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                more = cost + extra + (3 if fault else 0)
                heappush(heap, (more, audit + letter, at + 1, roles + role[0], (*lines, f"{role}:{text}")))
    raise AssertionError("no repair")


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "tool", ""], ["Yes.", "No?", "Well", "", " \n", None, "So!\n"]
    return [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Turn {i}.")
            for i in range(draw.randint(1, 7))]


def test_repairs_match_exhaustive_search(spark):
    talks = {i: made_up(i) for i in range(150)}
    rows = [(i, *turn, 1) for i, talk in talks.items() for turn in talk]
    random.Random(0).shuffle(rows)
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == set(talks)
    for i, talk in talks.items():
        turns = judged(talk)
        cost, audit, lines = cheapest(turns)
        row = found[i]
        assert (row["cost"], row["audit"]) == (cost, audit), talk
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest(), talk
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(t[2] == fault for t in turns)
        initials = [t[0][:1] for t in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t[0] for t in talk if t[0] is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_are_the_reported_ones(spark):
    rows = [(1, 0, "assistant", "Hello.", 1), (1, 1, "user", "Hi.", 1), (1, 2, "user", "", 1), (None, 5, "system", "Be kind.", 1)]
    edits = conversation_repair.repaired_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place").collect()
    assert [tuple(e) for e in edits] == [
        (None, 0, 5, "D", None, None),
        (1, 0, None, "I", "user", ""),
        (1, 1, 0, "K", "assistant", "Hello."),
        (1, 2, 1, "K", "user", "Hi."),
        (1, 3, 2, "D", None, None),
        (1, 4, None, "I", "assistant", ""),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_long_conversations_are_planned_block_by_block(monkeypatch, seed):
    """The plans do not depend on where blocks end."""
    draw = random.Random(seed)
    kinds = draw.choices(range(len(conversation_repair.EDITS)), k=400)

    def plans(cut: int) -> list[int]:
        found, values, place = [], conversation_repair.LAST_VALUES, 0
        for i, kind in enumerate(kinds):
            if i % cut == cut - 1:
                values, place = conversation_repair.shortened(values), 0
            values, place = conversation_repair.best_edits(iter([kind]), values, place, found)
        return found

    assert plans(1000) == plans(5) == plans(1)


def test_long_and_missing_conversations(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}." if i != 2500 else "Turn 2498.", 1) for i in range(5000)]
    row = conversation_repair.repair_report(spark.createDataFrame(rows, TURNS)).first()
    assert (row["duplicate"], row["illegal"], row["cost"], row["gaps"]) == (1, 0, 7, 0)
    assert row["audit"].count("K") == 4999 and sorted(set(row["audit"])) == ["D", "I", "K"]
    assert conversation_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
