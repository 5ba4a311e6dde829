"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import hashlib
import random

import pytest
from factsheets.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string, extra int"


def exhaustive(turns):
    """The cheapest, then ASCII-least edits of a short conversation, found by trying all that cost less than deleting it."""
    seen, marked = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        marked.append((role, text, not words or (role, text) in seen, bool(words) and words[-1] not in ".!?"))
        seen.add((role, text))
    best = (4 * len(turns), "D" * len(turns), [])

    def go(i, cost, letters, out):
        nonlocal best
        if cost > best[0]:
            return
        roles = [r for r, _ in out]
        if i == len(marked) and (not out or roles[-1] == "assistant"):
            best = min(best, (cost, letters, out))
        expected = "assistant" if roles and roles[-1] == "user" else "user"
        go(i, cost + 3, letters + "I", [*out, (expected, "")])
        if i < len(marked):
            role, text, gone, cut = marked[i]
            go(i + 1, cost + 4, letters + "D", out)
            if not gone:
                if role == expected or (role == "system" and not out):
                    go(i + 1, cost + 3 * cut, letters + "K", [*out, (role, text)])
                if role != expected:
                    go(i + 1, cost + 3 + 3 * cut, letters + "R", [*out, (expected, text)])

    go(0, 0, "", [])
    return best


def some_conversations():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "a. b"]
    made = {i: [(rng.choice(["user", "assistant", "system", " "]), rng.choice(texts)) for _ in range(rng.randint(1, 7))] for i in range(120)}
    made[500] = [("user", "Same."), ("assistant", "Same.")] * 3
    return made


@pytest.mark.parametrize("piece_turns", [2, 1000])
def test_repairs_are_the_cheapest(spark, piece_turns):
    made = some_conversations()
    rows = [(c, i if i % 5 else i + 1, r, t, 0) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    order = lambda c: [(r, t) for _, r, t in sorted((n, r, t) for conv, n, r, t, _ in rows if conv == c)]
    plan = C.plan_repairs(spark.createDataFrame(rows, TURNS).repartition(3), piece_turns=piece_turns)
    report = {r["conv_id"]: r for r in C.repair_report(plan).collect()}
    repaired = {}
    for r in sorted(C.repaired_turns(plan).collect(), key=lambda r: (r["conv_id"], r["position"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
        assert r["position"] == len(repaired[r["conv_id"]]) - 1
    digests = {r["conv_id"]: r["sha256"] for r in C.conversation_digests(C.repaired_turns(plan)).collect()}
    for c in made:
        turns = order(c)
        cost, letters, out = exhaustive(turns)
        got = report[c]
        assert (got["cost"], got["audit"]) == (cost, letters), turns
        assert repaired.get(c, []) == out
        assert digests.get(c) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)
        numbers = [n for conv, n, *_ in rows if conv == c]
        assert got["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert got["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        blank = sum(not t.strip() for _, t in turns)
        assert (got["blank"], got["duplicate"]) == (blank, len([x for x in turns if x[1].strip()]) - len({x for x in turns if x[1].strip()}))


def test_odd_turns(spark):
    rows = [(1, None, None, None, 0), (2, None, "user", "Hi.", 0), (2, None, "user", "Hi.", 0), (2, 4, "assistant", "Hello.", 0), (None, 1, "user", "x", 0)]
    rows += [(3, i, "user" if i % 2 else "assistant", f"Line {i}.", 0) for i in range(1, 3001)] + [(4, 1, "user", "Again.", 0)] * 5000
    frame = spark.createDataFrame(rows, TURNS)
    got = {r["conv_id"]: r for r in C.repair_report(C.plan_repairs(frame)).collect()}
    assert (got[1]["blank"], got[1]["audit"], got[1]["gaps"]) == (1, "D", 0)
    assert (got[2]["duplicate"], got[2]["audit"], got[2]["illegal"]) == (1, "KDK", 1)
    assert got[None]["audit"] == "D" and got[3]["audit"] == "K" * 3000
    assert (got[4]["duplicate"], got[4]["illegal"], got[4]["audit"]) == (4999, 4999, "K" + "D" * 4999 + "I")
    assert C.repair_report(C.plan_repairs(frame.limit(0))).count() == C.repaired_turns(C.plan_repairs(frame.limit(0))).count() == 0
