"""Conversation repair against a search over all edits. The chat turns are made up for these tests."""

import heapq
import random
import re

from uptake.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?\Z")
#: Roles that can still grow into a sound conversation, by what they end with.
STATES = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """Cheapest edits by a shortest-path search that compares whole audits."""
    rows = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, kept = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(kept), faults
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(3, "I", i, r, (("user" if r == "u" else "assistant"), "")) for r in STATES[last] if r != "s"]
        if i < len(rows):
            _, _, role, text = rows[i]
            steps.append((4, "D", i + 1, last, None))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in STATES[last]:
                    steps.append((extra, "K", i + 1, role[:1], (role, text)))
                steps += [(3 + extra, "R", i + 1, r, ("user" if r == "u" else "assistant", text)) for r in STATES[last] if r != "s"]
        for price, edit, to, state, line in steps:
            heapq.heappush(queue, (cost + price, audit + edit, to, state, kept + ((line,) if line else ())))


def repaired(spark, rows):
    return {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_cheapest_and_least_repairs(spark):
    rng = random.Random(12)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. ", "é漢"]
    rows = [
        (c, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts) + rng.choice(["", str(rng.randint(0, 99)) + "."]))
        for c in range(700)
        for _ in range(rng.randint(1, 9))
    ]
    found = repaired(spark, rows)
    assert len(found) == 700
    for c, row in found.items():
        members = [r for r in rows if r[0] == c]
        cost, audit, lines, faults = plain_repair(members)
        assert (row["cost"], row["audit"], [tuple(x) for x in row["repaired"]]) == (cost, audit, lines)
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert SOUND.match("".join(x["role"][0] for x in row["repaired"]))
        initials = [r[2][:1] for r in sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in members)]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        turns = {r[1] for r in members} - {None}
        assert row["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_long_and_odd_conversations(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_001)]
    found = repaired(spark, [*long, (None, 1, "user", "No id."), (2, None, None, None)])
    assert (found[1]["cost"], found[1]["audit"]) == (3, "K" * 30_001 + "I") and len(found[1]["repaired"]) == 30_002
    assert (found[None]["audit"], found[2]["audit"], found[2]["blank"]) == ("KI", "D", 1)
    assert repaired(spark, []) == {}
