"""Conversation repair against a search that keeps every cheapest way. All turns are made up for the test, faults included."""

from __future__ import annotations

import hashlib
import random
import re

from cohortkit.llm.conversation_repair import repair_conversations, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit int"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows):
    """Cost, edits and repaired turns by keeping all ways of equal cost."""
    ways = {"": (0, {("", ())})}

    def offer(found, last, cost, texts):
        if last not in found or cost < found[last][0]:
            found[last] = (cost, texts)
        elif cost == found[last][0]:
            found[last] = (cost, found[last][1] | texts)

    def insert(ways):
        found = dict(ways)
        for last, (cost, texts) in ways.items():
            for role in ("user", "assistant"):
                if (last, role[0]) in NEXT:
                    offer(found, NEXT[last, role[0]], cost + 5, {(edits + "I", (*kept, f"{role}:")) for edits, kept in texts})
        return found

    ways, seen = insert(insert(ways)), set()
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        role, text = role or "", text or ""
        gone = not text.strip() or (role, text) in seen
        seen.add((role, text))
        extra = 0 if re.search(r"[.!?]\s*\Z", text) else 5
        found = {}
        for last, (cost, texts) in ways.items():
            offer(found, last, cost + 2, {(edits + "D", kept) for edits, kept in texts})
            for new, price, edit in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                if not gone and (last, new[:1]) in NEXT:
                    offer(found, NEXT[last, new[:1]], cost + extra + price, {(edits + edit, (*kept, f"{new}:{text}")) for edits, kept in texts})
        ways = insert(insert(found))
    ends = [ways[last] for last in ("", "a") if last in ways]
    cost = min(c for c, _ in ends)
    edits, kept = min(way for c, ways in ends if c == cost for way in ways)
    return cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Well, I", "So?", " ", None, "Made up. "]
    rows = []
    for conv in range(300):
        for turn in range(rng.randint(1, 9)):
            row = (conv or None, rng.choice([turn, turn, None]), rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts) and f"{rng.choice(texts)}{rng.randint(0, 5)}.")
            rows += [row] * rng.choice([1, 1, 1, 2])
    got = repair_summary(repair_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))).collect()
    assert len(got) == 300
    for r in got:
        expected = cheapest([row[1:] for row in rows if row[0] == r["conv_id"]])
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == expected


def test_long_conversation_and_known_counts(spark):
    rows = [(1, turn, "user" if turn % 2 else "assistant", f"Turn {turn}.", "x", 0) for turn in range(1, 3001) if turn != 70]
    rows += [(2, 1, "user", "Hi.", "x", 0), (2, 4, "user", "Hi.", "x", 0), (2, 4, "assistant", "", "x", 0), (2, 5, "assistant", "And then", "x", 0)]
    got = {r["conv_id"]: r for r in repair_summary(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[1]["gaps"], got[1]["illegal"], got[1]["cost"], len(got[1]["audit"])) == (1, 1, 2, 2999)
    assert tuple(got[2])[1:8] == (2, 1, 1, 1, 0, 8, "DDDD")
    empty = repair_summary(repair_conversations(spark.createDataFrame([], SCHEMA)))
    assert empty.count() == 0


def test_edited_rows_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Fine."), (1, 2, None, "Odd?"), (1, 3, "assistant", "Bye.")]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["turn"], r["edit"], r["new_role"], r["text"]) for r in edits] == [
        (0, "K", "user", "Hello."),
        (1, "R", "assistant", "Fine."),
        (2, "R", "user", "Odd?"),
        (3, "K", "assistant", "Bye."),
    ]
