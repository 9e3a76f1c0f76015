"""Conversation repair against all possible repairs of short conversations."""

import hashlib
import itertools
import random
import re

from lextide.llm.conversation_repair import repair_conversations, repaired_turns

# The turns are made up for the tests.
ROLES, TEXTS = ["user", "assistant", "system", "tool", None], ["Hello.", "Well", "Why?", " ", None, "Yes!\n", "No."]


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = (text or "").rstrip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def all_repairs(turns):
    """Cost, letters and lines of every repair with at most two insertions in a row."""
    choices = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        mend = 3 * (fault == "truncated")
        stay = [] if fault in ("blank", "duplicate") else [(mend, "K", [(role or "", text)]), (mend + 3, "R", [("user", text)]), (mend + 3, "R", [("assistant", text)])]
        choices.append([(4, "D", []), *stay])
    gaps = [(0, "", [])] + [(3 * n, "I" * n, [(r, "") for r in rs]) for n in (1, 2) for rs in itertools.product(["user", "assistant"], repeat=n)]
    steps = [gaps]
    for choice in choices:
        steps += [choice, gaps]
    for picked in itertools.product(*steps):
        lines = sum((p[2] for p in picked), [])
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in lines)):
            yield sum(p[0] for p in picked), "".join(p[1] for p in picked), "\n".join(f"{role}:{text}" for role, text in lines)


def conversations():
    pick = random.Random(5)
    for conversation in range(60):
        turns = [(pick.choice([None, *range(6)]), pick.choice(ROLES), pick.choice(TEXTS)) for _ in range(pick.randint(1, 3))]
        yield conversation, sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))


def table(spark, rows):
    return spark.createDataFrame([(*r, "mine", 9) for r in rows], "conv_id long, turn int, role string, text string, audit string, cost int")


def test_cheapest_of_all_repairs(spark):
    cases = dict(conversations())
    turns = table(spark, [(c, *t) for c, ts in cases.items() for t in ts])
    repairs = repair_conversations(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    texts = {}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(found) == set(cases)
    for conversation, turns in cases.items():
        cost, audit, text = min(all_repairs(turns))
        row, kinds = found[conversation], faults(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert "\n".join(texts.get(conversation, [])) == text
        assert [row.blank, row.duplicate, row.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [(role or " ")[0] for _, role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {n for n, _, _ in turns if n is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversation_and_long_text(spark):
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000) if i != 2500]
    row = repair_conversations(table(spark, [*rows, (1, 0, "user", "word " * 200_000 + "."), (1, 1, "assistant", "Yes.")])).where("conv_id IS NULL").first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 2500 + "I" + "K" * 2499


def test_no_turns(spark):
    turns = table(spark, [])
    assert repair_conversations(turns).collect() == [] and repaired_turns(turns, repair_conversations(turns)).collect() == []
