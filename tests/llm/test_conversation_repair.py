"""Conversation repair against a search through all edits.  The chat turns are made up for the test."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from veilframe.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns, faults):
    """All edits of the turns that give legal roles: the least cost, then the first letters."""
    open_ends = {("", 0, "", ())}
    for i in range(len(turns) + 1):
        for _ in range(2):
            open_ends |= {(r, cost + 3, audit + "I", (*left, (NAMES[r], ""))) for top, cost, audit, left in open_ends for r in NEXT[top] if r != "s"}
        if i == len(turns):
            return min((cost, audit, left) for top, cost, audit, left in open_ends if top in ("", "a"))
        (role, text), fault, after = turns[i], faults[i], set()
        for top, cost, audit, left in open_ends:
            after.add((top, cost + 4, audit + "D", left))
            if fault in ("", "truncated"):
                price = cost + 3 * (fault != "")
                after |= {(r, price + 3, audit + "R", (*left, (NAMES[r], text))) for r in NEXT[top] if r != "s"}
                if role and role[0] in NEXT[top]:
                    after.add((role[0], price, audit + "K", (*left, (role, text))))
        least = min(cost for _, cost, _, _ in after)
        open_ends = {x for x in after if x[1] <= least + 12}


def expected(turns):
    roles = [(role or "", text or "") for _, role, text in turns]
    faults, seen = [], set()
    for role, text in roles:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[0] not in ".!?" else "")
        seen.add((role, text))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    cost, audit, left = cheapest(roles, faults)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest if left else None


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_repairs_are_the_cheapest(spark, partitions):
    draw, rows = random.Random(9), []
    for conv in range(60):
        roles = ["system"] * draw.randint(0, 1) + ["user", "assistant"] * draw.randint(0, 2)
        for turn, role in enumerate(roles):
            role = draw.choice([role, role, role, "user", "system", None, "tool"])
            text = draw.choice([f"Line {turn}.", f"Line {turn}.", "Same!", "cut off", " \n", None])
            rows += [(conv, turn * draw.choice([1, 1, 2]) if turn else None, role, text)] * draw.choice([1, 1, 1, 2])
    rows = sorted({(c, t): (c, t, r, x) for c, t, r, x in rows}.values(), key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    rows += [rows[5]] * 2
    rows.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # with many, conversations are parsed in parts
    try:
        report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' conv", "1 edits"))
        found = {r[0]: tuple(r)[1:] for r in report.join(conversation_digests(repaired), "conv_id", "left").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {conv: expected([r[1:] for r in turns]) for conv, turns in groupby(rows, key=lambda r: r[0])}


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [df.count() for df in repair_conversations(empty)] == [0, 0]
    report, repaired = repair_conversations(spark.createDataFrame([(None, None, "user", "Hi."), (None, 1, "assistant", "Hello!")], SCHEMA))
    assert [(r["conv_id"], r["audit"]) for r in report.collect()] == [(None, "KK")] and repaired.count() == 2
