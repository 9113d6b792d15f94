"""Repairs against a plain search through all edits, over invented conversations with deliberate faults."""

import hashlib
import random
from functools import cache

import pytest

from reelhouse.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may come next


def repaired(rows):
    """What the operator should return for one conversation."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted=0):
        """Cheapest way on from turn i: cost, edits, turns."""
        ways = []

        def way(cost, edit, role, text, following):
            if role is None or role[:1] and role[0] in FOLLOWS[last]:
                rest = best(following, last if role is None else role[0], inserted + 1 if edit == "I" else 0)
                ways.append((cost + rest[0], edit + rest[1], (() if role is None else ((role, text),)) + rest[2]))

        if i == len(rows):
            ways += [(0, "", ())] if last in ("", "a") else []
        else:
            _, role, text = rows[i]
            way(2, "D", None, None, i + 1)
            if faults[i] in ("", "truncated"):
                cut = 5 * (faults[i] == "truncated")
                way(cut, "K", role, text, i + 1)
                way(1 + cut, "R", "user", text, i + 1)
                way(1 + cut, "R", "assistant", text, i + 1)
        if inserted < 3:
            way(5, "I", "user", "", i)
            way(5, "I", "assistant", "", i)
        return min(ways, default=(10**6, "", ()))

    cost, audit, turns = best(0, "")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(11)
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "a. \t", "so ", "one.\ntwo"]
    made = {}
    for i in range(400):
        n = r.choice([1, 2, 3, 4, 5, 6, 9])
        talk = [(t, ["user", "assistant"][t % 2], f"{r.choice(texts[:3])} {t}.") for t in range(n)]
        if i % 2:
            talk = [(r.choice([t, t, t + 3, None]), r.choice(roles), r.choice(texts)) if r.random() < 0.5 else (t, role, text) for t, role, text in talk]
        made[i] = talk + talk[-1:] * r.choice([0, 0, 1])
    made[401] = [(t, r.choice(roles), r.choice(texts) or f"{t}") for t in range(150)]
    made[402] = [(1, "user", "x" * 200_000 + "."), (2, "assistant", "." + " " * 200_000)]
    made[None] = [(1, "user", "Hi."), (2, "assistant", "Ho.")]
    return made


@pytest.mark.parametrize("least, at_once", [(2, 200_000), (8, 40)])  # the second: conversations that span tables
def test_repairs_are_the_cheapest(spark, conversations, least, at_once):
    rows = [(i, *turn) for i, talk in conversations.items() for turn in talk]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS kind", "'x' AS digest", "'y' AS Fault").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = repair_conversations(turns, spark.createDataFrame([(i,) for i in (0, 0, 900)], "conv_id long"), least, at_once).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {i: repaired(talk) for i, talk in conversations.items()} | {900: repaired([])}
    assert {r[0]: tuple(r[1:]) for r in found} == want
    assert len(found) == len(want)
    assert want[900] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
