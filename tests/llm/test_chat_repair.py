"""Repairs of conversations against trying out all edits. All chats are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm import chat_repair
from marketlake.llm.chat_repair import repair_conversations

DDL = "conv_id long, turn int, role string, text string"


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        found.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def _all_edits(turns):
    """The cheapest edits and what they leave, by trying out all with at most two insertions in a row."""
    faults, new = _faults(turns), [("I", 3, ("user", "")), ("I", 3, ("assistant", ""))]
    inserts = [p for n in range(3) for p in itertools.product(new, repeat=n)]
    choices = [inserts]
    for (role, text), fault in zip(turns, faults):
        own = [("D", 4, None)]
        if fault in (None, "truncated"):
            extra = 3 if fault else 0
            own += [("K", extra, (role, text)), ("R", 3 + extra, ("user", text)), ("R", 3 + extra, ("assistant", text))]
        choices += [[(o,) for o in own], inserts]
    best = None
    for way in itertools.product(*choices):
        edits = [e for part in way for e in part]
        left = [t for _, _, t in edits if t]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
            found = (sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits), left)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("block_bits", [8, 1])
def test_equals_trying_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(chat_repair, "BLOCK_BITS", block_bits)
    chance = random.Random(block_bits)
    talks = {
        i: [(chance.choice(["system", "user", "assistant", "tool", ""]), chance.choice(["Yes.", "No", "", "Why? ", "Oh!\n", " "])) for _ in range(chance.randrange(1, 4))]
        for i in range(40)
    }
    rows = [(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]
    report, turns = repair_conversations(spark.createDataFrame(rows, DDL))
    left = {}
    for r in turns.orderBy("conv_id", "place").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == talks.keys()
    for i, own in talks.items():
        cost, audit, repaired = _all_edits(own)
        assert (found[i].cost, found[i].audit, left.get(i, [])) == (cost, audit, repaired), own
        faults = _faults(own)
        assert (found[i].blank, found[i].duplicate, found[i].truncated) == tuple(faults.count(f) for f in chat_repair.FAULTS)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        assert found[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    chance = random.Random(7)
    rows = [(5, chance.choice([None, n // 2, n]), chance.choice(["system", "user", "assistant"]), chance.choice(["A.", "b", "", f"{n}!"])) for n in range(700)]
    turns = spark.createDataFrame(rows, DDL).withColumn("at", F.lit("other column"))
    whole = [[r.asDict() for r in t.collect()] for t in repair_conversations(turns)]
    monkeypatch.setattr(chat_repair, "BLOCK_BITS", 2)
    parts = [[r.asDict() for r in t.collect()] for t in repair_conversations(turns.repartition(7))]
    assert whole == parts
    roles = "".join(r["role"][0] for r in whole[1])
    assert re.fullmatch("s?(ua)+", roles)
    numbers = {n for _, n, _, _ in rows if n is not None}
    assert whole[0][0]["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)


def test_nulls_and_no_turns(spark):
    rows = spark.createDataFrame([(1, None, None, "Hi."), (1, None, "user", None), (None, 3, "user", "A long one. " * 50_000)], DDL)
    report, turns = repair_conversations(rows)
    found = {r.conv_id: (r.gaps, r.blank, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (0, 1, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 3, "KI")}
    assert [(r.conv_id, r.place, r.role, len(r.text)) for r in turns.orderBy("place").collect()] == [(None, 0, "user", 600_000), (None, 1, "assistant", 0)]
    assert [t.count() for t in repair_conversations(rows.limit(0))] == [0, 0]
