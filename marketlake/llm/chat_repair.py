"""The cheapest edits that give each conversation a sound order of roles.

Sound is an optional system turn followed by one or more pairs of user and assistant, or
nothing at all. A weight is one whole number: its high digits are the cost, its low digits
spell the edits, first edit first, with zeros after the end. The least number therefore is
the cheapest way, and among equals the first in alphabetical order. Edits are found from
the last turn to the first. Long conversations are cut into blocks, each solved for every
role before and after it, so that no task needs a whole one at this step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.work import stored

#: A block has two to this power of turns at most.
BLOCK_BITS = 8
#: Costs of the edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Digits of the edits Delete, Insert, Keep and Rerole, in alphabetical order.
LETTERS = "\0DIKR"
_DIGIT = 3
#: Faults of a turn, the first of which counts.
FAULTS = ("blank", "duplicate", "truncated")
#: What came last is 0 at the start, then 1 for system, 2 for user, 3 for assistant. For
#: each of these: the role that an edited or new turn takes next, and those that may stay.
_NEXT, _MAY_STAY = (2, 2, 3, 2), ((1, 2), (2,), (3,), (2,))
#: Edits after the last turn, and their cost, by what came last.
_CLOSING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


def _put(weight: int | None, width: int, cost: int, letter: str) -> int | None:
    """A weight with one more edit before all others."""
    if weight is None:
        return None
    spelled = weight & ((1 << width) - 1)
    return ((weight >> width) + cost << width) | (LETTERS.index(letter) << (width - _DIGIT)) | (spelled >> _DIGIT)


def _least(*weights: int | None) -> int | None:
    return min((w for w in weights if w is not None), default=None)


def _width(n_turns: int) -> int:
    """Bits for the edits of a block: two insertions and one other edit for each turn."""
    return 3 * _DIGIT * n_turns


@lru_cache(maxsize=20_000)
def block_weights(codes: tuple[int, ...]) -> list[int | None]:
    """Least weights of a block for each role before and after it (4 x 4).

    A code is the role's number, plus 4 for a truncated turn, or 8 for one that has to go.
    """
    width, found = _width(len(codes)), []
    for end in range(4):
        ahead = [0 if state == end else None for state in range(4)]
        for code in reversed(codes):
            fault, role = divmod(code, 4)
            here = []
            for state in range(4):
                ways = [_put(ahead[state], width, DELETE, "D")]
                if fault < 2:
                    ways.append(_put(ahead[_NEXT[state]], width, REROLE + TRUNCATED * fault, "R"))
                    if role in _MAY_STAY[state]:
                        ways.append(_put(ahead[role], width, TRUNCATED * fault, "K"))
                here.append(_least(*ways))
            # After two insertions a third would only repeat the first.
            one = [_least(here[s], _put(here[_NEXT[s]], width, INSERT, "I")) for s in range(4)]
            ahead = [_least(here[s], _put(one[_NEXT[s]], width, INSERT, "I")) for s in range(4)]
        found.append(ahead)
    return [found[end][start] for start in range(4) for end in range(4)]


def cheapest_edits(blocks: list[tuple[int, list[int | None]]]) -> tuple[int, str]:
    """Cost and letters of the edits of a conversation, from the turns and weights of its blocks."""
    costs, steps = [cost for cost, _ in _CLOSING], []
    for n_turns, weights in reversed(blocks):
        width, step = _width(n_turns), []
        for start in range(4):
            ways = [(w + (costs[end] << width), end) for end, w in enumerate(weights[4 * start : 4 * start + 4]) if w is not None]
            step.append(min(ways))
        costs = [w >> width for w, _ in step]
        steps.append((width, step))
    state, edits = 0, []
    for width, step in reversed(steps):
        weight, state = step[state]
        digits = (weight >> at & 7 for at in range(width - _DIGIT, -1, -_DIGIT))
        edits.append("".join(LETTERS[d] for d in digits if d))
    return costs[0], "".join(edits) + _CLOSING[state][1]


def _in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with their place ``at``, which rises with id, turn, role and text digest."""
    kept = turns.select(F.col(id_col).alias("id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    kept = kept.withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = ("id", "turn", "role", "digest")
    return stored(kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")


def _illegal(codes: tuple[int, ...]) -> int:
    """Neighbours whose roles can't follow each other; a user may follow an assistant."""
    return sum((a % 4, b % 4) not in ((1, 2), (2, 3), (3, 2)) for a, b in zip(codes, codes[1:]))


def _plan(blocks: list[dict]) -> dict:
    """What a conversation's blocks come to together."""
    lows, highs = ([b[end] for b in blocks if b[end] is not None] for end in ("low", "high"))
    shared = sum(a["high"] == b["low"] and b["low"] is not None for a, b in zip(blocks, blocks[1:]))  # a turn number in two blocks
    borders = sum(_illegal((a["last"], b["first"])) for a, b in zip(blocks, blocks[1:]))
    cost, audit = cheapest_edits([(b["size"], [w if w is None else int.from_bytes(w) for w in b["weights"]]) for b in blocks])
    return {
        "gaps": max(highs) - min(lows) + 1 - sum(b["numbers"] for b in blocks) + shared if lows else 0,
        "illegal": sum(b["illegal"] for b in blocks) + borders,
        "cost": cost,
        "audit": audit,
    }


def _plans(ordered: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and its cheapest edits."""
    text, letter = F.col("text"), F.substring("role", 1, 1)
    initial = F.when(letter == "s", 1).when(letter == "u", 2).when(letter == "a", 3).otherwise(0)
    turns = ordered.select(
        "id", "at", "turn", "role", "digest",
        initial.alias("initial"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )
    # Places are unique, so no key of this join has many rows, however often a text is repeated.
    first = turns.groupBy("id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
    judged = turns.join(first, "at", "left").withColumn("fault", fault)
    code = F.col("initial") + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    counts = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in FAULTS]
    blocks = judged.groupBy("id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))), lambda x: x["code"]).alias("codes"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"), *counts,
    )

    @F.arrow_udf("struct<illegal long, weights array<binary>>")
    def solve(codes: pa.Array) -> pa.Array:
        found = []
        for own in map(tuple, codes.to_pylist()):
            weights = [w if w is None else w.to_bytes(w.bit_length() // 8 + 1) for w in block_weights(own)]
            found.append({"illegal": _illegal(own), "weights": weights})
        return pa.array(found, pa.struct({"illegal": pa.int64(), "weights": pa.list_(pa.binary())}))

    @F.arrow_udf("struct<gaps long, illegal long, cost long, audit string>")
    def plan(conversations: pa.Array) -> pa.Array:
        kind = pa.struct({"gaps": pa.int64(), "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string()})
        return pa.array(map(_plan, conversations.to_pylist()), kind)

    solved = blocks.withColumn("solved", solve("codes"))
    block = F.struct(
        "block", "low", "high", "numbers", F.size("codes").alias("size"), F.element_at("codes", 1).alias("first"),
        F.element_at("codes", -1).alias("last"), "solved.illegal", "solved.weights",
    )
    whole = solved.groupBy("id").agg(F.collect_list(block).alias("blocks"), *(F.sum(f).alias(f) for f in FAULTS))
    in_order = F.array_sort("blocks", lambda a, b: F.when(a["block"] < b["block"], -1).otherwise(1))
    return whole.withColumn("plan", plan(in_order)).select("id", "plan.gaps", *FAULTS, "plan.illegal", "plan.cost", "plan.audit")


def _edited(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits. Each conversation's edits are sorted before its turns, which pass one by one."""
    edits = plans.select("id", F.lit(-1).cast("long").alias("at"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(ordered.select("id", "at", "role", "text")).repartition("id").sortWithinPartitions("id", "at")
    names = ["id", "place", "role", "text"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place, last, letters, id_type = None, 0, "", iter(""), None
        done: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal place, last
            done.append((number, place, role, text))
            place, last = place + 1, role

        def next_role() -> str:
            return "assistant" if last[:1] == "u" else "user"

        def until_turn() -> str | None:
            """Insert turns up to the next edit of a given one."""
            for letter in letters:
                if letter != "I":
                    return letter
                add(next_role(), "")
            return None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (id_type, pa.int64(), pa.string(), pa.string())
            return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for own, at, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if at < 0:
                    until_turn()
                    number, place, last, letters = own, 0, "", iter(text)
                    continue
                letter = until_turn()
                if letter != "D":
                    add(role if letter == "K" else next_role(), text)
            yield batch_of(done)
            done.clear()
        if id_type is not None:
            until_turn()
            yield batch_of(done)

    return rows.mapInArrow(edit, f"id {plans.schema['id'].dataType.simpleString()}, place long, role string, text string")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair their order of roles at the least cost.

    ``turns`` has the columns id_col, turn (number), role and text; others are ignored. A
    null role or text counts as empty. Turns are taken by number, nulls first; those with
    equal numbers by role and digest of the text. The first fault of a turn counts: blank
    (no text), duplicate (role and text seen before) or truncated (no full stop, question
    or exclamation mark at the end). Edits and their costs: Keep 0, Rerole to user or
    assistant 3, Delete 4 (blank and duplicate turns have to go), Insert an empty turn 3;
    a truncated turn that stays adds 3.

    Returns two tables. The first has a row for each conversation: id_col, gaps (missing
    numbers), blank, duplicate, truncated, illegal (neighbours in a wrong order), cost and
    audit (initials of the edits in order; of the cheapest, the first in the alphabet). The
    second has the repaired turns, those of a conversation in one task and in order: id_col,
    place (from 0), role and text.
    """
    ordered = _in_order(turns, id_col)
    plans = stored(_plans(ordered), "plans")
    return plans.withColumnRenamed("id", id_col), _edited(ordered, plans).withColumnRenamed("id", id_col)
