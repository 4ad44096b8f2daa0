"""Mix sources to target weights by balanced sampling.

Each source should give a target number of words. Its documents are taken a whole
number of times, and once more with the fraction left over. Which documents get the
extra copy is drawn by the cube method: fractions move along directions that keep the
source's totals of words and of documents, until each is 0 or 1 but for a few that
the directions cannot settle. Those few are rounded for the nearest total of words.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.work import stored

#: Documents whose fractions one task moves at a time.
BLOCK = 5_000
#: A source gives at most so many times its own size.
MOST_REPEATS = 3
_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Words between spaces and the control characters 9 to 13 (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Targets of all sources: source, source_no, source_size, target.

    ``sizes`` has a source and a size for each document. Sources weigh ``weights`` in
    turn, in code point order with null last, and share the total size by weight. A
    target stops at ``MOST_REPEATS`` times the source's size; what is over is shared
    again by weight. With one row for each source this is a small table.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    no = F.row_number().over(by_name)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(no - 1, F.lit(len(weights))) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.select("source", "source_size", no.alias("source_no"), weight.alias("weight"))
    totals = totals.withColumn("most", F.col("source_size").cast("double") * MOST_REPEATS)
    # In order of the share at which a source is full, those at their limit come first.
    whole = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = left / F.sum("weight").over(after)
    shared = totals.withColumn("share", share).withColumn("full", F.col("most") <= F.col("share") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("share"))).over(whole)  # that of the first source not full
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", level * F.col("weight")))
    return shared.select("source", "source_no", "source_size", target.alias("target"))


def _settle(units: pd.DataFrame, last: bool) -> pd.Series:
    """Move the fractions ``part`` of one block to 0 or 1, keeping both totals.

    Three documents at a time: among them one direction changes neither total. What
    cannot move is left as it is, or rounded if this is the ``last`` block.
    """
    parts, sizes, draws = (units[c].tolist() for c in ("part", "size", "draw"))
    active: list[int] = []

    def move(way: list[float]) -> None:
        up = min((1 - parts[i]) / w if w > 0 else -parts[i] / w for i, w in zip(active, way) if w)
        down = min(parts[i] / w if w > 0 else (parts[i] - 1) / w for i, w in zip(active, way) if w)
        # Each end is drawn so that fractions stay right on average.
        step = up if draws[active[-1]] * (up + down) < down else -down
        for i, w in zip(active, way):
            parts[i] += step * w
            if parts[i] < _EDGE or parts[i] > 1 - _EDGE:
                parts[i] = float(round(parts[i]))
        active[:] = [i for i in active if 0 < parts[i] < 1]

    for unit in range(len(parts)):
        active.append(unit)
        if len(active) == 3:
            a, b, c = (float(sizes[i]) for i in active)
            widest = max(abs(b - c), abs(c - a), abs(a - b))
            move([(b - c) / widest, (c - a) / widest, (a - b) / widest] if widest else [1.0, -1.0, 0.0])
    if len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
        move([1.0, -1.0])
    if last and active:
        want = sum(parts[i] * sizes[i] for i in active)
        choices = itertools.product((0.0, 1.0), repeat=len(active))
        best = min(choices, key=lambda c: abs(sum(x * sizes[i] for i, x in zip(active, c)) - want))
        for i, x in zip(active, best):
            parts[i] = x
    return pd.Series(parts, units.index, dtype="float64")


def _in_blocks(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["place", "id"], ignore_index=True)
        return block.assign(part=_settle(block, last))

    return settle


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Returns one row for each row of ``docs``: id_col, size (words), source_size, target
    (of its source, in words), copies and taken (words taken, repeats counted). No
    document is taken more than ``MOST_REPEATS`` times. Draws depend on ids and ``seed``
    alone, so reruns agree. A null or blank text has size 0 and is not taken; a null
    source is a source of its own. Other columns of ``docs`` are not returned.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sized = stored(sized, "sizes")
    targets = stored(source_targets(sized), "targets").withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    hashed = F.xxhash64("id", F.lit(seed))
    units = sized.join(targets, sized["source"].eqNullSafe(targets["of"])).select(
        "id", "size", "source_no", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"),
        hashed.alias("place"), (F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(1 << 52)) / (1 << 52)).alias("draw"),
    )
    units = units.withColumn("part", F.when((F.col("size") == 0) | (F.col("part") < _EDGE), 0.0).otherwise(F.col("part")))
    open_ = (F.col("part") > 0) & (F.col("part") < 1)
    done = units.where(~open_)
    rest = stored(units.where(open_), "fractions")
    while True:
        counts = rest.groupBy("source_no").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1
        blocks = rest.join(counts, "source_no").withColumn("block", F.pmod("place", "blocks")).drop("blocks")
        blocks = blocks.repartition("source_no", "block")  # else the join leaves a source in one task
        settled = blocks.groupBy("source_no", "block").applyInPandas(_in_blocks(last), blocks.schema).drop("block")
        settled = stored(settled, "fractions")
        done = done.unionByName(settled.where(~open_))
        if last:
            break
        # Other places, so that what two blocks left over can meet.
        rest = settled.where(open_).withColumn("place", F.xxhash64("place"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part").cast("long")).otherwise(0).cast("long")
    return done.withColumn("copies", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
