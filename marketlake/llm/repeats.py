"""Windows of text that an earlier text, or an earlier place, has already.

The search sorts positions by growing lengths. Sampled positions (see
:mod:`marketlake.llm.anchors`) are first ranked by a short gram. Those that share
it with another position are compared over everything that their windows cover:
equal ones are settled at once, which takes care of copies. What differs somewhere
is ranked again by twice the gram, and what still repeats by whole windows.
Unique positions drop out at every length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.anchors import anchor_runs, stir
from marketlake.llm.work import stored

#: Symbols that are hashed at a time; their arrays stay in a core's cache.
CHUNK = 1 << 16
#: Windows of one text that are hashed at a time; longer texts are taken in pieces.
PIECE = 1 << 20


@dataclass(frozen=True)
class WindowRule:
    """What a window is, and which earlier windows count."""

    length: int  #: symbols in a window, 256 at most
    gram: int  #: symbols in the shortest length compared; a third of ``length`` at most
    symbols: Callable[[bytes], np.ndarray]  #: UTF-8 text to one 64-bit value for each symbol
    units: Callable[[bytes, int, int], bytes]  #: symbols from start to end, in ``width`` bytes each
    width: int
    within_text: bool  #: whether an earlier place in the same text counts


def _has_earlier(gram: np.ndarray, context: np.ndarray, text: np.ndarray, place: np.ndarray, rule: WindowRule) -> np.ndarray:
    """Which rows have an equal one at hand that comes before; ``text`` rises with the id."""
    order = np.lexsort((place, text, context, gram))
    gram, context, text, place = gram[order], context[order], text[order], place[order]
    head = np.ones(len(order), bool)
    head[1:] = (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])
    lead = np.flatnonzero(head)[np.cumsum(head) - 1]
    earlier = text[lead] < text
    if rule.within_text:
        earlier |= (text[lead] == text) & (place[lead] < place)
    out = np.empty(len(order), bool)
    out[order] = earlier
    return out


def _runs(batches: Iterator[pa.RecordBatch], rule: WindowRule) -> Iterator[pa.RecordBatch]:
    """One row for each anchor: gram, context, id, place, and whether it is settled.

    Settled rows repeat an earlier one of the same batch. Nothing more has to be found out
    about them, so each gets a gram of its own: a passage that is repeated very often, or a
    long run of one word, doesn't gather in one task.
    """

    def flush(rows: list[int], offsets: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        runs = anchor_runs(np.concatenate(parts), ends, rule.length, rule.gram)
        at = np.searchsorted(ends, runs.first, side="right")
        first = runs.first - (ends - sizes)[at] + np.array(offsets)[at]
        place = first << 16 | (runs.last - runs.first) << 8 | (runs.anchor - runs.first)
        settled = _has_earlier(runs.gram, runs.context, ranks[np.array(rows)[at]], place, rule)
        own = stir(stir(runs.context) + np.arange(len(place), dtype=np.uint64))
        return pa.record_batch(
            [
                pa.array(np.where(settled, own, runs.gram).view(np.int64)),
                pa.array(runs.context.view(np.int64)),
                ids.take(pa.array(np.array(rows)[at])),
                pa.array(place),
                pa.array(settled),
            ],
            names=["gram", "context", "id", "place", "settled"],
        )

    for batch in batches:
        ids, rows, offsets, parts, size = batch.column(0), [], [], [], 0
        ranks = pc.rank(ids, tiebreaker="dense").to_numpy()
        for row, text in enumerate(batch.column(1)):
            symbols = rule.symbols(text.as_buffer().to_pybytes() if text.is_valid else b"")
            # Pieces overlap, so that each window lies in one of them.
            for offset in range(0, len(symbols) - rule.length + 1, PIECE):
                rows.append(row)
                offsets.append(offset)
                parts.append(symbols[offset : offset + PIECE + rule.length - 1])
                size += len(parts[-1])
                if size >= CHUNK:
                    yield flush(rows, offsets, parts)
                    rows, offsets, parts, size = [], [], [], 0
        if rows:
            yield flush(rows, offsets, parts)


def _segments(batches: Iterator[pa.RecordBatch], rule: WindowRule) -> Iterator[pa.RecordBatch]:
    """The symbols under each open place: id, first, last, anchor, units."""
    for batch in batches:
        for row in range(batch.num_rows):
            text, places = batch.column(1)[row], np.sort(batch.column(2)[row].values.to_numpy())
            first, more, anchor = places >> 16, places >> 8 & 255, places & 255
            data = text.as_buffer().to_pybytes()
            whole = rule.units(data, 0, -1)
            w = rule.width
            units = [whole[a * w : (a + m + rule.length) * w] for a, m in zip(first.tolist(), more.tolist())]
            yield pa.record_batch(
                [pa.repeat(batch.column(0)[row], len(places)), pa.array(first), pa.array(more), pa.array(anchor), pa.array(units, pa.binary())],
                names=["id", "first", "more", "anchor", "units"],
            )


def _whole_windows(segments: DataFrame, rule: WindowRule) -> DataFrame:
    """Windows of the segments that start earlier elsewhere: id, first, last."""
    n, g, w = rule.length, rule.gram, rule.width
    # Windows from ``turn`` on hold twice the gram to the right of the anchor's start,
    # those before it hold as much around it.
    turn = F.greatest(F.col("anchor") + 2 * g - n, F.lit(0))
    halves = segments.select(
        "*",
        F.explode(
            F.array(
                F.struct(turn.alias("low"), F.col("more").alias("high"), F.col("anchor").alias("from")),
                F.struct(F.lit(0).cast("long").alias("low"), F.least(turn - 1, F.col("more")).alias("high"), (F.col("anchor") - g).alias("from")),
            )
        ).alias("half"),
    ).where("half.low <= half.high")
    twice = F.expr(f"substring(units, cast(half.from * {w} + 1 as int), {2 * g * w})")
    halves = halves.withColumn("twice", F.xxhash64(twice, F.col("half.from") < F.col("anchor")))
    again = halves.withColumn("found", F.count("*").over(Window.partitionBy("twice"))).where("found > 1")
    windows = again.select("id", "first", "units", F.explode(F.sequence("half.low", "half.high")).alias("skip")).select(
        "id",
        (F.col("first") + F.col("skip")).alias("first"),
        F.expr(f"substring(units, cast(skip * {w} + 1 as int), {n * w})").alias("window"),
    )
    windows = windows.select("id", "first", F.xxhash64("window").alias("key"), F.crc32("window").alias("check"))
    return _earlier(windows, ["key", "check"], "first", rule).where("earlier").select("id", "first", F.col("first").alias("last"))


def _earlier(rows: DataFrame, key: list[str], place: str, rule: WindowRule) -> DataFrame:
    """``earlier``: whether a row with the same key comes before, as the rule counts it."""
    ordered = Window.partitionBy(*key).orderBy("id", place).rowsBetween(Window.unboundedPreceding, 0)
    lead_id, lead_place = F.first("id").over(ordered), F.first(place).over(ordered)
    earlier = lead_id < F.col("id")
    if rule.within_text:
        earlier |= (lead_id == F.col("id")) & (lead_place < F.col(place))
    return rows.withColumn("earlier", earlier)


def repeated_windows(texts: DataFrame, rule: WindowRule) -> DataFrame:
    """Ranges of window starts whose windows occur earlier: id, first, last (inclusive).

    ``texts`` has the columns ``id`` and ``text``; rows without an id or text have no
    windows. Rows that share an id must be copies of each other.
    """
    texts = texts.select("id", "text").where("id IS NOT NULL AND text IS NOT NULL")
    kind = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(lambda b: _runs(b, rule), f"gram long, context long, id {kind}, place long, settled boolean")
    same_gram = Window.partitionBy("gram")
    marks = (
        _earlier(runs, ["gram", "context"], "place", rule)
        .withColumn("earlier", F.col("settled") | F.col("earlier"))
        .withColumn("open", ~F.col("earlier") & (F.min("context").over(same_gram) != F.max("context").over(same_gram)))
        .where("earlier OR open")
        .select("id", "place", "open")
    )
    marks = stored(marks, "repeats")
    open_places = marks.where("open").groupBy("id").agg(F.collect_set("place").alias("places"))
    segments = texts.join(open_places, "id").select("id", "text", "places")
    segments = segments.mapInArrow(
        lambda b: _segments(b, rule), f"id {kind}, first long, more long, anchor long, units binary"
    )
    rest = stored(_whole_windows(stored(segments, "segments"), rule), "windows")
    first = F.shiftright("place", 16)
    settled = marks.where("NOT open").select("id", first.alias("first"), (first + F.shiftright("place", 8).bitwiseAND(255)).alias("last"))
    return settled.unionByName(rest)


def windows_by_text(texts: DataFrame, rule: WindowRule) -> DataFrame:
    """One row for each text with repeats: id, repeats (ranges of window starts)."""
    return repeated_windows(texts, rule).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))


def covered(size: int, length: int, repeats: np.ndarray) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of the given ranges (rows of first, last)."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, repeats[:, 0], 1)
    np.add.at(change, repeats[:, 1] + length, -1)
    return np.cumsum(change[:-1]) > 0
