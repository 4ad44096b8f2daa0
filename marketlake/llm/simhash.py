"""Near copies by SimHash: fingerprints that differ in few bits are linked.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit
counts. Two fingerprints within ``distance`` bits agree in at least one of
``distance + 1`` equal parts, so only those that share a part meet in a tile, and
the work grows with the input. Tile pairs whose population counts differ by more
than the distance are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tiles import compare_tiles, component_ids, in_tiles, spanning_links
from marketlake.llm.work import stored

#: Fingerprints in a tile.
TILE = 2048
#: Rows of a tile compared at a time.
_STRIP = 128


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's shingles."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096, None].view(np.uint8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def simhash(docs: DataFrame, text_col: str, out_col: str, shingle: int = 3) -> DataFrame:
    """Add the SimHash of each text as 16 hexadecimal digits."""

    @F.pandas_udf("string")
    def digits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: f"{fingerprint(t, shingle):016x}")

    return docs.withColumn(out_col, digits(text_col))


def _near(distance: int):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = (t.column("bits").to_numpy().view(np.uint64) for t in (left, right))
        ids_a, ids_b = left.column("id").to_numpy(), right.column("id").to_numpy()
        found_a, found_b = [ids_a[:0]], [ids_b[:0]]
        for at in range(0, len(a), _STRIP):
            i, j = np.nonzero(np.bitwise_count(a[at : at + _STRIP, None] ^ b) <= distance)
            keep_a, keep_b = ids_a[at + i], ids_b[j]
            other = keep_a != keep_b
            keep_a, keep_b = spanning_links(keep_a[other], keep_b[other])
            found_a.append(keep_a)
            found_b.append(keep_b)
        a, b = spanning_links(np.concatenate(found_a), np.concatenate(found_b))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links between ids whose ``bits`` differ in at most ``distance`` places: a, b.

    Not every link is returned, but enough to connect all that are linked.
    """
    parts = distance + 1
    width = -(-64 // parts)
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = prints.select("id", "bits", F.bit_count("bits").alias("ones"), part.alias("part"))
    value = F.expr(f"shiftrightunsigned(bits, part * {width}) & {(1 << width) - 1 if width < 64 else -1}")
    tiled = in_tiles(rows.withColumn("value", value), ["part", "value", "ones"], TILE)
    key = F.struct("part", "value")
    ends = tiled.groupBy("tile").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.min("ones").alias("fewest"), F.max("ones").alias("most")
    )
    # A part shared by fingerprints of several tiles is the last of one and the first of those after it.
    low, high = (ends.select(*(F.col(c).alias(f"{side}_{c}") for c in ends.columns)) for side in ("low", "high"))
    across = low.join(high, low.low_last == high.high_first).where(
        f"low_tile < high_tile AND high_fewest - low_most <= {distance} AND low_fewest - high_most <= {distance}"
    )
    pairs = ends.select(F.col("tile").alias("low"), F.col("tile").alias("high")).unionByName(
        across.select(F.col("low_tile").alias("low"), F.col("high_tile").alias("high"))
    )
    return compare_tiles(tiled.select("tile", "id", "bits"), pairs, _near(distance), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of each document: id, fingerprint, component_id.

    Texts are lower-cased (A to Z), cut into words at spaces, tabs and line breaks, and
    hashed in shingles of ``shingle`` words, repeats included; a shorter text is one
    shingle. ``component_id`` is the smallest id reachable over links of at most
    ``distance`` different bits.

    Ids are whole numbers. Null and blank texts have fingerprint zero, linked like any
    other. A row without an id gets a fingerprint and no component. Repeated rows get
    the same result. Other columns of ``docs`` are not returned.
    """
    prints = simhash(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text", "print", shingle)
    bits = F.conv("print", 16, -10).cast("long")
    prints = stored(prints.select("id", "print", bits.alias("bits")), "prints")
    known = prints.where("id IS NOT NULL")
    classes = known.groupBy("bits").agg(F.min("id").alias("id"))
    groups = component_ids(link_fingerprints(classes, distance)).withColumnRenamed("id", "first_id")
    classes = classes.withColumnRenamed("id", "first_id").join(groups, "first_id", "left")
    classes = classes.select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    found = prints.join(classes, "bits", "left")
    return found.select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), F.expr("IF(id IS NULL, NULL, component_id)").alias("component_id")
    )
