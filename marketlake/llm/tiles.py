"""Comparison of rows in tiles of bounded size, and the groups that links form."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.work import stored

#: Row numbers take the low bits of Spark's increasing ids, partition numbers the high ones.
_ROW_BITS = 33


def in_tiles(rows: DataFrame, order: list[str], size: int) -> DataFrame:
    """``rows`` in the given order with a column ``tile``; a tile has ``size`` rows at most.

    Tile numbers rise with the order but leave gaps.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()
    row = at.bitwiseAND((1 << _ROW_BITS) - 1)
    tile = F.shiftleft(F.shiftright(at, _ROW_BITS), _ROW_BITS) + F.floor(row / size)
    return stored(ordered.withColumn("tile", tile), "tiles")


def compare_tiles(
    tiled: DataFrame, pairs: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to the rows of both tiles of each pair (columns ``low`` and ``high``).

    A tile paired with itself comes as the same table twice.
    """

    def both(key: tuple, table: pa.Table) -> pa.Table:
        tile = table.column("tile").to_numpy()
        left = table.filter(pa.array(tile == key[0].as_py()))
        return compare(left, left if key[0] == key[1] else table.filter(pa.array(tile == key[1].as_py())))

    ends = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("tile"))
    return tiled.join(ends, "tile").groupBy("low", "high").applyInArrow(both, schema)


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: each id to the smallest of its group.

    Links of two numbers each come in; at most one for each id goes out, so that a
    dense group does not send all its pairs on.
    """
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(ids))
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root[np.maximum(ra, rb)] = np.minimum(ra, rb)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]


def component_ids(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns id, component_id.

    ``links`` has the columns ``a`` and ``b``. Each round points the neighbours of an id
    at the smallest of them, first the larger and then the smaller neighbours, until
    every group is a star around its smallest id; the number of rounds grows with the
    logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        before = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        pointed = links.join(least, "a")
        links = stored(
            pointed.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct(),
            "links",
        )
