"""Near-duplicate embeddings by exact cosine, compared tile by tile.

Vectors are turned so that their leading dimensions hold most of their length
(principal components). A tile pair adds up products over the leading dimensions
first; the lengths of what is left bound the rest, so most pairs are out before all
dimensions are read. Tiles whose first component differs too much never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tiles import compare_tiles, component_ids, in_tiles, spanning_links
from marketlake.llm.work import stored

#: Vectors in a tile, and those compared at a time.
TILE, STRIP = 8192, 1024
#: Room for rounding in the bounds; pairs this near to the threshold are computed anew.
_SLACK = 1e-9


def _unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of length one; short ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Principal axes as columns, from products summed over all vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = _unit_rows(batch.column(0), dims)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], names=["at", "x"])

    sums = vectors.select("vector").mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros(dims * dims)
    total[sums["at"]] = sums["x"]
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1]


def _close(axes: np.ndarray, threshold: float):
    dims = len(axes)
    steps = [min(dims, s) for s in (16, 32)] + [dims]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        same = left is right
        plain_a = _unit_rows(left.column("vector"), dims)
        plain_b = plain_a if same else _unit_rows(right.column("vector"), dims)
        a, b = plain_a @ axes, plain_b @ axes
        ids_a, ids_b = left.column("id").to_numpy(), right.column("id").to_numpy()
        copies_a, copies_b = left.column("copies").to_numpy(), right.column("copies").to_numpy()
        links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        edges = [(ids_a[:0], ids_a[:0])]
        for i in range(0, len(a), STRIP):
            for j in range(i if same else 0, len(b), STRIP):
                rows, cols = np.arange(i, min(i + STRIP, len(a))), np.arange(j, min(j + STRIP, len(b)))
                done, sums = 0, np.zeros((len(rows), len(cols)))
                for to in steps:
                    sums += a[rows, done:to] @ b[cols, done:to].T
                    rest = np.linalg.norm(a[rows, to:], axis=1)[:, None] * np.linalg.norm(b[cols, to:], axis=1)
                    alive = sums + rest >= threshold - _SLACK
                    if same and i == j:
                        alive &= rows[:, None] < cols
                    keep_r, keep_c = alive.any(axis=1), alive.any(axis=0)
                    rows, cols, sums, alive, done = rows[keep_r], cols[keep_c], sums[keep_r][:, keep_c], alive[keep_r][:, keep_c], to
                    if not len(rows):
                        break
                if not len(rows):
                    continue
                edge = np.nonzero(alive & (sums < threshold + _SLACK))
                exact = np.einsum("ij,ij->i", plain_a[rows[edge[0]]], plain_b[cols[edge[1]]])
                alive[edge] = exact >= threshold
                links_a[rows] += alive @ copies_b[cols]
                links_b[cols] += copies_a[rows] @ alive
                r, c = np.nonzero(alive)
                edges.append(spanning_links(ids_a[rows[r]], ids_b[cols[c]]))
        x, y = spanning_links(*(np.concatenate(e) for e in zip(*edges)))
        ids, counts = np.concatenate([ids_a, ids_b]), np.concatenate([links_a, links_b])
        ids, counts = ids[counts > 0], counts[counts > 0]
        # Rows with a count, then rows with a link.
        return pa.table(
            {
                "id": pa.array(np.concatenate([ids, x]), pa.int64()),
                "other": pa.array([None] * len(ids) + y.tolist(), pa.int64()),
                "n_links": pa.array(np.concatenate([counts, np.zeros(len(x), np.int64)]), pa.int64()),
            }
        )

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more.

    Returns one row for each row of ``vectors``: id_col, n_links (other vectors linked
    directly), component_id (the smallest id reachable, itself included) and kept
    (whether that is its own id). Ids are whole numbers; a row without one is in no
    group. Vectors that are null, zero, or hold a null or a value that is not finite link
    with nothing. Shorter vectors count as filled up with zeros. Repeated rows count as
    vectors of their own. Other columns are not returned.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    # Equal vectors are compared once and counted as often as they occur.
    classes = stored(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    dims = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = _axes(classes, dims)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead = _unit_rows(batch.column(1), dims) @ axes[:, 0]
            yield pa.record_batch([*batch.columns, pa.array(lead)], names=["id", "vector", "copies", "lead"])

    kind = classes.schema["vector"].dataType.simpleString()
    led = classes.select("id", "vector", "copies").mapInArrow(first, f"id long, vector {kind}, copies long, lead double")
    tiled = in_tiles(led, ["lead", "id"], TILE)
    # Unit vectors this similar are at most so far apart, also in their first component.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _SLACK
    ends = tiled.groupBy("tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    ends = stored(ends.withColumn("no", F.row_number().over(Window.orderBy("tile"))), "ends")
    others = ends.select(F.col("no").alias("other"), F.col("tile").alias("other_tile"), F.col("low").alias("other_low"))
    pairs = ends.withColumn("other", F.explode(F.sequence("no", F.lit(ends.count())))).join(others, "other")
    pairs = pairs.where(F.col("other_low") - F.col("high") <= reach).select(F.col("tile").alias("low"), F.col("other_tile").alias("high"))
    found = stored(compare_tiles(tiled.select("tile", "id", "vector", "copies"), pairs, _close(axes, threshold), "id long, other long, n_links long"), "found")
    groups = component_ids(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    by_class = classes.join(links, "id", "left").join(groups, "id", "left").select(
        F.col("vector").alias("of"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    linked = valid.join(by_class, valid["vector"] == by_class["of"]).select("id", "n_links", "component_id")
    alone = rows.where(F.col("id").isNull() | ~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = linked.unionByName(alone)
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
