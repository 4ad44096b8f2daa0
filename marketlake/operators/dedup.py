"""Keep-first / keep-last deduplication by arrival order.

Stored rows carry ``_batch`` (ingest run) and ``_seq`` (rank inside the run);
together they give arrival order, and rows with equal pairs are exact copies.
``dropDuplicates`` keeps an arbitrary row, so every dedup here is a
``row_number()`` over the key ordered by arrival. Spark plans a partial
``WindowGroupLimit`` before the shuffle for ``row_number() = 1``, so copies of a
hot key are reduced map-side and only one row per key and map task moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("_batch", "_seq")

#: Dedup key candidates per dataset kind; the first whose columns all exist is used.
DEDUP_KEYS: dict[str, list[tuple[str, ...]]] = {
    "rates": [("symbol", "timeframe", "time"), ("symbol", "time")],
    "ticks": [("symbol", "time_msc"), ("symbol", "time")],
    "history_orders": [("ticket",), ("symbol", "time", "type")],
    "history_deals": [("ticket",), ("symbol", "time", "type", "entry")],
    "symbols": [("symbol", "time")],
}


def dedup_key(kind: str, columns: Sequence[str]) -> tuple[str, ...] | None:
    """The dedup key of ``kind`` for a table with ``columns``.

    Tickets come from one broker per account, so a ``login`` column, when
    present, joins every account-scoped key. Returns None if no candidate fits.
    """
    present = set(columns)
    for candidate in DEDUP_KEYS.get(kind, []):
        if set(candidate) <= present:
            if "login" in present and kind in ("history_orders", "history_deals"):
                return ("login", *candidate)
            return candidate
    return None


def _order(keep: str, order: Sequence[str]) -> list[Column]:
    if keep == "last":
        return [F.col(c).desc_nulls_last() for c in order]
    if keep == "first":
        return [F.col(c).asc_nulls_last() for c in order]
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def keep_one(
    df: DataFrame,
    keys: Sequence[str | Column],
    keep: str = "last",
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """One row per ``keys``: the last (or first) arrival by ``order``.

    NULL key values group together, as in SQL ``GROUP BY``.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(keep, order))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def keep_one_in_scope(
    df: DataFrame,
    keys: Sequence[str],
    scope: Column,
    keep: str = "last",
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """Deduplicate only rows where ``scope`` is true; other rows pass untouched.

    One window pass: the scope flag joins the partition key, so in-scope and
    out-of-scope rows of a key never compete, and no union re-scans the input.
    A NULL scope counts as out of scope.
    """
    flag = F.coalesce(scope, F.lit(False))
    w = Window.partitionBy(flag, *keys).orderBy(*_order(keep, order))
    return (
        df.withColumn("__in_scope", flag)
        .withColumn("__rn", F.row_number().over(w))
        .where(~F.col("__in_scope") | (F.col("__rn") == 1))
        .drop("__rn", "__in_scope")
    )


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """One row per ``keys`` with the greatest ``order`` tuple (all descending)."""
    cols = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per ``keys`` by ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` becomes a partial ``WindowGroupLimit`` before the
    shuffle, so a hot key sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dedup_history(
    df: DataFrame,
    kind: str,
    scopes: Sequence[Column] | None = None,
    keep: str = "last",
) -> DataFrame:
    """Keep the last (or first) arrival per dataset key, inside the given scopes only.

    The key is the first candidate of ``kind`` whose columns all exist; without
    one the table is returned unchanged. ``scopes`` are predicates (for example
    the series and time range just written); rows outside every scope are left
    as they are. No scope means the whole table.
    """
    key = dedup_key(kind, df.columns)
    if key is None:
        return df
    if not scopes:
        return keep_one(df, key, keep=keep)
    scope = scopes[0]
    for extra in scopes[1:]:
        scope = scope | extra
    return keep_one_in_scope(df, key, scope, keep=keep)
