"""Merging bar series fetched through several accounts.

Several terminals (accounts) may deliver the same series. On a clash the
series of the last account in the given order wins **as a whole**: rows are
never mixed between accounts within one series. The winner per series is a
small aggregate (one row per series) joined back on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timeframes import parse_timeframe, timeframe_name
from marketlake.operators import series
from marketlake.operators.dedup import top_k


def merge_account_rates(rates: DataFrame, rank_col: str = "account_rank") -> DataFrame:
    """Bars of every series from the last account (greatest ``rank_col``) that delivered it."""
    owner = rates.groupBy("symbol", "timeframe").agg(F.max(rank_col).alias(rank_col))
    return rates.join(owner, ["symbol", "timeframe", rank_col], "left_semi")


def merge_closed_rates(
    rates: DataFrame,
    count: int,
    timeframes: Sequence[str | int] | None = None,
    rank_col: str = "account_rank",
    report_empty: bool = False,
) -> DataFrame:
    """The newest ``count`` closed bars of every merged series, with ``timeframe_name``.

    ``timeframes`` (codes or names) restricts the series. The newest bar of a series may
    still be forming and is left out; a series without another one fails the job, as
    does a requested timeframe without bars. With ``report_empty`` such a series gets a
    row of its own instead, without a time but with an ``error``.
    """
    merged = merge_account_rates(rates, rank_col)
    codes = None if timeframes is None else [parse_timeframe(t) for t in timeframes]
    if codes is not None:
        merged = merged.where(F.col("timeframe").isin(codes))
    # One row for each series; only those at fault come to the driver, a few to name.
    sizes = merged.groupBy("symbol", "timeframe").agg(F.count_distinct("time").alias("n"))
    newest = top_k(merged, series.SERIES, [F.col("time").desc()], count + 1, rank_col="__rn").where("__rn > 1").drop("__rn")
    if report_empty:
        errors = sizes.where("n < 2").select("symbol", "timeframe", F.lit("no_closed_bar").alias("error"))
        if codes is not None:
            asked = merged.sparkSession.createDataFrame([(c,) for c in codes], "timeframe int")
            missing = asked.join(sizes.select("timeframe").distinct(), "timeframe", "left_anti")
            errors = errors.unionByName(missing.withColumn("error", F.lit("no_bars")), allowMissingColumns=True)
        found = newest.withColumn("error", F.lit(None).cast("string")).unionByName(errors, allowMissingColumns=True)
        return found.withColumn("timeframe_name", timeframe_name(F.col("timeframe")))
    empty = [(r["symbol"], r["timeframe"]) for r in sizes.where("n < 2").limit(10).collect()]
    if codes is not None:
        found = {r["timeframe"] for r in sizes.select("timeframe").distinct().collect()}
        empty += [(None, c) for c in codes if c not in found]
    if empty:
        raise ValueError(f"no closed bars for series {empty}")
    return newest.withColumn("timeframe_name", timeframe_name(F.col("timeframe")))
