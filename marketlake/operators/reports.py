"""Trading reports over the deal history: positions, P&L, stats and dashboard views.

Every report is a lazy DataFrame. Aggregations are partial-plus-final hash
aggregates, so a symbol or account that holds most deals is pre-combined on the
map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    epoch_seconds,
    is_account_event,
    is_closing,
    is_trade,
    not_empty,
)
from marketlake.operators.dedup import dedup_key, keep_one


def latest_deals(deals: DataFrame) -> DataFrame:
    """The deal history with one row per ticket (per account): its last arrival."""
    key = dedup_key("history_deals", deals.columns)
    if key is None:
        return deals
    return keep_one(deals, key, keep="last")


def positions_reconstructed(deals: DataFrame) -> DataFrame:
    """Closed round-trip positions rebuilt from (deduplicated) deals.

    Trade deals (type 0 or 1) with a position id are grouped by
    ``(position_id, symbol)``; groups without a closing deal (entry 1, 2 or 3)
    are still open and left out. Entry-0 deals give the open side, closing deals
    the close side; prices are volume-weighted and NULL when the side's volume is
    not positive. Reversals (entry 2) count wholly as closing and are also
    reported on their own. Profit is the plain sum of deal profit, without
    commission, swap or fee; partly closed positions are included.
    """
    entry = F.col("entry")
    is_open = entry == 0
    closing = entry.isin(1, 2, 3)
    reversal = entry == 2

    def vol_sum(cond):
        return F.sum(F.when(cond, F.col("volume")).otherwise(F.lit(0.0)))

    def value_sum(cond):
        return F.sum(F.when(cond, F.col("price") * F.col("volume")).otherwise(F.lit(0.0)))

    grouped = (
        deals.where(is_trade("type") & F.col("position_id").isNotNull() & (F.col("position_id") != 0))
        .groupBy("position_id", "symbol")
        .agg(
            F.min(F.when(is_open, F.col("time"))).alias("open_time"),
            F.max(F.when(closing, F.col("time"))).alias("close_time"),
            F.min(F.when(is_open, F.col("type"))).alias("direction"),
            vol_sum(is_open).alias("volume_open"),
            vol_sum(closing).alias("volume_close"),
            vol_sum(reversal).alias("volume_reversal"),
            value_sum(is_open).alias("_open_value"),
            value_sum(closing).alias("_close_value"),
            F.sum("profit").alias("total_profit"),
            F.count(F.when(reversal, 1)).alias("reversal_count"),
            F.count(F.lit(1)).alias("deals_count"),
            F.count(F.when(closing, 1)).alias("_closing_count"),
        )
        .where(F.col("_closing_count") > 0)
    )
    return grouped.select(
        "position_id",
        "symbol",
        "open_time",
        "close_time",
        "direction",
        "volume_open",
        "volume_close",
        "volume_reversal",
        F.when(F.col("volume_open") > 0, F.col("_open_value") / F.col("volume_open")).alias("open_price"),
        F.when(F.col("volume_close") > 0, F.col("_close_value") / F.col("volume_close")).alias("close_price"),
        "total_profit",
        "reversal_count",
        "deals_count",
    )


def closing_trade_deals(deals: DataFrame) -> DataFrame:
    """Closing trade deals with a non-empty symbol (entry filter skipped if absent)."""
    cond = is_trade("type") & not_empty("symbol")
    if "entry" in deals.columns:
        cond = cond & is_closing("entry")
    return deals.where(cond)


def realized_pnl(deals: DataFrame) -> DataFrame:
    """Cumulative realised profit and number of closing trade deals per symbol."""
    return (
        closing_trade_deals(deals)
        .groupBy("symbol")
        .agg(F.sum("profit").alias("cumulative_pnl"), F.count(F.lit(1)).alias("deal_count"))
    )


def trade_stats(deals: DataFrame) -> DataFrame:
    """Per symbol: deal counts, wins (profit > 0), losses (<= 0), total, mean, best, worst.

    A zero profit is a loss; a NULL profit counts only in ``total_deals``.
    """
    p = F.col("profit")
    return (
        closing_trade_deals(deals)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("total_deals"),
            F.count(F.when(p > 0, 1)).alias("winning_deals"),
            F.count(F.when(p <= 0, 1)).alias("losing_deals"),
            F.sum(p).alias("total_profit"),
            F.avg(p).alias("avg_profit"),
            F.max(p).alias("max_profit"),
            F.min(p).alias("min_profit"),
        )
    )


def win_rate(stats: DataFrame) -> DataFrame:
    """Win rate in percent (NULL when there are no deals) and the dense rank by total profit.

    ``stats`` is the output of :func:`trade_stats`, one row per symbol. The rank
    is a global order, so it runs in one task over that per-symbol table; a
    window (which spills if it must) is safer there than collecting the list
    into the driver.
    """
    w = Window.orderBy(F.col("total_profit").desc_nulls_last())
    return stats.select(
        "symbol",
        F.try_divide(F.col("winning_deals") * F.lit(100.0), F.col("total_deals")).alias("win_rate"),
        "total_profit",
        F.dense_rank().over(w).alias("profit_rank"),
    )


def symbol_pnl(deals: DataFrame) -> DataFrame:
    """Closing trade deals as a P&L time series: epoch, symbol, profit, volume, price."""
    rows = closing_trade_deals(deals)
    cols = [epoch_seconds("time").alias("epoch"), "symbol", "profit"]
    cols += [c for c in ("volume", "price") if c in deals.columns]
    return rows.select(*cols)


def trade_deals(deals: DataFrame) -> DataFrame:
    """Buy and sell deals with an integer epoch time for dashboards."""
    return deals.where(is_trade("type")).select(
        epoch_seconds("time").alias("epoch"),
        "ticket", "login", "symbol", "type", "entry", "volume", "price", "profit",
    )


def cash_events(deals: DataFrame) -> DataFrame:
    """Deposits, withdrawals, credits and charges: deals whose type is known and not 0 or 1."""
    return deals.where(F.col("type").isNotNull() & ~F.col("type").isin(0, 1))


def filter_trade_history(
    deals: DataFrame, symbols: Sequence[str], include_account_events: bool = False
) -> DataFrame:
    """Deals of the listed symbols (exact text), optionally with the account's cash events.

    Without a ``symbol`` column nothing is filtered. Without a ``type`` column a
    cash event is a deal with a NULL or empty symbol.
    """
    if "symbol" not in deals.columns:
        return deals
    cond = F.coalesce(F.col("symbol").isin(list(symbols)), F.lit(False))
    if include_account_events:
        if "type" in deals.columns:
            cond = cond | is_account_event("type")
        else:
            cond = cond | ~not_empty("symbol")
    return deals.where(cond)


def epoch_view(df: DataFrame, time_col: str = "time") -> DataFrame:
    """A dashboard view: integer epoch ``time`` first, the other columns in name order.

    When the source time is another column (``time_setup`` for orders) that
    column is kept as well.
    """
    others = sorted(c for c in df.columns if c != "time")
    return df.select(epoch_seconds(time_col).alias("time"), *others)


def epoch_rows(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """Deals and orders in one table with a ``source`` tag and integer epoch time."""
    d = deals.select(
        F.lit("history_deals").alias("source"),
        epoch_seconds("time").alias("epoch"),
        "ticket", "symbol", "_batch", "_seq",
    )
    o = orders.select(
        F.lit("history_orders").alias("source"),
        epoch_seconds("time_setup").alias("epoch"),
        "ticket", "symbol", "_batch", "_seq",
    )
    return d.unionByName(o)
