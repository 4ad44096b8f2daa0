"""Account statements and trading costs from whole deal histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_trade, not_empty, trimmed, utc_day
from marketlake.operators.dedup import latest_by
from marketlake.operators.market import QUOTE_ORDER, asof_latest, valid_quotes
from marketlake.operators.normalize import parse_mixed_times
from marketlake.operators.reports import latest_deals

CHARGES = ("commission", "swap", "fee")


def _sum(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def _charges() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGES), F.lit(0.0))


def split_by_time(archived: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deals of both sources as (dated, quarantined) rows.

    ``archived`` holds deals of imported files, whose times are text in several forms (see
    :func:`marketlake.operators.normalize.parse_mixed_times`); ``delivered`` is the stored
    history. Quarantined rows are those without a readable time. They keep all columns, with
    the time as it was written, and name their ``source``. Dated rows have the columns that
    :func:`account_statement` needs and ``arrival``, which is greater for rows that replace others.
    """
    read = parse_mixed_times(trimmed("time"))
    undated = archived.where(read.isNull()).withColumn("source", F.lit("archived")).unionByName(
        delivered.where("time IS NULL").withColumn("time", F.col("time").cast("string")).withColumn("source", F.lit("delivered")),
        allowMissingColumns=True,
    )
    columns = ["login", "ticket", "time", "type", "profit", "charges", "arrival"]
    old = archived.withColumns(
        {"time": read, "charges": F.lit(0.0), "arrival": F.struct(F.lit(0).alias("source"), F.col("file_id").alias("run"), F.col("row_id").alias("row"))}
    )
    new = delivered.withColumns(
        {"charges": _charges(), "arrival": F.struct(F.lit(1).alias("source"), F.col("_batch").alias("run"), F.col("_seq").alias("row"))}
    )
    return old.select(columns).unionByName(new.select(columns)).where("time IS NOT NULL"), undated


def account_statement(dated: DataFrame) -> DataFrame:
    """One row per account and UTC month with deals: cash flows, trading result, charges, running total.

    Each (login, ticket) counts once, by its greatest ``arrival``, so an import that is run
    twice changes nothing. ``trading`` is the profit of buys and sells, ``cash`` that of all
    other rows; ``total`` adds up everything to the end of the month. NULL amounts are 0.
    Sums are rounded to 2 decimals, the running total from sums that are not rounded yet.
    """
    deals = latest_by(dated, ["login", "ticket"], ["arrival"])
    trade = is_trade()
    months = deals.groupBy("login", F.trunc(utc_day("time"), "month").alias("month")).agg(
        F.count_if(trade).alias("deals"),
        _sum(F.when(trade, F.col("profit"))).alias("trading"),
        _sum(F.when(~trade, F.col("profit"))).alias("cash"),
        _sum(F.col("charges")).alias("charges"),
    )
    so_far = Window.partitionBy("login").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("trading") + F.col("cash") + F.col("charges")).over(so_far)
    months = months.withColumn("total", total)
    return months.select("login", "month", "deals", *(F.round(c, 2).alias(c) for c in ("trading", "cash", "charges", "total")))


def execution_costs(deals: DataFrame, orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """What trading cost each account per symbol: slippage of fills, and charges.

    A fill is a buy or sell with a symbol. Its slippage is how much worse its price is than
    the quote in force when its market order was placed (ask for buys, bid for sells). Fills
    without such an order or quote have none; ``priced_volume`` is the volume of the others
    and weighs the mean slippage. Stored rows count by their last arrival.
    """
    fills = latest_deals(deals).where(is_trade() & not_empty("symbol"))
    fills = fills.select("login", "ticket", "order", "symbol", "type", "volume", "price", _charges().alias("charges"))
    placed = latest_by(orders, ["login", "ticket"], ["_batch", "_seq"]).where(is_trade())
    placed = placed.select("login", F.col("ticket").alias("order"), F.col("time_setup").alias("placed_at"))
    # One look-up per order and symbol: an order is often filled in several deals.
    wanted = fills.select("login", "order", "symbol").distinct().join(placed, ["login", "order"])
    wanted = wanted.withColumn("id", F.struct("login", "order", "symbol"))
    quotes = asof_latest(wanted, valid_quotes(ticks), "symbol", "placed_at", "time_msc", QUOTE_ORDER, ["bid", "ask"], "id")
    quotes = quotes.select("id.login", "id.order", "id.symbol", "bid", "ask")
    worse = F.when(F.col("type") == 0, F.col("price") - F.col("ask")).otherwise(F.col("bid") - F.col("price"))
    priced = fills.join(quotes, ["login", "order", "symbol"], "left").withColumn("worse", worse)
    costs = priced.groupBy("login", "symbol").agg(
        F.count("*").alias("fills"),
        _sum(F.col("volume")).alias("volume"),
        _sum(F.when(F.col("worse").isNotNull(), F.col("volume"))).alias("priced_volume"),
        F.sum(F.col("worse") * F.col("volume")).alias("__worse"),
        _sum(F.col("charges")).alias("charges"),
    )
    mean = F.when(F.col("priced_volume") > 0, F.col("__worse") / F.col("priced_volume"))
    return costs.select("login", "symbol", "fills", "volume", "priced_volume", mean.alias("slippage"), "charges")
