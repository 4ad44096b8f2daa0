"""Missing bars of stored series, built from the ticks of their symbol.

Ticks are reduced to one bar per symbol and minute first, in a single shuffle by those two
columns, which splits even the busiest symbol. All longer bars are put together from minutes,
so that the number of stored timeframes does not matter for the ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_finite_positive
from marketlake.functions.timeframes import timeframe_seconds
from marketlake.operators.dedup import latest_by

SERIES = ["symbol", "timeframe"]
#: Longest bars that are repaired: a day. Weeks and months don't start at multiples of their length.
LONGEST_SECONDS = 86_400


def _slot(time: Column, seconds: Column) -> Column:
    """Number of the slot of ``seconds`` that holds ``time``, counted from 1970."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000)).cast("long")


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Bid bars of one minute: symbol, minute (its start), first, last, high, low, ticks.

    Ticks without a finite bid above 0 or without any time are left out; stored copies of a
    tick count once. ``first`` and ``last`` hold the place of the tick in time and its bid.
    """
    at = F.coalesce("time_msc", "time")
    bids = ticks.where(is_finite_positive("bid") & at.isNotNull()).select(
        "symbol", F.date_trunc("minute", at).alias("minute"), F.struct(at.alias("at"), "_batch", "_seq", "bid").alias("tick")
    )
    # Both groupings below keep to this one partitioning.
    bids = bids.repartition("symbol", "minute").dropDuplicates()
    return bids.groupBy("symbol", "minute").agg(
        F.min("tick").alias("first"), F.max("tick").alias("last"),
        F.max("tick.bid").alias("high"), F.min("tick.bid").alias("low"), F.count("*").alias("ticks"),
    )


def repair_rate_gaps(rates: DataFrame, ticks: DataFrame) -> DataFrame:
    """All stored bars (last arrivals) and, marked ``built``, the missing ones that have ticks.

    A slot of a series is missing if it starts between the series' first and last stored
    time and no stored bar, on the grid or off it, lies in it. Slots without ticks stay
    missing. Series longer than daily are returned as they are.
    """
    bars = latest_by(rates, [*SERIES, "time"], ["_batch", "_seq"])
    seconds = timeframe_seconds(F.col("timeframe"))
    timed = rates.where(seconds <= LONGEST_SECONDS).select(*SERIES, "time", seconds.alias("seconds"))
    taken = timed.select(*SERIES, _slot(F.col("time"), F.col("seconds")).alias("slot")).distinct()
    spans = timed.groupBy(*SERIES, "seconds").agg(F.min("time").alias("from"), F.max("time").alias("to"))
    starts = F.timestamp_seconds(F.col("slot") * F.col("seconds"))
    found = minute_bars(ticks).join(spans, "symbol").withColumn("slot", _slot(F.col("minute"), F.col("seconds")))
    found = found.where(starts.between(F.col("from"), F.col("to"))).join(taken, [*SERIES, "slot"], "left_anti")
    built = found.groupBy(*SERIES, starts.alias("time")).agg(
        F.min("first").getField("bid").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last").getField("bid").alias("close"), F.sum("ticks").alias("tick_volume"),
    )
    stored = bars.select(*SERIES, "time", "open", "high", "low", "close", "tick_volume", F.lit(False).alias("built"))
    return stored.unionByName(built.withColumn("built", F.lit(True)))
