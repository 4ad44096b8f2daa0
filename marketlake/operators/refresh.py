"""One incremental run: fetch each series from its cursor on and merge it into the stored history."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_account_event
from marketlake.session import cut_lineage
from marketlake.sources.history import History

#: What tells series apart: bars by symbol and timeframe, trades by login and symbol, account events by login.
SERIES = ("login", "symbol", "timeframe")


def _with_series(rows: DataFrame, kind: str) -> DataFrame:
    """Rows that belong to a series, with its columns as ``of_login``, ``of_symbol`` and ``of_timeframe``."""
    if kind == "rates":
        found = rows.where("time IS NOT NULL")
        return found.withColumns({"of_login": F.lit(None).cast("long"), "of_symbol": F.col("symbol"), "of_timeframe": F.col("timeframe")})
    event = is_account_event("type")
    symbol = F.when(~event, F.nullif("symbol", F.lit("")))
    found = rows.where(F.col("time").isNotNull() & (event | symbol.isNotNull()))
    return found.withColumns({"of_login": F.col("login"), "of_symbol": symbol, "of_timeframe": F.lit(None).cast("int")})


def _stored_series(history: History) -> DataFrame:
    """Columns of :data:`SERIES`, the newest stored time and the number of stored rows."""
    found = history.cursors()
    if history.kind == "rates":
        return found.select(F.lit(None).cast("long").alias("login"), "symbol", "timeframe", "newest", "rows")
    # A symbol's cursor follows all of its deals, also those that aren't trades.
    trade_rows = F.sum(F.when(~F.col("event"), F.col("rows")))
    trades = found.where("symbol IS NOT NULL").groupBy("login", "symbol").agg(F.max("newest").alias("newest"), trade_rows.alias("rows"))
    events = found.where("event").groupBy("login").agg(F.max("newest").alias("newest"), F.sum("rows").alias("rows"))
    both = trades.unionByName(events, allowMissingColumns=True)
    return both.select("login", "symbol", F.lit(None).cast("int").alias("timeframe"), "newest", "rows")


def _join_series(series: DataFrame, other: DataFrame, how: str = "left") -> DataFrame:
    """Join on equal series, NULL being equal to NULL; ``other`` has them as ``of_...``."""
    return series.join(other, reduce(and_, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in SERIES)), how)


def refresh(history: History, offered: DataFrame, fallback: Column, until: Column) -> DataFrame:
    """Merge the offered rows between each series' cursor and ``until``, both included.

    ``history`` has stored rows of ``rates`` or ``history_deals``; a series without any
    starts at ``fallback``. Trades without a symbol and rows without a time are not
    fetched. Returns one row for each offered series: login, symbol, timeframe, start,
    fetched (rows), stored (its rows afterwards) and next_start.
    """
    renamed = {c: f"of_{c}" for c in SERIES}
    rows = _with_series(offered, history.kind)
    series = rows.select(*(F.col(f"of_{c}").alias(c) for c in SERIES)).distinct()
    before = _stored_series(history).withColumnsRenamed(renamed)
    starts = _join_series(series, before).select(*SERIES, F.coalesce("newest", fallback).alias("start"))
    starts = cut_lineage(starts)  # the merge changes the table that they come from
    places = starts.withColumnsRenamed({c: f"at_{c}" for c in SERIES})
    own = reduce(and_, (F.col(f"of_{c}").eqNullSafe(F.col(f"at_{c}")) for c in SERIES))
    due = rows.join(places, own).where(F.col("time").between(F.col("start"), until))
    history.merge(due.select(offered.columns))
    fetched = due.groupBy(*renamed.values()).agg(F.count("*").alias("fetched"))
    counted = _join_series(starts, fetched).select(*SERIES, "start", F.coalesce("fetched", F.lit(0)).alias("fetched"))
    after = _stored_series(history).withColumnsRenamed(renamed)
    return _join_series(counted, after).select(
        *SERIES, "start", "fetched", F.coalesce("rows", F.lit(0)).alias("stored"), F.coalesce("newest", fallback).alias("next_start")
    )
