"""Deal reports: closed positions, realised P&L, trade statistics and dashboard views.

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the stored tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import ts_literal, wildcard_match
from marketlake.operators import reports, statements
from marketlake.session import new_work_dir
from marketlake.sources.tables import Tables


def positions_reconstructed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed positions with open/close times, volume-weighted prices, reversals and profit."""
    deals = reports.latest_deals(Tables(spark, base_dir).history_deals)
    return reports.positions_reconstructed(deals)


def realized_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative realised profit and closing-deal count per symbol."""
    deals = reports.latest_deals(Tables(spark, base_dir).history_deals)
    return reports.realized_pnl(deals)


def trade_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning and losing closing deals per symbol with total, mean, best and worst profit."""
    deals = reports.latest_deals(Tables(spark, base_dir).history_deals)
    return reports.trade_stats(deals)


def win_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win rate per symbol and its rank by total profit."""
    deals = reports.latest_deals(Tables(spark, base_dir).history_deals)
    return reports.win_rate(reports.trade_stats(deals))


def symbol_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing trade deals as a per-symbol P&L time series."""
    return reports.symbol_pnl(Tables(spark, base_dir).history_deals)


SYMBOL_PNL_SQL = """
SELECT CAST(epoch(time) AS BIGINT) AS epoch, symbol, profit, volume, price
FROM history_deals
WHERE type IN (0, 1) AND entry IN (1, 2, 3) AND symbol IS NOT NULL AND symbol <> ''
"""


def trade_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy and sell deals with an integer epoch time."""
    return reports.trade_deals(Tables(spark, base_dir).history_deals)


TRADE_DEALS_SQL = """
SELECT CAST(epoch(time) AS BIGINT) AS epoch, ticket, login, symbol, type, entry, volume, price, profit
FROM history_deals WHERE type IN (0, 1)
"""


def cash_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account cash events: deposits, withdrawals, credits and charges."""
    ev = reports.cash_events(Tables(spark, base_dir).history_deals)
    return ev.select("ticket", "login", "time", "type", "profit", "comment")


CASH_EVENTS_SQL = """
SELECT ticket, login, time, type, profit, comment FROM history_deals
WHERE type IS NOT NULL AND type NOT IN (0, 1)
"""


def epoch_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals and orders with an integer epoch time column, tagged by source."""
    t = Tables(spark, base_dir)
    return reports.epoch_rows(t.history_deals, t.history_orders)


EPOCH_VIEWS_SQL = """
SELECT 'history_deals' AS source, CAST(epoch(time) AS BIGINT) AS epoch, ticket, symbol, _batch, _seq
FROM history_deals
UNION ALL
SELECT 'history_orders', CAST(epoch(time_setup) AS BIGINT), ticket, symbol, _batch, _seq
FROM history_orders
"""


def filter_trade_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """EURUSD deals (exact symbol) together with every account's cash events."""
    deals = Tables(spark, base_dir).history_deals
    kept = reports.filter_trade_history(deals, ["EURUSD"], include_account_events=True)
    return kept.select("ticket", "login", "time", "symbol", "type", "entry", "profit", "_batch", "_seq")


FILTER_TRADE_HISTORY_SQL = """
SELECT ticket, login, time, symbol, type, entry, profit, _batch, _seq FROM history_deals
WHERE symbol = 'EURUSD' OR type IS NULL OR type NOT IN (0, 1)
"""


def history_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals of the first half of April 2026 whose symbol matches the group ``*USD*``."""
    deals = Tables(spark, base_dir).history_deals
    kept = lookup_deals(
        deals,
        date_from="2026-04-01 00:00:00",
        date_to="2026-04-15 23:59:59",
        group="*USD*",
    )
    return kept.select(
        "ticket", "login", "time", "symbol", "type", "entry", "volume", "price",
        "profit", "position_id", "_batch", "_seq",
    )


def lookup_deals(
    deals: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    group: str | None = None,
    symbol: str | None = None,
    ticket: int | None = None,
    position: int | None = None,
    time_col: str = "time",
) -> DataFrame:
    """Past deals (or orders) filtered by any combination of range, group, symbol, ticket and position.

    For past orders pass ``time_col="time_setup"``.

    The range is inclusive on both ends; an inverted range is an error. Each
    given filter is a plain predicate, so the range and ticket reach the Parquet
    scan as pushed filters.
    """
    cond = F.lit(True)
    if date_from is not None and date_to is not None and date_from > date_to:
        raise ValueError(f"inverted range: {date_from} > {date_to}")
    if date_from is not None:
        cond = cond & (F.col(time_col) >= ts_literal(date_from))
    if date_to is not None:
        cond = cond & (F.col(time_col) <= ts_literal(date_to))
    if group is not None:
        cond = cond & wildcard_match("symbol", group)
    if symbol is not None:
        cond = cond & (F.col("symbol") == symbol)
    if ticket is not None:
        cond = cond & (F.col("ticket") == ticket)
    if position is not None:
        cond = cond & (F.col("position_id") == position)
    return deals.where(cond)


HISTORY_LOOKUP_SQL = """
SELECT ticket, login, time, symbol, type, entry, volume, price, profit, position_id, _batch, _seq
FROM history_deals
WHERE time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND time <= TIMESTAMPTZ '2026-04-15 23:59:59+00'
  AND regexp_full_match(symbol, '.*USD.*')
"""


def recent_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deal, cash events included, in the 72 hours up to 2026-05-29 18:00 UTC."""
    deals = Tables(spark, base_dir).history_deals
    kept = trailing_window(deals, "time", end="2026-05-29 18:00:00", hours=72)
    return kept.select("ticket", "login", "time", "symbol", "type", "entry", "profit", "_batch", "_seq")


def trailing_window(df: DataFrame, time_col: str, end: str, hours: float) -> DataFrame:
    """Rows with ``end - hours <= time <= end``; the length must be positive."""
    if not hours > 0:
        raise ValueError("window length must be positive")
    end_dt = datetime.fromisoformat(end)
    start = (end_dt - timedelta(hours=hours)).isoformat(sep=" ")
    return df.where((F.col(time_col) >= ts_literal(start)) & (F.col(time_col) <= ts_literal(end)))


RECENT_DEALS_SQL = """
SELECT ticket, login, time, symbol, type, entry, profit, _batch, _seq FROM history_deals
WHERE time BETWEEN TIMESTAMPTZ '2026-05-29 18:00:00+00' - INTERVAL 72 HOUR
              AND TIMESTAMPTZ '2026-05-29 18:00:00+00'
"""


def account_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statement of every account over archived and delivered deals.

    Rows without a readable time are written to a table of their own under the checkpoint folder.
    """
    t = Tables(spark, base_dir)
    dated, undated = statements.split_by_time(t.history_files, t.history_deals)
    undated.write.parquet(new_work_dir(spark, "undated-deals"))
    return statements.account_statement(dated)


ACCOUNT_STATEMENT_SQL = """
WITH f AS (SELECT *, regexp_replace(time, '^\\s+|\\s+$', '', 'g') AS text FROM history_files),
r AS (
  SELECT login, ticket, type, profit, 0.0 AS charges, 0 AS source, file_id AS run, row_id AS row,
    CASE WHEN regexp_full_match(text, '\\d+') THEN to_timestamp(CAST(text AS BIGINT))
         ELSE coalesce(try_cast(text AS TIMESTAMPTZ), try_strptime(text, '%b %d %Y %H:%M:%S')::TIMESTAMPTZ) END AS t
  FROM f
  UNION ALL
  SELECT login, ticket, type, profit, coalesce(commission, 0) + coalesce(swap, 0) + coalesce(fee, 0), 1, _batch, _seq, time
  FROM history_deals),
d AS (SELECT *, coalesce(type IN (0, 1), false) AS trade FROM r WHERE t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY source DESC, run DESC, row DESC) = 1),
m AS (SELECT login, CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month, count(*) FILTER (WHERE trade) AS deals,
        coalesce(sum(profit) FILTER (WHERE trade), 0) AS trading, coalesce(sum(profit) FILTER (WHERE NOT trade), 0) AS cash,
        sum(charges) AS charges FROM d GROUP BY ALL)
SELECT login, month, deals, round(trading, 2) AS trading, round(cash, 2) AS cash, round(charges, 2) AS charges,
  round(sum(trading + cash + charges) OVER (PARTITION BY login ORDER BY month), 2) AS total
FROM m
"""


def execution_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slippage against the quote at order time, and charges, per account and symbol."""
    t = Tables(spark, base_dir)
    return statements.execution_costs(t.history_deals, t.history_orders, t.ticks)


EXECUTION_COSTS_SQL = """
WITH d AS (SELECT * FROM history_deals QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY _batch DESC, _seq DESC) = 1),
o AS (SELECT * FROM history_orders QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY _batch DESC, _seq DESC) = 1),
q AS (SELECT symbol, time_msc, arg_max(bid, (_batch, _seq)) AS bid, arg_max(ask, (_batch, _seq)) AS ask FROM ticks
      WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0 AND time_msc IS NOT NULL GROUP BY ALL),
f AS (SELECT d.*, o.time_setup AS placed_at FROM d LEFT JOIN o ON d.login = o.login AND d."order" = o.ticket AND o.type IN (0, 1)
      WHERE d.type IN (0, 1) AND d.symbol <> ''),
p AS (SELECT f.*, CASE f.type WHEN 0 THEN f.price - q.ask ELSE q.bid - f.price END AS worse
      FROM f ASOF LEFT JOIN q ON f.symbol = q.symbol AND f.placed_at >= q.time_msc)
SELECT login, symbol, count(*) AS fills, sum(volume) AS volume, coalesce(sum(volume) FILTER (WHERE worse IS NOT NULL), 0) AS priced_volume,
  CASE WHEN sum(volume) FILTER (WHERE worse IS NOT NULL) > 0 THEN sum(worse * volume) / sum(volume) FILTER (WHERE worse IS NOT NULL) END AS slippage,
  sum(coalesce(commission, 0) + coalesce(swap, 0) + coalesce(fee, 0)) AS charges
FROM p GROUP BY ALL
"""
