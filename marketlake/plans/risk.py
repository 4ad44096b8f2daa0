"""Risk and sizing jobs over all accounts, instruments and requests.

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame. Margin follows the linear model ``volume * contract size *
price / leverage``. The ``*_SQL`` constants state the same results in plain SQL
over the stored tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import market, risk
from marketlake.sources.tables import Tables

#: Newest valid quote per symbol.
LATEST_QUOTES_SQL = """
SELECT symbol, time_msc AS quote_time, bid, ask FROM ticks
WHERE bid > 0 AND ask > 0 AND isfinite(bid) AND isfinite(ask)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time_msc DESC NULLS LAST, _batch DESC, _seq DESC) = 1
"""

#: Newest spec per symbol.
LATEST_SPECS_SQL = """
SELECT * FROM symbols
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC NULLS LAST) = 1
"""

#: Requests with cleaned symbol and side.
CLEAN_REQUESTS_SQL = r"""
SELECT * REPLACE (regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol, upper(order_side) AS order_side)
FROM trade_requests
"""

#: Valid open positions.
VALID_POSITIONS_SQL = """
SELECT * FROM positions WHERE symbol IS NOT NULL AND isfinite(volume) AND volume > 0 AND type IN (0, 1)
"""


def spread_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative spread of each symbol's latest valid quote."""
    return risk.spread_ratio(Tables(spark, base_dir).ticks)


SPREAD_RATIO_SQL = f"""
SELECT symbol, bid, ask, (ask - bid) / ((ask + bid) / 2) AS ratio FROM ({LATEST_QUOTES_SQL})
"""


def normalize_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested volume rounded down to a tradable lot."""
    t = Tables(spark, base_dir)
    return risk.normalize_request_volumes(t.trade_requests, t.symbols)


NORMALIZE_VOLUME_SQL = f"""
WITH r AS ({CLEAN_REQUESTS_SQL}), s AS ({LATEST_SPECS_SQL}),
j AS (SELECT r.request_id, r.volume AS v, s.volume_min AS mn, s.volume_max AS mx,
        s.volume_step AS st, isfinite(s.volume_max) AND s.volume_max > 0 AS cap
      FROM r LEFT JOIN s ON r.symbol = s.symbol),
c AS (SELECT *, CASE WHEN cap THEN least(v, mx) ELSE v END AS cv FROM j)
SELECT request_id,
  CASE WHEN mn IS NULL OR NOT isfinite(v) OR NOT isfinite(mn) OR mn <= 0 OR st IS NULL OR NOT isfinite(st) OR st <= 0 OR cv < mn
       THEN 0.0
       ELSE round(CASE WHEN cap THEN least(mn + floor((cv - mn) / st + 1e-12) * st, mx)
                       ELSE mn + floor((cv - mn) / st + 1e-12) * st END, 10) END AS volume
FROM c
"""


def order_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin of each requested order at the current quote."""
    t = Tables(spark, base_dir)
    return risk.order_margin(t.trade_requests, t.symbols, t.ticks, t.accounts)


ORDER_MARGIN_SQL = f"""
WITH r AS ({CLEAN_REQUESTS_SQL}), q AS ({LATEST_QUOTES_SQL}), s AS ({LATEST_SPECS_SQL}),
j AS (SELECT r.request_id, r.volume, r.order_side AS side, q.bid, q.ask, q.symbol AS qs,
        s.symbol AS ss, s.trade_contract_size AS cs, a.leverage
      FROM r LEFT JOIN q ON r.symbol = q.symbol LEFT JOIN s ON r.symbol = s.symbol
      LEFT JOIN accounts a ON r.login = a.login),
m AS (SELECT *, volume * cs * (CASE side WHEN 'BUY' THEN ask WHEN 'SELL' THEN bid END) / leverage AS mm FROM j),
e AS (SELECT *, CASE
    WHEN NOT (isfinite(volume) AND volume > 0) OR volume IS NULL THEN 'invalid_volume'
    WHEN side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'invalid_side'
    WHEN qs IS NULL THEN 'no_quote'
    WHEN ss IS NULL THEN 'no_spec'
    WHEN leverage IS NULL OR leverage <= 0 THEN 'no_leverage'
    WHEN mm IS NULL OR NOT isfinite(mm) OR mm <= 0 THEN 'invalid_margin' END AS error FROM m)
SELECT request_id, CASE WHEN error IS NULL THEN mm END AS margin, error FROM e
"""


def minimum_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy and sell margin of one minimum lot for every account and priced instrument."""
    t = Tables(spark, base_dir)
    return risk.minimum_margins(t.accounts, t.symbols, t.ticks)


MINIMUM_MARGINS_SQL = f"""
WITH q AS ({LATEST_QUOTES_SQL}), s AS ({LATEST_SPECS_SQL}),
i AS (SELECT s.symbol, s.volume_min, s.trade_contract_size AS cs, q.bid, q.ask
      FROM s JOIN q ON s.symbol = q.symbol WHERE s.volume_min IS NOT NULL)
SELECT a.login, i.symbol, a.currency AS account_currency, i.volume_min,
  CASE WHEN a.leverage > 0 THEN i.volume_min * i.cs * i.ask / a.leverage END AS buy_margin,
  CASE WHEN a.leverage > 0 THEN i.volume_min * i.cs * i.bid / a.leverage END AS sell_margin
FROM accounts a, i
"""

#: Open volume per (login, symbol, side), priced.
PRICED_GROUPS_SQL = f"""
SELECT g.*, CASE WHEN m > 0 AND isfinite(m) THEN m END AS margin FROM (
  SELECT g.login, g.symbol, g.type, g.volume,
    g.volume * s.trade_contract_size * (CASE WHEN g.type = 0 THEN q.ask ELSE q.bid END)
      / CASE WHEN a.leverage > 0 THEN a.leverage END AS m
  FROM (SELECT login, symbol, type, sum(volume) AS volume FROM ({VALID_POSITIONS_SQL}) GROUP BY ALL) g
  LEFT JOIN ({LATEST_SPECS_SQL}) s ON g.symbol = s.symbol
  LEFT JOIN ({LATEST_QUOTES_SQL}) q ON g.symbol = q.symbol
  LEFT JOIN accounts a ON g.login = a.login) g
"""


def positions_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-position margin per account, volumes summed per symbol and side first."""
    t = Tables(spark, base_dir)
    return risk.positions_margin(t.positions, t.accounts, t.symbols, t.ticks)


POSITIONS_MARGIN_SQL = f"""
WITH g AS ({PRICED_GROUPS_SQL}),
l AS (SELECT login, CASE WHEN count(*) FILTER (WHERE margin IS NULL) > 0 THEN NULL ELSE sum(margin) END AS m
      FROM g GROUP BY login)
SELECT a.login, CASE WHEN l.login IS NULL THEN 0.0 ELSE l.m END AS margin
FROM accounts a LEFT JOIN l ON a.login = l.login
"""


def margin_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-position margin per account and symbol; a failing side drops the symbol."""
    t = Tables(spark, base_dir)
    return risk.margin_by_symbol(t.positions, t.accounts, t.symbols, t.ticks)


MARGIN_BY_SYMBOL_SQL = f"""
WITH g AS ({PRICED_GROUPS_SQL})
SELECT login, symbol,
  CASE WHEN count(*) FILTER (WHERE margin IS NULL) > 0 THEN NULL ELSE sum(margin) END AS margin,
  count(*) FILTER (WHERE margin IS NULL) > 0 AS failed
FROM g GROUP BY login, symbol
"""


def new_position_margin_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient projected margin ratio per request."""
    t = Tables(spark, base_dir)
    return risk.new_position_margin_ratio(t.trade_requests, t.accounts, t.symbols, t.ticks)


REQUEST_CANDIDATES_SQL = f"""
SELECT r.*, o.margin AS candidate, a.equity, a.margin AS account_margin
FROM ({CLEAN_REQUESTS_SQL}) r LEFT JOIN ({ORDER_MARGIN_SQL}) o ON r.request_id = o.request_id
LEFT JOIN accounts a ON r.login = a.login
"""

NEW_POSITION_MARGIN_RATIO_SQL = f"""
SELECT request_id, CASE WHEN equity > 0 THEN (coalesce(account_margin, 0) + coalesce(candidate, 0)) / equity END AS ratio
FROM ({REQUEST_CANDIDATES_SQL})
"""


def account_margin_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict projected margin ratio per request."""
    t = Tables(spark, base_dir)
    return risk.account_margin_ratio(t.trade_requests, t.accounts, t.symbols, t.ticks)


ACCOUNT_MARGIN_RATIO_SQL = f"""
SELECT request_id, CASE
  WHEN NOT coalesce(isfinite(account_margin) AND account_margin >= 0 AND equity > 0, false) THEN NULL
  WHEN symbol IS NOT NULL AND symbol <> '' AND order_side IS NOT NULL
       AND coalesce((isfinite(volume) OR isinf(volume)) AND volume > 0, false)
       THEN (account_margin + candidate) / equity
  ELSE account_margin / equity END AS ratio
FROM ({REQUEST_CANDIDATES_SQL})
"""


def symbol_margin_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected ratio of one symbol's position margin plus the request, over equity."""
    t = Tables(spark, base_dir)
    return risk.symbol_margin_ratio(t.trade_requests, t.positions, t.accounts, t.symbols, t.ticks)


SYMBOL_MARGIN_RATIO_SQL = f"""
WITH c AS ({REQUEST_CANDIDATES_SQL}), m AS ({MARGIN_BY_SYMBOL_SQL})
SELECT c.request_id, CASE WHEN c.equity > 0 THEN
  (CASE WHEN m.login IS NULL THEN 0.0 ELSE m.margin END + c.candidate) / c.equity END AS ratio
FROM c LEFT JOIN m ON c.login = m.login AND c.symbol = m.symbol
"""

MARGIN_GROUP = ["EURUSD", "GBPUSD", "XAUUSD"]


def group_margin_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin ratio of the EURUSD/GBPUSD/XAUUSD group with each request replacing its symbol."""
    t = Tables(spark, base_dir)
    return risk.group_margin_ratio(
        t.trade_requests, t.positions, t.accounts, t.symbols, t.ticks, MARGIN_GROUP, "replace_symbol"
    )


GROUP_MARGIN_RATIO_SQL = f"""
WITH c AS ({REQUEST_CANDIDATES_SQL}),
m AS (SELECT * FROM ({MARGIN_BY_SYMBOL_SQL}) WHERE symbol IN ('EURUSD', 'GBPUSD', 'XAUUSD')),
t AS (SELECT login, sum(coalesce(margin, 0)) AS total FROM m GROUP BY login),
j AS (SELECT c.request_id, c.equity, c.candidate, c.symbol, coalesce(t.total, 0) AS total,
        coalesce(m.margin, 0) AS own
      FROM c LEFT JOIN t ON c.login = t.login LEFT JOIN m ON c.login = m.login AND c.symbol = m.symbol)
SELECT request_id, CASE WHEN equity > 0 THEN
  (CASE WHEN symbol IN ('EURUSD', 'GBPUSD', 'XAUUSD') AND candidate IS NOT NULL
        THEN greatest(total - own, 0) + candidate ELSE total END) / equity END AS ratio
FROM j
"""


def volume_by_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest volume per account, instrument and side whose margin fits the free margin."""
    t = Tables(spark, base_dir)
    return risk.volume_by_margin_table(t.accounts, t.symbols, t.ticks)


def margin_and_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizing budget per account and the buy and sell volumes it affords per instrument."""
    t = Tables(spark, base_dir)
    return risk.margin_and_volume(t.accounts, t.symbols, t.ticks, 0.1, 0.2)


def order_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry, 2% stop-loss and 3% take-profit prices per instrument and side."""
    t = Tables(spark, base_dir)
    return risk.order_limits(t.symbols, t.ticks, 0.02, 0.03)


ORDER_LIMITS_SQL = f"""
WITH i AS (SELECT s.symbol, coalesce(s.digits, 8) AS d, s.trade_stops_level AS lvl, s.point, q.bid, q.ask
           FROM ({LATEST_SPECS_SQL}) s JOIN ({LATEST_QUOTES_SQL}) q ON s.symbol = q.symbol),
x AS (SELECT symbol, 'long' AS side, d, lvl, point, ask AS e, ask * (1 - 0.02) AS sl, ask * (1 + 0.03) AS tp FROM i
      UNION ALL
      SELECT symbol, 'short', d, lvl, point, bid, bid * (1 + 0.02), bid * (1 - 0.03) FROM i),
r AS (SELECT symbol, side, coalesce(lvl, 0) * coalesce(point, 0) AS dist,
        round_even(e * pow(10, d), 0) / pow(10, d) AS entry,
        round_even(sl * pow(10, d), 0) / pow(10, d) AS sl,
        round_even(tp * pow(10, d), 0) / pow(10, d) AS tp FROM x)
SELECT symbol, side, entry, sl, tp,
  CASE WHEN coalesce(abs(entry - sl) < dist, false) OR coalesce(abs(tp - entry) < dist, false)
       THEN 'stops_level' END AS error
FROM r
"""


def trailing_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """New 1% trailing stop-loss levels where they improve on the current stop."""
    t = Tables(spark, base_dir)
    return risk.trailing_stops(t.positions, t.symbols, t.ticks, 0.01)


TRAILING_STOPS_SQL = f"""
WITH i AS (SELECT s.symbol, s.digits AS d, q.bid, q.ask
           FROM ({LATEST_SPECS_SQL}) s JOIN ({LATEST_QUOTES_SQL}) q ON s.symbol = q.symbol
           WHERE s.digits IS NOT NULL),
p AS (SELECT p.ticket, p.login, p.symbol, p.type, p.sl, p.tp,
        round_even((CASE WHEN p.type = 0 THEN i.bid * (1 - 0.01) ELSE i.ask * (1 + 0.01) END) * pow(10, i.d), 0)
          / pow(10, i.d) AS new_sl
      FROM positions p JOIN i ON p.symbol = i.symbol WHERE p.type IN (0, 1) AND p.ticket IS NOT NULL)
SELECT ticket, login, symbol, sl AS old_sl, new_sl, tp FROM p
WHERE sl IS NULL OR sl = 0 OR (type = 0 AND new_sl > sl) OR (type = 1 AND new_sl < sl)
"""


def account_trade_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side held, affordable volumes and protective prices per account and symbol with open positions."""
    t = Tables(spark, base_dir)
    return risk.account_trade_plan(t.positions, t.accounts, t.symbols, t.ticks, 0.2, 0.5, 0.01, 0.02)


def position_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each account is only long, only short or neither per symbol."""
    return risk.position_side(Tables(spark, base_dir).positions)


POSITION_SIDE_SQL = f"""
WITH g AS (SELECT login, symbol,
    sum(CASE WHEN type = 0 THEN volume ELSE 0 END) AS buy_volume,
    sum(CASE WHEN type = 1 THEN volume ELSE 0 END) AS sell_volume
  FROM ({VALID_POSITIONS_SQL}) GROUP BY login, symbol)
SELECT login, symbol, buy_volume, sell_volume,
  CASE WHEN buy_volume > 0 AND sell_volume <= 0 THEN 'long'
       WHEN sell_volume > 0 AND buy_volume <= 0 THEN 'short' END AS side
FROM g
"""


def account_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account risk overview: equity, margin, ratio, open volume, realised profit."""
    t = Tables(spark, base_dir)
    return risk.account_risk_report(t.accounts, t.positions, t.history_deals, t.symbols, t.ticks)


ACCOUNT_RISK_REPORT_SQL = f"""
WITH m AS ({POSITIONS_MARGIN_SQL}),
o AS (SELECT login, sum(volume) AS v, count(DISTINCT symbol) AS n FROM ({VALID_POSITIONS_SQL}) GROUP BY login),
d AS (SELECT * FROM history_deals
      QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY _batch DESC, _seq DESC) = 1),
r AS (SELECT login, sum(profit) AS p FROM d WHERE type IN (0, 1) AND entry IN (1, 2, 3) GROUP BY login)
SELECT a.login, a.equity, m.margin, CASE WHEN a.equity > 0 THEN m.margin / a.equity END AS margin_ratio,
  coalesce(o.v, 0) AS open_volume, coalesce(r.p, 0) AS realised, coalesce(o.n, 0) AS symbols_open
FROM accounts a LEFT JOIN m ON a.login = m.login LEFT JOIN o ON a.login = o.login LEFT JOIN r ON a.login = r.login
"""


def attach_market_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request with the quote, spec and account state in force at its time."""
    t = Tables(spark, base_dir)
    state = market.attach_market_state(t.trade_requests, t.ticks, t.symbols, t.accounts)
    return state.select(
        "request_id", "quote_time", "bid", "ask", "price", "digits", "trade_contract_size", "leverage"
    )


ATTACH_MARKET_STATE_SQL = f"""
WITH r AS ({CLEAN_REQUESTS_SQL}),
q AS (SELECT r.request_id, t.time_msc, t.bid, t.ask FROM r JOIN ticks t
        ON t.symbol = r.symbol AND t.time_msc <= r.requested_at
      WHERE t.bid > 0 AND t.ask > 0 AND isfinite(t.bid) AND isfinite(t.ask)
      QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY t.time_msc DESC, t._batch DESC, t._seq DESC) = 1),
s AS (SELECT r.request_id, s.digits, s.trade_contract_size FROM r JOIN symbols s
        ON s.symbol = r.symbol AND s.time <= r.requested_at
      QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY s.time DESC) = 1)
SELECT r.request_id, q.time_msc AS quote_time, q.bid, q.ask,
  CASE r.order_side WHEN 'BUY' THEN q.ask WHEN 'SELL' THEN q.bid END AS price,
  s.digits, s.trade_contract_size, a.leverage
FROM r LEFT JOIN q ON r.request_id = q.request_id LEFT JOIN s ON r.request_id = s.request_id
LEFT JOIN accounts a ON r.login = a.login
"""
