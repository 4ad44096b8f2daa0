"""Bar and tick series jobs: ranges, top-k windows, forming bars, gaps and catalogs.

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the stored tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import gap_repair, series
from marketlake.sources.tables import Tables

BAR_COLUMNS = series.BAR_COLUMNS

#: Bars with one row per series and time: the last arrival.
BARS_SQL = """
SELECT * FROM rates
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, time ORDER BY _batch DESC, _seq DESC) = 1
"""


def rates_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """H1 EURUSD and M15 XAUUSD bars of 6-10 April 2026, repeats kept."""
    rates = Tables(spark, base_dir).rates
    out = series.rates_range(
        rates, [("EURUSD", 16385), ("XAUUSD", 15)], "2026-04-06 00:00:00", "2026-04-10 23:59:59"
    )
    return out.select(*BAR_COLUMNS, "_batch", "_seq")


RATES_RANGE_SQL = """
SELECT symbol, timeframe, time, open, high, low, close, tick_volume, _batch, _seq FROM rates
WHERE ((symbol = 'EURUSD' AND timeframe = 16385) OR (symbol = 'XAUUSD' AND timeframe = 15))
  AND time BETWEEN TIMESTAMPTZ '2026-04-06 00:00:00+00' AND TIMESTAMPTZ '2026-04-10 23:59:59+00'
"""


def panel_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """EURUSD M1 close, spread and tick volume for the dashboard day of 14 April 2026."""
    rates = Tables(spark, base_dir).rates
    return series.panel_series(rates, "EURUSD", 1, "2026-04-14 00:00:00", "2026-04-15 00:00:00")


PANEL_SERIES_SQL = """
SELECT CAST(epoch(time) AS BIGINT) AS epoch, close, spread, tick_volume FROM rates
WHERE symbol = 'EURUSD' AND timeframe = 1
  AND time >= TIMESTAMPTZ '2026-04-14 00:00:00+00' AND time < TIMESTAMPTZ '2026-04-15 00:00:00+00'
"""


def rates_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 oldest bars of every series from 1 April 2026 on."""
    rates = Tables(spark, base_dir).rates
    return series.rates_from(rates, "2026-04-01 00:00:00", 100).select(*BAR_COLUMNS)


RATES_FROM_SQL = f"""
WITH b AS ({BARS_SQL})
SELECT symbol, timeframe, time, open, high, low, close, tick_volume FROM b
WHERE time >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time) <= 100
"""


def latest_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 newest bars of every series, the forming bar at position 0."""
    rates = Tables(spark, base_dir).rates
    return series.latest_rates(rates, 0, 50).select(*BAR_COLUMNS, "position")


LATEST_RATES_SQL = f"""
WITH b AS ({BARS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time DESC) - 1 AS position FROM b)
SELECT symbol, timeframe, time, open, high, low, close, tick_volume, CAST(position AS INTEGER) AS position
FROM r WHERE position >= 0 AND position < 50
"""


def drop_forming_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series without its newest bar."""
    return series.drop_forming_bar(Tables(spark, base_dir).rates).select(*BAR_COLUMNS)


DROP_FORMING_BAR_SQL = f"""
WITH b AS ({BARS_SQL})
SELECT symbol, timeframe, time, open, high, low, close, tick_volume FROM b
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time DESC) > 1
"""


def latest_closed_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 20 closed bars per series, the forming bar excluded."""
    rates = Tables(spark, base_dir).rates
    return series.latest_closed_rates(rates, 20).select(*BAR_COLUMNS)


LATEST_CLOSED_RATES_SQL = f"""
WITH b AS ({BARS_SQL})
SELECT symbol, timeframe, time, open, high, low, close, tick_volume FROM b
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time DESC) BETWEEN 2 AND 21
"""


def load_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 newest closes of every stored series, for analysis."""
    return series.load_rate_series(Tables(spark, base_dir).rates, None, 500).select("symbol", "timeframe", "time", "close")


LOAD_RATE_SERIES_SQL = f"""
WITH b AS ({BARS_SQL})
SELECT symbol, timeframe, time, close FROM b
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time DESC) <= 500
"""


def rate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-bar gaps of every series with a fixed interval (MN1 skipped)."""
    return series.rate_gaps(Tables(spark, base_dir).rates, min_gap_intervals=1)


#: Interval seconds per timeframe code, as SQL.
GRANULARITY_SQL = """
CASE WHEN timeframe BETWEEN 1 AND 30 AND timeframe IN (1,2,3,4,5,6,10,12,15,20,30) THEN timeframe * 60
     WHEN timeframe IN (16385,16386,16387,16388,16390,16392,16396) THEN (timeframe - 16384) * 3600
     WHEN timeframe = 16408 THEN 86400
     WHEN timeframe = 32769 THEN 604800 END
"""

RATE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, timeframe, time FROM rates WHERE time IS NOT NULL),
g AS (SELECT *, CAST({GRANULARITY_SQL} AS BIGINT) AS granularity_seconds FROM t),
s AS (SELECT *, lag(time) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS prev_time
      FROM g WHERE granularity_seconds IS NOT NULL),
d AS (SELECT *, CAST(floor((epoch_us(time) - epoch_us(prev_time)) / 1000000) AS BIGINT) AS secs
      FROM s WHERE prev_time IS NOT NULL)
SELECT symbol, timeframe, granularity_seconds, prev_time, time AS next_time,
  prev_time + to_seconds(granularity_seconds) AS gap_start,
  time - to_seconds(granularity_seconds) AS gap_end,
  CAST(greatest(ceil(secs / granularity_seconds) - 1, 0) AS BIGINT) AS missing_intervals
FROM d WHERE greatest(ceil(secs / granularity_seconds) - 1, 0) >= 1
"""


def rate_gaps_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """One combined gap report over every stored series, MN1 excluded explicitly."""
    return series.rate_gaps_all(Tables(spark, base_dir).rates, exclude=[49153])


def series_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored bar series with its bar count and time range."""
    cat = series.series_catalog(Tables(spark, base_dir).rates)
    return cat.select("symbol", "timeframe", "bars", "first_time", "last_time")


SERIES_CATALOG_SQL = """
SELECT symbol, timeframe, COUNT(DISTINCT time) AS bars, MIN(time) AS first_time, MAX(time) AS last_time
FROM rates GROUP BY symbol, timeframe
"""


def resolve_timeframes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored timeframe code with its name and interval seconds."""
    return series.resolve_timeframes(Tables(spark, base_dir).rates)


def rate_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every instrument crossed with M1, M15, H1 and D1, numbered row-major."""
    return series.rate_targets(Tables(spark, base_dir).symbols, [1, 15, 16385, 16408])


RATE_TARGETS_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM symbols WHERE symbol IS NOT NULL),
n AS (SELECT symbol, row_number() OVER (ORDER BY symbol COLLATE "C") - 1 AS sp FROM s),
t AS (SELECT * FROM (VALUES (1, 0), (15, 1), (16385, 2), (16408, 3)) v(timeframe, tp))
SELECT symbol, CAST(timeframe AS INTEGER) AS timeframe, CAST(sp * 4 + tp AS INTEGER) AS ordinal
FROM n, t
"""


def ticks_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """EURUSD and US500 quote ticks (class INFO) of 16 March 2026."""
    ticks = Tables(spark, base_dir).ticks
    out = series.ticks_range(
        ticks, ["EURUSD", "US500"], "2026-03-16 00:00:00", "2026-03-16 23:59:59.999", "INFO"
    )
    return out.select("symbol", "time_msc", "bid", "ask", "last", "flags", "_batch", "_seq")


TICKS_RANGE_SQL = """
SELECT symbol, time_msc, bid, ask, last, flags, _batch, _seq FROM ticks
WHERE symbol IN ('EURUSD', 'US500')
  AND coalesce(time_msc, time) BETWEEN TIMESTAMPTZ '2026-03-16 00:00:00+00'
                                   AND TIMESTAMPTZ '2026-03-16 23:59:59.999+00'
  AND (coalesce(isfinite(bid) AND bid > 0, false) OR coalesce(isfinite(ask) AND ask > 0, false))
"""


def ticks_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1000 ticks of each symbol from 4 May 2026."""
    ticks = Tables(spark, base_dir).ticks
    out = series.ticks_from(ticks, "2026-05-04 00:00:00", 1000, "ALL")
    return out.select("symbol", "time_msc", "bid", "ask", "last", "_batch", "_seq", "rank")


TICKS_FROM_SQL = """
SELECT symbol, time_msc, bid, ask, last, _batch, _seq, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time_msc, _batch, _seq) AS rank
  FROM ticks WHERE time_msc >= TIMESTAMPTZ '2026-05-04 00:00:00+00')
WHERE rank <= 1000
"""


def recent_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's newest ticks (up to 10000) in the minute before its last tick."""
    out = series.recent_ticks(Tables(spark, base_dir).ticks, 60, 10000)
    return out.select("symbol", "time_msc", "bid", "ask", "_batch", "_seq", "rank")


RECENT_TICKS_SQL = """
WITH v AS (SELECT * FROM ticks WHERE time_msc IS NOT NULL),
e AS (SELECT symbol, max(time_msc) AS e FROM v GROUP BY symbol),
w AS (SELECT v.* FROM v JOIN e USING (symbol) WHERE v.time_msc >= e.e - INTERVAL 60 SECOND)
SELECT symbol, time_msc, bid, ask, _batch, _seq, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time_msc DESC, _batch DESC, _seq DESC) AS rank FROM w)
WHERE rank <= 10000
"""


def latest_tick(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last tick of every symbol, raw values."""
    out = series.latest_tick(Tables(spark, base_dir).ticks)
    return out.select("symbol", "time_msc", "bid", "ask", "last", "volume")


LATEST_TICK_SQL = """
SELECT symbol, time_msc, bid, ask, last, volume FROM ticks WHERE time_msc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time_msc DESC, _batch DESC, _seq DESC) = 1
"""

#: Timeframe names per code, as SQL.
TIMEFRAME_NAME_SQL = """
CASE WHEN timeframe IN (1,2,3,4,5,6,10,12,15,20,30) THEN 'M' || timeframe
     WHEN timeframe IN (16385,16386,16387,16388,16390,16392,16396) THEN 'H' || (timeframe - 16384)
     WHEN timeframe = 16408 THEN 'D1' WHEN timeframe = 32769 THEN 'W1' WHEN timeframe = 49153 THEN 'MN1'
     ELSE CAST(timeframe AS VARCHAR) END
"""

RATE_GAPS_ALL_SQL = f"""
SELECT symbol, timeframe, {TIMEFRAME_NAME_SQL} AS name, granularity_seconds, prev_time, gap_start, gap_end,
  missing_intervals
FROM ({RATE_GAPS_SQL})
"""

RESOLVE_TIMEFRAMES_SQL = f"""
SELECT timeframe, {TIMEFRAME_NAME_SQL} AS name, CAST({GRANULARITY_SQL} AS BIGINT) AS seconds
FROM (SELECT DISTINCT timeframe FROM rates)
"""


def repair_rate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored bar, and the missing ones that stored ticks can fill."""
    t = Tables(spark, base_dir)
    return gap_repair.repair_rate_gaps(t.rates, t.ticks)


REPAIR_RATE_GAPS_SQL = f"""
WITH b AS ({BARS_SQL}),
g AS (SELECT *, CASE WHEN timeframe BETWEEN 1 AND 30 THEN timeframe * 60 WHEN timeframe = 16408 THEN 86400
                     WHEN timeframe BETWEEN 16385 AND 16396 THEN (timeframe - 16384) * 3600 END AS g FROM b),
taken AS (SELECT DISTINCT symbol, timeframe, CAST(floor(epoch(time) / g) AS BIGINT) AS slot FROM g WHERE g IS NOT NULL),
span AS (SELECT symbol, timeframe, g, min(time) AS lo, max(time) AS hi FROM g WHERE g IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT symbol, coalesce(time_msc, time) AS moment, _batch, _seq, bid FROM ticks
      WHERE isfinite(bid) AND bid > 0 AND coalesce(time_msc, time) IS NOT NULL),
s AS (SELECT t.*, timeframe, g, lo, hi, CAST(floor(epoch(moment) / g) AS BIGINT) AS slot FROM t JOIN span ON t.symbol = span.symbol),
missing AS (SELECT * FROM s WHERE to_timestamp(slot * g) BETWEEN lo AND hi
            AND NOT EXISTS (SELECT 1 FROM taken k WHERE k.symbol = s.symbol AND k.timeframe = s.timeframe AND k.slot = s.slot))
SELECT symbol, timeframe, time, open, high, low, close, tick_volume, false AS built FROM b
UNION ALL
SELECT symbol, timeframe, to_timestamp(slot * g), arg_min(bid, (moment, _batch, _seq)), max(bid), min(bid), arg_max(bid, (moment, _batch, _seq)), count(*), true
FROM missing GROUP BY symbol, timeframe, slot, g
"""
