"""Ingest jobs: cursors, incremental filters, run statistics, collection and merges.

Each job takes a session and the folder holding the stored tables. Jobs that
write (collection, history merges) write into a new folder under the session's
checkpoint folder and return what they wrote, read back. The ``*_SQL`` constants
state the expected results in plain SQL over the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import ts_literal
from marketlake.operators import ingest
from marketlake.operators.refresh import refresh
from marketlake.session import cut_lineage, new_work_dir
from marketlake.sources.files import write_keyed_table
from marketlake.sources.history import History, read_parts
from marketlake.sources.tables import SCHEMAS, Tables, read_delivery

#: End of the stored span minus the default 24 h first-run lookback.
FALLBACK_START = "2026-05-31 00:00:00"


def ingest_cursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next fetch start of every instrument in M1, M15, H1 and D1."""
    t = Tables(spark, base_dir)
    targets = ingest.series_targets(t.symbols, [1, 15, 16385, 16408])
    return ingest.ingest_cursors(t.rates, targets, FALLBACK_START)


INGEST_CURSORS_SQL = """
WITH t AS (SELECT DISTINCT s.symbol, CAST(tf AS INTEGER) AS timeframe FROM symbols s,
           (VALUES (1), (15), (16385), (16408)) v(tf) WHERE s.symbol IS NOT NULL),
n AS (SELECT symbol, timeframe, max(time) AS m FROM rates WHERE time IS NOT NULL GROUP BY ALL)
SELECT t.symbol, t.timeframe, coalesce(n.m, TIMESTAMPTZ '2026-05-31 00:00:00+00') AS cursor,
  n.m IS NULL AS from_fallback
FROM t LEFT JOIN n ON t.symbol = n.symbol AND t.timeframe = n.timeframe
"""


def account_event_cursor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next cash-event fetch start per account."""
    t = Tables(spark, base_dir)
    return ingest.account_event_cursor(t.history_deals, t.accounts, FALLBACK_START)


ACCOUNT_EVENT_CURSOR_SQL = """
WITH n AS (SELECT login, max(time) AS m FROM history_deals
           WHERE (type IS NULL OR type NOT IN (0, 1)) AND time IS NOT NULL GROUP BY login)
SELECT a.login, coalesce(n.m, TIMESTAMPTZ '2026-05-31 00:00:00+00') AS cursor, n.m IS NULL AS from_fallback
FROM accounts a LEFT JOIN n ON a.login = n.login
"""


def filter_incremental_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals at or after the EURUSD, XAUUSD and GBPUSD cursors, and recent cash events."""
    deals = Tables(spark, base_dir).history_deals
    cursors = {
        "EURUSD": "2026-05-10 00:00:00",
        "XAUUSD": "2026-05-01 00:00:00",
        "GBPUSD": "2026-04-20 00:00:00",
    }
    kept = ingest.filter_incremental_deals(deals, cursors, "2026-05-15 00:00:00")
    return kept.select("ticket", "login", "time", "symbol", "type", "_batch", "_seq")


FILTER_INCREMENTAL_DEALS_SQL = """
SELECT ticket, login, time, symbol, type, _batch, _seq FROM history_deals
WHERE time IS NOT NULL AND (
  (type IN (0, 1) AND (
     (symbol = 'EURUSD' AND time >= TIMESTAMPTZ '2026-05-10 00:00:00+00') OR
     (symbol = 'XAUUSD' AND time >= TIMESTAMPTZ '2026-05-01 00:00:00+00') OR
     (symbol = 'GBPUSD' AND time >= TIMESTAMPTZ '2026-04-20 00:00:00+00')))
  OR ((type IS NULL OR type NOT IN (0, 1)) AND time >= TIMESTAMPTZ '2026-05-15 00:00:00+00'))
"""


def ingest_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, new tickets and redelivered tickets per deal ingest batch."""
    return ingest.ingest_run_stats(Tables(spark, base_dir).history_deals)


INGEST_RUN_STATS_SQL = """
WITH p AS (SELECT DISTINCT login, ticket, _batch FROM history_deals),
f AS (SELECT *, _batch = min(_batch) OVER (PARTITION BY login, ticket) AS is_new FROM p),
c AS (SELECT _batch, count(*) FILTER (WHERE is_new) AS new_keys,
             count(*) FILTER (WHERE NOT is_new) AS redelivered FROM f GROUP BY _batch),
b AS (SELECT _batch, count(*) AS rows, min(time) AS first_time, max(time) AS last_time
      FROM history_deals GROUP BY _batch)
SELECT b._batch, b.rows, c.new_keys, c.redelivered, b.first_time, b.last_time
FROM b JOIN c ON b._batch = c._batch
"""

COLLECT_SYMBOLS = ["EURUSD", "XAUUSD", "US500"]


def collect_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """April 2026 bars and deals of EURUSD, XAUUSD and US500, one table per dataset.

    The tables are written to a new folder under the checkpoint folder and read
    back as one tagged table.
    """
    t = Tables(spark, base_dir)
    parts = ingest.collect_rows(
        t.rates, t.history_deals, COLLECT_SYMBOLS, "2026-04-01 00:00:00", "2026-04-30 23:59:59"
    )
    out = new_work_dir(spark, "collect")
    ingest.write_collected(parts, out)
    rates = spark.read.parquet(f"{out}/rates").select(
        F.lit("rates").alias("dataset"), "symbol", "time", "timeframe",
        F.lit(None).cast("bigint").alias("ticket"), "_batch", "_seq",
    )
    deals = spark.read.parquet(f"{out}/history_deals").select(
        F.lit("history_deals").alias("dataset"), "symbol", "time",
        F.lit(None).cast("int").alias("timeframe"), "ticket", "_batch", "_seq",
    )
    return rates.unionByName(deals)


COLLECT_HISTORY_SQL = """
SELECT 'rates' AS dataset, symbol, time, timeframe, CAST(NULL AS BIGINT) AS ticket, _batch, _seq FROM rates
WHERE symbol IN ('EURUSD', 'XAUUSD', 'US500')
  AND time BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-30 23:59:59+00'
UNION ALL
SELECT 'history_deals', symbol, time, CAST(NULL AS INTEGER), ticket, _batch, _seq FROM history_deals
WHERE symbol IN ('EURUSD', 'XAUUSD', 'US500') AND coalesce(type IN (0, 1), true)
  AND time BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-30 23:59:59+00'
"""

# ------------------------------------------------------------------ history merges

#: Deliveries the stored batches are replayed in, oldest first.
REPLAY_DELIVERIES = 4


def replay(kind: str, spark: SparkSession, base_dir: str, deliveries: int = REPLAY_DELIVERIES) -> History:
    """Merge a delivery log into a fresh history, a few contiguous batch ranges at a time.

    The result must equal a one-shot keep-last of the whole log.
    """
    delivered = read_delivery(spark, base_dir, kind)
    history = History(spark, new_work_dir(spark, f"history-{kind}"), kind)
    bounds = delivered.agg(F.min("_batch"), F.max("_batch")).first()
    if bounds[0] is None:
        history.load(delivered)
        return history
    for lo, hi in ingest.delivery_ranges((int(bounds[0]), int(bounds[1])), deliveries):
        history.merge(delivered.where(F.col("_batch").between(lo, hi)))
    return history


def _replayed(kind: str, spark: SparkSession, base_dir: str) -> DataFrame:
    columns = T.StructType.fromDDL(SCHEMAS[kind]).names
    return replay(kind, spark, base_dir).read().select(*columns)


def update_deal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal history kept current by incremental keep-last merges of delivered batches."""
    return _replayed("history_deals", spark, base_dir)


UPDATE_DEAL_HISTORY_SQL = """
SELECT * FROM history_deals
QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY _batch DESC, _seq DESC) = 1
"""


def update_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order history kept current by incremental keep-last merges of delivered batches."""
    return _replayed("history_orders", spark, base_dir)


UPDATE_ORDER_HISTORY_SQL = """
SELECT * FROM history_orders
QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY _batch DESC, _seq DESC) = 1
"""


def update_rate_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar history where a re-fetched bar, including a revised forming bar, replaces the stored one."""
    return _replayed("rates", spark, base_dir)


UPDATE_RATE_HISTORY_SQL = """
SELECT symbol, timeframe, time, open, high, low, close, tick_volume, spread, real_volume, _batch, _seq
FROM rates
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, time ORDER BY _batch DESC, _seq DESC) = 1
"""


def update_tick_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick history keeping the last arrival per symbol and millisecond."""
    return _replayed("ticks", spark, base_dir)


UPDATE_TICK_HISTORY_SQL = """
SELECT * FROM ticks
QUALIFY row_number() OVER (
  PARTITION BY symbol, time_msc, CASE WHEN time_msc IS NULL THEN time END
  ORDER BY _batch DESC, _seq DESC) = 1
"""


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival per (login, ticket) among orders set up from May 2026; older rows untouched."""
    from marketlake.operators.dedup import keep_one_in_scope

    orders = Tables(spark, base_dir).history_orders
    scope = F.col("time_setup") >= ts_literal("2026-05-01 00:00:00")
    kept = keep_one_in_scope(orders, ["login", "ticket"], scope, keep="first")
    return kept.select("ticket", "login", "time_setup", "state", "volume_current", "_batch", "_seq")


DEDUP_ROWS_SQL = """
SELECT ticket, login, time_setup, state, volume_current, _batch, _seq FROM history_orders
WHERE NOT coalesce(time_setup >= TIMESTAMPTZ '2026-05-01 00:00:00+00', false)
UNION ALL
SELECT ticket, login, time_setup, state, volume_current, _batch, _seq FROM history_orders
WHERE time_setup >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY _batch, _seq) = 1
"""


def refresh_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incremental run at the end of May over bars and deals stored until mid-May.

    Returns where each series started, what was fetched and stored, and where the next run starts.
    """
    kinds = ("rates", "history_deals")
    offered = {kind: read_delivery(spark, base_dir, kind) for kind in kinds}  # checked before anything is written
    reports = []
    for kind, rows in offered.items():
        history = History(spark, new_work_dir(spark, f"refresh-{kind}"), kind)
        history.merge(rows.where(F.col("time") < ts_literal("2026-05-15 00:00:00")))
        report = refresh(history, rows, ts_literal("2026-05-30 00:00:00"), ts_literal("2026-05-31 00:00:00"))
        reports.append(report.select(F.lit(kind).alias("dataset"), "*"))
    return reports[0].unionByName(reports[1])


REFRESH_HISTORY_SQL = """
WITH offered AS (
  SELECT 'rates' AS dataset, NULL::BIGINT AS login, symbol, timeframe, symbol AS any_symbol, false AS event,
         time, _batch, _seq, concat_ws('|', symbol, timeframe, time) AS key FROM rates WHERE time IS NOT NULL
  UNION ALL
  SELECT 'history_deals', login, CASE WHEN type IN (0, 1) THEN nullif(symbol, '') END, NULL, nullif(symbol, ''),
         coalesce(type NOT IN (0, 1), true), time, _batch, _seq, concat_ws('|', login, ticket)
  FROM history_deals WHERE time IS NOT NULL),
old AS (SELECT * FROM offered WHERE time < TIMESTAMPTZ '2026-05-15 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY dataset, key ORDER BY _batch DESC, _seq DESC) = 1),
series AS (SELECT DISTINCT dataset, login, symbol, timeframe, event FROM offered WHERE event OR symbol IS NOT NULL),
starts AS (SELECT s.*, coalesce((SELECT max(o.time) FROM old o WHERE o.dataset = s.dataset
    AND o.login IS NOT DISTINCT FROM s.login AND o.timeframe IS NOT DISTINCT FROM s.timeframe
    AND CASE WHEN s.event THEN o.event ELSE o.any_symbol = s.symbol END), TIMESTAMPTZ '2026-05-30 00:00:00+00') AS start FROM series s),
due AS (SELECT o.* FROM offered o JOIN starts s ON o.dataset = s.dataset AND o.login IS NOT DISTINCT FROM s.login
    AND o.symbol IS NOT DISTINCT FROM s.symbol AND o.timeframe IS NOT DISTINCT FROM s.timeframe AND o.event = s.event
    WHERE o.time BETWEEN s.start AND TIMESTAMPTZ '2026-05-31 00:00:00+00'),
stored AS (SELECT * FROM (SELECT * FROM old UNION ALL SELECT * FROM due)
           QUALIFY row_number() OVER (PARTITION BY dataset, key ORDER BY _batch DESC, _seq DESC) = 1)
SELECT s.dataset, s.login, s.symbol, s.timeframe, s.start,
  (SELECT count(*) FROM due d WHERE d.dataset = s.dataset AND d.login IS NOT DISTINCT FROM s.login AND d.symbol IS NOT DISTINCT FROM s.symbol
     AND d.timeframe IS NOT DISTINCT FROM s.timeframe AND d.event = s.event) AS fetched,
  (SELECT count(*) FROM stored d WHERE d.dataset = s.dataset AND d.login IS NOT DISTINCT FROM s.login AND d.symbol IS NOT DISTINCT FROM s.symbol
     AND d.timeframe IS NOT DISTINCT FROM s.timeframe AND d.event = s.event) AS stored,
  coalesce((SELECT max(o.time) FROM stored o WHERE o.dataset = s.dataset
    AND o.login IS NOT DISTINCT FROM s.login AND o.timeframe IS NOT DISTINCT FROM s.timeframe
    AND CASE WHEN s.event THEN o.event ELSE o.any_symbol = s.symbol END), TIMESTAMPTZ '2026-05-30 00:00:00+00') AS next_start
FROM starts s
"""


def dedup_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean all four stored histories of repeats from May on; rows before and after by table and day."""
    counts = []
    for kind in ("rates", "ticks", "history_orders", "history_deals"):
        history = History(spark, new_work_dir(spark, f"clean-{kind}"), kind)
        history.load(read_delivery(spark, base_dir, kind))
        before = cut_lineage(history.rows().groupBy("_day").agg(F.count("*").alias("rows_before")))
        history.clean(ts_literal("2026-05-01 00:00:00"))
        after = history.rows().groupBy("_day").agg(F.count("*").alias("rows_after"))
        day = F.substring("_day", 2, 10).try_cast("date")
        both = before.join(after, "_day", "left")
        counts.append(both.select(F.lit(kind).alias("table_name"), day.alias("day"), "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after")))
    return reduce(DataFrame.unionByName, counts)


DEDUP_HISTORY_SQL = """
WITH r AS (
  SELECT 'rates' AS table_name, concat_ws('|', symbol, timeframe, time) AS key, time AS t, _batch, _seq FROM rates
  UNION ALL SELECT 'ticks', concat_ws('|', symbol, coalesce(time_msc::VARCHAR, 's' || time::VARCHAR, '')), coalesce(time_msc, time), _batch, _seq FROM ticks
  UNION ALL SELECT 'history_orders', concat_ws('|', login, ticket), time_setup, _batch, _seq FROM history_orders
  UNION ALL SELECT 'history_deals', concat_ws('|', login, ticket), time, _batch, _seq FROM history_deals),
n AS (SELECT *, coalesce(t >= TIMESTAMPTZ '2026-05-01 00:00:00+00', false) AS scoped FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY table_name, key, scoped ORDER BY _batch DESC, _seq DESC) AS rn FROM n)
SELECT table_name, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows_before,
  count(*) FILTER (WHERE NOT scoped OR rn = 1) AS rows_after
FROM k GROUP BY ALL
"""


def write_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two overlapping exports of past orders in one table that keeps the last row of each order."""
    orders, path = read_delivery(spark, base_dir, "history_orders"), new_work_dir(spark, "orders")
    write_keyed_table(orders.where(F.col("time_setup") < ts_literal("2026-05-01 00:00:00")), path, ["login", "ticket"])
    write_keyed_table(orders.where(F.col("time_setup") >= ts_literal("2026-04-15 00:00:00")), path, ["login", "ticket"], "append")
    return read_parts(spark, path).select("ticket", "login", "time_setup", "state", "volume_current", "_batch", "_seq", "export")


WRITE_TABLE_SQL = """
SELECT ticket, login, time_setup, state, volume_current, _batch, _seq, export FROM (
  SELECT *, 1 AS export FROM history_orders WHERE time_setup < TIMESTAMPTZ '2026-05-01 00:00:00+00'
  UNION ALL SELECT *, 2 FROM history_orders WHERE time_setup >= TIMESTAMPTZ '2026-04-15 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY login, ticket ORDER BY export DESC, _batch DESC, _seq DESC) = 1
"""


def ingest_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, failures, rows written, seconds and last success of each stored kind, from the logs of its merges."""
    logs = [replay(kind, spark, base_dir, deliveries=2).run_log() for kind in ("rates", "ticks", "history_orders", "history_deals")]
    return ingest.run_report(reduce(DataFrame.unionByName, logs))
