"""Incremental ingest: cursors, incremental filters, run statistics and collection.

The history store is kept current by fetching rows from each series' cursor
(its newest stored time, inclusive) onward and merging them with keep-last
semantics. Cursors are one grouped aggregate over all series at once; the
incremental filter joins deliveries to the (small) cursor table instead of
looping over symbols.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_account_event, is_trade, ts_literal, utc_text
from marketlake.operators.series import check_range


def series_targets(symbols: DataFrame, timeframes: Sequence[int]) -> DataFrame:
    """Distinct instrument symbols crossed with the requested timeframes."""
    tf = F.array(*[F.lit(int(t)) for t in timeframes])
    return (
        symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
        .select("symbol", F.explode(tf).alias("timeframe"))
        .withColumn("timeframe", F.col("timeframe").cast("int"))
    )


def ingest_cursors(rates: DataFrame, targets: DataFrame, fallback: str) -> DataFrame:
    """Where each target series' next fetch starts: newest stored time, else ``fallback``.

    One grouped aggregate covers every series; targets join it on the series key.
    """
    newest = (
        rates.where(F.col("time").isNotNull())
        .groupBy("symbol", "timeframe")
        .agg(F.max("time").alias("__newest"))
    )
    return targets.join(newest, ["symbol", "timeframe"], "left").select(
        "symbol",
        "timeframe",
        F.coalesce(F.col("__newest"), ts_literal(fallback)).alias("cursor"),
        F.col("__newest").isNull().alias("from_fallback"),
    )


def account_event_cursor(deals: DataFrame, accounts: DataFrame, fallback: str) -> DataFrame:
    """Per account, the newest cash-event time (NULL type counts as an event), else ``fallback``."""
    newest = (
        deals.where(is_account_event("type") & F.col("time").isNotNull())
        .groupBy("login")
        .agg(F.max("time").alias("__newest"))
    )
    return accounts.select("login").join(newest, "login", "left").select(
        "login",
        F.coalesce(F.col("__newest"), ts_literal(fallback)).alias("cursor"),
        F.col("__newest").isNull().alias("from_fallback"),
    )


def filter_incremental_deals(
    deals: DataFrame, cursors: Mapping[str, str], event_cursor: str
) -> DataFrame:
    """Trades at or after their symbol's cursor, and cash events at or after the event cursor.

    Rows with a NULL time and trades of symbols without a cursor are dropped.
    The cursor list is a parameter-sized table, broadcast to the deals.
    """
    spark = deals.sparkSession
    cur = spark.createDataFrame(
        [(s, utc_text(c)) for s, c in cursors.items()], "symbol string, __cursor string"
    ).select("symbol", F.col("__cursor").cast("timestamp").alias("__cursor"))
    joined = deals.join(F.broadcast(cur), "symbol", "left")
    keep_trade = is_trade("type") & F.col("__cursor").isNotNull() & (F.col("time") >= F.col("__cursor"))
    keep_event = is_account_event("type") & (F.col("time") >= ts_literal(event_cursor))
    return joined.where(F.col("time").isNotNull() & (keep_trade | keep_event)).drop("__cursor")


def ingest_run_stats(deals: DataFrame, keys: Sequence[str] = ("login", "ticket")) -> DataFrame:
    """Per ingest batch: rows received, keys first seen in it and keys seen before.

    One scan: rows are first reduced to one row per key and batch (with that
    pair's row count and time range), then each key's first batch comes from a
    window over that key's few batches.
    """
    pairs = deals.groupBy(*keys, "_batch").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("time").alias("__first"),
        F.max("time").alias("__last"),
    )
    first = F.min("_batch").over(Window.partitionBy(*keys))
    flagged = pairs.withColumn("__new", F.col("_batch") == first)
    return flagged.groupBy("_batch").agg(
        F.sum("__rows").alias("rows"),
        F.count(F.when(F.col("__new"), 1)).alias("new_keys"),
        F.count(F.when(~F.col("__new"), 1)).alias("redelivered"),
        F.min("__first").alias("first_time"),
        F.max("__last").alias("last_time"),
    )


def run_report(runs: DataFrame) -> DataFrame:
    """Per stored kind: how many runs there were, how they went and when one last succeeded.

    ``runs`` has a row for each run, failed ones too (:meth:`marketlake.sources.history.History.run_log`).
    """
    ok = F.col("status") == "ok"
    ended = F.timestamp_micros(((F.col("started") + F.col("seconds")) * 1_000_000).cast("long"))
    return runs.groupBy("kind").agg(
        F.count("*").alias("runs"),
        F.count(F.when(~ok, 1)).alias("failures"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).alias("rows_written"),
        F.sum("seconds").alias("seconds"),
        F.max(F.when(ok, ended)).alias("last_success"),
        F.max_by("error", F.when(~ok, F.col("started"))).alias("last_error"),
    )


def collect_rows(
    rates: DataFrame,
    deals: DataFrame,
    symbols: Sequence[str],
    start: str,
    end: str,
    orders: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Bars and trade deals (and optionally past orders) of the listed symbols in ``[start, end]``.

    No deduplication: every delivered copy is kept. Cash events are not
    collected. Orders are placed in the range by ``time_setup``. An inverted
    range is an error.
    """
    check_range(start, end)
    lo, hi = ts_literal(start), ts_literal(end)
    in_range = (F.col("time") >= lo) & (F.col("time") <= hi)
    listed = F.col("symbol").isin(list(symbols))
    parts = {
        "rates": rates.where(listed & in_range),
        "history_deals": deals.where(listed & in_range & F.coalesce(F.col("type").isin(0, 1), F.lit(True))),
    }
    if orders is not None:
        setup = F.col("time_setup")
        parts["history_orders"] = orders.where(listed & (setup >= lo) & (setup <= hi))
    return parts


def write_collected(parts: Mapping[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> None:
    """Write one Parquet table per dataset under ``out_dir``."""
    for name, df in parts.items():
        df.write.mode(mode).parquet(f"{out_dir}/{name}")


def delivery_ranges(bounds: tuple[int, int], deliveries: int) -> list[tuple[int, int]]:
    """Split the inclusive batch range into ``deliveries`` contiguous, covering ranges."""
    lo, hi = bounds
    n = max(1, min(deliveries, hi - lo + 1))
    step = (hi - lo + 1) / n
    edges = [lo + round(i * step) for i in range(n)] + [hi + 1]
    return [(edges[i], edges[i + 1] - 1) for i in range(n) if edges[i] <= edges[i + 1] - 1]
