"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema skips schema inference, fixes column types across
files written by different exporters, and lets Spark prune columns and push
filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.session import table_path

#: Spark DDL of each stored table, in stored column order.
SCHEMAS: dict[str, str] = {
    "symbols": (
        "symbol string, time timestamp, point double, digits int, trade_contract_size double, "
        "volume_min double, volume_max double, volume_step double, trade_tick_size double, "
        "trade_tick_value double, currency_profit string, currency_margin string, visible boolean, "
        "trade_mode int, trade_stops_level int, filling_mode int, trade_exemode string"
    ),
    "ticks": (
        "symbol string, time timestamp, time_msc timestamp, bid double, ask double, last double, "
        "volume bigint, flags int, volume_real double, _batch bigint, _seq bigint"
    ),
    "rates": (
        "symbol string, timeframe int, time timestamp, open double, high double, low double, "
        "close double, tick_volume bigint, spread int, real_volume bigint, _batch bigint, _seq bigint"
    ),
    "history_deals": (
        "ticket bigint, `order` bigint, time timestamp, type int, entry int, symbol string, "
        "volume double, price double, profit double, position_id bigint, commission double, "
        "swap double, fee double, magic bigint, comment string, login bigint, _batch bigint, "
        "_seq bigint"
    ),
    "history_orders": (
        "ticket bigint, time_setup timestamp, time_done timestamp, type int, state int, "
        "symbol string, volume_initial double, volume_current double, price_open double, "
        "price_current double, sl double, tp double, position_id bigint, magic bigint, "
        "login bigint, _batch bigint, _seq bigint"
    ),
    "positions": (
        "ticket bigint, time timestamp, time_update timestamp, type int, symbol string, "
        "volume double, price_open double, price_current double, sl double, tp double, "
        "swap double, profit double, magic bigint, comment string, identifier bigint, login bigint"
    ),
    "accounts": (
        "login bigint, server string, currency string, leverage int, balance double, "
        "credit double, equity double, margin double, margin_free double, margin_level double, "
        "profit double, trade_allowed boolean, time timestamp"
    ),
    "snapshot_runs": "run_id bigint, observed_at bigint, status string, detail string",
    "account_snapshots": (
        "run_id bigint, login bigint, currency string, balance double, equity double, "
        "margin double, margin_free double, margin_level double, profit double, leverage int"
    ),
    "position_snapshots": (
        "run_id bigint, login bigint, ticket bigint, position_id bigint, symbol string, "
        "type int, volume double, price_open double, price_current double, profit double, "
        "swap double, comment string, magic bigint"
    ),
    "clock_observations": (
        "server string, symbol string, tick_epoch double, host_epoch double, bid double, "
        "ask double, last double"
    ),
    "trade_requests": (
        "request_id bigint, login bigint, requested_at timestamp, symbol string, "
        "order_side string, volume double, stop_loss double, take_profit double, "
        "deviation int, order_filling_mode string, order_time_mode string, magic bigint, "
        "comment string, dry_run boolean, request string, response string, error string"
    ),
    "account_rates": (
        "login bigint, fetch_rank bigint, symbol string, timeframe int, time timestamp, open double, "
        "high double, low double, close double, tick_volume bigint, spread int, real_volume bigint"
    ),
    "market_depth": "symbol string, time_msc timestamp, type int, price double, volume double",
    "history_files": (
        "file_id bigint, row_id bigint, login bigint, ticket bigint, `order` bigint, time string, type int, "
        "entry int, symbol string, volume double, price double, profit double, position_id bigint, comment string"
    ),
    "terminal_snapshots": (
        "run_id bigint, name string, connected boolean, trade_allowed boolean, trade_expert boolean, "
        "company string, language string"
    ),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_delivery(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Read a delivered table with its declared schema, after a check of the columns that its files have.

    The declared schema alone would make up a missing column as NULL.
    """
    from marketlake.operators.normalize import validate_schema

    validate_schema(spark.read.parquet(table_path(base_dir, kind)), kind)
    return read_table(spark, base_dir, kind)


class Tables:
    """Lazy accessor for the stored tables of one folder: ``Tables(spark, d).ticks``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def scan_dataset(
    spark: SparkSession,
    path: str,
    kind: str,
    fmt: str = "parquet",
    symbol: str | None = None,
    timeframe: int | None = None,
) -> DataFrame:
    """Read an exported dataset file (Parquet, CSV with header, or JSON Lines) and normalise it.

    The file's own columns are checked first: a missing required one fails the job.
    Columns that ``kind`` declares get their declared types, others pass through;
    times become UTC instants (see :func:`marketlake.operators.normalize.normalize_dataset`).
    """
    from marketlake.operators.normalize import SchemaError, missing_columns, normalize_dataset

    if fmt not in ("parquet", "csv", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.format(fmt).options(**({"header": "true"} if fmt == "csv" else {}))
    found = reader.load(path).schema
    given = {"symbol"} if symbol is not None else set()
    missing = [c for c in missing_columns(found.names, kind) if c not in given]
    if missing:
        raise SchemaError(f"{kind} is missing required columns: {', '.join(missing)}")
    declared = {f.name: f for f in T.StructType.fromDDL(SCHEMAS[kind])} if kind in SCHEMAS else {}
    fields = [declared.get(f.name, f) for f in found]
    if fmt == "json":  # read by name, and found in alphabetical order
        fields.sort(key=lambda f: list(declared).index(f.name) if f.name in declared else len(declared))
    df = reader.schema(T.StructType(fields)).load(path)
    return normalize_dataset(df, kind, symbol=symbol, timeframe=timeframe)
