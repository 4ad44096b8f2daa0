"""Monitoring snapshots: runs, account and position state, gauges and summaries.

A monitoring run appends one row to ``snapshot_runs`` and child rows to
``account_snapshots`` and ``position_snapshots`` sharing its ``run_id``. The run
row is written last, so readers that join on ``status = 'ok'`` never see a
partial run. Runs that failed or never finished are invisible to every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import float_text, is_finite, json_text, not_empty
from marketlake.operators.dedup import latest_by
from marketlake.operators.market import latest_specs
from marketlake.operators.series import latest_tick
from marketlake.session import cut_lineage, path_exists

ACCOUNT_STATE_COLUMNS = [
    ("login", "bigint"),
    ("balance", "double"),
    ("equity", "double"),
    ("margin", "double"),
    ("margin_free", "double"),
    ("margin_level", "double"),
    ("leverage", "int"),
    ("currency", "string"),
]

#: Fixed column lists of instrument, tick and position state, as monitoring reads them.
SYMBOL_STATE_COLUMNS = [
    ("symbol", "string"), ("visible", "boolean"), ("trade_mode", "int"), ("digits", "int"), ("point", "double"),
    ("volume_min", "double"), ("volume_max", "double"), ("volume_step", "double"),
    ("trade_contract_size", "double"), ("trade_tick_size", "double"), ("trade_tick_value", "double"),
    ("trade_stops_level", "int"), ("filling_mode", "int"), ("trade_exemode", "string"),
]
TICK_STATE_COLUMNS = [
    ("tick_time", "bigint"), ("bid", "double"), ("ask", "double"), ("last", "double"), ("tick_volume", "bigint"),
]
POSITION_STATE_COLUMNS = [
    ("ticket", "bigint"), ("time", "timestamp"), ("type", "int"), ("symbol", "string"),
    ("volume", "double"), ("price_open", "double"), ("price_current", "double"), ("sl", "double"),
    ("tp", "double"), ("swap", "double"), ("profit", "double"), ("magic", "bigint"), ("comment", "string"),
]

POSITION_SNAPSHOT_COLUMNS = [
    "login", "ticket", "position_id", "symbol", "type", "volume", "price_open",
    "price_current", "profit", "swap", "comment", "magic",
]


def ok_runs(runs: DataFrame) -> DataFrame:
    """Runs that finished successfully (status exactly ``ok``)."""
    return runs.where(F.col("status") == "ok").select("run_id", "observed_at")


def snapshot_view(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Snapshot rows of successful runs, timed by the run's observation time."""
    return snapshots.join(ok_runs(runs), "run_id").withColumn(
        "time", F.timestamp_seconds("observed_at")
    )


def latest_run_positions(
    runs: DataFrame, accounts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Position snapshots of each account's latest successful run.

    A run's account comes from its account snapshot. When the latest ok run of
    an account recorded no positions, that account contributes nothing; older
    runs are never used as a fallback.
    """
    runs_of_login = accounts.select("run_id", "login").join(ok_runs(runs).select("run_id"), "run_id")
    latest = runs_of_login.groupBy("login").agg(F.max("run_id").alias("run_id"))
    return positions.drop("login").join(latest, "run_id")


def latest_account_state(runs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Newest account snapshot per login among ok runs, by ``(observed_at, run_id)``."""
    joined = accounts.join(ok_runs(runs), "run_id")
    newest = latest_by(joined, ["login"], ["observed_at", "run_id"])
    return newest.select(
        "login", "run_id", (F.col("observed_at") * 1000).alias("observed_ms"),
        "balance", "equity", "margin_free", "margin_level",
    )


def open_profit_series(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """Floating profit per observation second and symbol; same-second runs add up."""
    joined = positions.join(ok_runs(runs), "run_id")
    return joined.groupBy("observed_at", "symbol").agg(F.sum("profit").alias("profit")).select(
        F.timestamp_seconds("observed_at").alias("time"), "symbol", "profit"
    )


def symbol_exposure(positions: DataFrame) -> DataFrame:
    """Profit and gross volume per account and symbol; buys and sells both add."""
    return positions.groupBy("login", "symbol").agg(
        F.sum(F.coalesce(F.col("profit"), F.lit(0.0))).alias("profit"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume"),
        F.count(F.lit(1)).alias("positions"),
    )


ACCOUNT_GAUGES = ["balance", "equity", "margin", "margin_free", "margin_level"]


def state_gauges(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Account state as a long table of named gauges; missing values are 0.

    Five account gauges plus the number and summed profit of open positions.
    Positions are aggregated per login before the join, so the join moves one
    row per account.
    """
    per_login = positions.groupBy("login").agg(
        F.count(F.lit(1)).cast("double").alias("positions_count"),
        F.sum(F.coalesce(F.col("profit"), F.lit(0.0))).alias("positions_profit"),
    )
    wide = accounts.select("login", *ACCOUNT_GAUGES).join(per_login, "login", "left")
    values = [F.coalesce(F.col(g).cast("double"), F.lit(0.0)).alias(g) for g in ACCOUNT_GAUGES]
    values += [
        F.coalesce(F.col("positions_count"), F.lit(0.0)).alias("positions_count"),
        F.coalesce(F.col("positions_profit"), F.lit(0.0)).alias("positions_profit"),
    ]
    names = ACCOUNT_GAUGES + ["positions_count", "positions_profit"]
    return wide.select("login", *values).unpivot("login", names, "gauge", "value")


TERMINAL_GAUGES = ["connected", "trade_allowed", "trade_expert"]


def terminal_gauges(runs: DataFrame, accounts: DataFrame, terminals: DataFrame) -> DataFrame:
    """Terminal flags of each account's latest successful run as named gauges, 1 or 0.

    A gauge is NULL if its flag is, or if that run recorded no terminal; older runs
    are never used as a fallback.
    """
    latest = latest_account_state(runs, accounts).select("login", "run_id")
    wide = latest.join(terminals, "run_id", "left")
    flags = [F.col(g).cast("double").alias(g) for g in TERMINAL_GAUGES]
    long = wide.select("login", "run_id", *flags).unpivot(["login", "run_id"], TERMINAL_GAUGES, "gauge", "value")
    return long.select("login", "gauge", "value", "run_id")


def instrument_state(symbols: DataFrame, ticks: DataFrame) -> DataFrame:
    """Latest spec and latest raw tick of every listed instrument, in fixed columns.

    Tick columns are NULL for an instrument without a tick; ``tick_time`` is in whole
    seconds since 1970. Columns that the source lacks are NULL, others vanish.
    """
    last = latest_tick(ticks).withColumns(
        {"of": F.col("symbol"), "tick_time": F.unix_seconds("time"), "tick_volume": F.col("volume")}
    )
    tick = last.select("of", *(c for c, _ in TICK_STATE_COLUMNS))
    spec = stable_state_columns(latest_specs(symbols), SYMBOL_STATE_COLUMNS)
    return spec.join(tick, spec["symbol"] == tick["of"], "left").drop("of")


def stable_state_columns(
    state: DataFrame, columns=ACCOUNT_STATE_COLUMNS, keep_extra: bool = False
) -> DataFrame:
    """A fixed column list: present columns copied, absent ones NULL of the declared type.

    Use the account, symbol, tick or position list. With ``keep_extra`` (as for
    positions) columns outside the list follow in their own order.
    """
    have = set(state.columns)
    fixed = [name for name, _ in columns]
    cols = [
        (F.col(name).cast(t) if name in have else F.lit(None).cast(t)).alias(name)
        for name, t in columns
    ]
    if keep_extra:
        cols += [F.col(c) for c in state.columns if c not in fixed]
    return state.select(*cols)


def account_series(runs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance and equity per account over time, from successful runs, for dashboards."""
    return snapshot_view(accounts, runs).select(
        "login", "time", "run_id", "balance", "equity", "margin", "margin_free"
    )


def status_summary(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per account: server, currency, traded-symbol count and state as JSON.

    The JSON object has its keys in ascending order, no spaces, and NULL (or
    non-finite) values written as ``null``.
    """
    counts = (
        deals.where(not_empty("symbol"))
        .groupBy("login")
        .agg(F.count_distinct("symbol").alias("symbol_count"))
    )

    def number(c: str) -> F.Column:
        return F.coalesce(float_text(F.when(is_finite(c), F.col(c))), F.lit("null"))

    def integer(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("bigint").cast("string"), F.lit("null"))

    # Keys in ascending order, no spaces; numbers in shortest-repr style.
    fields = [
        ("balance", number("balance")),
        ("currency", json_text("currency")),
        ("equity", number("equity")),
        ("leverage", integer("leverage")),
        ("login", integer("login")),
        ("margin", number("margin")),
        ("margin_free", number("margin_free")),
        ("margin_level", number("margin_level")),
    ]
    parts = []
    for i, (key, value) in enumerate(fields):
        parts += [F.lit(("{" if i == 0 else ",") + f'"{key}":'), value]
    state = F.concat(*parts, F.lit("}"))
    return accounts.join(counts, "login", "left").select(
        "login",
        "server",
        "currency",
        F.coalesce(F.col("symbol_count"), F.lit(0)).cast("bigint").alias("symbol_count"),
        state.alias("account_json"),
    )


# --------------------------------------------------------------- appending runs


def append_snapshot_run(
    accounts: DataFrame,
    positions: DataFrame,
    store_dir: str,
    observed_at: int,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Record one monitoring run per account into the snapshot store at ``store_dir``.

    With ``symbols`` only positions of those symbols (exact text) are recorded.

    Run ids are allocated above the store's current maximum and frozen with a
    reliable checkpoint before any table is written, so a retried task can never
    give the children and the run row different ids. Account and position rows
    are appended first; the run rows come last, with status ``ok`` or ``error``
    if a child write failed. Returns the position snapshot rows written.
    """
    spark = accounts.sparkSession
    runs_path = f"{store_dir}/snapshot_runs"
    # Ids start above every id in use, including children of a run that died
    # before its run row was written, so such orphans never join a new run.
    base = 0
    for table in ("snapshot_runs", "account_snapshots", "position_snapshots"):
        path = f"{store_dir}/{table}"
        if path_exists(spark, path):
            top = spark.read.parquet(path).agg(F.max("run_id")).first()[0]
            base = max(base, int(top or 0))
    logins = accounts.select("login").distinct()
    run_ids = cut_lineage(
        logins.withColumn("run_id", F.monotonically_increasing_id() + F.lit(base + 1))
    )
    if symbols is not None:
        positions = positions.where(F.col("symbol").isin(list(symbols)))
    status = "ok"
    error_text = None
    try:
        acc = accounts.join(run_ids, "login").select(
            "run_id", "login", "currency", "balance", "equity", "margin", "margin_free",
            "margin_level", "profit", "leverage",
        )
        acc.write.mode("append").parquet(f"{store_dir}/account_snapshots")
        pos = positions.join(run_ids, "login").select(
            "run_id", "login", "ticket", F.col("identifier").alias("position_id"), "symbol",
            "type", "volume", "price_open", "price_current", "profit", "swap", "comment", "magic",
        )
        pos.write.mode("append").parquet(f"{store_dir}/position_snapshots")
    except Exception as exc:
        status, error_text = "error", str(exc)[:2000]
    runs = run_ids.select(
        "run_id",
        F.lit(int(observed_at)).cast("bigint").alias("observed_at"),
        F.lit(status).alias("status"),
        F.lit(error_text).cast("string").alias("detail"),
    )
    runs.write.mode("append").parquet(runs_path)
    if status != "ok":
        raise RuntimeError(f"snapshot run failed: {error_text}")
    written = spark.read.parquet(f"{store_dir}/position_snapshots")
    return written.join(run_ids.select("run_id"), "run_id", "left_semi").select(
        *POSITION_SNAPSHOT_COLUMNS
    )
