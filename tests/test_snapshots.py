"""Monitoring snapshots: appended runs and what readers of ok runs see."""

import tempfile

from pyspark.sql import functions as F

from marketlake.operators import snapshots
from tests.frames import data_dir


def test_appended_runs_are_unique_and_visible(spark):
    base = data_dir("odd")
    accounts = spark.read.parquet(f"{base}/accounts.parquet")
    positions = spark.read.parquet(f"{base}/positions.parquet")
    store = tempfile.mkdtemp(prefix="snapshots-", dir="/tmp")
    first = snapshots.append_snapshot_run(accounts, positions, store, 1_780_000_000)
    second = snapshots.append_snapshot_run(accounts, positions, store, 1_780_000_060)
    assert first.count() == second.count() == positions.join(accounts.select("login"), "login", "left_semi").count()
    runs = spark.read.parquet(f"{store}/snapshot_runs")
    n_logins = accounts.select("login").distinct().count()
    assert runs.count() == 2 * n_logins
    assert runs.select("run_id").distinct().count() == 2 * n_logins
    by_time = runs.groupBy("observed_at").agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi"))
    spans = sorted((r["observed_at"], r["lo"], r["hi"]) for r in by_time.collect())
    assert spans[0][2] < spans[1][1]
    view = snapshots.snapshot_view(spark.read.parquet(f"{store}/position_snapshots"), runs)
    assert view.count() == 2 * first.count()


def test_failed_runs_stay_invisible(spark):
    runs = spark.createDataFrame(
        [(1, 100, "error", "made-up failure"), (2, 100, "ok", None), (3, 160, "running", None)],
        "run_id bigint, observed_at bigint, status string, detail string",
    )
    pos = spark.createDataFrame(
        [(1, 7, 11, "EURUSD", 1.0), (2, 7, 11, "EURUSD", 2.0), (3, 7, 11, "EURUSD", 3.0)],
        "run_id bigint, login bigint, ticket bigint, symbol string, profit double",
    )
    assert [r["run_id"] for r in snapshots.snapshot_view(pos, runs).collect()] == [2]
    series = snapshots.open_profit_series(runs, pos).collect()
    assert [(r["symbol"], r["profit"]) for r in series] == [("EURUSD", 2.0)]


def test_orphaned_children_never_join_a_later_run(spark):
    base = data_dir("odd")
    accounts = spark.read.parquet(f"{base}/accounts.parquet")
    positions = spark.read.parquet(f"{base}/positions.parquet")
    store = tempfile.mkdtemp(prefix="snapshots-", dir="/tmp")
    # Children of a run that died before its run row was written (made up for the test).
    orphan = positions.limit(3).select(
        F.lit(5).cast("bigint").alias("run_id"), "login", "ticket", F.col("identifier").alias("position_id"),
        "symbol", "type", "volume", "price_open", "price_current", "profit", "swap", "comment", "magic",
    )
    orphan.write.parquet(f"{store}/position_snapshots")
    snapshots.append_snapshot_run(accounts, positions, store, 1_780_000_000)
    runs = spark.read.parquet(f"{store}/snapshot_runs")
    assert runs.agg(F.min("run_id")).first()[0] > 5
    view = snapshots.snapshot_view(spark.read.parquet(f"{store}/position_snapshots"), runs)
    assert view.where("run_id = 5").count() == 0
