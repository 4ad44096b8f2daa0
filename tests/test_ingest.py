"""Incremental ingest: cursors, filters and keep-last merges into the history store."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.operators import dedup, ingest
from marketlake.sources.history import History
from tests.frames import assert_same_rows, data_dir

DEAL_DDL = "ticket bigint, login bigint, time timestamp, type int, symbol string, _batch bigint, _seq bigint"


def _day(d):
    return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)


def test_incremental_filter_keeps_rows_after_cursors(spark):
    rows = [
        (1, 7, _day(5), 0, "EURUSD", 1, 1),
        (2, 7, _day(11), 0, "EURUSD", 1, 2),
        (3, 7, _day(2), 1, "GBPUSD", 1, 3),
        (4, 7, _day(2), 0, "OTHER", 1, 4),
        (5, 7, _day(3), 2, "", 1, 5),
    ]
    deals = spark.createDataFrame(rows, DEAL_DDL)
    cursors = {"EURUSD": "2024-01-10 00:00:00", "GBPUSD": "2024-01-01 00:00:00"}
    kept = ingest.filter_incremental_deals(deals, cursors, "2024-01-02 00:00:00")
    assert sorted(r["ticket"] for r in kept.collect()) == [2, 3, 5]


def test_dedup_in_scope_leaves_other_rows(spark):
    rows = [
        (1, 7, _day(1), 0, "X", 1, 1),
        (1, 7, _day(1), 0, "X", 2, 1),
        (2, 7, _day(9), 0, "X", 1, 2),
        (2, 7, _day(9), 0, "X", 3, 2),
    ]
    df = spark.createDataFrame(rows, DEAL_DDL)
    out = dedup.keep_one_in_scope(df, ["login", "ticket"], F.col("time") >= F.lit(_day(5)), keep="first")
    got = sorted((r["ticket"], r["_batch"]) for r in out.collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_split_ingest_equals_one_shot(spark):
    deals = spark.read.parquet(f"{data_dir('odd')}/history_deals.parquet")
    cols = deals.columns
    expected = _rows(dedup.keep_one(deals, ["login", "ticket"]).select(*cols))
    store = History(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/deals", "history_deals")
    bounds = deals.agg(F.min("_batch"), F.max("_batch")).first()
    for lo, hi in ingest.delivery_ranges((bounds[0], bounds[1]), 3):
        store.merge(deals.where(F.col("_batch").between(lo, hi)))
    assert_same_rows(_rows(store.read().select(*cols)), expected, "split ingest")
    store.merge(deals.where(F.col("_batch") == bounds[1]))  # replay the last delivery
    assert_same_rows(_rows(store.read().select(*cols)), expected, "replayed delivery")


def test_corrected_time_leaves_no_stale_copy(spark):
    store = History(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/deals", "history_deals")
    first = spark.createDataFrame([(1, 7, _day(1), 0, "X", 1, 1)], DEAL_DDL)
    moved = spark.createDataFrame([(1, 7, _day(3), 0, "X", 2, 1)], DEAL_DDL)
    store.merge(first)
    store.merge(moved)
    out = store.read().collect()
    assert [(r["ticket"], r["time"].day) for r in out] == [(1, 3)]


def test_run_stats_new_and_redelivered(spark):
    rows = [(1, 7, _day(1), 0, "X", 1, 1), (2, 7, _day(1), 0, "X", 1, 2), (1, 7, _day(1), 0, "X", 2, 1),
            (3, 7, _day(2), 0, "X", 2, 2)]
    out = {r["_batch"]: r for r in ingest.ingest_run_stats(spark.createDataFrame(rows, DEAL_DDL)).collect()}
    assert (out[1]["rows"], out[1]["new_keys"], out[1]["redelivered"]) == (2, 2, 0)
    assert (out[2]["rows"], out[2]["new_keys"], out[2]["redelivered"]) == (2, 1, 1)


def test_dedup_history_picks_key_and_respects_scope(spark):
    rows = [(1, 7, _day(1), 0, "X", 1, 1), (1, 7, _day(1), 0, "X", 2, 1), (2, 7, _day(9), 0, "X", 1, 2),
            (2, 7, _day(9), 0, "X", 3, 2)]
    df = spark.createDataFrame(rows, DEAL_DDL)
    whole = dedup.dedup_history(df, "history_deals")
    assert sorted((r["ticket"], r["_batch"]) for r in whole.collect()) == [(1, 2), (2, 3)]
    scoped = dedup.dedup_history(df, "history_deals", [F.col("time") >= F.lit(_day(5))])
    assert sorted((r["ticket"], r["_batch"]) for r in scoped.collect()) == [(1, 1), (1, 2), (2, 3)]
    assert dedup.dedup_history(df.drop("ticket"), "history_deals").count() == 4


def test_failed_merge_leaves_rows_and_cursors(spark):
    store = History(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/deals", "history_deals")
    store.merge(spark.createDataFrame([(1, 7, _day(1), 0, "X", 1, 1), (2, 7, _day(1), 2, "", 1, 2)], DEAL_DDL))

    def state():
        return sorted(map(tuple, store.read().select("ticket", "_batch").collect())), sorted(map(str, store.cursors().collect()))

    before = state()
    later = spark.createDataFrame([(1, 7, _day(1), 0, "X", 2, 1), (3, 7, _day(5), 0, "X", 2, 2)], DEAL_DDL)
    broken = later.withColumn("ticket", F.when(F.col("ticket") == 3, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("ticket")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        store.merge(broken)
    assert state() == before
    store.merge(later)
    after = state()
    assert after[0] == [(1, 2), (2, 1), (3, 2)] and after[1] != before[1]
    store.merge(later)
    assert state() == after


def test_continuous_stream_merges_landed_files(spark):
    from marketlake.sources.tables import SCHEMAS
    from marketlake.streaming.history_stream import read_history, start_history_stream

    deals = spark.read.schema(SCHEMAS["history_deals"]).parquet(f"{data_dir('odd')}/history_deals.parquet")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    cut = deals.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _batch)")).first()[0]
    deals.where(F.col("_batch") <= cut).write.parquet(f"{work}/landing/a")
    query = start_history_stream(
        spark, f"{work}/landing", SCHEMAS["history_deals"], "history_deals",
        f"{work}/store", f"{work}/checkpoint", available_now=False, trigger_seconds=1,
    )
    try:
        query.processAllAvailable()
        deals.where(F.col("_batch") > cut).write.parquet(f"{work}/landing/b")
        query.processAllAvailable()
    finally:
        query.stop()
    cols = deals.columns
    got = [tuple(r) for r in read_history(spark, f"{work}/store", "history_deals").select(*cols).collect()]
    want = [tuple(r) for r in dedup.keep_one(deals, ["login", "ticket"]).select(*cols).collect()]
    assert_same_rows(got, want, "continuous stream")


def test_empty_delivery_changes_nothing(spark):
    store = History(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/deals", "history_deals")
    store.merge(spark.createDataFrame([(1, 7, _day(1), 0, "X", 1, 1), (2, 7, None, 0, "X", 1, 2)], DEAL_DDL))
    before = sorted(tuple(r) for r in store.read().select("ticket", "_batch").collect())
    store.merge(spark.createDataFrame([], DEAL_DDL))
    after = sorted(tuple(r) for r in store.read().select("ticket", "_batch").collect())
    assert before == after == [(1, 1), (2, 1)]


def test_every_merge_is_logged(spark):
    store = History(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/deals", "history_deals")
    store.merge(spark.createDataFrame([(1, 7, _day(1), 0, "X", 1, 1), (2, 7, _day(2), 0, "X", 1, 2)], DEAL_DDL))
    store.merge(spark.createDataFrame([(1, 7, _day(1), 0, "X", 2, 1)], DEAL_DDL))
    with pytest.raises(Exception):
        store.merge(spark.createDataFrame([(3, "not-a-login")], "ticket bigint, login string"))  # made-up bad input
    log = store.run_log().orderBy("started").collect()
    assert [(r["status"], r["rows_written"], r["days_written"]) for r in log] == [("ok", 2, 2), ("ok", 1, 1), ("error", None, None)]
    report = ingest.run_report(store.run_log()).first()
    assert (report["runs"], report["failures"], report["rows_written"]) == (3, 1, 3)
    assert report["last_success"] is not None and report["last_error"]
    assert sorted(r["ticket"] for r in store.read().collect()) == [1, 2]


def test_cleaning_again_removes_nothing(spark):
    store = History(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/deals", "history_deals")
    rows = [(1, 7, _day(1), 0, "X", 1, 1), (1, 7, _day(1), 0, "X", 2, 1), (2, 7, _day(9), 0, "X", 1, 2), (2, 7, _day(12), 0, "X", 3, 2),
            (3, 7, _day(10), 0, "X", 1, 3), (4, 7, None, 0, "X", 1, 4), (4, 7, None, 0, "X", 1, 4)]
    store.load(spark.createDataFrame(rows, DEAL_DDL))
    since = F.lit("2024-01-05 00:00:00+00:00").cast("timestamp")
    assert store.clean(since)["days_written"] == 2  # the day of the moved ticket loses its only row
    left = sorted((r["ticket"], r["_batch"]) for r in store.read().collect())
    assert left == [(1, 1), (1, 2), (2, 3), (3, 1), (4, 1), (4, 1)]
    assert store.clean(since) == {"rows_written": 0, "days_written": 0}
    assert sorted((r["ticket"], r["_batch"]) for r in store.read().collect()) == left


def test_keyed_table_modes(spark, tmp_path):
    from marketlake.operators.normalize import SchemaError
    from marketlake.sources.files import write_keyed_table
    from marketlake.sources.history import read_parts

    path, keys = str(tmp_path / "orders"), ["login", "ticket"]

    def export(*tickets):
        return spark.createDataFrame([(t, 7, _day(1), 0, "X", b, 1) for t, b in tickets], DEAL_DDL)

    def state():
        return sorted((r["ticket"], r["_batch"], r["export"]) for r in read_parts(spark, path).collect())

    assert write_keyed_table(export((1, 1), (1, 5), (2, 1)), path, keys) == 1
    with pytest.raises(FileExistsError):
        write_keyed_table(export((9, 9)), path, keys)
    with pytest.raises(SchemaError, match="login"):
        write_keyed_table(export((9, 9)).drop("login"), path, keys, "append")
    assert state() == [(1, 5, 1), (2, 1, 1)]
    assert write_keyed_table(export((1, 2), (3, 1)), path, keys, "append") == 2  # a later export wins over a greater batch
    assert state() == [(1, 2, 2), (2, 1, 1), (3, 1, 2)]
    write_keyed_table(export((2, 0)), path, keys, "append")
    assert state() == [(1, 2, 2), (2, 0, 3), (3, 1, 2)]
    write_keyed_table(export((8, 1)), path, keys, "replace")
    assert state() == [(8, 1, 4)]


def _ticks(spark, batches):
    rows = [("X", _day(1 + b), _day(1 + b), 1.0 + s, 2.0, 0.0, 0, 2, 0.0, b, s) for b in range(batches) for s in range(8)]
    ddl = "symbol string, time timestamp, time_msc timestamp, bid double, ask double, last double, volume bigint, flags int, volume_real double, _batch bigint, _seq bigint"
    return spark.createDataFrame(rows, ddl)


def test_merged_ticks_move_and_sort_once(spark, tmp_path, monkeypatch):
    from marketlake.sources import history

    plans, write = [], history.overwrite_parts

    def watched(rows, *args):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args)

    monkeypatch.setattr(history, "overwrite_parts", watched)
    monkeypatch.setattr(history, "TASK_ROWS", 5)  # several tasks for a day
    store = History(spark, str(tmp_path / "ticks"), "ticks")
    ticks = _ticks(spark, 3)
    store.merge(ticks.where("_batch < 2"))
    store.merge(ticks.where("_batch > 0"))
    assert sorted((r["_batch"], r["_seq"]) for r in store.read().collect()) == [(0, 7), (1, 7), (2, 7)]
    moved = [p[p.index("AdaptiveSparkPlan"):] for p in plans]
    assert [(p.count("Exchange "), p.count("Sort [")) for p in moved] == [(1, 1), (1, 1)], moved[0]


def test_stream_merges_a_delivery_once_however_many_files_it_has(spark):
    from urllib.parse import unquote, urlparse

    from marketlake.plans.streams import LANDINGS, stream_with_restart

    got = stream_with_restart(spark, _ticks(spark, 2 * LANDINGS).repartition(5), "ticks")
    assert sorted((r["_batch"], r["_seq"]) for r in got.collect()) == [(b, 7) for b in range(2 * LANDINGS)]
    store = unquote(urlparse(got.inputFiles()[0]).path).split("/days/")[0]
    assert History(spark, store, "ticks").run_log().count() == LANDINGS


def test_streamed_deals_are_merged_by_delivery(spark):
    from urllib.parse import unquote, urlparse

    from marketlake.plans.streams import LANDINGS, stream_with_restart
    from marketlake.sources.tables import SCHEMAS

    rows = [(t, 7, _day(1 + b + t), 0, "X", b, t) for b in range(2 * LANDINGS) for t in range(6)]
    known = spark.createDataFrame(rows, DEAL_DDL)
    deals = spark.createDataFrame([], SCHEMAS["history_deals"]).unionByName(known, allowMissingColumns=True).repartition(5)
    got = stream_with_restart(spark, deals, "history_deals")
    assert sorted((r["ticket"], r["_batch"]) for r in got.collect()) == [(t, 2 * LANDINGS - 1) for t in range(6)]
    store = unquote(urlparse(got.inputFiles()[0]).path).split("/days/")[0]
    assert History(spark, store, "history_deals").run_log().count() == LANDINGS
