"""Schema validation, time normalisation and file exports."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.operators import normalize
from marketlake.sources import files
from marketlake.sources.tables import SCHEMAS
from tests.frames import assert_same_rows, data_dir


def test_missing_columns_are_named_sorted(spark):
    df = spark.createDataFrame([(1, 2.0)], "ticket bigint, volume double")
    with pytest.raises(normalize.SchemaError) as err:
        normalize.validate_schema(df, "history_deals")
    assert "entry, order, price, profit, symbol, time, type" in str(err.value)
    assert normalize.validate_schema(spark.createDataFrame([], "struct<>"), "history_deals").columns == []


def test_epoch_numbers_become_utc_instants(spark):
    df = spark.createDataFrame([(1704067200, 1704067200000, float("nan"))], "time long, time_msc long, x double")
    out = normalize.normalize_times(df).select(
        F.unix_seconds("time").alias("t"), F.unix_seconds("time_msc").alias("m"),
    ).first()
    assert (out["t"], out["m"]) == (1704067200, 1704067200)
    bad = df.select(normalize.epoch_to_timestamp(F.col("x")).alias("v")).first()["v"]
    assert bad is None


@pytest.mark.parametrize(
    "text, epoch",
    [
        ("Jan 1 2024", 1704067200),
        ("not-a-datetime", None),
        ("1704067200", 1704067200),
        ("2024-01-01T03:00:00+03:00", 1704067200),
        ("2024-01-01 00:00:00", 1704067200),
        ("2024-01-01", 1704067200),
        ("2024/01/01 00:00:00", 1704067200),
    ],
)
def test_mixed_time_text(spark, text, epoch):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(F.unix_seconds(normalize.parse_mixed_times(F.col("v"))).alias("u")).first()["u"]
    assert got == epoch


def test_detect_format():
    assert files.detect_format("a/deals.CSV") == "csv"
    assert files.detect_format("deals.pq") == "parquet"
    assert files.detect_format("deals.txt", "json") == "json"
    with pytest.raises(ValueError):
        files.detect_format("deals.txt")


@pytest.mark.parametrize("ext", [".csv", ".json", ".parquet"])
def test_export_round_trip(spark, ext):
    deals = spark.read.schema(SCHEMAS["history_deals"]).parquet(f"{data_dir('odd')}/history_deals.parquet")
    # CSV cannot tell an empty string from NULL; compare CSV on the other columns.
    cols = [c for c in deals.columns if not (ext == ".csv" and c in ("symbol", "comment"))]
    path = tempfile.mkdtemp(prefix="export-", dir="/tmp") + "/deals" + ext
    files.export_frame(deals, path)
    back = files.read_export(spark, path, SCHEMAS["history_deals"]).select(*cols)
    got = [tuple(r) for r in back.collect()]
    want = [tuple(r) for r in deals.select(*cols).collect()]
    assert_same_rows(got, want, ext)


def test_write_table_modes(spark):
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert files.write_table(df, path, "fail")
    with pytest.raises(Exception):
        files.write_table(df, path, "fail")
    files.write_table(df, path, "append")
    assert spark.read.parquet(path).count() == 4
    files.write_table(df, path, "replace")
    assert spark.read.parquet(path).count() == 2
    assert files.write_table(spark.createDataFrame([], "struct<>"), path + "2", "fail") is False


def test_fixed_state_columns_fill_missing_and_keep_extras(spark):
    from marketlake.operators import snapshots

    pos = spark.createDataFrame([(1, "EURUSD", 0.1, "x")], "ticket bigint, symbol string, volume double, note string")
    out = snapshots.stable_state_columns(pos, snapshots.POSITION_STATE_COLUMNS, keep_extra=True)
    names = [n for n, _ in snapshots.POSITION_STATE_COLUMNS]
    assert out.columns == names + ["note"]
    row = out.first()
    assert row["magic"] is None and row["volume"] == 0.1


def test_published_reports_hold_the_report_rows(spark):
    from marketlake.operators import publish, reports
    from marketlake.sources.tables import Tables

    t = Tables(spark, data_dir("odd"))
    target = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    catalog = {r["report"]: r for r in publish.publish_reports(spark, t, target).collect()}
    assert set(catalog) == set(publish.report_builders(t))
    assert catalog["positions_reconstructed"]["rows"] == reports.positions_reconstructed(
        reports.latest_deals(t.history_deals)).count()
    assert catalog["cash_events"]["rows"] == reports.cash_events(t.history_deals).count()
    with pytest.raises(Exception):
        publish.publish_reports(spark, t, target)  # the same version is never overwritten


def test_scan_dataset_reads_each_format(spark):
    from marketlake.sources.tables import scan_dataset

    deals = spark.read.schema(SCHEMAS["history_deals"]).parquet(f"{data_dir('odd')}/history_deals.parquet")
    root = tempfile.mkdtemp(prefix="scan-", dir="/tmp")
    files.export_frame(deals, f"{root}/d.json")
    files.export_frame(deals, f"{root}/d.parquet")
    a = scan_dataset(spark, f"{root}/d.json", "history_deals", "json")
    b = scan_dataset(spark, f"{root}/d.parquet", "history_deals")
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], "json vs parquet")


def test_timeframe_helpers(spark):
    from marketlake.functions import timeframes as tf

    assert tf.parse_timeframe("h1") == 16385 and tf.parse_timeframe(16408) == 16408
    assert tf.parse_timeframe("MN1") == 49153
    with pytest.raises(ValueError):
        tf.parse_timeframe(42)
    assert tf.timeframe_table(spark).count() == 21
    df = spark.createDataFrame([("rate_EURUSD__m15",), ("rate_EURUSD__eurusd_h4",), ("rate_X__mn1",)], "n string")
    got = [r[0] for r in df.select(tf.infer_series_seconds(F.col("n"))).collect()]
    assert got == [900, 14400, None]


def test_canonical_time_text(spark):
    df = spark.createDataFrame([("2024-01-01T03:00:00+03:00",), ("1704067200.25",)], "v string")
    out = [r[0] for r in df.select(normalize.canonical_time_text(normalize.parse_mixed_times(F.col("v")))).collect()]
    assert out == ["2024-01-01T00:00:00+00:00", "2024-01-01T00:00:00.250000+00:00"]
