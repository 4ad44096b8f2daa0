"""Cases worked out by hand, with rows made up for the tests."""

import datetime as dt

import pytest

from marketlake.operators import merge, reports
from marketlake.operators.normalize import SchemaError
from marketlake.operators.risk import volume_by_margin_table
from marketlake.plans.ingest import update_deal_history
from marketlake.sources.tables import SCHEMAS, scan_dataset

T0 = dt.datetime(2026, 3, 2)


def _deals(spark, rows):
    """(position, symbol, entry, type, volume, price, profit) of buys and sells an hour apart."""
    ddl = "position_id long, symbol string, entry int, type int, volume double, price double, profit double, time timestamp"
    return spark.createDataFrame([(*r, T0 + dt.timedelta(hours=i)) for i, r in enumerate(rows)], ddl)


def test_position_with_two_entries_and_a_partial_close(spark):
    rows = [(7, "A", 0, 0, 1.0, 10.0, 0.0), (7, "A", 0, 0, 3.0, 14.0, 0.0), (7, "A", 1, 1, 2.0, 15.0, 5.0), (8, "A", 0, 1, 1.0, 9.0, 0.0)]
    got = reports.positions_reconstructed(_deals(spark, rows)).collect()
    assert len(got) == 1  # the second position never closes
    p = got[0]
    assert (p.position_id, p.open_price, p.close_price, p.volume_open, p.volume_close, p.total_profit) == (7, 13.0, 15.0, 4.0, 2.0, 5.0)


def test_equal_profits_share_a_rank(spark):
    rows = [(1, "A", 1, 0, 1.0, 1.0, 5.0), (2, "B", 1, 0, 1.0, 1.0, 5.0), (3, "C", 1, 0, 1.0, 1.0, -1.0), (4, "C", 1, 0, 1.0, 1.0, 3.0), (5, "D", 1, 0, 1.0, 1.0, None)]
    stats = reports.trade_stats(_deals(spark, rows))
    got = {r.symbol: tuple(r)[1:] for r in reports.win_rate(stats).collect()}
    assert got == {"A": (100.0, 5.0, 1), "B": (100.0, 5.0, 1), "C": (50.0, 2.0, 2), "D": (0.0, None, 3)}


def test_missing_column_fails_and_extra_column_stays(spark, tmp_path):
    full = spark.createDataFrame([], SCHEMAS["history_deals"]).selectExpr("*", "1 AS extra")
    full.write.parquet(str(tmp_path / "full"))
    full.drop("profit", "price").write.parquet(str(tmp_path / "short"))
    full.drop("profit", "price").write.parquet(str(tmp_path / "history_deals.parquet"))
    assert "extra" in scan_dataset(spark, str(tmp_path / "full"), "history_deals").columns
    with pytest.raises(SchemaError, match="price, profit"):
        scan_dataset(spark, str(tmp_path / "short"), "history_deals")
    with pytest.raises(SchemaError, match="price, profit"):
        update_deal_history(spark, str(tmp_path))


def test_series_without_a_closed_bar_is_named(spark):
    rows = [("A", 15, T0, 1.0, 1), ("A", 15, T0 + dt.timedelta(minutes=15), 2.0, 1), ("A", 15, T0, 9.0, 0), ("B", 15, T0, 1.0, 1)]
    ddl = "symbol string, timeframe int, time timestamp, close double, rank int"
    rates = spark.createDataFrame(rows, ddl)
    with pytest.raises(ValueError, match="B"):
        merge.merge_closed_rates(rates, 5, rank_col="rank")
    got = merge.merge_closed_rates(rates.where("symbol = 'A'"), 5, ["M15"], rank_col="rank").collect()
    assert [(r.close, r.timeframe_name) for r in got] == [(1.0, "M15")]
    told = merge.merge_closed_rates(rates, 5, ["M15", "H1"], rank_col="rank", report_empty=True).collect()
    assert sorted((r.symbol or "", r.timeframe_name, r.close, r.error) for r in told) == [
        ("", "H1", None, "no_bars"), ("A", "M15", 1.0, None), ("B", "M15", None, "no_closed_bar")
    ]


def test_every_account_meets_every_instrument(spark, data_root):
    accounts, symbols, ticks = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("accounts", "symbols", "ticks"))
    got = volume_by_margin_table(accounts, symbols, ticks)
    assert got.columns == ["login", "symbol", "side", "volume"]
    n = got.select("symbol").distinct().count()
    assert n > 1 and got.count() == accounts.count() * n * 2 == got.select("login", "symbol", "side").distinct().count()
