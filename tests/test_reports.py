"""Deal reports on small hand-built deal sets with known answers."""

import datetime as dt

import pytest

from marketlake.operators import reports

DEAL_DDL = (
    "ticket bigint, `order` bigint, time timestamp, type int, entry int, symbol string, "
    "volume double, price double, profit double, position_id bigint, login bigint, "
    "_batch bigint, _seq bigint"
)


def _t(minute):
    return dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


def _deals(spark, rows):
    full = []
    for i, (pos, typ, entry, vol, price, profit, symbol) in enumerate(rows):
        full.append((i + 1, pos, _t(i), typ, entry, symbol, vol, price, profit, pos, 7, 1, i))
    return spark.createDataFrame(full, DEAL_DDL)


# Fourteen deals over seven positions, including a cash event, an open position,
# a closing row that is not a trade, a close-by and a reversal.
CASE = [
    (100, 0, 0, 1.0, 1.10, 0.0, "EURUSD"),
    (100, 0, 0, 3.0, 1.20, 0.0, "EURUSD"),
    (100, 1, 1, 4.0, 1.50, 10.0, "EURUSD"),
    (0, 2, 0, 0.0, 0.0, 5.0, ""),
    (200, 0, 0, 2.0, 2.00, 0.0, "GBPUSD"),
    (200, 1, 1, 2.0, 2.20, 8.0, "GBPUSD"),
    (300, 0, 0, 5.0, 1.30, 0.0, "EURUSD"),
    (400, 0, 0, 1.0, 1.30, 0.0, "EURUSD"),
    (400, 2, 2, 1.0, 1.40, -1.0, "EURUSD"),
    (500, 0, 0, 2.0, 1.00, 0.0, "EURUSD"),
    (500, 1, 3, 2.0, 1.05, 3.0, "EURUSD"),
    (600, 0, 0, 3.0, 1.10, 0.0, "EURUSD"),
    (600, 1, 2, 1.0, 9.99, -2.0, "EURUSD"),
    (600, 1, 1, 3.0, 1.40, 7.0, "EURUSD"),
]


def test_positions_reconstructed_known_case(spark):
    out = {r["position_id"]: r for r in reports.positions_reconstructed(_deals(spark, CASE)).collect()}
    assert sorted(out) == [100, 200, 500, 600]
    p = out[100]
    assert p["volume_open"] == 4 and p["open_price"] == pytest.approx(1.175)
    assert p["close_price"] == pytest.approx(1.5) and p["total_profit"] == 10
    assert out[200]["total_profit"] == 8
    assert out[500]["volume_close"] == 2 and out[500]["close_price"] == pytest.approx(1.05)
    p = out[600]
    assert p["open_price"] == pytest.approx(1.10) and p["volume_close"] == 4
    assert p["close_price"] == pytest.approx(3.5475)
    assert p["reversal_count"] == 1 and p["volume_reversal"] == 1 and p["total_profit"] == 5
    assert p["deals_count"] == 3 and p["direction"] == 0


def test_latest_deals_keeps_last_arrival(spark):
    rows = [
        (1, 1, _t(0), 0, 1, "EURUSD", 1.0, 1.0, 1.0, 1, 7, 1, 5),
        (1, 1, _t(0), 0, 1, "EURUSD", 1.0, 9.9, 2.0, 1, 7, 2, 0),
        (1, 1, _t(0), 0, 1, "EURUSD", 1.0, 9.9, 2.0, 1, 7, 2, 0),  # replayed copy
        (1, 1, _t(0), 0, 1, "EURUSD", 1.0, 5.0, 3.0, 1, 8, 1, 1),  # other account
    ]
    out = reports.latest_deals(spark.createDataFrame(rows, DEAL_DDL)).collect()
    got = sorted((r["login"], r["price"]) for r in out)
    assert got == [(7, 9.9), (8, 5.0)]


def test_trade_stats_zero_is_loss_and_null_counts_only_in_total(spark):
    rows = [
        (10, 0, 1, 1.0, 1.0, 0.0, "X"),
        (11, 0, 1, 1.0, 1.0, 2.0, "X"),
        (12, 0, 1, 1.0, 1.0, None, "X"),
        (13, 0, 1, 1.0, 1.0, -1.0, "X"),
    ]
    r = reports.trade_stats(_deals(spark, rows)).collect()[0]
    assert (r["total_deals"], r["winning_deals"], r["losing_deals"]) == (4, 1, 2)
    assert r["total_profit"] == 1.0 and r["avg_profit"] == pytest.approx(1 / 3)


def test_filter_trade_history_is_exact_match(spark):
    rows = [
        (1, 0, 0, 1.0, 1.0, 0.0, "EURUSD"),
        (2, 0, 0, 1.0, 1.0, 0.0, "EURUSDm"),
        (3, 0, 0, 1.0, 1.0, 0.0, "EURUSD.pro"),
        (0, 2, 0, 0.0, 0.0, 5.0, ""),
    ]
    deals = _deals(spark, rows)
    only = reports.filter_trade_history(deals, ["EURUSD"]).collect()
    assert [r["symbol"] for r in only] == ["EURUSD"]
    with_events = reports.filter_trade_history(deals, ["EURUSD"], include_account_events=True)
    assert sorted(r["symbol"] for r in with_events.collect()) == ["", "EURUSD"]


def test_lookup_of_past_orders_by_setup_time(spark):
    from marketlake.plans.reports import lookup_deals

    ddl = "ticket bigint, time_setup timestamp, symbol string, position_id bigint"
    rows = [(1, _t(1), "EURUSD", 5), (2, _t(30), "EURUSD", 6), (3, _t(2), "GBPJPY", 5)]
    orders = spark.createDataFrame(rows, ddl)
    got = lookup_deals(orders, "2024-01-01 00:00:00", "2024-01-01 00:10:00", group="*USD", time_col="time_setup")
    assert [r["ticket"] for r in got.collect()] == [1]
    assert sorted(r["ticket"] for r in lookup_deals(orders, position=5, time_col="time_setup").collect()) == [1, 3]


def test_realized_pnl_counts_closing_trades_only(spark):
    found = {r.symbol: (r.cumulative_pnl, r.deal_count) for r in reports.realized_pnl(_deals(spark, [
        (1, 0, 0, 1.0, 1.0, 99.0, "A"),  # opens
        (1, 1, 1, 1.0, 1.0, 10.0, "A"),
        (2, 1, 3, 1.0, 1.0, -2.5, "A"),
        (3, 1, 1, 1.0, 1.0, None, "A"),
        (0, 2, 1, 0.0, 0.0, 500.0, ""),  # a deposit
        (4, 0, 2, 1.0, 1.0, -1.0, "B"),
    ])).collect()}
    assert found == {"A": (7.5, 3), "B": (-1.0, 1)}
