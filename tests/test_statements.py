"""Statements, trading costs and repaired bars, worked out by hand over made-up rows."""

from datetime import date, datetime, timezone

from marketlake.operators.gap_repair import repair_rate_gaps
from marketlake.operators.statements import account_statement, execution_costs, split_by_time
from marketlake.sources.tables import SCHEMAS


def _rows(spark, kind, *rows):
    """Rows of a stored table from the columns that matter; the others are NULL."""
    names = spark.createDataFrame([], SCHEMAS[kind]).columns
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[kind])


def _at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_statement_counts_each_deal_once_and_sets_undated_rows_aside(spark):
    files = _rows(
        spark, "history_files",
        {"file_id": 1, "row_id": 1, "login": 7, "ticket": 1, "time": " 2026-01-31T23:30:00-02:00\t", "type": 2, "profit": 100.0},
        {"file_id": 2, "row_id": 1, "login": 7, "ticket": 1, "time": "Feb 1 2026 01:30:00", "type": 2, "profit": 150.0},
        {"file_id": 2, "row_id": 2, "login": 7, "ticket": 2, "time": "1769000000", "type": 0, "profit": 5.0},
        {"file_id": 9, "row_id": 3, "login": 7, "ticket": 2, "time": "soon", "type": 0, "profit": 6.0},
    )
    deals = _rows(
        spark, "history_deals",
        {"login": 7, "ticket": 3, "time": _at("2026-03-01"), "type": 1, "profit": -2.5, "commission": -0.5, "swap": 0.25, "_batch": 1, "_seq": 1},
        {"login": 7, "ticket": 2, "time": _at("2026-03-02"), "type": None, "profit": None, "_batch": 1, "_seq": 2},
        {"login": 7, "ticket": 4, "time": None, "type": 2, "profit": 9.0, "_batch": 1, "_seq": 3},
    )
    dated, undated = split_by_time(files, deals)
    assert [tuple(r) for r in account_statement(dated).orderBy("month").collect()] == [
        (7, date(2026, 2, 1), 0, 0.0, 150.0, 0.0, 150.0),
        (7, date(2026, 3, 1), 1, -2.5, 0.0, -0.25, 147.25),
    ]
    assert sorted((r.source, r.ticket, r.time) for r in undated.collect()) == [("archived", 2, "soon"), ("delivered", 4, None)]
    assert account_statement(dated.limit(0)).count() == 0


def test_costs_use_the_quote_of_the_order_and_weigh_by_volume(spark):
    fill = {"login": 7, "order": 10, "type": 0, "symbol": "EURUSD", "_batch": 1}
    deals = _rows(
        spark, "history_deals",
        fill | {"ticket": 1, "volume": 1.0, "price": 1.25, "commission": -1.0, "_seq": 1},
        fill | {"ticket": 2, "volume": 3.0, "price": 1.5, "fee": -0.5, "_seq": 2},
        fill | {"ticket": 3, "volume": 5.0, "price": 9.0, "order": 11, "_seq": 3},  # a limit order
        fill | {"ticket": 4, "volume": 5.0, "price": 9.0, "order": 10, "symbol": "eurusd", "_seq": 4},  # never quoted
        fill | {"ticket": 5, "type": 2, "_seq": 5},
    )
    orders = _rows(
        spark, "history_orders",
        {"login": 7, "ticket": 10, "type": 0, "time_setup": _at("2026-03-02T10:00:00"), "_batch": 1, "_seq": 1},
        {"login": 7, "ticket": 11, "type": 2, "time_setup": _at("2026-03-02T10:00:00"), "_batch": 1, "_seq": 2},
    )
    quote = {"symbol": "EURUSD", "_batch": 1}
    ticks = _rows(
        spark, "ticks",
        quote | {"time_msc": _at("2026-03-02T08:00:00"), "bid": 0.5, "ask": 0.75, "_seq": 1},
        quote | {"time_msc": _at("2026-03-02T10:00:00"), "bid": 1.0, "ask": 1.25, "_seq": 2},
        quote | {"time_msc": _at("2026-03-02T10:00:00"), "bid": 1.0, "ask": float("inf"), "_seq": 3},
        quote | {"time_msc": _at("2026-03-02T10:00:01"), "bid": 2.0, "ask": 2.25, "_seq": 4},
    )
    found = {r.symbol: tuple(r)[2:] for r in execution_costs(deals, orders, ticks).collect()}
    assert found == {"EURUSD": (3, 9.0, 4.0, 0.1875, -1.5), "eurusd": (1, 5.0, 0.0, None, 0.0)}


def test_missing_bars_come_from_ticks_inside_the_series(spark):
    bar = {"symbol": "A", "timeframe": 5, "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "tick_volume": 9, "_batch": 1}
    # Off the grid at 10:07: the slot that starts at 10:05 is not missing.
    stored = ["10:00", "10:07", "10:25"]
    rates = _rows(spark, "rates", *(bar | {"time": _at(f"2026-03-02T{t}:00"), "_seq": i} for i, t in enumerate(stored)))
    ticks = [("10:06:00", 5.0), ("10:10:00", 3.0), ("10:11:00", 7.0), ("10:14:59", 4.0), ("10:20:00", -1.0), ("10:30:00", 8.0)]
    rows = [{"symbol": "A", "time_msc": _at(f"2026-03-02T{t}"), "bid": b, "_batch": 1, "_seq": i} for i, (t, b) in enumerate(ticks)]
    rows.append(rows[1])  # a stored copy
    found = repair_rate_gaps(rates, _rows(spark, "ticks", *rows))
    assert found.where("NOT built").count() == 3
    built = found.where("built").selectExpr("unix_seconds(time)", "open", "high", "low", "close", "tick_volume").collect()
    assert [tuple(r) for r in built] == [(_at("2026-03-02T10:10:00").timestamp(), 3.0, 7.0, 3.0, 4.0, 3)]
