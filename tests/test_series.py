"""Bar series: gaps, forming bars and top-k windows on hand-built bars."""

import datetime as dt

from marketlake.operators import series

RATE_DDL = (
    "symbol string, timeframe int, time timestamp, open double, high double, low double, "
    "close double, tick_volume bigint, spread int, real_volume bigint, _batch bigint, _seq bigint"
)


def _bar(symbol, minute, close=1.0, batch=1, seq=0, tf=1):
    t = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return (symbol, tf, t, close, close, close, close, 1, 0, 0, batch, seq)


def test_one_missing_bar_gives_one_gap(spark):
    rates = spark.createDataFrame([_bar("EURUSD", m) for m in (0, 1, 3)], RATE_DDL)
    gaps = series.rate_gaps(rates).collect()
    assert len(gaps) == 1
    g = gaps[0]
    assert g["missing_intervals"] == 1 and g["gap_start"] == g["gap_end"]
    assert g["gap_start"].minute == 2


def test_gaps_are_per_series(spark):
    rows = [_bar("EURUSD", 0), _bar("EURUSD", 2), _bar("GBPUSD", 1)]
    gaps = series.rate_gaps(spark.createDataFrame(rows, RATE_DDL)).collect()
    assert [(g["symbol"], g["missing_intervals"]) for g in gaps] == [("EURUSD", 1)]


def test_revised_forming_bar_replaces_first_copy(spark):
    rows = [_bar("EURUSD", 0, close=1.0, batch=1), _bar("EURUSD", 0, close=9.9, batch=2)]
    out = series.bars(spark.createDataFrame(rows, RATE_DDL)).collect()
    assert [r["close"] for r in out] == [9.9]


def test_drop_forming_bar_and_latest_positions(spark):
    rows = [_bar("EURUSD", m, close=float(m)) for m in range(5)] + [_bar("ONE", 0)]
    rates = spark.createDataFrame(rows, RATE_DDL)
    kept = sorted(r["close"] for r in series.drop_forming_bar(rates).collect())
    assert kept == [0.0, 1.0, 2.0, 3.0]
    latest = series.latest_rates(rates, start_pos=1, count=2).where("symbol = 'EURUSD'").collect()
    assert sorted((r["position"], r["close"]) for r in latest) == [(1, 3.0), (2, 2.0)]
    closed = series.latest_closed_rates(rates, 2).collect()
    assert sorted(r["close"] for r in closed) == [2.0, 3.0]


def test_rate_gaps_all_rejects_series_without_interval(spark):
    import pytest

    rows = [_bar("EURUSD", 0, tf=49153), _bar("EURUSD", 1, tf=49153)]
    with pytest.raises(ValueError):
        series.rate_gaps_all(spark.createDataFrame(rows, RATE_DDL))
    assert series.rate_gaps_all(spark.createDataFrame(rows, RATE_DDL), exclude=[49153]).count() == 0


def test_wildcard_group_treats_other_characters_literally(spark):
    from marketlake.functions.columns import wildcard_match

    df = spark.createDataFrame([("EURUSD",), ("EUR_USD",), ("EURxUSD",), ("eurusd",)], "symbol string")
    got = sorted(r["symbol"] for r in df.where(wildcard_match("symbol", "EUR_*")).collect())
    assert got == ["EUR_USD"]
    got = sorted(r["symbol"] for r in df.where(wildcard_match("symbol", "*USD*")).collect())
    assert got == ["EURUSD", "EUR_USD", "EURxUSD"]


def test_load_rate_series_newest_rows_and_target_errors(spark):
    import pytest

    from tests.frames import assert_same_rows, data_dir

    rates = spark.read.parquet(f"{data_dir('odd')}/rates.parquet")
    targets = [("EURUSD", 16385), ("GBPJPY", 16385)]
    got = series.load_rate_series(rates, targets, 30).select("symbol", "timeframe", "time", "close")
    last = series.bars(rates).toPandas()
    want = []
    for sym, tf in targets:
        part = last[(last.symbol == sym) & (last.timeframe == tf)].sort_values("time").tail(30)
        want += [(sym, tf, t, c) for t, c in zip(part.time, part.close)]
    norm = [(r[0], r[1], r[2].replace(tzinfo=None), r[3]) for r in got.collect()]
    want = [(a, b, t.to_pydatetime().replace(tzinfo=None), c) for a, b, t, c in want]
    assert_same_rows(norm, want, "load_rate_series")
    with pytest.raises(series.SeriesError):
        series.load_rate_series(rates, [("EURUSD", 16385), ("EURUSD", 16385)], 5)
    with pytest.raises(series.SeriesError):
        series.load_rate_series(rates, [("NOPE", 1)], 5)


def test_tick_flags_mask(spark):
    ddl = "symbol string, time timestamp, time_msc timestamp, bid double, ask double, last double, flags int"
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("X", t, t, 1.0, 1.1, 0.0, 6), ("X", t, t, 0.0, 0.0, 1.05, 8), ("X", t, t, None, None, None, None)]
    ticks = spark.createDataFrame(rows, ddl)
    got = series.ticks_range(ticks, ["X"], "2024-01-01 00:00:00", "2024-01-01 00:00:01", flags_mask=8).count()
    assert got == 1
    assert series.ticks_range(ticks, ["X"], "2024-01-01 00:00:00", "2024-01-01 00:00:01", "TRADE").count() == 1
    assert series.ticks_range(ticks, ["X"], "2024-01-01 00:00:00", "2024-01-01 00:00:01", "INFO").count() == 1


def test_recent_ticks_with_explicit_end(spark):
    ddl = "symbol string, time_msc timestamp, bid double, ask double, _batch bigint, _seq bigint"
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("X", t0 + dt.timedelta(seconds=s), 1.0, 1.1, 1, s) for s in range(0, 120, 10)]
    ticks = spark.createDataFrame(rows, ddl)
    out = series.recent_ticks(ticks, 30, 2, end="2024-01-01 00:01:00").collect()
    assert [(r["rank"], r["time_msc"].second) for r in sorted(out, key=lambda r: r["rank"])] == [(1, 0), (2, 50)]
    assert series.recent_ticks(ticks, 30, 0).count() == 4


def test_latest_book_is_one_whole_capture(spark):
    old, new = (dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc) for s in (1, 2))
    rows = [("A", old, 1, 1.3), ("A", old, 2, 1.1), ("A", new, 1, 1.4), ("A", new, 1, 1.5), ("B", old, 2, 9.0)]
    book = spark.createDataFrame(rows, "symbol string, time_msc timestamp, type int, price double")
    found = series.latest_book(book, "time_msc").collect()
    assert sorted((r.symbol, r.type, r.price) for r in found) == [("A", 1, 1.4), ("A", 1, 1.5), ("B", 2, 9.0)]
