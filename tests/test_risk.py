"""Sizing, margin and protective-price cases with known answers."""

import datetime as dt

import pytest
from marketlake.operators import clock, risk

SYMBOL_DDL = (
    "symbol string, time timestamp, point double, digits int, trade_contract_size double, "
    "volume_min double, volume_max double, volume_step double, trade_tick_size double, "
    "trade_tick_value double, currency_profit string, currency_margin string, visible boolean, "
    "trade_mode int, trade_stops_level int, filling_mode int, trade_exemode string"
)
TICK_DDL = (
    "symbol string, time timestamp, time_msc timestamp, bid double, ask double, last double, "
    "volume bigint, flags int, volume_real double, _batch bigint, _seq bigint"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _spec(symbol, digits=4, stops=0, point=0.0001, filling=1, exemode="market"):
    return (symbol, T0, point, digits, 100000.0, 0.01, 100.0, 0.01, None, None, "USD", "USD",
            True, 4, stops, filling, exemode)


def _tick(symbol, bid, ask, seconds=0, batch=1, seq=0):
    t = T0 + dt.timedelta(seconds=seconds)
    return (symbol, t, t, bid, ask, 0.0, 1, 6, 0.0, batch, seq)


def test_order_limits_long_and_short(spark):
    symbols = spark.createDataFrame([_spec("X", digits=2)], SYMBOL_DDL)
    ticks = spark.createDataFrame([_tick("X", 99.0, 100.0)], TICK_DDL)
    out = {r["side"]: r for r in risk.order_limits(symbols, ticks, 0.02, 0.03).collect()}
    assert (out["long"]["entry"], out["long"]["sl"], out["long"]["tp"]) == (100.0, 98.0, 103.0)
    assert (out["short"]["entry"], out["short"]["sl"], out["short"]["tp"]) == (99.0, 100.98, 96.03)
    assert out["long"]["error"] is None


def test_trailing_stop_moves_only_when_better(spark):
    symbols = spark.createDataFrame([_spec("X", digits=4)], SYMBOL_DDL)
    ticks = spark.createDataFrame([_tick("X", 1.2, 1.2002)], TICK_DDL)
    pos_ddl = "ticket bigint, login bigint, symbol string, type int, volume double, sl double, tp double"
    positions = spark.createDataFrame(
        [(1, 7, "X", 0, 1.0, 1.0, 0.0), (2, 7, "X", 0, 1.0, 1.19, 0.0)], pos_ddl
    )
    out = risk.trailing_stops(positions, symbols, ticks, 0.01).collect()
    assert [(r["ticket"], r["new_sl"]) for r in out] == [(1, 1.188)]


def test_position_side_is_never_netted(spark):
    ddl = "ticket bigint, login bigint, symbol string, type int, volume double"
    positions = spark.createDataFrame([(1, 7, "X", 0, 0.3), (2, 7, "X", 1, 0.2), (3, 7, "Y", 0, 0.1)], ddl)
    out = {r["symbol"]: r["side"] for r in risk.position_side(positions).collect()}
    assert out == {"X": None, "Y": "long"}


def test_latest_quote_ignores_invalid_prices(spark):
    rows = [
        _tick("X", 1.0, 1.1, seconds=0),
        _tick("X", float("nan"), 1.2, seconds=1),  # made-up broken quote
        _tick("X", 0.0, 1.2, seconds=2),
        _tick("X", 1.05, float("inf"), seconds=3),
    ]
    out = risk.spread_ratio(spark.createDataFrame(rows, TICK_DDL)).collect()
    assert [(r["bid"], r["ask"]) for r in out] == [(1.0, 1.1)]


OBS_DDL = "server string, symbol string, tick_epoch double, host_epoch double, bid double, ask double, last double"


def _verdict(spark, rows):
    obs = spark.createDataFrame(rows, OBS_DDL)
    return {r["server"]: r for r in clock.clock_calibration(clock.clock_samples(obs)).collect()}


def test_clock_calibrated_from_advancing_ticks(spark):
    h = 1_700_000_000.0
    rows = [("s", "EURUSD", h + i + 10800 - 0.5, h + i, 1.1, 1.2, 0.0) for i in range(3)]
    v = _verdict(spark, rows)["s"]
    assert (v["status"], v["offset"], v["samples"]) == ("calibrated", 10800, 2)


@pytest.mark.parametrize(
    "rows, status",
    [
        ([("s", "A", 1000.0, 900.0, 1.0, 1.1, 0.0)] * 3, "not_advancing"),
        ([("s", "A", 1_000 + i + 7200.0, 1_000.0 + i, 1.0, 1.1, 0.0) for i in range(3)]
         + [("s", "B", 5_000 + i + 10800.0, 5_000.0 + i, 1.0, 1.1, 0.0) for i in range(3)], "offset_disagreement"),
        ([("s", "A", 1_000 + i * 10 + 598.0, 1_000.0 + i * 10, 1.0, 1.1, 0.0) for i in range(3)], "unstable_offset"),
        ([("s", "A", 1_000 + i + 16 * 3600.0, 1_000.0 + i, 1.0, 1.1, 0.0) for i in range(3)], "implausible_offset"),
        ([("s", "A", 1_000.0, 1_000.0, 1.0, 1.1, 0.0), ("s", "A", 1_001.0, 1_001.0, 1.0, 1.1, 0.0)],
         "insufficient_agreement"),
        ([("s", "A", None, 1_000.0, None, None, 0.0)], "no_live_tick"),
    ],
)
def test_clock_failure_statuses(spark, rows, status):
    assert _verdict(spark, rows)["s"]["status"] == status


def test_tick_clock_correction(spark):
    h = 1_700_000_000.0
    rows = [("s", "A", h + i + 3600.0, h + i, 1.0, 1.1, 0.0) for i in range(3)]
    obs = spark.createDataFrame(rows, OBS_DDL)
    cal = clock.clock_calibration(clock.clock_samples(obs))
    out = clock.normalize_tick_clock(obs, cal).collect()
    assert {r["status"] for r in out} == {"ok"}
    assert sorted(r["time_utc"] for r in out) == [h, h + 1, h + 2]


def test_status_summary_json_is_compact_sorted_and_python_styled(spark):
    import json

    from marketlake.operators import snapshots

    acc = spark.createDataFrame(
        [(7, "srv", "USD", 100, 13377513.33, float("nan"), None, 0.04, 1e-05)],
        "login bigint, server string, currency string, leverage int, balance double, equity double, "
        "margin double, margin_free double, margin_level double",
    )
    deals = spark.createDataFrame([(7, "EURUSD"), (7, ""), (7, None), (7, "EURUSD"), (7, "GBPUSD")],
                                  "login bigint, symbol string")
    row = snapshots.status_summary(acc, deals).first()
    want = json.dumps(
        {"balance": 13377513.33, "currency": "USD", "equity": None, "leverage": 100, "login": 7,
         "margin": None, "margin_free": 0.04, "margin_level": 1e-05},
        sort_keys=True, separators=(",", ":"),
    )
    assert row["account_json"] == want
    assert row["symbol_count"] == 2


def _py_volume(budget, price, size, lev, vmin, vmax, vstep):
    """Plain-Python lot search: largest vmin + k*step whose linear margin fits the budget."""
    import math

    def margin(v):
        return v * size * price / lev if lev and lev > 0 else None

    step = vstep if vstep is not None and math.isfinite(vstep) and vstep > 0 else vmin
    m_min = margin(vmin)
    if m_min is None or not m_min > 0 or m_min > budget or not budget > 0:
        return 0.0
    cap = budget / m_min * vmin
    upper = min(cap, vmax) if vmax is not None and math.isfinite(vmax) and vmax > 0 else cap
    lo, hi, best = 0, max(0, math.floor((upper - vmin) / step + 1e-12)), -1
    while lo <= hi:
        mid = (lo + hi) // 2
        m = margin(round(vmin + mid * step, 10))
        if m is not None and 0 < m <= budget:
            best, lo = mid, mid + 1
        else:
            hi = mid - 1
    return round(vmin + best * step, 10) if best >= 0 else 0.0


def test_margin_and_volume_matches_plain_python(spark):
    import math

    import pandas as pd

    from marketlake.plans import risk as risk_jobs
    from tests.frames import data_dir

    base = data_dir("sf0.01")
    got = {(r["login"], r["symbol"]): r for r in risk_jobs.margin_and_volume(spark, base).collect()}
    sym = pd.read_parquet(f"{base}/symbols.parquet").sort_values("time").groupby("symbol").tail(1)
    ticks = pd.read_parquet(f"{base}/ticks.parquet")
    ok = ticks.bid.gt(0) & ticks.ask.gt(0) & ticks.bid.map(math.isfinite) & ticks.ask.map(math.isfinite)
    quotes = ticks[ok].sort_values(["time_msc", "_batch", "_seq"], na_position="first").groupby("symbol").tail(1)
    inst = sym.merge(quotes[["symbol", "bid", "ask"]], on="symbol")
    inst = inst[inst.volume_min.notna()]
    acc = pd.read_parquet(f"{base}/accounts.parquet")
    assert len(got) == len(acc) * len(inst)

    def nz(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    for a in acc.itertuples():
        available = max(nz(a.margin_free) or 0.0, 0.0) * 0.8
        for i in inst.itertuples():
            row = got[(a.login, i.symbol)]
            assert row["available"] == pytest.approx(available)
            for side, price in (("buy_volume", i.ask), ("sell_volume", i.bid)):
                want = _py_volume(available * 0.1, price, i.trade_contract_size, nz(a.leverage),
                                  i.volume_min, nz(i.volume_max), nz(i.volume_step))
                assert row[side] == pytest.approx(want, abs=1e-9), (a.login, i.symbol, side)


ACCOUNT_DDL = (
    "login bigint, server string, currency string, leverage int, balance double, credit double, "
    "equity double, margin double, margin_free double, margin_level double, profit double, "
    "trade_allowed boolean, time timestamp"
)
REQUEST_DDL = (
    "request_id bigint, login bigint, requested_at timestamp, symbol string, order_side string, "
    "volume double, order_filling_mode string, order_time_mode string"
)


def _unit_spec(symbol):
    """A made-up instrument: contract size 1, lots of 0.01."""
    return (symbol, T0, 0.01, 2, 1.0, 0.01, 100.0, 0.01, None, None, "USD", "USD", True, 4, 0, 1, "market")


def test_symbol_exposure_sums_profit_and_gross_volume(spark):
    from marketlake.operators import snapshots

    pos = spark.createDataFrame([(7, "X", 0, 10.0, 0.1), (7, "X", 1, -5.0, 0.2)],
                                "login bigint, symbol string, type int, profit double, volume double")
    r = snapshots.symbol_exposure(pos).first()
    assert r["profit"] == pytest.approx(5.0) and r["volume"] == pytest.approx(0.3) and r["positions"] == 2


def test_group_ratio_replaces_the_candidates_symbol(spark):
    symbols = spark.createDataFrame([_unit_spec("X")], SYMBOL_DDL)
    ticks = spark.createDataFrame([_tick("X", 99.0, 100.0)], TICK_DDL)
    accounts = spark.createDataFrame(
        [(7, "s", "USD", 1, 1000.0, 0.0, 1000.0, 25.0, 975.0, 4000.0, 0.0, True, T0)], ACCOUNT_DDL
    )
    positions = spark.createDataFrame([(1, 7, "X", 0, 0.25)],
                                      "ticket bigint, login bigint, symbol string, type int, volume double")
    requests = spark.createDataFrame([(1, 7, T0, " X\t", "buy", 0.15, None, "GTC")], REQUEST_DDL)
    out = risk.group_margin_ratio(requests, positions, accounts, symbols, ticks, ["X", "Y"], "replace_symbol")
    assert out.first()["ratio"] == pytest.approx(0.015)
    added = risk.group_margin_ratio(requests, positions, accounts, symbols, ticks, ["X", "Y"], "add")
    assert added.first()["ratio"] == pytest.approx(0.040)


def test_sizing_budget_from_free_margin(spark):
    symbols = spark.createDataFrame([_unit_spec("X")], SYMBOL_DDL)
    ticks = spark.createDataFrame([_tick("X", 99.0, 100.0)], TICK_DDL)
    accounts = spark.createDataFrame(
        [(7, "s", "USD", 1, 1000.0, 0.0, 1000.0, 0.0, 1000.0, None, 0.0, True, T0),
         (8, "s", "USD", 1, 1000.0, 0.0, 1000.0, 0.0, -50.0, None, 0.0, True, T0)], ACCOUNT_DDL
    )
    out = {r["login"]: r for r in risk.margin_and_volume(accounts, symbols, ticks, 0.5, 0.2).collect()}
    assert (out[7]["available"], out[7]["trade"]) == (pytest.approx(800.0), pytest.approx(400.0))
    assert out[7]["buy_volume"] == pytest.approx(4.0) and out[7]["sell_volume"] == pytest.approx(4.04)
    assert (out[8]["available"], out[8]["buy_volume"]) == (0.0, 0.0)
    one_lot = {r["login"]: r for r in risk.margin_and_volume(accounts, symbols, ticks, 0.0, 0.2).collect()}
    assert one_lot[7]["buy_volume"] == pytest.approx(0.01) and one_lot[8]["buy_volume"] == 0.0


def test_trade_plan_sizes_only_what_is_held(spark):
    symbols = spark.createDataFrame([_unit_spec("X"), _unit_spec("M"), _unit_spec("Q")], SYMBOL_DDL)
    ticks = spark.createDataFrame([_tick("X", 99.0, 100.0), _tick("M", 99.0, 100.0)], TICK_DDL)
    accounts = spark.createDataFrame([(7, "s", "USD", 1, 1000.0, 0.0, 1000.0, 0.0, 1000.0, None, 0.0, True, T0)], ACCOUNT_DDL)
    held = [(7, "X", 0, 1.0), (7, "M", 0, 1.0), (7, "M", 1, 2.0), (7, "Q", 1, 1.0), (9, "X", 1, 1.0), (7, "X", 0, -1.0)]
    positions = spark.createDataFrame(held, "login bigint, symbol string, type int, volume double")
    plan = risk.account_trade_plan(positions, accounts, symbols, ticks, 0.2, 0.5, 0.01, 0.02).collect()
    assert {(r.login, r.symbol): tuple(r)[2:] for r in plan} == {
        (7, "X"): ("long", 800.0, 400.0, 4.0, 4.04, 100.0, 99.0, 102.0, None),
        (7, "M"): (None, 800.0, 400.0, 4.0, 4.04, None, None, None, None),  # mixed sides
        (7, "Q"): ("short", 800.0, 400.0, None, None, None, None, None, None),  # no quote
        (9, "X"): ("short", None, None, None, None, 99.0, 99.99, 97.02, None),  # no account
    }
