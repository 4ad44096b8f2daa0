"""Clock verdicts over made-up bursts of polls."""

from marketlake.streaming.clock_state import ClockRule, clock_state

DDL = "server string, symbol string, tick_epoch double, host_epoch double, bid double, ask double, last double"
START = 1_700_000_000.0


def _burst(start, offsets):
    """Three polls a second apart for each symbol, whose ticks are ahead by its offset."""
    return [
        ("srv", symbol, start + k + offset - 0.2, start + k, 1.1, 1.2, 0.0)
        for k in range(3)
        for symbol, offset in offsets.items()
    ]


def _states(spark, rows, **options):
    found = clock_state(spark.createDataFrame(rows, DDL), **options).orderBy("burst_start").collect()
    return [(r.status, r.offset) for r in found]


def test_one_refuting_symbol_voids_the_offset(spark):
    rows = _burst(START, {"A": 3600, "B": 3600}) + _burst(START + 60, {"A": 3600, "B": 7200}) + _burst(START + 120, {"A": 7200, "B": 7200})
    states = _states(spark, rows, rule=ClockRule(recheck_seconds=0))
    assert states == [("calibrated", 3600), ("offset_disagreement", None), ("calibrated", 7200)]


def test_offset_stays_until_it_expires(spark):
    silent = [("srv", "A", None, START + pause, None, None, None) for pause in (600.0, 8000.0)]
    states = _states(spark, _burst(START, {"A": -1800}) + silent, rule=ClockRule(max_age_seconds=3600))
    assert states == [("calibrated", -1800), ("no_live_tick", -1800), ("no_live_tick", None)]


def test_late_polls_count(spark):
    rows = _burst(START, {"A": 3600}) + _burst(START + 60, {"A": 3600})
    assert _states(spark, rows[3:] + rows[:3]) == _states(spark, rows)


def _actions(spark, rows, **options):
    found = clock_state(spark.createDataFrame(rows, DDL), **options).orderBy("burst_start").collect()
    return [(r.action, r.offset) for r in found]


def test_offset_is_rechecked_after_a_while_only(spark):
    rows = _burst(START, {"A": 3600}) + _burst(START + 60, {"A": 7200}) + _burst(START + 400, {"A": 7200})
    assert _actions(spark, rows) == [("calibrated", 3600), ("kept", 3600), ("calibrated", 7200)]


def test_failed_calibration_is_retried_after_a_while(spark):
    silent = [("srv", "A", None, START, None, None, None)]
    rows = silent + _burst(START + 15, {"A": 3600}) + _burst(START + 60, {"A": 3600})
    assert _actions(spark, rows) == [("failed", None), ("waiting", None), ("calibrated", 3600)]


def test_late_tick_is_forgiven_once_but_not_twice(spark):
    # From 3600 to 1800 seconds: ticks that are half an hour old, or a clock that was set back.
    first, late = _burst(START, {"A": 3600}), _burst(START + 2000, {"A": 1801})
    again, back = _burst(START + 4000, {"A": 1801}), _burst(START + 4000, {"A": 3600})
    assert _actions(spark, first + late + back) == [("calibrated", 3600), ("forgiven", 3600), ("confirmed", 3600)]
    assert _actions(spark, first + late + again) == [("calibrated", 3600), ("forgiven", 3600), ("calibrated", 1800)]
    # Too soon after the last tick for one to be that old.
    soon = _burst(START + 400, {"A": 1801})
    assert _actions(spark, first + soon) == [("calibrated", 3600), ("calibrated", 1800)]
