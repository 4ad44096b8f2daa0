"""Physical plan checks: batch jobs stay in the JVM and filters reach the scan."""

import pytest

from marketlake.plans import reports, risk, series
from tests.frames import data_dir


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job",
    [reports.positions_reconstructed, series.rate_gaps, series.recent_ticks,
     risk.attach_market_state, risk.margin_and_volume],
)
def test_no_python_in_batch_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_and_group_filters_reach_the_scan(spark):
    plan = _plan(reports.history_lookup(spark, data_dir("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(time" in pushed and "LessThanOrEqual(time" in pushed
    read = plan.split("ReadSchema: ", 1)[1]
    assert "comment" not in read and "commission" not in read


def test_top_k_windows_limit_before_the_shuffle(spark):
    plan = _plan(series.ticks_from(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job, column",
    [
        (reports.recent_deals, "time"),
        (series.rates_range, "time"),
        (series.panel_series, "time"),
        (series.ticks_range, "time_msc"),
        (series.ticks_from, "time_msc"),
    ],
    ids=lambda v: getattr(v, "__name__", v),
)
def test_time_ranges_reach_the_scan(spark, job, column):
    plan = _plan(job(spark, data_dir("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("\n", 1)[0]
    assert f"GreaterThanOrEqual({column}," in pushed


@pytest.mark.parametrize("job", [series.latest_rates, series.latest_closed_rates, series.rates_from, series.load_rate_series])
def test_bars_are_limited_before_the_first_shuffle(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("WindowGroupLimit") :]
    assert "dense_rank" in below.splitlines()[0] and "Window " not in below
