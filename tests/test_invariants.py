"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from marketlake.operators import clock, dedup, reports, risk, series
from tests.frames import assert_same_rows, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _variants(df):
    """The same rows in one partition, and shuffled into 13 by a random key."""
    return [df.coalesce(1), df.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))]


CASES = {
    "positions_reconstructed": ("history_deals", lambda d: reports.positions_reconstructed(reports.latest_deals(d))),
    "keep_last": ("history_orders", lambda d: dedup.keep_one(d, ["login", "ticket"])),
    "rate_gaps": ("rates", series.rate_gaps),
    "latest_closed_rates": ("rates", lambda d: series.latest_closed_rates(d, 5)),
    "spread_ratio": ("ticks", risk.spread_ratio),
    "clock_calibration": ("clock_observations", lambda d: clock.clock_calibration(clock.clock_samples(d))),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_partitioning_does_not_change_results(spark, name):
    table, op = CASES[name]
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    first, second = (_rows(op(v)) for v in _variants(df))
    assert_same_rows(second, first, name)
