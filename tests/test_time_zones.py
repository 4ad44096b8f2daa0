"""Job results do not depend on the session time zone."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans import datasets, ingest, reports, risk, series
from tests.frames import data_dir

JOBS = [
    reports.history_lookup, reports.recent_deals, reports.symbol_pnl, series.rates_range,
    series.panel_series, series.ticks_range, series.ticks_from, series.rate_gaps, ingest.ingest_cursors,
    ingest.filter_incremental_deals, ingest.dedup_rows, ingest.update_deal_history, risk.attach_market_state,
    datasets.normalize_times,
]


def _clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def _as_epochs(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    rows = [tuple(_clean(v) for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_time_zone(spark, job):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _as_epochs(job(spark, base))
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _as_epochs(job(spark, base)) == utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
