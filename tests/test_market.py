"""As-of lookups: bucketed lookups against a brute-force scan."""

import pandas as pd
import pytest

from marketlake.operators.market import asof_latest, valid_quotes
from tests.frames import assert_same_rows, data_dir


def _brute(requests: pd.DataFrame, ticks: pd.DataFrame) -> list[tuple]:
    out = []
    for req in requests.itertuples():
        cand = ticks[(ticks.symbol == req.symbol) & (ticks.time_msc <= req.requested_at)]
        if len(cand):
            top = cand.sort_values(["time_msc", "_batch", "_seq"]).iloc[-1]
            out.append((req.request_id, top.time_msc.tz_localize(None) if top.time_msc.tzinfo else top.time_msc,
                        top.bid, top.ask))
    return out


@pytest.mark.parametrize("bucket", [1, 60, 86400])
def test_asof_matches_brute_force(spark, bucket):
    base = data_dir("odd")
    ticks = valid_quotes(spark.read.parquet(f"{base}/ticks.parquet"))
    requests = spark.read.parquet(f"{base}/trade_requests.parquet").select("request_id", "symbol", "requested_at")
    got = asof_latest(
        requests, ticks, "symbol", "requested_at", "time_msc", ["time_msc", "_batch", "_seq"],
        ["time_msc", "bid", "ask"], "request_id", bucket_seconds=bucket,
    )
    rows = [(r[0], pd.Timestamp(r[1]).tz_localize(None) if pd.Timestamp(r[1]).tzinfo else pd.Timestamp(r[1]), r[2], r[3])
            for r in got.collect()]
    want = _brute(requests.toPandas(), ticks.select("symbol", "time_msc", "_batch", "_seq", "bid", "ask").toPandas())
    assert len(want) > 0
    assert_same_rows(rows, want, f"as-of bucket={bucket}")
