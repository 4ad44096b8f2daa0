"""Property: any split of a delivery log into ordered merges equals one keep-last pass."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import dedup
from marketlake.sources.history import History
from tests.frames import assert_same_rows

DDL = "ticket bigint, login bigint, time timestamp, type int, symbol string, _batch bigint, _seq bigint"

rows = st.lists(
    st.tuples(
        st.integers(1, 6),                          # ticket: few values, so keys repeat
        st.sampled_from([7, 8]),                    # login
        st.one_of(st.none(), st.integers(0, 5)),    # day offset; NULL times occur
        st.integers(0, 2),                          # batch
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, cut=st.integers(0, 2))
def test_split_merges_equal_one_pass(spark, data, cut):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        (t, login, None if d is None else base + dt.timedelta(days=d), 0, "X", b, i)
        for i, (t, login, d, b) in enumerate(data)
    ]
    df = spark.createDataFrame(full, DDL)
    want = [tuple(r) for r in dedup.keep_one(df, ["login", "ticket"]).select(*df.columns).collect()]
    store = History(spark, tempfile.mkdtemp(prefix="prop-", dir="/tmp") + "/s", "history_deals")
    for part in (df.where(f"_batch <= {cut}"), df.where(f"_batch > {cut}")):
        if part.count():
            store.merge(part)
    got = [tuple(r) for r in store.read().select(*df.columns).collect()]
    assert_same_rows(got, want, "split merges")
