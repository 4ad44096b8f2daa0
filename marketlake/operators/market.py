"""Market state for trading requests: latest quotes, latest specs and as-of lookups.

The latest quote of a symbol is a per-key "max by arrival" and runs as a top-1
window with a partial limit before the shuffle, so a symbol that holds most
ticks is pre-reduced on the map side.

The as-of lookup gives each probe (a request at a time) the newest event of its
key at or before that time without an inequality join and without one window
over all of a hot key's events:

1. events are cut into fixed time buckets; each (key, bucket) keeps only its
   newest event (a partial aggregate);
2. a window over those per-bucket maxima (bounded by span / bucket width per
   key, not by data volume) carries the newest event of all earlier buckets;
3. only events of buckets that contain probes are ranked against the probes,
   inside their (key, bucket) partition.

The answer is the greater of (2) and (3).

The bucket width trades the two windows against each other: (3) holds one
bucket of a key's events per task (a minute of even the busiest symbol), while
(2) holds one row per bucket of a key's whole span (about 130,000 per quarter
at one minute), which stays small whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_finite_positive, trimmed
from marketlake.operators.dedup import latest_by

QUOTE_ORDER = ["time_msc", "_batch", "_seq"]


def valid_quotes(ticks: DataFrame) -> DataFrame:
    """Ticks whose bid and ask are both finite and above 0."""
    return ticks.where(is_finite_positive("bid") & is_finite_positive("ask"))


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Per symbol, the newest valid quote by ``(time_msc, _batch, _seq)``.

    Columns: symbol, quote_time, bid, ask.
    """
    q = valid_quotes(ticks).select("symbol", "time_msc", "_batch", "_seq", "bid", "ask")
    return latest_by(q, ["symbol"], QUOTE_ORDER).select(
        "symbol", F.col("time_msc").alias("quote_time"), "bid", "ask"
    )


def latest_specs(symbols: DataFrame) -> DataFrame:
    """Per symbol, the instrument spec with the greatest snapshot time."""
    return latest_by(symbols, ["symbol"], ["time"])


def clean_requests(requests: DataFrame) -> DataFrame:
    """Requests with the symbol stripped of white space and the side upper-cased."""
    return requests.withColumn("symbol", trimmed("symbol")).withColumn(
        "order_side", F.upper(F.col("order_side"))
    )


def asof_latest(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    order: Sequence[str],
    values: Sequence[str],
    probe_id: str,
    bucket_seconds: int = 60,
    prefix: str = "",
) -> DataFrame:
    """For each probe, the newest event of its key with ``event_time <= probe_time``.

    "Newest" is the greatest ``order`` tuple (which should start with the event
    time). Returns ``probe_id`` and the ``values`` (prefixed) for the probes
    that have such an event; callers join it back to the probes with a left join.
    """
    bucket_us = F.lit(int(bucket_seconds) * 1_000_000)
    fields = list(dict.fromkeys([*order, *values]))
    ev = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(event_time).alias("__t"),
        F.struct(*[F.col(c) for c in fields]).alias("__e"),
    ).withColumn("__b", F.floor(F.unix_micros("__t") / bucket_us))
    pr = probes.select(
        F.col(probe_id).alias("__id"),
        F.col(key).alias("__k"),
        F.col(probe_time).alias("__t"),
    )
    pr_valid = pr.where(F.col("__k").isNotNull() & F.col("__t").isNotNull()).withColumn(
        "__b", F.floor(F.unix_micros("__t") / bucket_us)
    )

    # (1) newest event per (key, bucket); (2) carried over earlier buckets. The
    # probe-bucket marks are distinct, so their rows carry the answer directly.
    per_bucket = ev.groupBy("__k", "__b").agg(F.max("__e").alias("__last"))
    probe_buckets = pr_valid.select("__k", "__b").distinct()
    marks = per_bucket.withColumn("__mark", F.lit(False)).unionByName(
        probe_buckets.withColumn("__last", F.lit(None).cast(per_bucket.schema["__last"].dataType))
        .withColumn("__mark", F.lit(True))
    )
    earlier = Window.partitionBy("__k").orderBy("__b").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        marks.withColumn("__prior", F.max("__last").over(earlier))
        .where(F.col("__mark"))
        .select("__k", "__b", "__prior")
    )

    # (3) events in buckets that hold probes, ranked against the probes.
    ev_near = ev.join(probe_buckets, ["__k", "__b"], "left_semi")
    # Events sort before probes at the same instant, so an event at exactly the
    # probe time counts (event_time <= probe_time).
    events_part = ev_near.select(
        "__k", "__b", "__t", F.lit(0).alias("__kind"),
        F.lit(None).cast(pr_valid.schema["__id"].dataType).alias("__id"), "__e",
    )
    probes_part = pr_valid.select(
        "__k", "__b", "__t", F.lit(1).alias("__kind"), "__id",
        F.lit(None).cast(ev.schema["__e"].dataType).alias("__e"),
    )
    stream = events_part.unionByName(probes_part)
    upto = (
        Window.partitionBy("__k", "__b")
        .orderBy("__t", "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = (
        stream.withColumn("__same", F.max("__e").over(upto))
        .where(F.col("__kind") == 1)
        .select("__id", "__k", "__b", "__same")
    )
    best = same.join(carried, ["__k", "__b"], "left").select(
        "__id", F.greatest(F.col("__same"), F.col("__prior")).alias("__best")
    )
    return best.where(F.col("__best").isNotNull()).select(
        F.col("__id").alias(probe_id),
        *[F.col(f"__best.{c}").alias(f"{prefix}{c}") for c in values],
    )


def attach_market_state(
    requests: DataFrame,
    ticks: DataFrame,
    symbols: DataFrame,
    accounts: DataFrame,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Each request with the quote, spec and account state in force at its time.

    Quote: the newest valid tick of the (trimmed) symbol at or before
    ``requested_at``. Spec: the newest instrument snapshot at or before it.
    Account: the request's login. ``price`` is the ask for BUY, the bid for SELL.
    """
    req = clean_requests(requests)
    quotes = asof_latest(
        req, valid_quotes(ticks), "symbol", "requested_at", "time_msc",
        QUOTE_ORDER, ["time_msc", "bid", "ask"], "request_id", bucket_seconds,
    )
    specs = asof_latest(
        req, symbols, "symbol", "requested_at", "time",
        ["time"], ["digits", "trade_contract_size", "point", "volume_min", "volume_max",
                   "volume_step", "trade_stops_level"], "request_id", 30 * 86400, prefix="spec_",
    )
    acc = accounts.select("login", "leverage", "equity", "margin", "margin_free", "currency")
    side = F.col("order_side")
    return (
        req.join(quotes, "request_id", "left")
        .join(specs, "request_id", "left")
        .join(acc, "login", "left")
        .withColumn(
            "price",
            F.when(side == "BUY", F.col("ask")).when(side == "SELL", F.col("bid")),
        )
        .withColumnRenamed("time_msc", "quote_time")
        .withColumnRenamed("spec_digits", "digits")
        .withColumnRenamed("spec_trade_contract_size", "trade_contract_size")
    )
