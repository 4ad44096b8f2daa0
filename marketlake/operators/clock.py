"""Broker clock calibration from recorded polls of the server's latest tick.

A trading server labels tick times in its own zone while calling them UTC. Each
poll records the server tick time and the host's receive time; a poll whose
tick time changed since the previous poll of the same symbol is evidence of the
offset, rounded to the nearest half hour. A server is calibrated when all its
evidence agrees on one offset and there are at least two distinct samples.

Polls of one (server, symbol) are ordered by host time; their count is bounded
by the polling schedule, so the per-symbol window stays small however much
market data there is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_finite, is_finite_positive

#: Offsets are whole half hours.
ROUNDING_SECONDS = 1800.0
#: Largest believable offset from UTC (14 hours).
MAX_PLAUSIBLE_OFFSET = 14 * 3600
#: Allowed distance of a fresh tick from its half-hour bucket.
RESIDUAL_TOLERANCE = 5.0
#: Cap on how much tick age since the previous poll may excuse (half a bucket).
MAX_TICK_AGE_TOLERANCE = ROUNDING_SECONDS / 2
#: A corrected time further than this in the future is not trusted.
MAX_FUTURE_SKEW = 120.0
#: Failure statuses from most to least informative.
FAILURE_PRIORITY = ["implausible_offset", "unstable_offset", "not_advancing", "no_live_tick"]


def clock_samples(observations: DataFrame) -> DataFrame:
    """Score each poll: raw and rounded offset, and accepted or why not.

    A poll has a tick if its tick time is finite and positive; it is compared with the
    last earlier poll of its symbol that has one. ``raw = tick - host`` is rounded
    half-to-even to a multiple of 1800 s. A first tick only sets the baseline, and a
    tick that repeats or has no price is ``not_advancing`` too. A residual above 5 s, or
    below ``-(5 + min(max(gap, 0), 900))`` where ``gap`` is the host time since the
    previous tick, is ``unstable_offset``; an offset beyond 14 h is
    ``implausible_offset``; otherwise the sample is ``accepted``.
    """
    host = F.col("host_epoch")
    tick = F.when(is_finite_positive("tick_epoch"), F.col("tick_epoch"))
    earlier = Window.partitionBy("server", "symbol").orderBy("host_epoch", "tick_epoch").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(tick.isNotNull(), F.struct(tick.alias("tick"), host.alias("host"))), ignorenulls=True).over(earlier)
    base = observations.withColumn("__previous", previous)
    raw = tick - host
    offset = F.rint(raw / ROUNDING_SECONDS) * ROUNDING_SECONDS
    residual = raw - offset
    gap = host - F.col("__previous.host")
    age = F.least(F.greatest(gap, F.lit(0.0)), F.lit(MAX_TICK_AGE_TOLERANCE))
    priced = is_finite_positive("bid") | is_finite_positive("ask") | is_finite_positive("last")
    advancing = F.coalesce(tick != F.col("__previous.tick"), F.lit(False))
    status = (
        F.when(tick.isNull(), F.lit("no_live_tick"))
        .when(~advancing | ~priced, F.lit("not_advancing"))
        .when((residual > RESIDUAL_TOLERANCE) | (residual < -(F.lit(RESIDUAL_TOLERANCE) + age)), F.lit("unstable_offset"))
        .when(F.abs(offset) > MAX_PLAUSIBLE_OFFSET, F.lit("implausible_offset"))
        .otherwise(F.lit("accepted"))
    )
    return base.select(
        "server", "symbol", "host_epoch", tick.alias("tick_epoch"), raw.alias("raw"), offset.cast("bigint").alias("offset"), status.alias("status")
    )


def clock_calibration(samples: DataFrame, min_agreeing_samples: int = 2, by: Sequence[str] = ("server",)) -> DataFrame:
    """One verdict per server (or other group of the columns ``by``) from its scored samples.

    Accepted samples count once per (symbol, tick time). Several distinct
    offsets give ``offset_disagreement``; no accepted sample gives the most
    informative failure seen; fewer than ``min_agreeing_samples`` (at least 2)
    gives ``insufficient_agreement``; otherwise ``calibrated`` with the offset.
    """
    need = max(2, int(min_agreeing_samples))
    ok = F.col("status") == "accepted"
    rank = F.when(F.col("status") == FAILURE_PRIORITY[0], 0)
    for i, s in enumerate(FAILURE_PRIORITY[1:], start=1):
        rank = rank.when(F.col("status") == s, i)
    per_server = samples.groupBy(*by).agg(
        F.count_distinct(F.when(ok, F.struct("symbol", "tick_epoch"))).alias("samples"),
        F.count_distinct(F.when(ok, F.col("offset"))).alias("__n_off"),
        F.min(F.when(ok, F.col("offset"))).alias("__offset"),
        F.sort_array(F.collect_set(F.when(ok, F.col("symbol")))).alias("symbols"),
        F.max(F.when(ok, F.col("host_epoch"))).alias("last_host_epoch"),
        F.min(F.when(~ok, rank)).alias("__worst"),
    )
    worst = F.lit(FAILURE_PRIORITY[-1])
    for i, s in enumerate(FAILURE_PRIORITY):
        worst = F.when(F.col("__worst") == i, F.lit(s)).otherwise(worst)
    n = F.col("samples")
    # Two accepted samples of one (symbol, tick) with different offsets also give
    # two distinct offsets, so one distinct count covers every disagreement.
    status = (
        F.when(F.col("__n_off") > 1, F.lit("offset_disagreement"))
        .when(n == 0, worst)
        .when(n < need, F.lit("insufficient_agreement"))
        .otherwise(F.lit("calibrated"))
    )
    return per_server.select(
        *by,
        status.alias("status"),
        F.when(status == "calibrated", F.col("__offset")).alias("offset"),
        n.cast("bigint").alias("samples"),
        "symbols",
        "last_host_epoch",
    )


def normalize_tick_clock(observations: DataFrame, calibration: DataFrame) -> DataFrame:
    """Server tick times corrected to UTC with the server's calibrated offset.

    Uncalibrated servers, or corrections that land more than 120 s after the
    host's receive time, give NULL time and offset and status ``uncalibrated``.
    An offset of 0 is valid. Calibration has one row per server and joins by key.
    """
    cal = calibration.where(F.col("status") == "calibrated").select("server", F.col("offset").alias("__off"))
    j = observations.where(F.col("tick_epoch").isNotNull()).join(cal, "server", "left")
    corrected = F.col("tick_epoch") - F.col("__off")
    ok = F.col("__off").isNotNull() & (corrected <= F.col("host_epoch") + MAX_FUTURE_SKEW)
    return j.select(
        "server", "symbol", "host_epoch",
        F.when(ok, corrected).alias("time_utc"),
        F.when(ok, F.col("__off")).alias("offset"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("uncalibrated")).alias("status"),
    )
