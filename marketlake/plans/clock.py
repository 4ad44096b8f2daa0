"""Clock calibration jobs over recorded server-tick polls.

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import clock
from marketlake.sources.tables import Tables


def clock_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each poll scored: raw and rounded offset, accepted or why not."""
    s = clock.clock_samples(Tables(spark, base_dir).clock_observations)
    return s.select("server", "symbol", "host_epoch", "raw", "offset", "status")


CLOCK_SAMPLES_BASE_SQL = """
WITH c AS (SELECT * REPLACE (CASE WHEN isfinite(tick_epoch) AND tick_epoch > 0 THEN tick_epoch END AS tick_epoch), tick_epoch AS given
  FROM clock_observations),
o AS (SELECT *,
    last_value(tick_epoch IGNORE NULLS) OVER w AS pt,
    last_value(CASE WHEN tick_epoch IS NOT NULL THEN host_epoch END IGNORE NULLS) OVER w AS ph
  FROM c WINDOW w AS (PARTITION BY server, symbol ORDER BY host_epoch, given NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, tick_epoch - host_epoch AS raw,
    round_even((tick_epoch - host_epoch) / 1800.0, 0) * 1800.0 AS off FROM o)
SELECT server, symbol, host_epoch, tick_epoch, raw, CAST(off AS BIGINT) AS "offset",
  CASE WHEN tick_epoch IS NULL THEN 'no_live_tick'
       WHEN NOT coalesce(tick_epoch <> pt, false)
            OR NOT (coalesce(isfinite(bid) AND bid > 0, false) OR coalesce(isfinite(ask) AND ask > 0, false)
                 OR coalesce(isfinite(last) AND last > 0, false))
         THEN 'not_advancing'
       WHEN raw - off > 5 OR raw - off < -(5 + least(greatest(coalesce(host_epoch - ph, 0), 0), 900))
         THEN 'unstable_offset'
       WHEN abs(off) > 50400 THEN 'implausible_offset'
       ELSE 'accepted' END AS status
FROM r
"""

CLOCK_SAMPLES_SQL = f"""
SELECT server, symbol, host_epoch, raw, "offset", status FROM ({CLOCK_SAMPLES_BASE_SQL})
"""


def clock_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clock-offset verdict per server."""
    samples = clock.clock_samples(Tables(spark, base_dir).clock_observations)
    return clock.clock_calibration(samples)


CLOCK_CALIBRATION_SQL = f"""
WITH s AS ({CLOCK_SAMPLES_BASE_SQL}),
k AS (SELECT server, symbol, tick_epoch, min("offset") AS off, max("offset") AS omax, max(host_epoch) AS h
      FROM s WHERE status = 'accepted' GROUP BY ALL),
a AS (SELECT server, count(*) AS n, count(DISTINCT off) AS noff, max(omax <> off) AS split,
        min(off) AS off, list_sort(list(DISTINCT symbol)) AS symbols, max(h) AS last_host_epoch
      FROM k GROUP BY server),
f AS (SELECT server, min(CASE status WHEN 'implausible_offset' THEN 0 WHEN 'unstable_offset' THEN 1
                                      WHEN 'not_advancing' THEN 2 WHEN 'no_live_tick' THEN 3 END) AS w
      FROM s WHERE status <> 'accepted' GROUP BY server),
v AS (SELECT DISTINCT server FROM s),
j AS (SELECT v.server, coalesce(a.n, 0) AS n, a.noff, a.split, a.off, a.symbols, a.last_host_epoch, f.w
      FROM v LEFT JOIN a ON v.server = a.server LEFT JOIN f ON v.server = f.server),
t AS (SELECT *, CASE WHEN noff > 1 OR coalesce(split, false) THEN 'offset_disagreement'
    WHEN n = 0 THEN CASE w WHEN 0 THEN 'implausible_offset' WHEN 1 THEN 'unstable_offset'
                           WHEN 2 THEN 'not_advancing' ELSE 'no_live_tick' END
    WHEN n < 2 THEN 'insufficient_agreement' ELSE 'calibrated' END AS status FROM j)
SELECT server, status, CASE WHEN status = 'calibrated' THEN off END AS "offset", n AS samples,
  coalesce(symbols, []) AS symbols, last_host_epoch
FROM t
"""


def normalize_tick_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server tick times corrected to UTC with each server's calibrated offset."""
    obs = Tables(spark, base_dir).clock_observations
    cal = clock.clock_calibration(clock.clock_samples(obs))
    return clock.normalize_tick_clock(obs, cal)


NORMALIZE_TICK_CLOCK_SQL = f"""
WITH c AS (SELECT server, "offset" FROM ({CLOCK_CALIBRATION_SQL}) WHERE status = 'calibrated'),
j AS (SELECT o.server, o.symbol, o.host_epoch, o.tick_epoch - c."offset" AS t, c."offset"
      FROM clock_observations o LEFT JOIN c ON o.server = c.server WHERE o.tick_epoch IS NOT NULL)
SELECT server, symbol, host_epoch,
  CASE WHEN "offset" IS NOT NULL AND t <= host_epoch + 120 THEN t END AS time_utc,
  CASE WHEN "offset" IS NOT NULL AND t <= host_epoch + 120 THEN "offset" END AS "offset",
  CASE WHEN "offset" IS NOT NULL AND t <= host_epoch + 120 THEN 'ok' ELSE 'uncalibrated' END AS status
FROM j
"""
