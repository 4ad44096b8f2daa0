"""Continuous clock calibration from a stream of server-tick polls.

A stream only adds polls to a table. Verdicts are computed from that table with the
column code of the batch calibration, so a late poll counts like any other and the
result does not depend on how the stream was cut. Polls of a server that follow each
other within seconds form a burst. Bursts, one small row each, are then followed in
order, because whether a burst may change the offset depends on the one in force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.clock import RESIDUAL_TOLERANCE, ROUNDING_SECONDS, clock_calibration, clock_samples

#: Most of a tick's age that can explain a reading: past it, the next offset explains it as well.
MOST_TICK_AGE = ROUNDING_SECONDS - RESIDUAL_TOLERANCE

_STATES = pa.schema(
    [("server", pa.string()), ("burst_start", pa.float64()), ("burst_end", pa.float64()),
     ("status", pa.string()), ("action", pa.string()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class ClockRule:
    """When an offset expires, is checked again, and when a failed calibration is retried (seconds)."""

    max_age_seconds: float = 6 * 3600.0
    recheck_seconds: float = 300.0
    retry_seconds: float = 30.0


@dataclass
class _Clock:
    """What is known of one server's clock after a burst."""

    offset: int | None = None
    since: float = float("-inf")
    checked: float = float("-inf")
    doubts: dict[str, int] = field(default_factory=dict)  #: symbol to the other offset it showed last

    def follow(self, burst: dict, rule: ClockRule) -> str:
        """Take in a burst; returns what it did to the offset."""
        now = burst["burst_end"]
        if self.offset is not None and now - self.since > rule.max_age_seconds:
            self.offset, self.checked = None, float("-inf")
        if self.offset is None:
            if now - self.checked < rule.retry_seconds:
                return "waiting"
            return self._calibrate(burst)
        if now - self.checked < rule.recheck_seconds:
            return "kept"
        first = {}
        for reading in burst["readings"]:
            first.setdefault(reading["symbol"], reading)
        self.doubts = {symbol: other for symbol, other in self.doubts.items() if symbol in first}
        if not first:
            return "kept"
        self.checked = now
        verdicts = {self._judge(reading) for reading in first.values()}
        if "refuted" in verdicts:
            return self._calibrate(burst)
        return "confirmed" if "confirmed" in verdicts else "forgiven"

    def _calibrate(self, burst: dict) -> str:
        self.offset, self.since, self.checked, self.doubts = burst["offset"], burst["burst_end"], burst["burst_end"], {}
        return "failed" if self.offset is None else "calibrated"

    def _judge(self, reading: dict) -> str:
        """Whether a symbol's new tick fits the offset; a late tick is forgiven once."""
        symbol, other = reading["symbol"], reading["offset"] if reading["accepted"] else None
        before = self.doubts.pop(symbol, None)
        if other == self.offset:
            return "confirmed"
        age = reading["pause"] + max(self.offset - reading["raw_before"], 0.0)
        oldest = self.offset - min(age, MOST_TICK_AGE) - RESIDUAL_TOLERANCE
        if not oldest <= reading["raw"] <= self.offset + RESIDUAL_TOLERANCE or (other is not None and other == before):
            return "refuted"
        if other is not None:
            self.doubts[symbol] = other
        return "forgiven"


def _follow_bursts(batches: Iterator[pa.RecordBatch], rule: ClockRule) -> Iterator[pa.RecordBatch]:
    """The clock state after each burst; bursts come sorted by server and time."""
    server, clock = None, _Clock()
    for batch in batches:
        states = []
        for burst in batch.to_pylist():
            if burst["server"] != server:
                server, clock = burst["server"], _Clock()
            action = clock.follow(burst, rule)
            states.append(burst | {"action": action, "offset": clock.offset})
        yield pa.RecordBatch.from_pylist(states, schema=_STATES)


def clock_state(
    polls: DataFrame, burst_gap_seconds: float = 10.0, min_agreeing_samples: int = 2, rule: ClockRule = ClockRule()
) -> DataFrame:
    """The verdict of each burst of polls and the clock offset in force after it.

    Returns server, burst_start, burst_end (host epoch seconds), status (of the burst alone,
    see :func:`marketlake.operators.clock.clock_calibration`), action and offset.

    Without an offset in force, a burst sets it if its samples agree (``calibrated``, else
    ``failed``); after a failure, bursts are passed over for a while (``waiting``). An offset
    in force is left alone for some minutes (``kept``), then the first new tick of each symbol
    is held against it. One that fits makes it ``confirmed``. One that does not may be a late
    tick: it is ``forgiven`` if its age can explain it, unless the symbol showed the same other
    offset at the check before. Any other tick refutes the offset, whatever other symbols show,
    and the burst calibrates anew. Polls without a host time are left out.
    """
    samples = clock_samples(polls.where(F.col("host_epoch").isNotNull()))
    in_time = Window.partitionBy("server").orderBy("host_epoch")
    pause = F.col("host_epoch") - F.lag("host_epoch").over(in_time)
    begins = F.when(F.coalesce(pause <= burst_gap_seconds, F.lit(False)), None).otherwise(F.col("host_epoch"))
    samples = samples.withColumn("__begins", begins)
    samples = samples.withColumn("burst_start", F.last("__begins", ignorenulls=True).over(in_time))
    earlier = Window.partitionBy("server", "symbol").orderBy("host_epoch", "tick_epoch").rowsBetween(Window.unboundedPreceding, -1)
    tick = F.when(F.col("raw").isNotNull(), F.struct("raw", "host_epoch"))
    samples = samples.withColumn("__before", F.last(tick, ignorenulls=True).over(earlier))
    reading = F.struct(
        "host_epoch", "symbol", "raw", "offset", (F.col("status") == "accepted").alias("accepted"),
        F.col("__before.raw").alias("raw_before"), (F.col("host_epoch") - F.col("__before.host_epoch")).alias("pause"),
    )
    advancing = ~F.col("status").isin("no_live_tick", "not_advancing")
    bursts = samples.groupBy("server", "burst_start").agg(
        F.max("host_epoch").alias("burst_end"), F.sort_array(F.collect_list(F.when(advancing, reading))).alias("readings")
    )
    verdicts = clock_calibration(samples, min_agreeing_samples, by=("server", "burst_start")).select("server", "burst_start", "status", "offset")
    bursts = bursts.join(verdicts, ["server", "burst_start"]).repartition("server").sortWithinPartitions("server", "burst_start")
    return bursts.mapInArrow(
        lambda batches: _follow_bursts(batches, rule),
        "server string, burst_start double, burst_end double, status string, action string, offset long",
    )


def start_poll_stream(polls: DataFrame, path: str, checkpoint: str, **trigger: object) -> StreamingQuery:
    """Add a stream of polls to the table at ``path``; a batch that is run again replaces itself."""

    def add(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/delivery={number}")

    return polls.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
