"""Stream jobs over the stored tables: deliveries are landed as files, then streamed.

The stored delivery log is laid out as files in a landing folder (one folder per
contiguous range of ingest batches). After each folder the stream is stopped; it
restarts from its checkpoint when the next one has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.ingest import delivery_ranges
from marketlake.session import new_work_dir
from marketlake.sources.tables import SCHEMAS, Tables, read_delivery
from marketlake.streaming.clock_state import clock_state, start_poll_stream
from marketlake.streaming.history_stream import read_history, run_to_completion, start_history_stream

#: Deliveries that the stored batches land in, oldest first.
LANDINGS = 4


def stream_with_restart(spark: SparkSession, delivered: DataFrame, kind: str) -> DataFrame:
    """The history after a stream that stops when it has merged a delivery, and starts again for the next.

    A delivery is merged as a whole, however many files it has: a merge rewrites the days
    it touches, so one for each file would write them over and over.
    """
    work = new_work_dir(spark, f"stream-{kind}")
    landing, store, ckpt = f"{work}/landing", f"{work}/store", f"{work}/checkpoint"
    bounds = delivered.agg(F.min("_batch"), F.max("_batch")).first()
    if bounds[0] is None:
        return delivered
    for i, (lo, hi) in enumerate(delivery_ranges((int(bounds[0]), int(bounds[1])), LANDINGS)):
        delivered.where(F.col("_batch").between(lo, hi)).write.parquet(f"{landing}/part{i:03d}")
        run_to_completion(start_history_stream(spark, landing, SCHEMAS[kind], kind, store, ckpt))
    return read_history(spark, store, kind).select(delivered.columns)


def stream_deal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal history fed by a stream of delivered files."""
    return stream_with_restart(spark, read_delivery(spark, base_dir, "history_deals"), "history_deals")


def stream_tick_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick history fed by a stream of delivered files."""
    return stream_with_restart(spark, read_delivery(spark, base_dir, "ticks"), "ticks")


def stream_clock_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clock verdicts from a stream with one restart; each half of the polls lands before a run."""
    polls = Tables(spark, base_dir).clock_observations
    work = new_work_dir(spark, "clock-stream")
    for half in (0, 1):  # dealt by content, so that many polls of the second half are late
        own = F.pmod(F.xxhash64("symbol", "host_epoch"), F.lit(2)) == half
        polls.where(own).write.parquet(f"{work}/landing/{half}")
        stream = spark.readStream.schema(SCHEMAS["clock_observations"]).option("recursiveFileLookup", "true").parquet(f"{work}/landing")
        start_poll_stream(stream, f"{work}/polls", f"{work}/checkpoint").awaitTermination()
    return clock_state(spark.read.schema(SCHEMAS["clock_observations"]).parquet(f"{work}/polls"))
