"""Continuous history ingest with Structured Streaming.

Delivered files land in a folder; a file-stream source picks them up and every
micro-batch is merged into the keep-last history store (the same merge as the
batch ingest), so the final table equals a one-shot keep-last of everything
received. Late rows are merged, never dropped: no watermark is used, because a
revised row must replace the stored one however late it arrives.

Failure handling comes from the checkpoint: a micro-batch whose merge fails is
not committed, so its offsets are processed again on restart; the merge is
idempotent, so a replay after a partial merge gives the same table. Each
micro-batch also logs how many of its rows are older than the store's newest
time before the batch (rows behind the cursor) for backfill monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.normalize import validate_schema
from marketlake.sources.history import History


def _log_batch(store: History, batch: DataFrame, batch_id: int, log_path: str) -> None:
    time_col, cursors = store.layout.time, store.cursors()
    cursor = None if cursors is None else cursors.agg(F.max("newest")).first()[0]
    stats = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(time_col < F.lit(cursor), 1)).alias("behind_cursor")
        if cursor is not None else F.lit(0).cast("long").alias("behind_cursor"),
    ).select(F.lit(int(batch_id)).cast("long").alias("batch_id"), "rows", "behind_cursor")
    stats.write.mode("append").parquet(log_path)


def start_history_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    kind: str,
    store_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Start ingesting Parquet files arriving in ``source_dir`` into the store at ``store_path``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running, every ``trigger_seconds`` when given (larger
    micro-batches mean fewer, larger merges).
    """
    store = History(spark, store_path, kind)
    log_path = f"{store_path.rstrip('/')}/_ingest_log"
    # Each delivery may be a folder of part files; read every file below the landing folder.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    stream = reader.parquet(source_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.inputFiles()
        if files:  # the declared schema would make up a missing column as NULL
            validate_schema(spark.read.parquet(*files), kind)
        _log_batch(store, batch, batch_id, log_path)
        store.merge(batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{float(trigger_seconds)} seconds")
    return writer.start()


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_history(spark: SparkSession, store_path: str, kind: str) -> DataFrame | None:
    """The current table of a stream-fed store."""
    return History(spark, store_path, kind).read()
