"""Dataset jobs: schema checks, time normalisation, exports and report publishing.

Each job takes a session and the folder holding the stored tables. Jobs that
write use a new folder under the session's checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import normalize
from marketlake.operators.normalize import epoch_to_timestamp
from marketlake.session import new_work_dir, table_path
from marketlake.sources import files
from marketlake.sources.tables import SCHEMAS, Tables, scan_dataset

DEAL_COLUMNS = [
    "ticket", "order", "time", "type", "entry", "symbol", "volume", "price", "profit",
    "position_id", "login", "_batch", "_seq",
]


def normalize_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported deals read with their declared schema, validated and normalised."""
    deals = scan_dataset(spark, table_path(base_dir, "history_deals"), "history_deals")
    return deals.select(*DEAL_COLUMNS)


NORMALIZE_DATASET_SQL = """
SELECT ticket, "order", time, type, entry, symbol, volume, price, profit, position_id, login, _batch, _seq
FROM history_deals
"""

#: Stored tables and the dataset kind each must satisfy.
TABLE_KINDS = {
    "rates": "rates",
    "ticks": "ticks",
    "history_deals": "history_deals",
    "history_orders": "history_orders",
    "positions": "positions",
    "symbols": "symbols",
}


def validate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns that each stored table lacks; only the files' schemas are read."""
    rows = []
    for table, kind in TABLE_KINDS.items():
        missing = normalize.missing_columns(spark.read.parquet(table_path(base_dir, table)).columns, kind)
        rows.append((table, missing, not missing))
    return spark.createDataFrame(rows, "table_name string, missing array<string>, valid boolean")


def normalize_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch-second columns of runs and clock polls as UTC instants."""
    t = Tables(spark, base_dir)
    runs = t.snapshot_runs.select(
        F.lit("snapshot_runs").alias("source"),
        "run_id",
        epoch_to_timestamp(F.col("observed_at")).alias("time"),
        F.lit(None).cast("timestamp").alias("tick_time"),
    )
    polls = t.clock_observations.select(
        F.lit("clock_observations").alias("source"),
        F.lit(None).cast("bigint").alias("run_id"),
        epoch_to_timestamp(F.col("host_epoch")).alias("time"),
        epoch_to_timestamp(F.col("tick_epoch")).alias("tick_time"),
    )
    return runs.unionByName(polls)


NORMALIZE_TIMES_SQL = """
SELECT 'snapshot_runs' AS source, run_id, make_timestamp(observed_at * 1000000) AS time,
  CAST(NULL AS TIMESTAMP) AS tick_time FROM snapshot_runs
UNION ALL
SELECT 'clock_observations', NULL,
  CASE WHEN isfinite(host_epoch) THEN make_timestamp(CAST(trunc(host_epoch * 1000000.0) AS BIGINT)) END,
  CASE WHEN isfinite(tick_epoch) THEN make_timestamp(CAST(trunc(tick_epoch * 1000000.0) AS BIGINT)) END
FROM clock_observations
"""


def export_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deal history exported as JSON Lines (chosen by extension) and read back."""
    deals = Tables(spark, base_dir).history_deals
    path = new_work_dir(spark, "export") + "/history_deals.json"
    files.export_frame(deals, path)
    return files.read_export(spark, path, SCHEMAS["history_deals"])


EXPORT_DEALS_SQL = "SELECT * FROM history_deals"


def publish_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All report tables materialised as one versioned copy; returns its catalog."""
    from marketlake.operators import publish

    target = new_work_dir(spark, "reports")
    return publish.publish_reports(spark, Tables(spark, base_dir), target)
