"""Jobs over bars that several accounts fetched, captured order books, and imported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import merge, normalize, series
from marketlake.sources.tables import Tables


def merge_account_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series as the account that fetched last has it."""
    return merge.merge_account_rates(Tables(spark, base_dir).account_rates, "fetch_rank")


def merge_closed_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 20 closed bars of every merged series; one without a closed bar has a row with an error."""
    return merge.merge_closed_rates(Tables(spark, base_dir).account_rates, 20, rank_col="fetch_rank", report_empty=True)


def latest_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price levels of each symbol's newest captured order book."""
    return series.latest_book(Tables(spark, base_dir).market_depth, "time_msc").distinct()


def parse_mixed_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times of imported deal files, written in many forms, as UTC instants (unreadable: null)."""
    files = Tables(spark, base_dir).history_files
    parsed = normalize.parse_mixed_times(F.col("time"))
    return files.select("file_id", "row_id", F.col("time").alias("text"), parsed.alias("time"))
