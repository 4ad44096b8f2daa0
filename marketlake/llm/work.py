"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import new_work_dir


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The table outlives lost executors, is computed once however often it is used,
    and frees the shuffle files behind it: a collection on Spark's side lets its
    cleaner remove them before the next step needs the space.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression=compression)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
