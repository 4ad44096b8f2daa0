"""File export: CSV with a header, JSON Lines with ISO times, or Parquet.

The format is an explicit choice when given, otherwise the path's extension
(``.csv``, ``.json``, ``.parquet``, ``.pq``, any case); anything else is an
error. Each export writes a folder of part files, one per task, so large tables
are written in parallel without passing through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.dedup import ARRIVAL, keep_one
from marketlake.operators.normalize import SchemaError
from marketlake.sources.history import overwrite_parts, read_parts

FORMATS = {"csv", "json", "parquet"}
EXTENSIONS = {".csv": "csv", ".json": "json", ".parquet": "parquet", ".pq": "parquet"}

#: ISO-8601 UTC times with microseconds and an offset, for text formats.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def detect_format(path: str, explicit: str | None = None) -> str:
    """The export format: ``explicit`` wins, else the extension; unknown is an error."""
    if explicit is not None:
        fmt = explicit.strip().lower()
        if fmt not in FORMATS:
            raise ValueError(f"unsupported export format {explicit!r}")
        return fmt
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext not in EXTENSIONS:
        raise ValueError(f"cannot tell the export format of {path!r}; use .csv, .json, .parquet or .pq")
    return EXTENSIONS[ext]


def export_frame(df: DataFrame, path: str, fmt: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` in the detected format; returns the format used.

    JSON writes NULL fields as ``null`` (not omitted) and times as ISO text in UTC.
    """
    kind = detect_format(path, fmt)
    writer = df.write.mode(mode).option("timestampFormat", ISO_TIMESTAMP)
    if kind == "csv":
        writer.option("header", "true").csv(path)
    elif kind == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)
    return kind


def read_export(spark: SparkSession, path: str, schema: str, fmt: str | None = None) -> DataFrame:
    """Read an export back with its declared schema."""
    kind = detect_format(path, fmt)
    reader = spark.read.schema(schema).option("timestampFormat", ISO_TIMESTAMP)
    if kind == "csv":
        return reader.option("header", "true").csv(path)
    if kind == "json":
        return reader.json(path)
    return reader.parquet(path)


#: Write modes by the names the collection tools use.
WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_table(
    df: DataFrame,
    path: str,
    if_exists: str = "fail",
    partition_by: list[str] | None = None,
) -> bool:
    """Write a Parquet table: ``append``, ``replace`` or ``fail`` if it exists.

    A frame without columns is skipped (returns False). See :func:`write_keyed_table` for
    a table that keeps the last row of each key.
    """
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}, not {if_exists!r}")
    if not df.columns:
        return False
    writer = df.write.mode(WRITE_MODES[if_exists])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_keyed_table(df: DataFrame, path: str, keys: Sequence[str], if_exists: str = "fail", order: Sequence[str] = ARRIVAL) -> int:
    """Write an export to a table with one row per key; returns the export's number, from 1.

    Each export is a partition ``export``. The last row of a key counts: that of the later
    export and, within one, the greatest by ``order``. ``append`` rewrites only earlier
    exports that lose rows, ``replace`` leaves only the new rows, ``fail`` raises if the
    table exists. All partitions change together once everything is written, so a failed
    write leaves the table as it was. Missing key columns are an error.
    """
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}, not {if_exists!r}")
    missing = sorted({*keys, *order} - set(df.columns))
    if missing:
        raise SchemaError(f"the export is missing columns: {', '.join(missing)}")
    stored = read_parts(df.sparkSession, path)
    if stored is not None and if_exists == "fail":
        raise FileExistsError(f"{path} already exists")
    numbers = [] if stored is None else [r[0] for r in df.sparkSession.read.parquet(path).select("export").distinct().collect()]
    number = max(numbers, default=0) + 1
    rows = keep_one(df, keys, order=order).withColumn("export", F.lit(number))
    emptied = numbers
    if stored is not None and if_exists == "append":
        new = df.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
        emptied = [r[0] for r in stored.join(new, same, "left_semi").select("export").distinct().collect()]
        rows = stored.where(F.col("export").isin(emptied)).join(new, same, "left_anti").unionByName(rows, allowMissingColumns=True)
    overwrite_parts(rows, path, "export", emptied)
    return number
