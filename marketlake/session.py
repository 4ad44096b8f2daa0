"""Spark session settings for market-data jobs.

Every job in this package runs on an existing ``SparkSession``; this module only
collects the settings the jobs assume (UTC session zone, adaptive execution with
skew-join splitting) and the shared folder used to cut lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. The session zone must be UTC: all times in the
#: store are UTC instants and epoch conversions assume it.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # A few hundred day folders are listed sooner than a job for it has started.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "marketlake",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster the master and shuffle partitions come from the launcher; this
    helper is meant for local runs and tests. The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job work folders.

    It is ``spark.checkpoint.dir`` when the session names one. Otherwise the
    session's warehouse folder is used, which on a cluster is the shared table
    location, never a machine-local temporary folder. Reliable RDD checkpoints
    are pointed at the same place when the context has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_marketlake_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set.

    Local runs and tests pass a fresh scratch folder as ``fallback``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one Parquet file or directory per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty if it does not exist)."""
    if not path_exists(spark, path):
        return []
    hadoop_path, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isFile()]


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file (metadata, not data)."""
    hadoop_path, fs = _fs(spark, path)
    stream = fs.open(hadoop_path)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small text file at ``path``: written under a temporary name, then renamed.

    Fails if ``path`` already exists, so two writers cannot both commit it.
    """
    hadoop_path, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    # A leading dot hides the temporary file from Spark's file sources.
    parent, _, name = path.rstrip("/").rpartition("/")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{parent}/.{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hadoop_path) or not fs.rename(tmp, hadoop_path):
        raise FileExistsError(f"{path} already exists")
