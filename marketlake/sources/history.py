"""Stored histories: one Parquet table a kind, partitioned by UTC day, kept at the last arrival per key.

A merge rewrites only the days that a delivery touches, with Spark's dynamic partition
overwrite: the new files replace the old ones when the whole job is done, so a failed
merge leaves the table as it was. A second table, ``series``, notes the newest time and
the number of rows of each series on the days written. It is written after the days, so
the cursors that follow from it never run ahead of the rows. Merging a delivery again changes nothing,
which also repairs a merge that ended between the two. One writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import is_account_event, utc_day
from marketlake.operators.dedup import keep_one
from marketlake.session import commit_text, list_dirs, path_exists

#: Rows of a day that one task takes in a merge.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Keys, day and series of a stored kind."""

    keys: tuple[str | Column, ...]
    time: Column
    series: Mapping[str, Column]
    #: The time that a series' cursor follows, where it isn't ``time``.
    newest: Column | None = None
    #: Whether a later arrival of a key may lie in another day.
    moves: bool = False
    sort: tuple[str, ...] = field(default=("symbol",))


def history_layout(kind: str) -> Layout:
    """How ``rates``, ``ticks``, ``history_orders`` or ``history_deals`` are stored."""
    symbol = F.nullif("symbol", F.lit(""))
    if kind == "rates":
        series = {"symbol": F.col("symbol"), "timeframe": F.col("timeframe")}
        return Layout(("symbol", "timeframe", "time"), F.col("time"), series, sort=("symbol", "timeframe", "time"))
    if kind == "ticks":  # a tick without milliseconds is known by its second
        second = F.when(F.col("time_msc").isNull(), F.col("time"))
        return Layout(("symbol", "time_msc", second), F.coalesce("time_msc", "time"), {"symbol": F.col("symbol")}, sort=("symbol", "time_msc"))
    if kind == "history_orders":
        done = F.coalesce("time_done", "time_setup")
        return Layout(("login", "ticket"), F.col("time_setup"), {"symbol": symbol}, done, moves=True, sort=("symbol", "time_setup"))
    if kind == "history_deals":
        series = {"login": F.col("login"), "symbol": symbol, "event": is_account_event("type")}
        return Layout(("login", "ticket"), F.col("time"), series, moves=True, sort=("symbol", "time"))
    raise ValueError(f"no history of {kind!r}")


def day_name(time: Column) -> Column:
    """The partition of a time: ``d2026-05-31``, or ``none``. The letter keeps it a text when read."""
    return F.coalesce(F.concat(F.lit("d"), utc_day(time).cast("string")), F.lit("none"))


def overwrite_parts(rows: DataFrame, path: str, part: str, emptied: Iterable[str] = ()) -> None:
    """Replace the partitions that ``rows`` have, and those ``emptied``, and leave all others.

    A partition can only be replaced by rows, so each one that may be left without any
    gets a row with ``_gone`` set, which :func:`read_parts` leaves out.
    """
    spark = rows.sparkSession
    gone = [(e, True) for e in emptied]
    rows = rows.withColumn("_gone", F.lit(False))
    if gone:
        kind = rows.schema[part].dataType.simpleString()
        rows = rows.unionByName(spark.createDataFrame(gone, f"{part} {kind}, _gone boolean"), allowMissingColumns=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of a table that :func:`overwrite_parts` wrote, with its partition column; None if there is none yet.

    A known ``schema`` (without ``_gone``) saves looking into the files.
    """
    if not any("=" in name for name in list_dirs(spark, path)):
        return None
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema.fields, T.StructField("_gone", T.BooleanType())]))
    return reader.parquet(path).where(~F.col("_gone")).drop("_gone")


class History:
    """The stored history of one kind in a folder."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.spark, self.kind, self.layout = spark, kind, history_layout(kind)
        self.path = path.rstrip("/")
        self._days, self._series = f"{self.path}/days", f"{self.path}/series"
        self._schema: T.StructType | None = None  # of what this object wrote last

    def rows(self) -> DataFrame | None:
        """All stored rows with their partition ``_day``, or None before the first merge."""
        return read_parts(self.spark, self._days, self._schema)

    def read(self) -> DataFrame | None:
        """All stored rows, or None before the first merge."""
        found = self.rows()
        return None if found is None else found.drop("_day")

    def cursors(self) -> DataFrame | None:
        """Newest time and number of rows with a time of each stored series."""
        if not path_exists(self.spark, f"{self._series}/_SUCCESS"):
            return None
        noted = self.spark.read.parquet(self._series)
        # The last note on a day counts; there are few days, however many series.
        last = noted.groupBy("_day").agg(F.max("noted").alias("noted"))
        days = noted.join(last, ["_day", "noted"], "left_semi").where("newest IS NOT NULL")
        return days.groupBy(*self.layout.series).agg(F.max("newest").alias("newest"), F.sum("rows").alias("rows"))

    def run_log(self) -> DataFrame:
        """One row for each merge or cleaning, failed ones too."""
        schema = "kind string, status string, started double, seconds double, rows_written bigint, days_written bigint, error string"
        return self.spark.read.schema(schema).json(f"{self.path}/runs")

    def _logged(self, work) -> dict:
        started = time.time()

        def log(**entry: object) -> None:
            line = {"kind": self.kind, "started": started, "seconds": round(time.time() - started, 3), **entry}
            commit_text(self.spark, f"{self.path}/runs/{uuid.uuid4().hex}.json", json.dumps(line))

        try:
            done = work()
        except Exception as failure:
            log(status="error", error=str(failure)[:2000])
            raise
        log(status="ok", **done)
        return done

    def merge(self, delivered: DataFrame) -> dict:
        """Merge a delivery, keeping the last arrival of each key; returns what was written."""
        return self._logged(lambda: self._merge(delivered))

    def _merge(self, delivered: DataFrame) -> dict:
        incoming = delivered.withColumn("_day", day_name(self.layout.time))
        tickets = {"first": F.min("ticket"), "last": F.max("ticket")} if self.layout.moves else {}
        by_day = incoming.groupBy("_day").agg(F.count("*").alias("n"), *(c.alias(n) for n, c in tickets.items()))
        ends = [F.min("first"), F.max("last")] if tickets else []
        days, most, *ends = by_day.agg(F.collect_set("_day"), F.max("n"), *ends).first()
        stored, left = self.rows(), []
        if not days:
            return {"rows_written": 0, "days_written": 0}
        if stored is not None:
            if self.layout.moves:
                # Tickets rise with time: the range lets Parquet statistics skip most other days.
                others = stored.where(~F.col("_day").isin(days) & (F.col("ticket").between(*ends) | F.col("ticket").isNull()))
                keys = incoming.select(*(F.col(k).alias(f"_{k}") for k in self.layout.keys)).distinct()
                same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.layout.keys))
                left = [r["_day"] for r in others.join(keys, same, "left_semi").select("_day").distinct().collect()]
            old = stored.where(F.col("_day").isin(days + left))
            if not self.layout.moves:
                most += old.groupBy("_day").count().agg(F.max("count")).first()[0] or 0
            incoming = old.unionByName(incoming, allowMissingColumns=True)
        if self.layout.moves:
            # A day may lose all its rows to later ones, whether the delivery names it or not.
            return self._replace(keep_one(incoming, self.layout.keys), days + left, [] if stored is None else days + left)
        return self._write(self._last_by_day(incoming, 1 + most // TASK_ROWS), days, [])

    def _last_by_day(self, rows: DataFrame, parts: int) -> DataFrame:
        """The last arrival of each key, for kinds whose keys stay in their day.

        Rows are dealt by day and, in ``parts`` parts, by hour. All rows of a key meet there,
        in the order of the files to write, so that they are moved and sorted only once.
        """
        part = F.coalesce(F.floor(F.hour(self.layout.time) * parts / 24), F.lit(0))
        dealt = rows.withColumn("_part", part).repartition("_day", "_part")
        return keep_one(dealt, ("_day", *self.layout.keys, "_part")).drop("_part")

    def _replace(self, rows: DataFrame, days: list[str], emptied: list[str]) -> dict:
        """Write whole days; each goes to one task, or more if it is large."""
        return self._write(rows.hint("rebalance", "_day"), days, emptied)

    def _write(self, dealt: DataFrame, days: list[str], emptied: list[str]) -> dict:
        """Write days as their rows are dealt over tasks, then what their series come to."""
        seen = Observation()
        counted = dealt.observe(seen, F.count(F.lit(1)).alias("rows"))
        # Sorted files keep row-group statistics tight.
        overwrite_parts(counted.sortWithinPartitions("_day", *self.layout.sort), self._days, "_day", emptied)
        self._schema = dealt.schema
        self._note_series(days)
        return {"rows_written": seen.get["rows"], "days_written": len(days)}

    def _note_series(self, days: list[str]) -> None:
        newest = self.layout.time if self.layout.newest is None else self.layout.newest
        written = self.rows().where(F.col("_day").isin(days)).select("_day", *(c.alias(n) for n, c in self.layout.series.items()), newest.alias("newest"))
        series = written.groupBy("_day", *self.layout.series).agg(F.max("newest").alias("newest"), F.count("newest").alias("rows"))
        # A day that has become empty is noted as well.
        noted = series.unionByName(self.spark.createDataFrame([(d,) for d in days], "_day string"), allowMissingColumns=True)
        noted.withColumn("noted", F.lit(time.time_ns())).hint("rebalance").write.mode("append").parquet(self._series)

    def load(self, rows: DataFrame) -> dict:
        """Store rows as they are, repeats included, in place of the same days."""
        placed = rows.withColumn("_day", day_name(self.layout.time))
        return self._logged(lambda: self._replace(placed, [r["_day"] for r in placed.select("_day").distinct().collect()], []))

    def clean(self, since: Column) -> dict:
        """Keep the last arrival of each key among the rows timed at or after ``since``.

        Other rows, and those without a time, stay as they are. Only days that hold a
        repeated key are written; a second run finds none.
        """
        return self._logged(lambda: self._clean(since))

    def _clean(self, since: Column) -> dict:
        stored = self.rows()
        nothing = {"rows_written": 0, "days_written": 0}
        if stored is None:
            return nothing
        scope = F.coalesce(self.layout.time >= since, F.lit(False))
        first = F.concat(F.lit("d"), F.date_format(since, "yyyy-MM-dd"))
        scoped = stored.where((F.col("_day") >= first) & (F.col("_day") != "none") & scope)  # whole days before are not read
        keys = [(F.col(k) if isinstance(k, str) else k).alias(f"_{i}") for i, k in enumerate(self.layout.keys)]
        repeated = scoped.groupBy(*keys).agg(F.count("*").alias("n"), F.collect_set("_day").alias("days")).where("n > 1")
        days = [r[0] for r in repeated.select(F.explode("days")).distinct().collect()]
        if not days:
            return nothing
        affected = stored.where(F.col("_day").isin(days))
        kept = keep_one(affected.where(scope), self.layout.keys).unionByName(affected.where(~scope))
        return self._replace(kept, days, days)
