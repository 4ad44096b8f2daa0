"""Publishing report tables as one consistent, versioned copy.

Dashboards read published tables rather than the live store. Every report is
written under ``<target>/v=<n>/<report>``; the catalog, written last, names the
version. Readers take the newest catalog, so they see a complete set of
reports or the previous one, never a mix. Earlier versions are left in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import reports, snapshots
from marketlake.operators.reports import epoch_view


def report_builders(t) -> dict[str, Callable[[], DataFrame]]:
    """The report tables, each built lazily from the stored tables accessor ``t``."""
    def deals() -> DataFrame:
        return t.history_deals

    def latest() -> DataFrame:
        return reports.latest_deals(t.history_deals)

    return {
        "epoch_rates": lambda: epoch_view(t.rates),
        "epoch_ticks": lambda: epoch_view(t.ticks),
        "epoch_history_deals": lambda: epoch_view(deals()),
        "epoch_history_orders": lambda: epoch_view(t.history_orders, "time_setup"),
        "trade_deals": lambda: reports.trade_deals(deals()),
        "cash_events": lambda: reports.cash_events(deals()),
        "realized_pnl": lambda: reports.realized_pnl(latest()),
        "symbol_pnl": lambda: reports.symbol_pnl(deals()),
        "trade_stats": lambda: reports.trade_stats(latest()),
        "positions_reconstructed": lambda: reports.positions_reconstructed(latest()),
        "account_snapshots": lambda: snapshots.snapshot_view(t.account_snapshots, t.snapshot_runs),
        "position_snapshots": lambda: snapshots.snapshot_view(t.position_snapshots, t.snapshot_runs),
        "latest_account_state": lambda: snapshots.latest_account_state(t.snapshot_runs, t.account_snapshots),
    }


def publish_reports(spark: SparkSession, t, target: str, version: int = 1) -> DataFrame:
    """Write every report under ``target/v=<version>`` and the catalog last.

    Returns the catalog read back: report, path, rows.
    """
    root = f"{target.rstrip('/')}/v={version}"
    source = getattr(t, "base_dir", None)
    if source is not None and root.startswith(source.rstrip("/") + "/"):
        raise ValueError("the publish target must differ from the source")
    for name, build in report_builders(t).items():
        build().write.mode("errorifexists").parquet(f"{root}/{name}")
    names = list(report_builders(t))
    counts = None
    for name in names:
        part = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(f"{root}/{name}").alias("path"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_catalog")
    return spark.read.parquet(f"{root}/_catalog")
