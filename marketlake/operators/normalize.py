"""Dataset validation and normalisation: required columns, UTC times, symbols.

Schemas are open: validation checks that the required columns of a dataset
kind are present, extra columns pass through. Times become UTC instants:
numbers are epoch seconds, or milliseconds for ``*_msc`` columns; text is read
as ISO (naive text is UTC) or as one of a few loose date forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import col, is_finite

#: Required columns of each dataset kind.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "rates": ["time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume"],
    "ticks": ["time", "bid", "ask", "last", "volume", "time_msc", "flags", "volume_real"],
    "orders": ["ticket", "time_setup", "type", "state", "symbol", "volume_current", "price_open"],
    "positions": ["ticket", "time", "type", "symbol", "volume", "price_open", "price_current", "profit"],
    "history_orders": ["ticket", "time_setup", "type", "state", "symbol", "volume_initial", "price_open"],
    "history_deals": ["ticket", "order", "time", "type", "entry", "symbol", "volume", "price", "profit"],
    "symbols": [
        "symbol", "time", "point", "digits", "trade_contract_size", "volume_min", "volume_max",
        "volume_step", "trade_tick_size", "trade_tick_value", "currency_profit",
    ],
}

#: Columns that hold times, per the exporters.
TIME_COLUMNS = ["time", "time_msc", "time_setup", "time_setup_msc", "time_done", "time_done_msc", "time_update"]

#: Loose date forms accepted as text, each optionally followed by a time of day.
LOOSE_PATTERNS = [
    "MMM d yyyy HH:mm:ss", "MMM d yyyy HH:mm", "MMM d yyyy", "MMM d, yyyy",
    "d MMM yyyy HH:mm:ss", "d MMM yyyy HH:mm", "d MMM yyyy",
    "yyyy/MM/dd HH:mm:ss", "yyyy/MM/dd HH:mm", "yyyy/MM/dd",
]


class SchemaError(ValueError):
    """A table lacks required columns of its dataset kind."""


def missing_columns(columns: Iterable[str], kind: str, extra_required: Sequence[str] = ()) -> list[str]:
    """Required columns of ``kind`` (plus ``extra_required``) absent from ``columns``, sorted."""
    if kind not in REQUIRED_COLUMNS:
        raise ValueError(f"unknown dataset kind {kind!r}")
    have = set(columns)
    return sorted((set(REQUIRED_COLUMNS[kind]) | set(extra_required)) - have)


def validate_schema(df: DataFrame, kind: str, extra_required: Sequence[str] = ()) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the missing columns in sorted order.

    A table without any column passes (nothing was exported).
    """
    if not df.columns:
        return df
    missing = missing_columns(df.columns, kind, extra_required)
    if missing:
        raise SchemaError(f"{kind} is missing required columns: {', '.join(missing)}")
    return df


def epoch_to_timestamp(c: Column, millis: bool = False) -> Column:
    """Epoch seconds (or milliseconds) to a UTC instant, truncated to microseconds.

    NULL, NaN and infinite numbers give NULL instead of failing the job.
    """
    scale = 1_000.0 if millis else 1_000_000.0
    micros = F.when(is_finite(c), c.cast("double") * F.lit(scale))
    return F.timestamp_micros(F.when(F.abs(micros) < F.lit(9.2e18), micros).cast("long"))


def to_utc_instant(c: Column, dtype: T.DataType, millis: bool = False) -> Column:
    """A time column of any stored type as a UTC instant; unparseable values become NULL."""
    if isinstance(dtype, (T.TimestampType,)):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.concat(c.cast("string"), F.lit("+00:00")).cast("timestamp")
    if isinstance(dtype, T.NumericType):
        return epoch_to_timestamp(c, millis)
    if isinstance(dtype, T.StringType):
        return parse_mixed_times(c)
    if isinstance(dtype, T.DateType):
        return F.concat(c.cast("string"), F.lit(" 00:00:00+00:00")).cast("timestamp")
    return F.lit(None).cast("timestamp")


def normalize_times(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Known time columns of ``df`` as UTC instants (``*_msc`` numbers are milliseconds)."""
    names = [c for c in (columns or TIME_COLUMNS) if c in df.columns]
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for name in names:
        out = out.withColumn(name, to_utc_instant(F.col(name), types[name], millis=name.endswith("_msc")))
    return out


def normalize_dataset(
    df: DataFrame,
    kind: str,
    symbol: str | None = None,
    timeframe: int | None = None,
    sort: bool = False,
) -> DataFrame:
    """Normalise one dataset: UTC times, stamped symbol/timeframe, validated columns.

    ``symbol`` (and for bars ``timeframe``) are added when the table lacks them.
    Rows are only sorted (by time, else ``time_msc``, then arrival) on request.
    """
    out = normalize_times(df)
    if symbol is not None and "symbol" not in out.columns:
        out = out.withColumn("symbol", F.lit(symbol))
    if kind == "rates" and timeframe is not None and "timeframe" not in out.columns:
        out = out.withColumn("timeframe", F.lit(int(timeframe)))
    validate_schema(out, kind)
    if sort:
        key = "time" if "time" in out.columns else "time_msc"
        extra = [c for c in ("_batch", "_seq") if c in out.columns]
        out = out.orderBy(key, *extra)
    return out


def parse_mixed_times(c: str | Column) -> Column:
    """Parse text that mixes epoch numbers, naive ISO, offset ISO and loose dates.

    - ``1704067200`` or ``1704067200.5``: epoch seconds;
    - ``2024-01-01 10:00:00`` / ``2024-01-01T10:00:00.123``: ISO, naive means UTC;
    - ``2024-01-01T10:00:00+03:00`` / ``...Z``: ISO with an offset;
    - ``Jan 1 2024``, ``1 Jan 2024``, ``2024/01/01``, each with an optional
      ``HH:MM[:SS]``: loose dates, UTC.

    Anything else gives NULL. The result does not depend on the session time zone.
    """
    s = F.trim(col(c))
    numeric = s.rlike(r"^[+-]?\d+(\.\d+)?$")
    as_epoch = epoch_to_timestamp(s.try_cast("double"))

    iso = s.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*(Z|[+-]\d{2}:?\d{2})?$")
    has_zone = s.rlike(r"(Z|[+-]\d{2}:?\d{2})$") & s.rlike(r"\d{2}:\d{2}")
    iso_text = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit(" 00:00:00"))).otherwise(
        F.regexp_replace(s, "T", " ")
    )
    as_iso = F.when(has_zone, iso_text).otherwise(F.concat(iso_text, F.lit("+00:00"))).try_cast("timestamp")

    # Loose forms are parsed as wall time in the session zone, then shifted so
    # that the same wall time is read as UTC.
    loose = F.coalesce(*[F.try_to_timestamp(s, F.lit(p)) for p in LOOSE_PATTERNS])
    as_loose = F.from_utc_timestamp(loose, F.current_timezone())
    return F.when(numeric, as_epoch).when(iso, as_iso).when(s.rlike(r"[A-Za-z/]"), as_loose)


def canonical_time_text(ts: Column) -> Column:
    """Canonical UTC text of an instant: ISO with ``+00:00``, microseconds only when non-zero."""
    whole = F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(whole, frac, F.lit("+00:00")))
