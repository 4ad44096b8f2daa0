"""Bar and tick series: ranges, top-k windows, forming bars, gaps and the catalog.

A bar series is ``(symbol, timeframe)``. Stored bars may arrive several times
(redelivery, a re-fetched forming bar); for each series and bar time only the
last arrival counts. Windows partition by series: after that reduction a series
holds at most one row per bar time, so its size is bounded by span / interval,
not by how much data arrives. Tick windows that rank per symbol are top-k
windows, which Spark turns into a partial ``WindowGroupLimit`` before the
shuffle, so a symbol holding most ticks still sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import finite_positive, ts_literal
from marketlake.functions.timeframes import timeframe_name, timeframe_seconds
from marketlake.operators.dedup import keep_one, latest_by, top_k

SERIES = ("symbol", "timeframe")
BAR_COLUMNS = ["symbol", "timeframe", "time", "open", "high", "low", "close", "tick_volume"]


def tick_order(descending: bool) -> list[Column]:
    """Tick arrival order ``(time_msc, _batch, _seq)``, newest first when descending."""
    cols = [F.col("time_msc"), F.col("_batch"), F.col("_seq")]
    return [c.desc() if descending else c.asc() for c in cols]


def check_range(start: str, end: str) -> None:
    """Reject an inverted closed range."""
    if ts_key(start) > ts_key(end):
        raise ValueError(f"inverted range: {start} > {end}")


def ts_key(value: str) -> str:
    return value.replace("T", " ")


def bars(rates: DataFrame) -> DataFrame:
    """One row per series and bar time: the last arrival by ``(_batch, _seq)``."""
    return keep_one(rates, ["symbol", "timeframe", "time"], keep="last")


def _bar_position(desc: bool = True) -> Column:
    order = F.col("time").desc() if desc else F.col("time").asc()
    return F.row_number().over(Window.partitionBy(*SERIES).orderBy(order))


def _first_bars(rates: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` bars of each series by time, numbered from 1 in ``__rn``.

    Arrivals of later bar times are out before the shuffle: ``dense_rank`` counts
    times, so all arrivals of the first ``k`` times stay for the choice of the last one.
    """
    times = Window.partitionBy(*SERIES).orderBy(order)
    near = rates.withColumn("__time_no", F.dense_rank().over(times)).where(F.col("__time_no") <= k).drop("__time_no")
    return top_k(bars(near), SERIES, [order], k, rank_col="__rn")


def rates_range(
    rates: DataFrame, series: Sequence[tuple[str, int]], start: str, end: str
) -> DataFrame:
    """Stored bars of the given series with ``start <= time <= end``, repeats kept."""
    check_range(start, end)
    pick = F.lit(False)
    for symbol, tf in series:
        pick = pick | ((F.col("symbol") == symbol) & (F.col("timeframe") == tf))
    return rates.where(
        pick & (F.col("time") >= ts_literal(start)) & (F.col("time") <= ts_literal(end))
    )


def panel_series(rates: DataFrame, symbol: str, timeframe: int, start: str, end: str) -> DataFrame:
    """Close, spread and tick volume of one series over the half-open ``[start, end)``."""
    return rates.where(
        (F.col("symbol") == symbol)
        & (F.col("timeframe") == timeframe)
        & (F.col("time") >= ts_literal(start))
        & (F.col("time") < ts_literal(end))
    ).select(F.unix_seconds("time").alias("epoch"), "close", "spread", "tick_volume")


def rates_from(
    rates: DataFrame, date: str, count: int, direction: str = "forward"
) -> DataFrame:
    """``count`` bars per series anchored at ``date``.

    Forward takes the oldest bars at or after the date; backward the newest at
    or before it.
    """
    if direction == "forward":
        rows, order = rates.where(F.col("time") >= ts_literal(date)), F.col("time").asc()
    elif direction == "backward":
        rows, order = rates.where(F.col("time") <= ts_literal(date)), F.col("time").desc()
    else:
        raise ValueError(f"direction must be forward or backward, not {direction!r}")
    return _first_bars(rows, order, count).drop("__rn")


def latest_rates(rates: DataFrame, start_pos: int, count: int) -> DataFrame:
    """Bars at positions ``start_pos .. start_pos + count - 1`` from the newest (0).

    Position 0 is the newest bar, which may still be forming.
    """
    b = _first_bars(rates, F.col("time").desc(), start_pos + count)
    return b.where(F.col("__rn") > start_pos).withColumn(
        "position", (F.col("__rn") - 1).cast("int")
    ).drop("__rn")


def drop_forming_bar(rates: DataFrame) -> DataFrame:
    """Every bar except each series' newest, which may still be forming.

    No clock check is made; a series with a single bar time yields nothing.
    """
    return bars(rates).withColumn("__rn", _bar_position()).where("__rn > 1").drop("__rn")


def latest_closed_rates(rates: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` closed bars per series: positions 2 .. count + 1 from the newest."""
    b = _first_bars(rates, F.col("time").desc(), count + 1)
    return b.where(F.col("__rn") >= 2).drop("__rn")


class SeriesError(ValueError):
    """Requested series are missing, empty or listed twice."""


def load_rate_series(
    rates: DataFrame, targets: Sequence[tuple[str, int]] | None, count: int
) -> DataFrame:
    """The newest ``count`` bar times of each requested series, one row per time.

    Without ``targets`` every stored series is loaded.

    A target listed twice is rejected before any work; a target without rows
    fails the job (one small aggregate over the requested series).
    """
    if targets is None:
        return _first_bars(rates, F.col("time").desc(), count).drop("__rn")
    seen: set[tuple[str, int]] = set()
    dups = sorted({t for t in targets if t in seen or seen.add(t)})
    if dups:
        raise SeriesError(f"duplicate targets: {dups}")
    spark = rates.sparkSession
    wanted = spark.createDataFrame(list(targets), "symbol string, timeframe int")
    picked = rates.join(F.broadcast(wanted), list(SERIES), "left_semi")
    present = {
        (r["symbol"], r["timeframe"])
        for r in picked.select(*SERIES).distinct().collect()
    }
    missing = [t for t in targets if t not in present]
    if missing:
        raise SeriesError(f"missing or empty targets: {missing}")
    b = _first_bars(picked, F.col("time").desc(), count)
    return b.drop("__rn")


def rate_gaps(
    rates: DataFrame,
    min_gap_intervals: int = 1,
    seconds: Column | None = None,
) -> DataFrame:
    """Missing-bar gaps per series, with the first and last missing bar times.

    Over each series' distinct bar times in order, ``d`` is the whole seconds
    since the previous time and ``missing = max(ceil(d / g) - 1, 0)`` for the
    series' interval ``g``. Market closures are not known, so weekends count as
    gaps; off-grid bars can give ``gap_end < gap_start``. Series without a fixed
    interval (MN1, unknown codes) are left out; :func:`rate_gaps_all` checks them.
    """
    g = timeframe_seconds(F.col("timeframe")) if seconds is None else seconds
    times = (
        rates.where(F.col("time").isNotNull())
        .select("symbol", "timeframe", "time")
        .distinct()
        .withColumn("granularity_seconds", g)
        .where(F.col("granularity_seconds").isNotNull())
    )
    w = Window.partitionBy(*SERIES).orderBy("time")
    steps = times.withColumn("prev_time", F.lag("time").over(w)).where(F.col("prev_time").isNotNull())
    d = F.floor((F.unix_micros("time") - F.unix_micros("prev_time")) / F.lit(1_000_000))
    gs = F.col("granularity_seconds")
    missing = F.greatest(F.ceil(d / gs) - 1, F.lit(0)).cast("bigint")
    return (
        steps.withColumn("missing_intervals", missing)
        .where(F.col("missing_intervals") >= min_gap_intervals)
        .select(
            "symbol",
            "timeframe",
            "granularity_seconds",
            "prev_time",
            F.col("time").alias("next_time"),
            F.timestamp_micros(F.unix_micros("prev_time") + gs * 1_000_000).alias("gap_start"),
            F.timestamp_micros(F.unix_micros("time") - gs * 1_000_000).alias("gap_end"),
            "missing_intervals",
        )
    )


def rate_gaps_all(
    rates: DataFrame, exclude: Sequence[int] = (), min_gap_intervals: int = 1
) -> DataFrame:
    """Gap report over every stored series, each interval inferred from its timeframe.

    Series whose timeframe has no fixed interval (MN1, unknown codes) fail the
    job unless excluded.
    """
    kept = rates.where(~F.col("timeframe").isin(list(exclude))) if exclude else rates
    unknown = (
        kept.select("timeframe").distinct()
        .where(timeframe_seconds(F.col("timeframe")).isNull())
        .collect()
    )
    if unknown:
        codes = sorted(r["timeframe"] for r in unknown)
        raise ValueError(f"timeframes without a fixed interval: {codes}")
    gaps = rate_gaps(kept, min_gap_intervals)
    return gaps.select(
        "symbol", "timeframe", timeframe_name(F.col("timeframe")).alias("name"),
        "granularity_seconds", "prev_time", "gap_start", "gap_end", "missing_intervals",
    )


def series_catalog(rates: DataFrame) -> DataFrame:
    """Every stored series with its display name, bar count and time range.

    The name is ``rate_<symbol>__<tf>`` with the lower-case timeframe name, or
    ``rate_<symbol>__<symbol lower>_<tf>`` when the symbol has several
    timeframes. Symbols keep their case, so series are addressed by columns.
    """
    per_series = rates.groupBy(*SERIES).agg(
        F.count_distinct("time").alias("bars"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    n_tf = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    tf = F.lower(timeframe_name(F.col("timeframe")))
    name = F.when(
        n_tf == 1, F.concat(F.lit("rate_"), F.col("symbol"), F.lit("__"), tf)
    ).otherwise(
        F.concat(F.lit("rate_"), F.col("symbol"), F.lit("__"), F.lower(F.col("symbol")), F.lit("_"), tf)
    )
    return per_series.withColumn("name", name)


def resolve_timeframes(rates: DataFrame) -> DataFrame:
    """Each stored timeframe code with its name and interval seconds."""
    codes = rates.select("timeframe").distinct()
    return codes.select(
        "timeframe",
        timeframe_name(F.col("timeframe")).alias("name"),
        timeframe_seconds(F.col("timeframe")).alias("seconds"),
    )


def rate_targets(symbols: DataFrame, timeframes: Sequence[int]) -> DataFrame:
    """Requested symbols x timeframes with a row-major ordinal.

    Symbols are the distinct values in ascending binary order. The timeframes
    are a short literal list exploded per symbol, so no join is needed; the
    ordinal window runs over the distinct symbol list only.
    """
    n = len(timeframes)
    distinct = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    pos = F.row_number().over(Window.orderBy("symbol")) - 1
    tf_array = F.array(*[F.lit(int(t)) for t in timeframes])
    return (
        distinct.withColumn("__sp", pos)
        .select("symbol", "__sp", F.posexplode(tf_array).alias("__tp", "timeframe"))
        .select(
            "symbol",
            F.col("timeframe").cast("int").alias("timeframe"),
            (F.col("__sp") * n + F.col("__tp")).cast("int").alias("ordinal"),
        )
    )


# ---------------------------------------------------------------- ticks


def tick_class(cls: str, flags_mask: int | None = None) -> Column:
    """Tick class predicate: ALL, INFO (valid bid or ask) or TRADE (valid last).

    With ``flags_mask`` the class is instead any tick whose ``flags`` share a bit
    with the mask (2 bid, 4 ask, 8 last, 16 volume, 32 buy, 64 sell).
    """
    if flags_mask is not None:
        return F.coalesce(F.col("flags").bitwiseAND(int(flags_mask)) != 0, F.lit(False))
    key = cls.upper()
    if key == "ALL":
        return F.lit(True)
    if key == "INFO":
        return finite_positive("bid").isNotNull() | finite_positive("ask").isNotNull()
    if key == "TRADE":
        return finite_positive("last").isNotNull()
    raise ValueError(f"tick class must be ALL, INFO or TRADE, not {cls!r}")


def ticks_range(
    ticks: DataFrame,
    symbols: Sequence[str],
    start: str,
    end: str,
    cls: str = "ALL",
    flags_mask: int | None = None,
) -> DataFrame:
    """Ticks of the listed symbols with event time in ``[start, end]``, of one class.

    The event time is ``time_msc``, or ``time`` where that is NULL. The range is
    written without ``coalesce`` so both branches reach the Parquet scan as
    pushed filters.
    """
    check_range(start, end)
    lo, hi = ts_literal(start), ts_literal(end)
    in_range = ((F.col("time_msc") >= lo) & (F.col("time_msc") <= hi)) | (
        F.col("time_msc").isNull() & (F.col("time") >= lo) & (F.col("time") <= hi)
    )
    return ticks.where(F.col("symbol").isin(list(symbols)) & in_range & tick_class(cls, flags_mask))


def ticks_from(
    ticks: DataFrame, date: str, count: int, cls: str = "ALL", flags_mask: int | None = None
) -> DataFrame:
    """The first ``count`` ticks per symbol at or after ``date``, ranked from 1."""
    rows = ticks.where((F.col("time_msc") >= ts_literal(date)) & tick_class(cls, flags_mask))
    return top_k(rows, ["symbol"], tick_order(False), count).withColumn("rank", F.col("rank").cast("int"))


def recent_ticks(
    ticks: DataFrame,
    seconds: float,
    count: int = 10000,
    end: str | None = None,
    cls: str = "ALL",
    flags_mask: int | None = None,
) -> DataFrame:
    """The newest ``count`` ticks per symbol within ``seconds`` of its last tick.

    By default the window ends at each symbol's greatest ``time_msc`` (a
    per-symbol aggregate joined back; Spark broadcasts it at run time when it is
    small); with ``end`` every symbol's window ends there instead. ``count <= 0``
    keeps the whole window.
    """
    if not seconds > 0:
        raise ValueError("the window length must be positive")
    valid = ticks.where(F.col("time_msc").isNotNull() & tick_class(cls, flags_mask))
    span = F.make_dt_interval(secs=F.lit(float(seconds)))
    if end is not None:
        stop = ts_literal(end)
        window = valid.where((F.col("time_msc") <= stop) & (F.col("time_msc") >= stop - span))
    else:
        ends = valid.groupBy("symbol").agg(F.max("time_msc").alias("__end"))
        window = valid.join(ends, "symbol").where(F.col("time_msc") >= F.col("__end") - span).drop("__end")
    w = Window.partitionBy("symbol").orderBy(*tick_order(True))
    ranked = window.withColumn("rank", F.row_number().over(w).cast("int"))
    if count > 0:
        ranked = ranked.where(F.col("rank") <= count)
    return ranked


def latest_tick(ticks: DataFrame) -> DataFrame:
    """The last tick of every symbol by ``(time_msc, _batch, _seq)``; raw values."""
    return latest_by(ticks.where(F.col("time_msc").isNotNull()), ["symbol"], ["time_msc", "_batch", "_seq"])


def latest_book(book: DataFrame, capture_col: str = "captured_at") -> DataFrame:
    """Market depth rows of each symbol's latest capture only.

    ``rank() = 1`` keeps every row of the newest capture, whatever its depth.
    """
    w = Window.partitionBy("symbol").orderBy(F.col(capture_col).desc())
    return book.withColumn("__r", F.rank().over(w)).where("__r = 1").drop("__r")
