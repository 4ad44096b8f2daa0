"""Bar timeframes: names, numeric codes and interval lengths.

Codes follow the terminal's scheme: minute frames use the minute count, hour
frames ``16384 + hours``, D1 16408, W1 32769 and MN1 49153. MN1 has no fixed
length, so its interval is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Supported timeframe names, in the terminal's order.
TIMEFRAME_NAMES = [
    "M1", "M2", "M3", "M4", "M5", "M6", "M10", "M12", "M15", "M20", "M30",
    "H1", "H2", "H3", "H4", "H6", "H8", "H12", "D1", "W1", "MN1",
]


def _code_and_seconds(name: str) -> tuple[int, int | None]:
    if name == "MN1":
        return 49153, None
    if name == "W1":
        return 32769, 604800
    if name == "D1":
        return 16408, 86400
    n = int(name[1:])
    if name[0] == "H":
        return 16384 + n, 3600 * n
    return n, 60 * n


#: (name, code, seconds) for every supported timeframe.
TIMEFRAMES: list[tuple[str, int, int | None]] = [
    (name, *_code_and_seconds(name)) for name in TIMEFRAME_NAMES
]

CODE_BY_NAME = {name: code for name, code, _ in TIMEFRAMES}
NAME_BY_CODE = {code: name for name, code, _ in TIMEFRAMES}
SECONDS_BY_CODE = {code: sec for _, code, sec in TIMEFRAMES}


def parse_timeframe(value: str | int) -> int:
    """Timeframe code from a name (any case) or a known code; unknown values raise."""
    if isinstance(value, str):
        key = value.strip().upper()
        if key in CODE_BY_NAME:
            return CODE_BY_NAME[key]
        if key.isdigit() and int(key) in NAME_BY_CODE:
            return int(key)
        raise ValueError(f"unknown timeframe: {value!r}")
    if int(value) in NAME_BY_CODE:
        return int(value)
    raise ValueError(f"unknown timeframe code: {value!r}")


def timeframe_name(code: Column) -> Column:
    """Name of a code column; an unknown code is named by its digits."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, c, _ in TIMEFRAMES:
        expr = expr.when(code == c, F.lit(name))
    return expr.otherwise(code.cast("string"))


def timeframe_seconds(code: Column) -> Column:
    """Interval seconds of a code column; NULL for MN1 and unknown codes."""
    expr = F.when(F.lit(False), F.lit(None).cast("bigint"))
    for _, c, sec in TIMEFRAMES:
        if sec is not None:
            expr = expr.when(code == c, F.lit(sec).cast("bigint"))
    return expr.otherwise(F.lit(None).cast("bigint"))


def timeframe_table(spark: SparkSession) -> DataFrame:
    """The 21-row timeframe dimension: name, timeframe (code), seconds, ordinal."""
    rows = [(name, code, sec, i) for i, (name, code, sec) in enumerate(TIMEFRAMES)]
    return spark.createDataFrame(
        rows, "name string, timeframe int, seconds bigint, ordinal int"
    )


def infer_series_seconds(series_name: Column) -> Column:
    """Interval seconds read from a series name ending in ``__<tf>`` or ``_<tf>``."""
    tf = F.upper(F.regexp_extract(series_name, r"_([A-Za-z]{1,2}[0-9]{1,2})$", 1))
    expr = F.when(F.lit(False), F.lit(None).cast("bigint"))
    for name, _, sec in TIMEFRAMES:
        if sec is not None:
            expr = expr.when(tf == name, F.lit(sec).cast("bigint"))
    return expr.otherwise(F.lit(None).cast("bigint"))
