"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c < F.lit(INF)) & (c > F.lit(-INF))


def finite_positive(c: str | Column) -> Column:
    """The value when it is a finite number above 0, else NULL.

    Spark treats NaN as larger than any number, so it is excluded explicitly.
    """
    c = col(c)
    return F.when(is_finite(c) & (c > 0), c)


def is_finite_positive(c: str | Column) -> Column:
    return F.coalesce(is_finite(c) & (col(c) > 0), F.lit(False))


def round_half_even(x: str | Column, digits: str | Column) -> Column:
    """Round ``x`` half-to-even at a per-row number of decimals.

    ``bround`` needs a literal scale, so the value is scaled, rounded with
    ``rint`` (half-to-even on the binary double) and scaled back.
    """
    scale = F.pow(F.lit(10.0), col(digits).cast("double"))
    return F.rint(col(x) * scale) / scale


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, newlines); ``trim`` keeps tabs."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def wildcard_match(c: str | Column, pattern: str) -> Column:
    """Whole-value, case-sensitive match where ``*`` is the only wildcard.

    Every other character, including ``.``, ``_`` and ``%``, matches itself.
    """
    parts = pattern.split("*")
    regex = "^" + ".*".join(r"\Q" + p + r"\E" if p else "" for p in parts) + "$"
    return col(c).rlike(regex)


def epoch_seconds(c: str | Column) -> Column:
    """Whole UTC seconds of a timestamp, NULL for NULL."""
    return F.unix_seconds(col(c).cast("timestamp"))



def not_empty(c: str | Column) -> Column:
    """True for a non-NULL, non-empty string."""
    c = col(c)
    return c.isNotNull() & (c != "")


def is_trade(type_col: str | Column = "type") -> Column:
    """Buy (0) or sell (1) deal; NULL type is not a trade."""
    return F.coalesce(col(type_col).isin(0, 1), F.lit(False))


def is_account_event(type_col: str | Column = "type") -> Column:
    """Cash event: any deal type other than buy or sell; a NULL type counts as one."""
    return F.coalesce(~col(type_col).isin(0, 1), F.lit(True))


def is_closing(entry_col: str | Column = "entry") -> Column:
    """Closing deal entries: out (1), reversal (2), close-by (3)."""
    return F.coalesce(col(entry_col).isin(1, 2, 3), F.lit(False))


def utc_text(value: str) -> str:
    """ISO text with an explicit UTC zone unless it already names one."""
    v = value.strip().replace("T", " ")
    if re.search(r"(Z|[+-]\d{2}:?\d{2})$", v):
        return v
    return v + "+00:00"


def ts_literal(value: str) -> Column:
    """A UTC timestamp literal from ISO text, whatever the session time zone."""
    return F.lit(utc_text(value)).cast("timestamp")



def utc_day(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def float_text(c: str | Column) -> Column:
    """A double as JSON number text in the common shortest-repr style.

    Plain notation for ``1e-4 <= |x| < 1e16`` (``13377513.33``, ``0.0001``,
    ``1000.0``), otherwise ``1e+16`` / ``1.5e-05`` notation. Spark's own text
    switches to exponents outside ``[1e-3, 1e7)``, so its exponent form is
    rewritten from the mantissa digits. NULL stays NULL.
    """
    x = col(c).cast("double")
    s = x.cast("string")
    has_exp = F.instr(s, "E") > 0
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    neg = F.startswith(mant, F.lit("-"))
    mabs = F.regexp_replace(mant, "^-", "")
    digits = F.regexp_replace(mabs, r"\.", "")
    trimmed_digits = F.regexp_replace(digits, "0+$", "")
    sig = F.when(trimmed_digits == "", F.lit("0")).otherwise(trimmed_digits)
    int_part = F.rpad(sig, exp + 1, "0")
    frac = F.substring(sig, exp + 2, 400)
    big_plain = F.concat(int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    small_plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), sig)
    plain = F.when(exp >= 0, big_plain).otherwise(small_plain)
    mant_short = F.regexp_replace(mabs, r"\.0$", "")
    sci = F.format_string("%se%+03d", mant_short, exp)
    body = F.when(~has_exp, mabs).when((exp >= -4) & (exp < 16), plain).otherwise(sci)
    return F.when(x.isNotNull(), F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body))


def json_text(c: str | Column) -> Column:
    """A string as a JSON string literal (quotes and backslashes escaped); NULL as ``null``."""
    v = col(c).cast("string")
    escaped = F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), '"', '\\\\"')
    return F.when(v.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))
