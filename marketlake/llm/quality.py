"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one measure of a text. The measures (lengths, symbols, stop words,
repeated lines and words) and the rules are built-in column expressions, so a scan
decides about each document without moving it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are what lies between spaces and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is was for with "
    "der die das und den von zu mit ist ein "
    "le la les de des et en un une que "
    "el los las y por con para una del se"
).split()


@dataclass(frozen=True)
class Threshold:
    """Texts pass if ``measure`` lies between ``low`` and ``high`` (None: no bound)."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Rejected whatever the other rules say.
BASE = (Threshold("n_words", low=50), Threshold("repeat_word_ratio", high=0.5))
RULES = (
    Threshold("mean_word_chars", low=2, high=15),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("dup_line_ratio", high=0.5),  # a short text may well say one of three lines twice
)


def _repeated_words(runs: Column) -> Column:
    """Words under runs of three (given by their hashes) that occur twice or more."""
    # Sorted with their places, equal runs are neighbours.
    ordered = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

    def places(ordered: Column) -> Column:
        run = ordered.getField("run")
        after = F.slice(run, F.lit(2), F.greatest(F.size(run), F.lit(1)))
        before = F.concat(F.array(F.lit(None).cast("long")), run)
        beside = F.arrays_zip(ordered.getField("at").alias("at"), run.alias("run"), before.alias("before"), after.alias("after"))
        return F.sort_array(F.transform(F.filter(beside, lambda r: (r.run == r.before) | (r.run == r.after)), lambda r: r.at))

    # Inside a lambda the sorted array is computed once, however often it is used.
    repeated = F.flatten(F.transform(F.array(ordered), places))
    # Runs overlap: each adds the words after the last one counted.
    return F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s.n + at + 3 - F.greatest(s.end, at)).alias("n"), (at + 3).alias("end")),
        lambda s: s.n,
    )


def measured(docs: DataFrame, text_col: str = "text", out_col: str = "measures") -> DataFrame:
    """Add a struct of the measures that rules can bound (all zero for a null text).

    Counts: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in runs of three
    that the text has twice or more), n_stop_words, n_lines (with a word). Ratios:
    mean_word_chars, symbol_ratio, stop_word_ratio, repeat_word_ratio (to words) and
    dup_line_ratio (to lines).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(
        "*", words.alias("_words"), lines.alias("_lines"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("_n_symbols")
    )
    n = F.size("_words")
    beside = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", F.lit(2), n).alias("b"), F.slice("_words", F.lit(3), n).alias("c"))
    runs = F.transform(F.slice(beside, F.lit(1), F.greatest(n - 2, F.lit(0))), lambda r: F.xxhash64(r.a, r.b, r.c))
    ordered = parts.withColumn("_runs", runs)
    repeats = F.when(F.size("_runs") == F.size(F.array_distinct("_runs")), 0).otherwise(_repeated_words(F.col("_runs")))
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_n_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeats,
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
    }
    # Plain columns between the steps: Spark computes a column once, but the fields of a
    # struct again at each use.
    counted = ordered.select(*docs.columns, *(c.cast("long").alias(f"_c_{name}") for name, c in counts.items()))

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"_c_{part}"), F.col(f"_c_{whole}")), F.lit(0.0))

    ratios = {
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
    }
    result = F.struct(*(F.col(f"_c_{name}").alias(name) for name in counts), *(c.alias(name) for name, c in ratios.items()))
    return counted.withColumn(out_col, result).drop(*(f"_c_{name}" for name in counts))


def fails(rules: tuple[Threshold, ...], measures: str = "measures") -> Column:
    """Whether a text breaks any of the rules."""
    bounds = [F.col(f"{measures}.{r.measure}") < r.low for r in rules if r.low is not None]
    bounds += [F.col(f"{measures}.{r.measure}") > r.high for r in rules if r.high is not None]
    return reduce(lambda a, b: a | b, bounds, F.lit(False))


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Threshold, ...] = RULES) -> DataFrame:
    """Add ``measures``, ``base_failed`` and ``kept`` (neither base nor other rules broken).

    Columns of these names are replaced. A null or blank text has no words and fails.
    """
    return measured(docs, text_col).withColumn("base_failed", fails(BASE)).withColumn("kept", ~F.col("base_failed") & ~fails(rules))
