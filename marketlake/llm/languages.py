"""The language of web pages, by Bayesian fusion of what speaks for each one.

Letters of the visible text, the language that the markup declares, the ending of the
host name, and the languages of the host's other pages each give a likelihood or a
prior. All but the first are learned from the pages themselves, by grouped sums of
what the text alone says; a host with few pages leans on its domain, and that on all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.work import stored

#: Runs of three letters are counted in so many buckets.
BUCKETS = 1 << 16
#: Runs that a text counts for at most; neighbouring runs say much the same.
MOST_RUNS = 100
#: Pages that the wider prior counts for.
WEIGHT = 5.0


def _buckets(text: str) -> np.ndarray:
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    runs = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1]) * np.uint64(0x85EBCA77) + points[2:]
    return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def letter_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each bucket in each of them.

    Fitted on at most ``most`` different texts of each language, those with the smallest
    hashes. Counts of hashes by their leading bits tell which texts can be among them, so
    only those are moved. Size and time follow the number of languages, not the table.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.withColumn("hash", F.xxhash64("text")).withColumn("range", F.shiftright("hash", 48))
    counts = rows.groupBy("lang", "range").agg(F.count_distinct("hash").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    limits = counts.withColumn("before", before).where(F.coalesce("before", F.lit(0)) < most).groupBy("lang").agg(F.max("range").alias("limit"))
    # One row for each language; the model itself holds far more of each.
    near = rows.join(F.broadcast(limits), "lang").where("range <= limit").groupBy("lang", "hash").agg(F.min("text").alias("text"))
    rows = near.withColumn("no", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("no") <= most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                totals[lang] = totals.get(lang, 0) + np.bincount(_buckets(text), minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "at", "n"])

    counts = rows.select("text", "lang").mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(langs, counts["lang"]), counts["at"].to_numpy(np.int64)), counts["n"].to_numpy(float))
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments, tags and character names."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(text, r"&#?\w+;", " ")


def page_languages(
    pages: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The most likely language of each page: id_col, lang, probability, declared.

    ``declared`` is the main language that the markup names (null: none). A page without
    text, address or markup is judged by what it has; if it has nothing, by all pages.
    Repeated rows are returned as often. Without a language in the model, lang is null.
    Other columns of ``pages`` are not returned.
    """
    langs, table = model
    n = len(langs)
    by_bucket = np.ascontiguousarray(table.T)

    @F.pandas_udf("array<double>")
    def from_letters(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for text in batch:
                runs = _buckets(text) if text and text.strip() else []
                score = by_bucket[runs].sum(axis=0) * min(1, MOST_RUNS / len(runs)) if len(runs) else np.zeros(n)
                share = np.exp(score - score.max(initial=-np.inf)) if n else score
                out.append(share / share.sum() if n else share)
            yield pd.Series(out)

    html = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    seen = pages.select(
        F.col(id_col).alias("id"), from_letters(visible_text(html)).alias("letters"), declared.alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )
    seen = stored(seen, "pages")
    sums = F.array(*(F.sum(F.col("letters")[i]) for i in range(n))) if n else F.array().cast("array<double>")
    every = seen.agg(sums.alias("s")).first().s or []
    total = sum(x or 0.0 for x in every)
    overall = F.array(*(F.lit(((x or 0.0) + 1) / (total + n)) for x in every)).cast("array<double>")

    def smoothed(own: Column, wider: Column) -> Column:
        """Shares of each language in ``own`` sums, with ``wider`` shares as WEIGHT more pages."""
        whole = F.aggregate(own, F.lit(WEIGHT).cast("double"), lambda a, x: a + x)
        return F.transform(F.array(whole), lambda w: F.zip_with(own, wider, lambda x, y: (x + y * WEIGHT) / w))[0]

    judged = seen
    for name in ("declared", "suffix", "domain", "host"):
        groups = seen.groupBy(name).agg(sums.alias(f"by_{name}")).withColumnRenamed(name, f"_{name}")
        judged = judged.join(groups, judged[name] == groups[f"_{name}"])
        # Without the page itself, which its letters speak for already.
        judged = judged.withColumn(f"by_{name}", F.zip_with(f"by_{name}", "letters", lambda a, x: F.greatest(a - x, F.lit(0.0))))
    prior = smoothed(F.col("by_host"), smoothed(F.col("by_domain"), overall))
    judged = judged.select("id", "letters", "declared", prior.alias("prior"), *(smoothed(F.col(f"by_{c}"), overall).alias(c + "_share") for c in ("declared", "suffix")))
    # A share among pages that look alike in one respect, over that among all, is a likelihood.
    score = F.transform(
        F.arrays_zip("letters", "prior", "declared_share", "suffix_share", overall.alias("overall")),
        lambda r: F.greatest(r.letters, F.lit(1e-30)) * r.prior * r.declared_share * r.suffix_share / (r.overall * r.overall),
    )
    scored = judged.select("id", "declared", score.alias("score"))
    best = F.array_position("score", F.array_max("score")).cast("int")
    names = F.array(*(F.lit(x) for x in langs)).cast("array<string>")
    return scored.select(
        F.col("id").alias(id_col),
        F.try_element_at(names, best).alias("lang"),
        (F.array_max("score") / F.aggregate("score", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )
