"""Passages that a collection repeats from text to text are cut out, by whole words.

Windows that repeat at one length alone are extended to twice that length, level
by level, up to the length of a passage (:mod:`marketlake.llm.repeats`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.repeats import WindowRule, covered, windows_by_text


def _word_symbols(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word; bytes.split() parts at space and the controls 9 to 13."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64)


def _words_between(data: bytes, start: int, end: int) -> bytes:
    symbols = _word_symbols(data)
    return (symbols if end < 0 else symbols[start:end]).tobytes()


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``words`` words that a smaller id has too.

    Words are what lies between spaces, tabs and line breaks (code points 9 to 13 and
    32), unchanged. Runs are judged on the input and never cross texts; repeats inside
    one text stay. The columns of ``docs`` stay; a column named ``cut`` is replaced by a
    struct of n_words, n_removed and kept (the kept words joined by one space).

    A null text has no words. A row without an id keeps its words and takes no part in
    the search. Rows that repeat an id must repeat its text; they get the result of a
    single row.
    """
    rule = WindowRule(words, words // 4, _word_symbols, _words_between, 8, within_text=False)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = windows_by_text(texts, rule).select(F.col("id").alias("_cut_id"), F.col("repeats").alias("_cut_at"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(text: pd.Series, at: pd.Series) -> pd.DataFrame:
        rows = []
        for value, ranges in zip(text, at):
            parts = value.encode().split() if value is not None else []
            n = len(parts)
            if ranges is not None and len(ranges):
                gone = covered(n, words, np.array([(r["first"], r["last"]) for r in ranges]))
                parts = [parts[i] for i in np.flatnonzero(~gone)]
            rows.append((n, n - len(parts), b" ".join(parts).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    joined = docs.join(found, docs[id_col] == found["_cut_id"], "left")
    return joined.withColumn("cut", cut(F.col(text_col), F.col("_cut_at"))).drop("_cut_id", "_cut_at")
