"""Long byte strings that occur earlier in a collection are cut out.

A suffix array of the whole collection would order all positions; only strings of
a given length matter here, so sampled positions are grouped by hashes of what follows
them, at growing lengths up to that one (:mod:`marketlake.llm.repeats`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.anchors import stir
from marketlake.llm.repeats import WindowRule, covered, windows_by_text

_BYTE_VALUES = stir(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _byte_symbols(data: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def _bytes_between(data: bytes, start: int, end: int) -> bytes:
    return data if end < 0 else data[start:end]


def cut_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts earlier too.

    Earlier means a smaller id, or the same text further left. Strings are judged on
    the input, not on what is left, may overlap, and never cross texts. The columns
    of ``docs`` stay; a column named ``cut`` is replaced by a struct of n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (binary, the remaining bytes).

    A null text counts as empty. A row without an id keeps its whole text and takes
    no part in the search. Rows that repeat an id must repeat its text; they get the
    result of a single row.
    """
    rule = WindowRule(length, length // 3 - 1, _byte_symbols, _bytes_between, 1, within_text=True)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = windows_by_text(texts, rule).select(F.col("id").alias("_cut_id"), F.col("repeats").alias("_cut_at"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, at: pd.Series) -> pd.DataFrame:
        rows = []
        for value, ranges in zip(text, at):
            data = value.encode() if value is not None else b""
            if ranges is None or not len(ranges):
                rows.append((len(data), 0, 0, data))
                continue
            gone = covered(len(data), length, np.array([(r["first"], r["last"]) for r in ranges]))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(found, docs[id_col] == found["_cut_id"], "left")
    return joined.withColumn("cut", cut(F.col(text_col), F.col("_cut_at"))).drop("_cut_id", "_cut_at")


def whole_characters(kept: Column) -> Column:
    """Text of UTF-8 bytes, without those of characters that a cut has split. Null stays null."""

    @F.pandas_udf("string")
    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: None if data is None else bytes(data).decode("utf-8", "ignore"))

    return decode(kept)
