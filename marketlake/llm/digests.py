"""Digests over rows that follow each other."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def running_digests(rows: DataFrame, id_col: str, text_cols: Sequence[str], sum_cols: Sequence[str] = ()) -> DataFrame:
    """SHA-256 (lowercase hex) of the joined texts of each id, their length in characters, and sums.

    The rows of an id must follow each other within one task, in order; only one batch of
    them is held at a time. Null texts count as empty, null numbers as 0. Returns id_col,
    for each text column ``<name>_sha256`` and ``<name>_chars``, and the whole numbers of
    ``sum_cols`` added up.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    fields = [f"{c}_{part}" for c in text_cols for part in ("sha256 string", "chars long")] + [f"{c} long" for c in sum_cols]

    class Total:
        def __init__(self, number: object):
            self.number, self.texts, self.sums = number, [[hashlib.sha256(), 0] for _ in text_cols], [0] * len(sum_cols)

        def add(self, values: tuple) -> None:
            for total, text in zip(self.texts, values):
                if text:
                    total[0].update(text.encode())
                    total[1] += len(text)
            self.sums = [total + (n or 0) for total, n in zip(self.sums, values[len(text_cols) :])]

        def row(self) -> tuple:
            return (self.number, *(x for digest, chars in self.texts for x in (digest.hexdigest(), chars)), *self.sums)

    def table(totals: list[Total], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, *(pa.string() if f.endswith("string") else pa.int64() for f in fields)]
        done = [t.row() for t in totals]
        names = [id_col, *(f.split()[0] for f in fields)]
        return pa.record_batch([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[Total] = []
        for batch in batches:
            id_type = batch.schema.field(0).type
            for number, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if not totals or totals[-1].number != number:
                    totals.append(Total(number))
                totals[-1].add(tuple(values))
            yield table(totals[:-1], id_type)
            del totals[:-1]
        if totals:
            yield table(totals, id_type)

    return rows.select(id_col, *text_cols, *sum_cols).mapInArrow(digest, ", ".join([f"{id_col} {kind}", *fields]))
