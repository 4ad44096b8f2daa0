"""A text collection from raw documents to token ids, in five stages.

Quality rules drop junk, near copies shrink to one document each, long strings seen
before are cut out, sources are mixed to their target weights, and the texts become
token ids. Every stage works on all that the one before it kept; its result is
written to the shared work folder and read again. All stages but the last return the
columns of ``documents``. Rows that repeat a doc_id must repeat its text; one of them
is kept. A document without an id is kept too, once for each text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, mixing, quality, simhash, suffix_repeats
from marketlake.llm.work import stored
from marketlake.session import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Null and empty texts don't."""
    return quality.judge(docs.withColumnRenamed("n_chars", "_n_chars")).where("kept").select(
        "doc_id", "text", "lang", "source", F.col("_n_chars").alias("n_chars")
    )


def _document() -> Column:
    """What tells documents apart: the id, or the text where there is none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with one id, one is kept. Rows without an id are in no group; of those with
    the same text, one is kept.
    """
    groups = simhash.near_copies(docs, shingle=3, distance=3)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    kept = kept.unionByName(docs.where("doc_id IS NULL"))
    return kept.withColumn("_document", _document()).dropDuplicates(["_document"]).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes or more that occur earlier; drop what is then blank."""
    cut = suffix_repeats.cut_repeated_strings(docs, length=100)
    changed = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept"))
    text = F.when(F.col("cut.n_removed") == 0, F.col("text")).otherwise(suffix_repeats.whole_characters(changed))
    kept = cut.select("doc_id", text.alias("text"), "lang", "source")
    return kept.select("*", F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")).where(F.trim("text") != "")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix wants it, in rows of its own.

    A document without an id is known by its text. Each document should have one row, as
    after :func:`drop_near_copies`; of several, one is mixed.
    """
    known = docs.withColumn("_document", _document()).dropDuplicates(["_document"])
    copies = mixing.mix(known, id_col="_document").where("copies > 0").select("_document", "copies")
    taken = known.join(copies, "_document").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text: doc_id, source, n_tokens, ids (little-endian, 32 bits each).

    A null or empty text has no ids (empty, not null).
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    # The stages before leave idle worker processes, which would each come to hold an encoder.
    encoded = bpe.encode_texts(docs, path, keep=False).select("doc_id", "source", "ids")
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
