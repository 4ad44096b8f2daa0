"""Jobs that apply the text operators to whole stored tables.

Each takes a session and a folder with one Parquet table per dataset. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, clustering, embeddings, languages, licenses, mixing, passage_repeats, quality, simhash, suffix_repeats, token_files
from marketlake.session import new_work_dir, table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    cut = suffix_repeats.cut_repeated_strings(_table(spark, base_dir, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    judged = quality.judge(_table(spark, base_dir, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{m}" for m in measures), "base_failed", "kept")


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    path = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(_table(spark, base_dir, "documents").select("doc_id", "text"), path).select("doc_id", "ids")
    decoded = bpe.decode_ids(encoded, path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    cut = passage_repeats.cut_repeated_passages(_table(spark, base_dir, "documents").select("doc_id", "text"), words=50)
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return simhash.near_copies(_table(spark, base_dir, "documents"), shingle=3, distance=3)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    mixed = mixing.mix(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embeddings.near_vectors(_table(spark, base_dir, "embeddings"), threshold=0.95)


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that carry a license statement."""
    return licenses.find_licenses(_table(spark, base_dir, "documents"))


def token_files_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from token files."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    path = new_work_dir(spark, "token-files")
    encoded = token_files.encode_words(docs, _vocabulary("word_bpe_49k.json"), end_id=2)
    token_files.write_token_ids(encoded.select(F.col("doc_id").alias("id"), "ids"), path)
    read = token_files.read_token_ids(spark, path)
    return read.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each web page; letters are learned from labelled documents."""
    model = languages.letter_model(_table(spark, base_dir, "documents"))
    return languages.page_languages(_table(spark, base_dir, "pages"), model)


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The centroid of each embedding, its distance and how tight the cluster is."""
    found = clustering.cluster(_table(spark, base_dir, "embeddings"), dims=64, k=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
