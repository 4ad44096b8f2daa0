"""The pipeline over small made-up documents with copies, junk and shared passages."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    words = [f"stone{i}" for i in range(300)]

    def prose(n):
        return " ".join(rng.choice(["the", "of", "and"]) if i % 3 else rng.choice(words) for i in range(n))

    passage = prose(60)
    rows = [(i, prose(200), "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(30, rows[0][1], "en", "s0", 1), (31, "$$$ | " * 90, "en", "s1", 1), (32, None, None, None, None)]
    rows += [(33, prose(200) + " " + passage, "en", None, 1), (34, prose(200) + " é" + passage, "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in pipeline.STAGES:
        done = stage(spark, docs, str(tmp_path)).cache()
        if name != "token ids":
            assert done.dtypes == docs.dtypes
        kept.append({r.doc_id for r in done.collect()})
        docs = done
    whole = set(range(30)) | {33, 34}
    assert kept[0] == whole | {30}
    assert kept[1] == whole
    assert kept[2] == whole
    assert kept[3] <= whole
    assert kept[4] == kept[3]
    assert pipeline.run(spark, str(tmp_path)).count() == docs.count()
    assert all(r.n_tokens > 100 for r in docs.collect())


def test_repeated_and_missing_ids(spark, tmp_path):
    rng = random.Random(5)

    def prose():
        return " ".join(f"stone{rng.randrange(900)}" for _ in range(80))

    rows = [(i, prose(), "en", f"s{i % 2}", 1) for i in range(12)]
    nameless = [(None, prose(), "en", "s1", 1) for _ in range(2)]
    docs = spark.createDataFrame([*rows, rows[3], rows[3], *nameless, nameless[0]], "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.drop_near_copies(spark, docs, str(tmp_path)).cache()
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in [*rows, *nameless])
    # One source alone is taken once, whole.
    alone = docs.withColumn("source", F.lit("s"))
    for given in (alone, kept.withColumn("source", F.lit("s"))):
        taken = pipeline.mix_sources(spark, given, str(tmp_path)).collect()
        assert sorted(r.text for r in taken) == sorted(r[1] for r in [*rows, *nameless])


def test_cuts_leave_replacement_characters_alone(spark, tmp_path):
    shared = "é" * 60  # 120 bytes; made-up texts, the second of which had a broken character before
    rows = [(1, "x" + shared, "en", "s", 1), (2, "a � b " + shared[:55] + "c", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in pipeline.cut_repeated_strings(spark, docs, str(tmp_path)).collect()}
    assert left[2] == "a � b c"
