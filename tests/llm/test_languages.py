"""Held-out accuracy of the letter model, and what other evidence adds."""

import os

from pyspark.sql import functions as F

from marketlake.llm.languages import _buckets, letter_model, page_languages


def test_held_out_pages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 200")
    model = letter_model(docs.where("doc_id % 2 = 0"), most=60)
    pages = docs.where("doc_id % 2 = 1").selectExpr("doc_id AS page_id", "'' AS url", "concat('<p>', text, '</p>') AS html", "lang")
    got = page_languages(pages, model).join(pages.select("page_id", "lang").withColumnRenamed("lang", "true"), "page_id").collect()
    assert len(got) > 300
    assert sum(r.lang == r.true for r in got) / len(got) > 0.97


def test_other_evidence_decides_empty_pages(spark):
    # Sentences made up for the test.
    text = {"en": "the weather over the hills was cold and the river ran high", "de": "das Wetter über den Bergen war kalt und der Fluss stieg an"}
    labelled = spark.createDataFrame([(t, k) for k, t in text.items()], "text string, lang string")
    model = letter_model(labelled)
    rows = [(i, f"http://www.{k}{i % 3}.example.org/", f'<html lang="{k}"><p>{text[k]}', 1) for i, k in enumerate(["en", "de"] * 20)]
    rows += [(100, None, '<html lang="de-AT">', 1), (101, "http://www.en0.example.org/x", "<html>", 1), (102, None, None, 1), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang int")
    got = {r.page_id: r for r in page_languages(pages, model).collect()}
    assert all(got[i].lang == ("en", "de")[i % 2] for i in range(40))
    assert (got[100].lang, got[100].declared, got[101].lang) == ("de", "de", "en")
    assert 0 < got[102].probability <= 1
    assert page_languages(pages, model).count() == len(rows)
    assert page_languages(pages.limit(0), model).count() == 0
    assert page_languages(pages, letter_model(labelled.limit(0))).where("lang IS NULL").count() == len(rows)


def test_model_takes_the_smallest_hashes_of_different_texts(spark):
    # Texts of one letter each; one text makes up most rows.
    rows = [(letter * 3, "x") for letter in "abcdefghij"] + [("aaa", "x")] * 500 + [("kkk", "y"), (None, "y"), ("lll", None)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    langs, model = letter_model(labelled, most=4)
    in_order = [r.text for r in labelled.where("lang = 'x'").distinct().orderBy(F.xxhash64("text")).collect()]
    taken = [t for t in in_order if model[0][_buckets(t)].max() > model[0].min()]
    assert langs == ["x", "y"] and set(in_order[:4]) <= set(taken) and len(taken) < 10
