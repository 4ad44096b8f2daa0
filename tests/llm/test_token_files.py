"""Exact round trips of token files, and ids equal to the tokenizers library's."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import token_files as files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_words_alone_equal_whole_texts(library, text):
    memory = files._WordIds(PATH)
    words = text.encode().split()
    memory.learn([words])
    ids = np.frombuffer(b"".join(map(memory.known.__getitem__, words)), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_learned_again(library, monkeypatch):
    monkeypatch.setattr(files, "MOST_WORDS", 8)
    memory = files._WordIds(PATH)
    for words in (b"a bc d", b"bc ef g", b"a ef hij", b"bc a k l m n"):
        memory.learn([words.split()])
        ids = np.frombuffer(b"".join(map(memory.known.__getitem__, words.split())), "<u4").tolist()
        assert ids == library.encode(words.decode(), add_special_tokens=False).ids


def test_different_words_are_encoded_in_few_calls(library):
    words = [f"{a}{b}{c}".encode() for a in "bdfgk" for b in ("a", "é", "oo") for c in ("n", "ß", "st,", "r.")]
    memory = files._WordIds(PATH)
    sizes = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    memory._tokenizer = Counted()
    memory.learn([words])
    assert sum(sizes) == 3  # all letters together, and two signs
    for word in words:
        assert np.frombuffer(memory.known[word], "<u4").tolist() == library.encode(word.decode(), add_special_tokens=False).ids


def test_ids_of_a_slice_of_texts(library):
    texts = pa.array(["not in it", " a  b\n", None, "", "\x1c c\u2003d, a", "nor this"]).slice(1, 4)
    got = files._text_ids(texts, files._WordIds(PATH), b"\x02\x00\x00\x00").to_pylist()
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts.to_pylist()]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want


@pytest.mark.parametrize("limit", [5, 20])
def test_code_is_complete_and_short(limit):
    counts = np.array([2**i for i in range(25)])
    lengths = files.code_lengths(counts, limit)
    assert lengths.max() <= limit
    assert sum(0.5 ** lengths) == 1
    assert (np.diff(lengths) <= 0).all()


def test_files_round_trip(spark, library, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BLOCK", 700)
    texts = [None, "", "Été |", "word " * 3000, "<|endoftext|> a\x00b c", *(f"text number {i} " * (i % 40) for i in range(200))]
    rows = [(i * 7 % 211, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    encoded = files.encode_words(docs, PATH, 2).withColumnRenamed("doc_id", "id")
    files.write_token_ids(encoded, str(tmp_path / "a"))
    got = sorted(files.read_token_ids(spark, str(tmp_path / "a")).collect())
    start = 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.id, r.start, ids) == (doc_id, start, [*library.encode(text or "", add_special_tokens=False).ids, 2])
        start += len(ids)
    files.write_token_ids(encoded.limit(0), str(tmp_path / "b"))
    assert files.read_token_ids(spark, str(tmp_path / "b")).count() == 0
