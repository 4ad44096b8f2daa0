"""The transducer against the tiktoken library, and round trips of odd texts."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe._read(PATH))


@pytest.fixture(scope="module")
def decoder():
    return bpe.Decoder(bpe._read(PATH))


def _ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text())
def test_any_text_equals_library(library, encoder, decoder, text):
    ids = encoder.encode(text)
    assert _ids(ids) == library.encode_ordinary(text)
    assert "".join(decoder.decode(ids, 1)) == text


def test_code_points_of_all_planes_equal_library(library, encoder):
    for start in range(0x80, 0x32000, 0x400):  # also those that no Unicode version had assigned yet
        text = "".join(f"a{chr(c)}1{chr(c)}\u0301 " for c in range(start, start + 0x400) if not 0xD800 <= c < 0xE000)
        assert _ids(encoder.encode(text)) == library.encode_ordinary(text), hex(start)


def test_random_letters_equal_library(library, encoder):
    rng = random.Random(3)
    parts = ["th", "e", "in", "g", "tion", "é", "sch", "a", "aa", "ñ", "日", "0", "ly", "S", "!!", "==", "\n", "  "]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 30)))
        assert _ids(encoder.encode(text)) == library.encode_ordinary(text), text


def test_memory_limits_change_nothing(library, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_STEPS", 20)
    monkeypatch.setattr(bpe, "MOST_PIECES", 5)
    small = bpe.Encoder(bpe._read(PATH))
    text = "unbelievablyinterconnectedness of Donaudampfschifffahrt " * 20 + "a" * 300
    assert _ids(small.encode(text)) == library.encode_ordinary(text)


def test_rows_round_trip(spark, library):
    texts = [None, "", " ", "Grüße aus Köln\r\n\t", "word " * 20_000, "\x00\x1c\x85 \U0001f600"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, PATH), PATH).collect()
    for r in rows:
        assert _ids(bytes(r.ids)) == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "")
    assert bpe.encode_texts(docs.limit(0), PATH).count() == 0


def test_large_batches_are_passed_on_in_parts():
    texts = pa.array([str(i) for i in range(2 * bpe.TEXTS + 1)])
    parts = list(bpe._slices(iter([texts, texts[:0], texts[:3]])))
    assert [len(p) for p in parts] == [bpe.TEXTS, bpe.TEXTS, 1, 3]
    assert pa.concat_arrays(parts[:3]) == texts


@pytest.mark.parametrize("keep", [True, False])
def test_encoder_outlives_a_task_only_if_kept(library, keep):
    bpe._encoder.cache_clear()
    (ids,) = bpe._encoded(iter([pa.array(["some text", None])]), bpe._read(PATH), keep)
    assert np.frombuffer(ids[0].as_py(), "<u4").tolist() == library.encode_ordinary("some text")
    assert ids[1].as_py() == b""
    assert bpe._encoder.cache_info().currsize == keep
