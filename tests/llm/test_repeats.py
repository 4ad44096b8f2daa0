"""Repeated strings and passages against brute force over small made-up texts."""

import random

import pyarrow as pa

from marketlake.llm import repeats
from marketlake.llm.passage_repeats import cut_repeated_passages
from marketlake.llm.suffix_repeats import _byte_symbols, cut_repeated_strings

SCHEMA = "doc_id long, text string, cut string, first string"


def _made_up_texts(seed):
    """Random prose with copies, edited copies, shared passages and periodic runs."""
    rng = random.Random(seed)
    words = ["a", "été", "the", "of", "stone", "river", "x", "日本", "long-word", "42"]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(n))

    passage, base = prose(70), prose(300)
    texts = [None, "", " ", "a", "a" * 500, "ab " * 120, base, base, base[:400] + "?" + base[401:], prose(90) + passage + prose(90)]
    texts += [passage + prose(30), prose(10) + passage, base[100:700], "a" * 130, prose(2000), passage * 3]
    rows = [(i * 3 + 1, t, "clash", "clash") for i, t in enumerate(rng.sample(texts, len(texts)))]
    return rows + [rows[4], (None, base, None, None)]


def _strings_by_hand(rows, length):
    seen, want = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = [True] * length
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return want


def _passages_by_hand(rows, length):
    seen, want = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = (text or "").encode().split()
        parts = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        gone = [False] * len(words)
        for i, part in enumerate(parts):
            if part in seen:
                gone[i : i + length] = [True] * length
        seen |= set(parts)
        want[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return want


def test_strings_equal_brute_force(spark):
    for seed in range(3):
        rows = _made_up_texts(seed)
        got = cut_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(got) == len(rows)
        want = _strings_by_hand(rows, 100)
        for r in got:
            cut = (r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept))
            expected = want[r.doc_id] if r.doc_id is not None else (len(r.text.encode()), 0, 0, r.text.encode())
            assert cut == expected, (seed, r.doc_id)
            assert r["first"] in ("clash", None)


def test_passages_equal_brute_force(spark):
    for seed in range(3):
        rows = _made_up_texts(seed)
        got = cut_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(got) == len(rows)
        want = _passages_by_hand(rows, 50)
        for r in got:
            if r.doc_id is not None:
                assert tuple(r.cut) == want[r.doc_id], (seed, r.doc_id)


def test_empty_table_stays_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cut_repeated_strings(none).count() == 0
    assert cut_repeated_passages(none).count() == 0


def test_long_texts_in_pieces_cover_each_window_once(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 250)
    rule = repeats.WindowRule(100, 32, _byte_symbols, lambda data, start, end: data, 1, within_text=True)
    sizes = {1: 99, 2: 100, 3: 349, 4: 350, 5: 5000}
    rng = random.Random(1)
    texts = pa.record_batch([pa.array(list(sizes)), pa.array(["".join(rng.choices("abcd ", k=n)) for n in sizes.values()])], names=["id", "text"])
    starts = {i: [] for i in sizes}
    for batch in repeats._runs(iter([texts]), rule):
        for i, place in zip(batch["id"].to_pylist(), batch["place"].to_pylist()):
            starts[i] += range(place >> 16, (place >> 16) + (place >> 8 & 255) + 1)
    assert {i: sorted(s) for i, s in starts.items()} == {i: list(range(max(0, n - 99))) for i, n in sizes.items()}


def test_repeats_of_a_batch_are_dealt_apart():
    rule = repeats.WindowRule(100, 32, _byte_symbols, lambda data, start, end: data, 1, within_text=True)
    texts = pa.record_batch([pa.array(range(300)), pa.array(["-" * 400] * 300)], names=["id", "text"])
    grams = [g for batch in repeats._runs(iter([texts]), rule) for g in batch["gram"].to_pylist()]
    assert len(grams) > 10_000
    assert max(grams.count(g) for g in set(grams[:200])) < 10
