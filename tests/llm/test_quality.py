"""Quality measures against plain counting over small made-up texts."""

import random
import re
from collections import Counter

from marketlake.llm.quality import judge


def _by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if found[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(5)
    parts = ["the", "of", "été", "x#", "|", "\U0001f600", "a\x00b", " ", "end.\n", "line\n", "\n\n", "\t", " \r\n"]
    texts = [None, "", " \n ", "a a a a", "same line\nsame line\n same line\nsame line\r"]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.choice([3, 60, 400]))) for _ in range(60)]
    texts.append("the long text " * 20_000)
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, kept string, n_words int")
    got = judge(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        m = r.measures
        want = _by_hand(texts[r.doc_id])
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
        assert r.n_words == 1  # a column of the table stays
    assert judge(docs.limit(0)).count() == 0


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(2)
    prose = " ".join(rng.choice(["the", "of", "and", "river", "stones", "slowly", "carried", "to"]) + str(i % 97) * (i % 3 == 0) for i in range(200))
    junk = " ".join(f"word{i}$$$ |" for i in range(200))
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame([(1, prose), (2, junk)], "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}
