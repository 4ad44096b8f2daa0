"""Targets against step-by-step sharing, and how near the mix comes to them."""

import random
from collections import defaultdict

import pytest

from marketlake.llm import mixing


def _targets_by_hand(sizes):
    """Share by weight; fix what is above its limit there and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, total = {}, set(names), float(sum(sizes.values()))
    while True:
        level = (total - sum(target.values())) / max(1, sum(weight[s] for s in free))
        over = {s for s in free if level * weight[s] >= 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        free -= over


def _rows(seed):
    rng = random.Random(seed)
    sources = ["b", "a", "é", "Z", None, "hot", "tiny", "", "blank"]
    rows = []
    for i in range(1500):
        source = "hot" if rng.random() < 0.4 else rng.choice(sources)
        size = 0 if source == "blank" else 2 if source == "tiny" else rng.choice([0, 1, 7, 7, 40, 300])
        rows.append((i, " ".join(["w"] * size) if size or i % 2 else None, source, "clash"))
    return [*rows, rows[7]]


@pytest.mark.parametrize("block", [mixing.BLOCK, 20])
def test_sources_come_near_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rows = _rows(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken == r.copies * r.size <= 3 * r.size
    want = _targets_by_hand(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 300, s
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_empty_and_blank_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "a b", "x")], "doc_id long, text string, source string")
    assert mixing.mix(docs.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix(docs.where("text IS NULL")).collect()] == [0]
    assert mixing.mix(docs).count() == 2
