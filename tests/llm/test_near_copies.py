"""SimHash groups and link helpers against brute force over small made-up texts."""

import random

import numpy as np
import xxhash

from marketlake.llm import simhash
from marketlake.llm.tiles import component_ids, spanning_links


def groups_by_hand(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _print_by_hand(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [b" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Été", "ABC"]
    texts = [None, "", "\t\n", "one", "one two", "ONE two"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([5, 300, 900]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rng.shuffle(texts)
    rows = [(i * 2, t, "x", 1) for i, t in enumerate(texts)]
    prints = {i: _print_by_hand(t) for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = groups_by_hand(prints, links)
    assert len(links) > 20
    docs = spark.createDataFrame([*rows, rows[3], (None, "one", None, None)], "doc_id long, text string, bits string, part int")
    for tile in (simhash.TILE, 8):  # small tiles make groups that span several
        monkeypatch.setattr(simhash, "TILE", tile)
        got = simhash.near_copies(docs).collect()
        assert len(got) == len(rows) + 2
        for r in got:
            if r.doc_id is None:
                assert r.component_id is None
            else:
                assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_spanning_links_keep_groups():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 300, 200), rng.integers(0, 300, 200)
    x, y = spanning_links(a, b)
    ids = set(a.tolist()) | set(b.tolist())
    assert len(x) < len(ids)
    assert groups_by_hand(ids, zip(a.tolist(), b.tolist())) == groups_by_hand(ids, zip(x.tolist(), y.tolist()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(100, 160)] + [(5, 5), (7, 6)]
    got = {r.id: r.component_id for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_by_hand({x for link in links for x in link}, links)
    assert got == want
