"""Vector groups against all cosines over small made-up vectors."""

import numpy as np

from marketlake.llm import embeddings
from tests.llm.test_near_copies import groups_by_hand


def test_links_equal_all_cosines(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 40))
    vectors = [v + rng.normal(size=40) * rng.choice([0.1, 0.25, 0.33, 0.5]) for v in base for _ in range(5)]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    vectors += [vectors[0], vectors[0], [x * 4 for x in vectors[1]], [0.0] * 40, None, [], vectors[2][:30]]
    vectors += [[float("nan")] * 40, [None] + vectors[3][1:], [float("inf")] + vectors[3][1:], [1e30] * 40, [1e-30] * 40]
    rows = [(i * 5 % 9973, v, 0) for i, v in enumerate(vectors)]

    def usable(v):
        return v and None not in v and np.isfinite(v).all() and any(v)

    ids = [r[0] for r in rows if usable(r[1])]
    full = np.array([r[1] + [0.0] * (40 - len(r[1])) for r in rows if usable(r[1])], float)
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    near = full @ full.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups_by_hand([r[0] for r in rows], [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near))])
    links = dict(zip(ids, near.sum(axis=1).tolist()))
    assert 100 < near.sum() < near.size / 2
    docs = spark.createDataFrame([*rows, (None, vectors[0], 1)], "vec_id long, embedding array<float>, n_links int")
    for tile, strip in ((embeddings.TILE, embeddings.STRIP), (50, 16)):
        monkeypatch.setattr(embeddings, "TILE", tile)
        monkeypatch.setattr(embeddings, "STRIP", strip)
        got = embeddings.near_vectors(docs).collect()
        assert len(got) == len(rows) + 1
        for r in got:
            if r.vec_id is not None:
                group = want[r.vec_id]
                assert (r.n_links, r.component_id, r.kept) == (links.get(r.vec_id, 0), group, group == r.vec_id), r
    assert embeddings.near_vectors(docs.limit(0)).count() == 0
