"""Near duplicates among made-up vectors, against all pairs."""

from __future__ import annotations

import numpy as np

from sectorflow.llm.vector_dedup import near_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres, centres[:40] + 0.05 * rng.normal(size=(40, 16)), centres[:10]]).astype(np.float32)
    labels = [i % 60 % 3 for i in range(60)] + [i % 3 for i in range(40)] + [i % 3 for i in range(10)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, x[0].tolist(), None), (904, [None] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), shard=20).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    expected = near.sum(1) - 1
    found = np.array([got[i][0] for i in range(len(x))])
    assert (found <= expected).all() and found.sum() >= 0.95 * expected.sum()
    assert all(got[i] == (0, i) for i, *_ in odd)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()


def test_large_group_of_near_copies_is_linked_whole(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=16) + 0.05 * rng.normal(size=(400, 16))).astype(np.float32)
    got = near_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int"), shard=20)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.93).sum(1) - 1
    assert expected.min() > 300
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (n, 0) for i, n in enumerate(expected.tolist())}
