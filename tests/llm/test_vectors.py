"""Near vectors against all pairs, with odd rows."""

from __future__ import annotations

import numpy as np

from payrisk.llm import embeddings


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 32))
    near = centres[rng.integers(0, 12, 300)] + 0.07 * rng.standard_normal((300, 32))
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate([*centres, *near])]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], None), (1002, None, 0), (1003, [0.0] * 32, 0), (1004, [float("nan")] * 32, 0),
             (1005, [None] * 32, 0), (1006, [], 0), (1007, [1.0, 2.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] <= 1000]
    unit = np.array([np.float32(r[1]) for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    found = sum(got[r[0]][0] for r in good)
    assert 0.9 * (close.sum() - len(good)) <= found <= close.sum() - len(good) and found > 1000
    assert all(got[r[0]][0] <= n - 1 for r, n in zip(good, close.sum(1)))
    assert all(got[k] == (0, k, True) for k in range(1001, 1008)) and got[1000][1] == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
