import math

import numpy as np
from pyspark.sql import functions as F

from monthend.llm import neighbours


def brute_force(vectors, k):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in vectors if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    return {
        q: sorted(((-float((usable[q] * v).sum()), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])))[:k]
        for q in usable if q % 5 == 0
    }


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 8)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(i, vectors[5][1]) for i in range(300, 340)]  # ties
    vectors += [(340, None), (341, []), (342, [0.0] * 12), (343, [float("nan")] * 12), (344, [None] * 12), (345, [1.0, 2.0]), (350, [3.0, 1.0])]
    df = spark.createDataFrame([(i, v, i) for i, v in vectors], "vec_id long, embedding array<float>, dim long")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 5 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    expected = brute_force(vectors, 7)
    assert found.keys() == expected.keys()
    for q in expected:
        assert [i for _, i in found[q]] == [i for _, i in expected[q]]
        assert np.allclose([s for s, _ in found[q]], [s for s, _ in expected[q]], rtol=1e-12)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(df, F.col("vec_id") % 5 == 0).count() == 0
