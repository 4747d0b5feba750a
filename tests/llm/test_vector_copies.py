import numpy as np
import pytest
from pyspark.sql import functions as F

from monthend.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def brute_force(rows, similarity):
    """(vec_id, n_links, component_id) by comparing all pairs."""
    def unit(v):
        if v is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(np.float64)
        return v / np.linalg.norm(v)

    units = [(i, unit(v), label) for i, v, label, _ in rows]
    near = {i: set() for i, _, _ in units}
    for i, a, la in units:
        for j, b, lb in units:
            if i != j and la is not None and la == lb and a is not None and b is not None and len(a) == len(b) and a @ b >= similarity:
                near[i].add(j)
    out = {}
    for i in near:
        met, waiting = {i}, [i]
        while waiting:
            new = near[waiting.pop()] - met
            met |= new
            waiting += new
        out[i] = (len(near[i]), min(met))
    return out


def families(seed, dim, n_families, n_labels):
    """Made-up vectors: families around shared directions, chains of links, and loners."""
    rng, rows = np.random.default_rng(seed), []
    for f in range(n_families):
        centre = rng.standard_normal(dim)
        spread = rng.choice([0.0, 0.05, 0.12, 0.2])
        for _ in range(int(rng.integers(1, 12))):
            v = centre + spread * rng.standard_normal(dim)
            rows.append((len(rows), (v * rng.uniform(0.1, 9)).astype(np.float32).tolist(), int(f % n_labels), "x"))
    return rows


def found(spark, rows, similarity=vector_copies.SIMILARITY):
    result = vector_copies.vector_components(spark.createDataFrame(rows, SCHEMA).repartition(3), similarity).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in result)
    assert len(result) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in result}


@pytest.mark.parametrize(("dim", "similarity"), [(64, 0.98), (20, 0.95), (3, 0.999)])
def test_links_equal_those_of_all_pairs(spark, dim, similarity):
    rows = families(dim, dim, 60, 3)
    assert found(spark, rows, similarity) == brute_force(rows, similarity)


def test_full_cells_are_cut_and_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "RESIDENTS", 8)
    monkeypatch.setattr(vector_copies, "VISITORS", 5)
    rows = families(7, 32, 50, 2)
    rows += [(1000 + i, rows[0][1], 0, "copy") for i in range(30)]  # one hot group of equal vectors
    assert found(spark, rows) == brute_force(rows, 0.98)


def test_vectors_without_a_direction_or_label_stand_alone(spark):
    v = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, float("nan"), 3.0], [float("inf"), 2.0, 3.0], [1.0, 2.0]]
    rows = [(1, v, 4, None), (2, [2.0, 4.0, 6.0], 4, None), (3, v, 5, None), (4, v, None, None)]
    rows += [(10 + i, x, 4, None) for i, x in enumerate(odd)]
    result = found(spark, rows)
    assert result[1] == (1, 1) and result[2] == (1, 1)
    assert all(result[i] == (0, i) for i in result if i not in (1, 2))


def test_empty_table(spark):
    assert vector_copies.vector_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_visits_reach_every_cell_in_range():
    rng = np.random.default_rng(1)
    points, reach = rng.uniform(-1, 1, (400, 4)), 0.06
    row, cell, home = vector_copies.visits(points, 3, reach)
    own = dict(zip(row[home].tolist(), cell[home].tolist(), strict=True))
    visited = set(zip(row.tolist(), cell.tolist(), strict=True))
    assert len(own) == 400 and len(visited) == len(row)
    moved = points + rng.uniform(-0.03, 0.03, points.shape)
    _, cells, homes = vector_copies.visits(moved, 3, reach)
    for i, c in enumerate(cells[homes].tolist()):
        assert (i, c) in visited


def test_double_precision_vectors(spark):
    df = spark.range(2).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(1e-3)).alias("embedding"), F.lit(1).alias("label"))
    assert {r.component_id for r in vector_copies.vector_components(df).collect()} == {0}
