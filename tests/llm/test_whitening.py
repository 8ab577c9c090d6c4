import math

import numpy as np
import pytest

from tidemark.llm.whitening import leading_directions, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, n int, component string"


def _run(spark, vectors, components=32, partitions=4):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(partitions)
    return sorted(whiten_vectors(table, components=components).collect(), key=lambda r: (r["vec_id"], r["component"]))


@pytest.mark.parametrize("dims,components", [(5, 32), (48, 32), (64, 3)])
def test_components_equal_a_dense_solution(spark, dims, components):
    rng = np.random.default_rng(dims)
    data = (rng.normal(size=(300, dims)) * np.linspace(3, 0.5, dims) + 5).tolist()
    rows = _run(spark, [*data, None, [None] * dims, [math.nan] * dims, [math.inf] * dims], components)
    k = min(dims, components)
    assert len(rows) == 300 * k and {r["n"] for r in rows} == {300}
    x = np.floor(64 * np.array(data)).astype(int) + 1000000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    got = np.array([r["whitened"] for r in rows]).reshape(300, k)
    want = centred @ vectors / np.sqrt(values)
    want *= np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-9
    share = values / (centred**2).sum() * 300
    assert np.allclose([r["explained"] for r in rows[:k]], share, rtol=1e-12)
    assert all(r["identity_error"] < 1e-12 for r in rows)
    total = [sum(c) for c in zip(*x.tolist())]
    assert [r["deviation"] for r in rows[::k]] == [sum((300 * a - s) ** 2 for a, s in zip(v, total)) for v in x.tolist()]


def test_large_matrix_with_close_eigenvalues():
    rng = np.random.default_rng(2)
    q = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    values = np.sort(np.concatenate([[9, 9, 9 - 1e-9, 5], rng.random(396) * 4]))[::-1]
    matrix = (q * values) @ q.T
    passes = []
    found, vectors = leading_directions(lambda x: passes.append(x.shape[1]) or matrix @ x, 400, 10)
    assert np.allclose(found, values[:10], rtol=1e-12) and len(passes) < 150
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-12


def test_directions_without_variance_have_no_rows(spark):
    flat = [[float(i), 2.0 * i, 7.0] for i in range(9)]
    rows = _run(spark, flat)
    assert len(rows) == 9 and all(r["component"] == 1 and math.isclose(r["explained"], 1) for r in rows)
    assert _run(spark, [[1.0, 2.0]] * 3) == [] and _run(spark, [[1.0, 2.0]], partitions=9) == [] and _run(spark, [None]) == []
