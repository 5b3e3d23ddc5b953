"""Whitening against a dense eigenvalue solver, on made-up vectors."""

import numpy as np
import pytest

from starwright.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, vector string"


@pytest.mark.parametrize("size, wanted", [(1, 8), (5, 8), (40, 8), (300, 4)])
def test_eigenpairs(size, wanted):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    falling = np.sort(rng.random(size))[::-1]
    falling[1:3] = falling[1:2]  # a tie
    matrix = (basis * falling) @ basis.T
    values, vectors = leading_eigenpairs(lambda v: matrix @ v, size, wanted)
    assert np.allclose(values, falling[:wanted], rtol=0, atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(400, 12)) * np.linspace(2, 0.1, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7, points[7].tolist())] * 150
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0] * 11)]
    frame = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows + odd], SCHEMA)
    got = whiten(frame, components=8).collect()
    assert sorted(r.vec_id for r in got) == sorted(i for i, _ in rows)

    x = np.floor(np.array([v for _, v in rows], float) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values = np.linalg.eigvalsh((x - total / n).T @ (x - total / n) / n)[::-1]
    deviation = {i: sum(int(n * a - b) ** 2 for a, b in zip(row, total)) for (i, _), row in zip(rows, x)}
    assert all(r.n == n and r.deviation == deviation[r.vec_id] for r in got)
    assert np.allclose(got[0].explained, values[:8] / values.sum(), rtol=1e-10)
    z = np.array([r.whitened for r in got])
    assert np.abs(z.T @ z / n - np.eye(8)).max() < 1e-9 and got[0].identity_error < 1e-9


def test_few_dimensions(spark):
    """Vectors on a line have one component, equal ones none; huge finite entries keep their exact distance."""
    line = spark.createDataFrame([(i, [float(i) * 2e9, 0.0]) for i in range(3)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in whiten(line).collect()}
    assert len(got[0].whitened) == 1 and abs(got[2].whitened[0]) == pytest.approx(1.5**0.5)
    assert int(got[0].deviation) == (3 * 2_000_000_000 * 1024) ** 2
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert whiten(same).collect() == []
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
