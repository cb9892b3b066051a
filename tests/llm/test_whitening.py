"""Whitening against an eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from enquete.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, vector string, whitened int, n int"


def frame(spark, vectors):
    """Rows whose other columns have the names that the operator uses."""
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in enumerate(vectors)], SCHEMA).repartition(5)


def whitened(spark, vectors, most=32):
    rows = frame(spark, vectors)
    model = whitening.fit(rows, most=most)
    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(rows, model).collect()}
    return model, found


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_equals_the_eigenvectors_of_the_covariance(spark, offset):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(400, 12)) * 10.0 ** -np.linspace(0, 4, 12) @ np.linalg.qr(draw.normal(size=(12, 12)))[0] + offset
    model, found = whitened(spark, rows.tolist(), most=8)
    centred = rows - rows.mean(axis=0)
    _, values, directions = np.linalg.svd(centred, full_matrices=False)
    want = centred @ directions[:8].T / values[:8] * np.sqrt(400)
    got = np.array([found[i] for i in range(400)])
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < (1e-9 if not offset else 1e-3)
    assert np.allclose(model.variances, values[:8] ** 2 / 400, rtol=1e-10 if not offset else 1e-5)
    assert np.isclose(model.total_variance, centred.var(axis=0).sum()) and model.identity_error < 1e-9


def test_unusable_vectors_are_left_out(spark):
    draw = np.random.default_rng(2)
    good = draw.normal(size=(50, 3)).tolist()
    odd = [None, [], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1.0, 2.0], [1.0]]
    model, found = whitened(spark, odd + good + good[:5])
    assert model.n == 55 and set(found) == set(range(len(odd), len(odd) + 55))
    assert found[len(odd)] == found[len(odd) + 50]


def test_directions_without_variance_are_no_components(spark):
    draw = np.random.default_rng(3)
    plane = draw.normal(size=(60, 2)) @ draw.normal(size=(2, 5)) + 7
    model, found = whitened(spark, plane.tolist())
    assert len(model.variances) == 2 and model.identity_error < 1e-8 and len(found[0]) == 2
    for rows, n in (([[1.0, 2.0]] * 4, 4), ([[3.0]], 1), ([], 0), ([None], 0)):
        model, found = whitened(spark, rows)
        assert model.n == n and len(model.variances) == 0 and all(v == [] for v in found.values())


def test_sums_of_whole_numbers_are_exact(spark):
    rows = spark.createDataFrame([([2**53 + 1, 5],), ([0, 6],), ([2, 9],)], "embedding array<bigint>")
    assert whitening.fit(rows).sums.tolist() == [2**53 + 3, 20]
