"""Whitened embeddings against the definition of a covariance."""

import numpy as np
import pytest

from tidings.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, deviation string"


def test_cross_products_are_exact_far_from_zero():
    values = np.random.default_rng(1).integers(-500, 500, (130, 7)) + 10**9
    assert (whitening.cross_products(values) == values.astype(object).T @ values.astype(object)).all()
    assert (whitening.cross_products(values[:1]) == np.outer(values[0], values[0])).all()


def test_whitened_vectors_are_uncorrelated_and_equal_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.4, 0.3]) + 5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    left_out = [(900, None, "x"), (901, [1.0, None] * 3, "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + rows[:50] + rows[:1] * 40 + left_out, SCHEMA)
    model = whitening.fit_whitening(table, components=4)
    found = whitening.whiten(table, model).collect()
    assert len(found) == 390 and whitening.whiten(table, model).columns == ["vec_id", "embedding", "whitened", "deviation"]

    x = np.floor(vectors * 64) + 1_000_000
    assert model.n == len(np.unique(x, axis=0)) == 300 and model.identity_error < 1e-9
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(0)) @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    whitened = np.array([r["whitened"] for r in sorted(found)[40:]])
    ids = [r["vec_id"] for r in sorted(found)[40:]]
    assert np.allclose(np.abs(whitened), np.abs(expected[ids]))
    assert model.explained == pytest.approx(variances[::-1][:4] / variances.sum())
    exact = ((300 * x - x.sum(0)) ** 2).sum(axis=1)
    assert all(int(r["deviation"]) == exact[r["vec_id"]] for r in found)


def test_huge_components_stay_exact(spark):
    table = spark.createDataFrame([(i, [float(i) * 1e5, 1e300 if i else 0.0], "x") for i in range(60)], SCHEMA)
    x = [[int(i * 1e5 * 64) + 10**6, (2**24 * 64 if i else 0) + 10**6] for i in range(60)]
    sums = [sum(column) for column in zip(*x)]
    found = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {i: sum((60 * v - s) ** 2 for v, s in zip(x[i], sums)) for i in range(60)}


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x")] * 3])
def test_without_two_different_vectors_there_is_no_model(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert whitening.fit_whitening(table) is None
    assert whitening.whiten(table, None).count() == 0
