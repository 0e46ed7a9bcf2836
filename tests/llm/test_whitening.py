"""Whitened embeddings against NumPy's eigenvalues.  All vectors are made up."""

import numpy as np
import pytest

from pricelens.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, x string"


def exact(rows):
    kept = [(i, np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(np.int64)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()]
    fit = np.unique([x for _, x in kept], axis=0)
    return kept, fit


def test_components_and_whitened_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 3)) @ rng.normal(size=(3, 7)) + rng.normal(size=(300, 7)) / 9).tolist()
    odd = [None, [], [1.0] * 6 + [None], [float("nan")] + [0.0] * 6, [float("inf")] + [0.0] * 6, [-0.0] * 7]
    rows = [(i, v, "kept") for i, v in enumerate([*vectors, *odd, *[vectors[0]] * 100])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kept, fit = exact(rows)
    model = W.fit_whitening(table)
    assert (model.n, model.sums) == (len(fit), tuple(fit.sum(axis=0).tolist()))
    covariance = np.cov(fit.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(model.eigenvalues, values[:4], rtol=1e-12) and np.isclose(model.trace, np.trace(covariance))
    assert np.allclose(covariance @ model.components, model.components * model.eigenvalues, atol=1e-9 * values[0])
    assert model.identity_error < 1e-10
    got = {r.vec_id: r for r in W.with_whitened(table, model).collect()}
    assert set(got) == {i for i, _ in kept} and got[0].x == "kept"
    for i, x in kept:
        assert np.allclose(got[i].whitened, (x - fit.mean(axis=0)) @ model.components / np.sqrt(model.eigenvalues), atol=1e-9)
        assert got[i].deviation == int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum())


@pytest.mark.parametrize("size,rank", [(1, 1), (9, 4), (40, 40)])
def test_eigenvalues_of_factor(size, rank):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, rank)) * np.logspace(0, -3, rank)
    matrix = a @ a.T
    factor = W.pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
    values, components = W.eigen(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6, atol=1e-12)
    assert np.allclose(components.T @ components, np.eye(rank), atol=1e-12)


def test_deviation_beyond_a_long_is_null():
    x = np.array([[1 << 40, 0], [3, 4]])
    assert W._deviations(x, 1, (0, 0)) == [None, 25]


def test_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")], SCHEMA)
    model = W.fit_whitening(one)
    assert [(r.whitened, r.deviation) for r in W.with_whitened(one, model).collect()] == [([], 0)] * 2
    none = one.limit(0)
    assert W.with_whitened(none, W.fit_whitening(none)).count() == 0
