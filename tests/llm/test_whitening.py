"""Whitened vectors against the same in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from ratingflow.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, x array<long>, n long, weight double"


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(2)
    x = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) * 20).astype(int) + 1_000_000
    x[:, 5] = 1_000_003  # a dimension without variance
    return np.concatenate([x, np.repeat(x[:1], 200, 0)])


def test_equals_numpy_with_copies_as_weights(spark, vectors):
    rows = [(k, v.tolist(), 0, 0.0) for k, v in enumerate(vectors)]
    rows += [(900, None, 0, 0.0), (901, [1, None, 2, 3, 4, 5], 0, 0.0)]
    found = {r.vec_id: r for r in whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), 4).collect()}
    n = len(vectors)
    assert sorted(found) == list(range(n))
    apart = n * vectors - vectors.sum(0)
    assert all(int(found[k].deviation) == sum(int(v) ** 2 for v in apart[k]) for k in range(n))
    variance, components = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    variance, components = variance[::-1], components[:, ::-1]
    want = apart / n @ components[:, :4] / np.sqrt(variance[:4])
    got = np.array([found[k].whitened for k in range(n)])
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    assert np.allclose(found[0].explained, variance[:4] / variance.sum())
    assert found[0].identity_error == pytest.approx(np.abs(got.T @ got / n - np.eye(4)).max(), abs=1e-12)
    assert found[0].identity_error < 1e-9 and found[0].n == n


def test_each_different_vector_can_count_once(spark, vectors):
    rows = [(k, v.tolist(), 0, 0.0) for k, v in enumerate(vectors)]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA), 9, by_copies=False).collect()
    once = {tuple(r.whitened) for r in found}
    got = np.array(sorted(once))
    assert {r.n for r in found} == {len(np.unique(vectors, axis=0))} == {len(once)}
    assert got.shape[1] == 5 and np.allclose(got.T @ got / len(got), np.eye(5), atol=1e-9)


def test_lengths_are_fitted_apart_and_equal_vectors_have_no_components(spark):
    rows = [(1, [4, 9], 0, 0.0), (2, [6, 9], 0, 0.0), (None, [5, 5, 5], 0, 0.0), (4, [5, 5, 5], 0, 0.0), (5, [], 0, 0.0)]
    found = {r.vec_id: (r.n, int(r.deviation), [abs(v) for v in r.whitened])
             for r in whitened_vectors(spark.createDataFrame(rows, SCHEMA), 3).collect()}
    assert found == {1: (2, 4, [1.0]), 2: (2, 4, [1.0]), None: (2, 0, []), 4: (2, 0, []), 5: (1, 0, [])}
    assert whitened_vectors(spark.createDataFrame([], SCHEMA), 3).collect() == []


def test_deviation_is_exact_beyond_64_bits(spark):
    rows = [(1, [0, 4_000_000_000], 0, 0.0), (2, [3, 0], 0, 0.0)]
    found = {int(r.deviation) for r in whitened_vectors(spark.createDataFrame(rows, SCHEMA), 1).collect()}
    assert found == {9 + 16 * 10 ** 18}
