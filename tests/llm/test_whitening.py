"""Whitened vectors against NumPy's covariance of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from sunledger.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, copies string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    made = [list(map(float, np.float32(v))) for v in random.normal(0, 1, (60, 5)) * [3, 2, 1, 0.5, 0.2]]
    return made + [made[0]] * 40  # one vector is very common


def test_whitening_equals_numpy(spark, vectors):
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0]]
    rows = [(i, v, "n", "c") for i, v in enumerate(vectors + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=4)
    assert found.columns == ["vec_id", "embedding", "copies", "n", "deviation", "whitened", "explained", "identity_error"]
    result = {r["vec_id"]: r for r in found.collect()}
    assert set(result) == set(range(len(vectors)))
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    spread, directions = np.linalg.eigh(covariance)
    for i, row in result.items():
        assert (row["n"], row["deviation"]) == (n, sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], total)))
        assert row["explained"] == pytest.approx((spread[::-1] / spread.sum())[:4]) and row["identity_error"] < 1e-9
        projected = ((x[i] - total / n) @ directions / np.sqrt(spread))[::-1][:4]
        assert np.abs(row["whitened"]) == pytest.approx(np.abs(projected), abs=1e-7)


def test_distinct_vectors_may_weigh_the_same(spark, vectors):
    rows = [(i, v, None, None) for i, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), by_copies=False).collect()
    assert len(found) == len(vectors) and {r["n"] for r in found} == {60}
    once = np.array([r["whitened"] for r in found if r["vec_id"] < 60])
    assert np.cov(once.T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


def test_vectors_without_spread_and_no_vectors(spark):
    same = whitening.whiten(spark.createDataFrame([(i, [0.5, 2.0**29], "", "") for i in range(3)], SCHEMA)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in same] == [(0, [None, None], [None, None])] * 3
    assert whitening.whiten(spark.createDataFrame([(1, None, "", "")], SCHEMA)).count() == 0


def test_deviations_are_exact_beyond_doubles():
    x = np.array([[2**35, 1], [5, 7]])
    sums, n = [2**35 + 5, 8], 2
    assert whitening._deviations(x, sums, n) == [None, None]
    assert whitening._deviations(x // 2**6, [2**29, 0], n) == [(2 * int(a) - 2**29) ** 2 for a in (2**29, 0)]
