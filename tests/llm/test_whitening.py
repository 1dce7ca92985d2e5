"""Whitening against numpy's own covariance and eigenvectors."""

import numpy as np
from pyspark.sql import functions as F

from roadlake.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>"


def rows_of(vectors):
    return [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 5).astype(np.float32)
    found = {r.vec_id: r for r in whiten(spark, spark.createDataFrame(rows_of(vectors), SCHEMA), 5).collect()}
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:5], basis[:, ::-1][:, :5]
    expected, whitened = centred @ basis / np.sqrt(values), np.array([found[i].whitened for i in range(n)])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(found[0].explained, values / np.trace(np.cov(x.T, bias=True)), rtol=1e-10)
    assert [int(found[i].deviation) for i in range(n)] == [int(((n * r - x.sum(axis=0)) ** 2).sum()) for r in x]
    assert found[0].identity_error < 1e-9 and found[0].n == n


def test_eigenvectors_of_repeated_and_close_eigenvalues():
    rng = np.random.default_rng(4)
    q, _ = np.linalg.qr(rng.normal(size=(40, 40)))
    for values in (np.ones(40), np.repeat([9.0, 4.0, 1.0, 0.0], 10), 1 + 1e-12 * np.arange(40), np.geomspace(1e9, 1e-2, 40)):
        matrix = (q * values) @ q.T
        found, vectors = leading_components((matrix + matrix.T) / 2, 25)
        k = len(found)
        assert k == min(25, (values > 1e-12 * values.max()).sum())
        assert np.allclose(found, np.sort(values)[::-1][:k], rtol=1e-9, atol=1e-13 * values.max())
        assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-10
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * values.max()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (None, [0.0, 9.0])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("whitened", F.lit(1))
    found = whiten(spark, table).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, len(r.whitened)) for r in found) == [
        (False, 1, 2), (False, 1, 2), (False, 2, 2), (True, 0, 2)
    ]
    same = whiten(spark, table.where("vec_id = 1")).collect()
    assert [(r.whitened, int(r.deviation), r.n) for r in same] == [([], 0, 2)] * 2
    assert whiten(spark, table.where("false")).count() == 0
    assert [r.whitened for r in whiten(spark, spark.createDataFrame([(1, [])], SCHEMA)).collect()] == [[]]
