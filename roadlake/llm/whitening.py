"""Whitening of embeddings: projection on leading components with unit variance.

Executors sum the vectors and then their centred products, so only tables of one
row a pair of dimensions reach Spark's driver. There the covariance becomes
tridiagonal by Householder reflections, bisection with Sturm counts finds the
leading eigenvalues, and inverse iteration their vectors. The components travel
back to the executors, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.workspace import new_folder

SCALE, OFFSET = 64, 1_000_000
EPS = np.finfo(float).eps


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor holds a null or non-finite entry."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite))


def grid(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole steps of 1/64, from an offset; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    cells = np.zeros((len(column), width))
    cells[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * cells).astype(np.int64) + OFFSET


def dimension_sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += len(batch)
            total += grid(batch["embedding"], width).sum(axis=0)
        yield pa.record_batch([pa.array(range(-1, width), pa.int32()), pa.array([n, *total], pa.int64())], names=["i", "s"])

    parts = vectors.select("embedding").mapInArrow(add, "i int, s long")
    rows = parts.groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    sums = {row.i: int(row.s) for row in rows}
    return sums.get(-1, 0), [sums.get(i, 0) for i in range(width)]


def centred_products(rows: DataFrame, width: int, centred) -> np.ndarray:
    """Sum over all rows of each centred row's outer product with itself.

    ``centred`` turns an Arrow batch into a matrix of centred rows. Each task
    adds up one matrix; Spark adds up those of all tasks.
    """
    i, j = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = centred(batch)
            total += y.T @ y
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "p"])

    cells = rows.mapInArrow(multiply, "i int, j int, p double").groupBy("i", "j").agg(F.sum("p").alias("p")).collect()
    out = np.zeros((width, width))
    for cell in cells:
        out[cell.i, cell.j] = out[cell.j, cell.i] = cell.p
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and basis ``q`` with ``matrix = q @ T @ q.T``, by Householder reflections."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if not length:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues of a symmetric tridiagonal matrix, falling, by bisection."""
    around = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    smallest = EPS * max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny)
    squares, wanted = np.insert(side**2, 0, 0), len(diagonal) - np.arange(k)
    for _ in range(100):
        middle = (low + high) / 2
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, s in zip(diagonal, squares, strict=True):  # Sturm count: negative pivots are eigenvalues below
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
            below += pivot < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchange."""
    n = len(diagonal)
    upper, x = np.zeros((n, 3)), right.copy()
    row = np.array([diagonal[0] - shift, side[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([side[i], diagonal[i + 1] - shift, side[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        row[0] = row[0] or smallest
        factor = below[0] / row[0]
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    upper[n - 1] = row
    upper[n - 1, 0] = row[0] or smallest
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - upper[i, 1 : n - i] @ x[i + 1 : i + 3]) / upper[i, 0]
    return x


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one a column, by inverse iteration.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other after every step, as the iteration alone would let them converge.
    """
    n, found = len(diagonal), []
    norm = max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    start, seed = 0, np.random.default_rng(1)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            start = k
        x = seed.standard_normal(n)
        for _ in range(5):
            x = _solve(diagonal, side, value, x / np.linalg.norm(x), EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                for other in found[start:]:
                    x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    return np.array(found).T.reshape(n, len(values))


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` greatest eigenvalues, falling, and their unit vectors as columns; those without variance are left out."""
    diagonal, side, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, side, min(k, len(covariance)))
    values = values[values > len(covariance) * EPS * max(values[0], 0)]
    return values, q @ eigenvectors(diagonal, side, values)


def square_sums(steps: np.ndarray) -> list[Decimal]:
    """Exact sum of squares of every row of whole numbers, whatever their size."""
    if not steps.size or int(np.abs(steps).max()) ** 2 * steps.shape[1] >= 1 << 63:
        steps = steps.astype(object)
    return [Decimal(int(s)) for s in (steps * steps).sum(axis=1)]


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each usable vector's place on the leading components, scaled to unit variance.

    ``vectors`` has vec_id and embedding; other columns are ignored. Entries count
    in whole steps of 1/64. Per row: vec_id, ``n`` (vectors in the fit),
    ``deviation`` (exact square distance from the mean, times the square of n),
    ``whitened`` and ``explained`` (arrays with one entry a component) and
    ``identity_error`` (largest entry of the whitened covariance minus the
    identity, measured on the result).

    Vectors that are null or hold a null or non-finite entry are left out. Shorter
    vectors count as filled up with zeros. Components without variance are left
    out, so equal vectors get empty arrays; no vectors give an empty result.
    Repeated rows count each time and stay.
    """
    rows = usable(vectors).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    n, sums = dimension_sums(rows, width)
    total = np.array(sums, np.int64)
    steps_from_mean = lambda batch: n * grid(batch["embedding"], width) - total
    if n and width:
        covariance = centred_products(rows.select("embedding"), width, lambda b: steps_from_mean(b) / n) / n
        values, vectors_of = leading_components(covariance, components)
        trace = float(np.trace(covariance))
    else:
        values, vectors_of, trace = np.empty(0), np.empty((width, 0)), 0.0
    projection, explained = vectors_of / np.sqrt(values), (values / trace).tolist() if trace else []
    k = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = steps_from_mean(batch)
            places = np.einsum("rd,dk->rk", steps / n, projection)  # the same bits whatever the batch
            ends = np.arange(len(batch) + 1, dtype=np.int32) * np.int32(k)
            lists = pa.ListArray.from_arrays(ends, places.ravel())
            yield pa.record_batch(
                [batch["vec_id"], pa.array(square_sums(steps), pa.decimal128(38, 0)), lists],
                names=["vec_id", "deviation", "whitened"],
            )

    folder = new_folder(spark, "whitened")
    rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>").write.parquet(folder)
    result = spark.read.parquet(folder)
    error = 0.0
    if k:
        matrix = lambda batch: batch["whitened"].flatten().to_numpy().reshape(-1, k)
        means = result.select(*[F.avg(F.col("whitened")[i]) for i in range(k)]).first()
        centre = np.array(means, float)
        spread = centred_products(result.select("whitened"), k, lambda b: matrix(b) - centre) / n
        error = float(np.abs(spread - np.eye(k)).max())
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return result.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
