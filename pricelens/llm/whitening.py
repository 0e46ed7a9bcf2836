"""Whitening of embeddings: principal components, scaled to variance 1.

Vectors are cut to a fixed grid first, so that their number, sums and deviations
are exact whatever the order in which Spark adds them.  The centred scatter matrix
is summed over all tasks.  Its *pivoted Cholesky* factor L is then turned by
*one-sided Jacobi* rotations of its columns until these are orthogonal: with
V = L L', the squared column norms are the eigenvalues of V and the normalised
columns its components.  This keeps small eigenvalues accurate, and the factor is
only as large as a vector is long, squared, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.tables import read_embeddings
from pricelens.sources.tablestore import stage

#: Steps of the grid to a unit.
GRID = 256
COMPONENTS = 4
MOST_SWEEPS = 60
LONG_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class Whitening:
    """Fitted over n distinct vectors with these sums; columns of ``components`` are unit vectors."""

    n: int = 0
    sums: tuple[int, ...] = ()
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    eigenvalues: np.ndarray = field(default_factory=lambda: np.zeros(0))
    trace: float = 0.0
    #: Largest absolute entry of the whitened vectors' covariance minus the identity, as measured.
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def projection(self) -> np.ndarray:
        """Takes centred vectors to whitened ones."""
        return self.components / np.sqrt(self.eigenvalues)


def on_grid(vector: Column) -> Column:
    """The vector as longs, floor(GRID * entry); null if it is null, empty or holds a null or non-finite entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(fit: DataFrame, size: int) -> tuple[int, ...]:
    """Exact sums of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            x = _matrix(batch, "x", size)
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        totals = [Decimal((h << 32) + l) for h, l in zip(high.tolist(), low.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(totals, pa.decimal128(38, 0))], ["i", "total"])

    totals = fit.mapInArrow(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return tuple(int(r["total"]) for r in sorted(totals))


def _scatter(fit: DataFrame, mean: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Sum over all vectors of c c', where c is the centred vector, projected if asked for."""
    size = len(mean) if projection is None else projection.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch, "x", len(mean)) - mean
            centred = centred if projection is None else centred @ projection
            total += centred.T @ centred
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    entries = fit.mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(size * size)
    for r in entries:
        total[r["at"]] = r["total"]
    return total.reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L' = matrix, for a positive semi-definite matrix.

    The largest remaining diagonal entry comes next, so L is triangular but for
    the order of its rows; it has one column for each dimension of the matrix's range.
    """
    rest = np.diag(matrix).copy()
    least = len(rest) * np.finfo(float).eps * max(rest.max(initial=0.0), 0.0)
    columns: list[np.ndarray] = []
    open_rows = np.ones(len(rest), dtype=bool)
    while open_rows.any():
        pivot = int(np.argmax(np.where(open_rows, rest, -np.inf)))
        if rest[pivot] <= least:
            break
        known = np.array(columns).reshape(len(columns), len(rest))
        column = (matrix[:, pivot] - known.T @ known[:, pivot]) / np.sqrt(rest[pivot])
        column[~open_rows] = 0.0
        open_rows[pivot] = False
        columns.append(column)
        rest = rest - column**2
    return np.array(columns).reshape(len(columns), len(rest)).T


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; L L' stays the same.

    Each round turns disjoint pairs together; a sweep meets every pair once.
    """
    a = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(a.shape[1]), a.shape[1] // 2
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in range(len(order) - 1):
            left, right = order[:half], order[half:][::-1]
            p, q = a[:, left], a[:, right]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            skew = np.abs(pq) > 2 * np.finfo(float).eps * np.sqrt(pp * qq)
            if skew.any():
                turned = True
                zeta = (qq - pp)[skew] / (2 * pq[skew])
                tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                p, q = p[:, skew], q[:, skew]
                a[:, left[skew]], a[:, right[skew]] = cosine * p - sine * q, sine * p + cosine * q
            order = np.concatenate((order[:1], np.roll(order[1:], 1)))
        if not turned:
            break
    return a[:, : factor.shape[1]]


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of a covariance matrix, falling, and their components as columns."""
    turned = one_sided_jacobi(pivoted_cholesky(matrix))
    norms = np.sqrt((turned**2).sum(axis=0))
    order = np.argsort(-norms, kind="stable")
    order = order[norms[order] > 0]
    components = turned[:, order] / norms[order]
    largest = components[np.argmax(np.abs(components), axis=0), np.arange(len(order))]
    return norms[order] ** 2, components * np.sign(largest)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit the whitening over the distinct vectors on the grid.

    Unusable vectors (see ``on_grid``) are left out, and so are those whose length
    is not the most common one.  Without a vector there are no components; neither
    are there any for directions in which the vectors don't vary.
    """
    spark = vectors.sparkSession
    fit = stage(spark, vectors.select(on_grid(F.col(vector)).alias("x")).where("x is not null").distinct(), "grid-vectors")
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return Whitening()
    size, n = lengths["size"], lengths["count"]
    fit = fit.where(F.size("x") == size)
    sums = _sums(fit, size)
    mean = np.array([s / n for s in sums])
    covariance = _scatter(fit, mean) / n
    values, directions = eigen(covariance)
    model = Whitening(n, sums, directions[:, :components], values[:components], float(np.trace(covariance)))
    if not len(model.eigenvalues):
        return model
    error = np.abs(_scatter(fit, mean, model.projection) / n - np.eye(len(model.eigenvalues))).max()
    return Whitening(n, sums, model.components, model.eigenvalues, model.trace, float(error))


def _deviations(x: np.ndarray, n: int, sums: tuple[int, ...]) -> list[int | None]:
    """Exact sums of (n*x - sums)^2; null beyond the range of a long."""
    reach = n * max(-int(x.min(initial=0)), int(x.max(initial=0))) + max(map(abs, sums))
    exact = np.int64 if reach**2 * len(sums) <= LONG_MAX else object
    total = ((n * x.astype(exact) - np.array(sums, dtype=exact)) ** 2).sum(axis=1).tolist()
    return [t if t <= LONG_MAX else None for t in total]


def with_whitened(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Keep the rows with a usable vector and add ``whitened`` (array of double) and ``deviation``.

    deviation is the squared distance from the mean on the grid, times n^2, as an
    exact long (null if it is too large for one).  Other columns pass through;
    existing columns of the two names are replaced.  Repeated rows stay repeated.
    """
    kept = [f for f in vectors.schema if f.name not in ("whitened", "deviation")]
    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    if not model.n:
        return vectors.sparkSession.createDataFrame([], schema)
    grid = on_grid(F.col(vector))
    rows = vectors.select(F.struct(*(F.col(f"`{f.name}`") for f in kept)).alias("row"), grid.alias("x")).where(F.size("x") == len(model.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = model.mean, model.projection
        for batch in batches:
            x = _matrix(batch, "x", len(mean))
            whitened = (x - mean) @ projection
            ends = np.arange(len(x) + 1, dtype=np.int32) * projection.shape[1]
            added = [pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())), pa.array(_deviations(x, model.n, model.sums), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.column("row").flatten(), *added], schema.names)

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and principal component: its whitened coordinate, and how much the component explains."""
    vectors = read_embeddings(spark, data_dir).select("vec_id", "embedding")
    model = fit_whitening(vectors)
    explained = F.lit([float(e / model.trace) for e in model.eigenvalues] or [0.0])
    rows = with_whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
