"""Whitening of embeddings: their strongest independent directions, each at unit variance.

1. Entries are turned into integers (256 steps to 1), so that equal vectors are
   recognised and sums don't depend on how the rows are spread over tasks.  The
   directions are fitted on the distinct vectors, so copies carry no weight.
2. Tasks add up outer products of centred vectors.  Only this scatter matrix, of
   the size of one vector squared, reaches the driver, however many rows there are.
3. Pivoted Cholesky factors the scatter; one-sided Jacobi rotates the factor's
   columns until they are orthogonal (Veselic and Hari, "A Note on a One-Sided
   Jacobi Algorithm", 1989).  The squared norms of the rotated columns are then the
   scatter's eigenvalues and the columns, scaled to length 1, its eigenvectors.

Rows whose vector is null or holds a null or non-finite entry are left out, and
those of another length than most (of equally many: than the longest).  Directions
without any variance can't be whitened: there are as many components as the
distinct vectors have dimensions of their own, at most those asked for, and no
rows come out where there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import table, written

STEPS = 256
COMPONENTS = 4


@dataclass
class Whitening:
    """``components`` has a unit vector per row and ``variances`` the variance along each."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean, whose whole part is taken off first and exactly."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums)^2 of each row, exact; null where a 64-bit integer can't hold it."""
        if (float(np.abs(x).max(initial=0)) * self.n + float(np.abs(self.sums).max())) ** 2 * x.shape[1] < 2.0**62:
            return ((self.n * x - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1).tolist()
        return [value if value < 2**63 else None for value in exact]


def integer_vectors(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """Stored rows (vec_id, x) of all usable vectors, with x = floor(steps * entry)."""
    unusable = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    usable = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~unusable & (F.size("embedding") > 0))
    rows = written(usable.select("vec_id", x.alias("x")), "integer_vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (usual.size if usual else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scatter(fit: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all x - centre; whole numbers, so exact in any order up to 2^53."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                centred = (_matrix(batch.column(0)) - centre).astype(float)
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "value": pa.array(list(total), pa.list_(pa.float64()))})

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["value"].combine_chunks()).sum(axis=0)
        return pa.table({"row": rows["row"][:1], "value": pa.array([total], pa.list_(pa.float64()))})

    schema = "row int, value array<double>"
    # As many partial sums as tasks run at once, however many files there are; each row of the matrix is added up on its own.
    few = fit.select("x").coalesce(2 * fit.sparkSession.sparkContext.defaultParallelism)
    rows = few.mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r.value for r in sorted(rows, key=lambda r: r.row)])


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L with a = L @ L.T for a positive semi-definite matrix, one column per dimension that it spans."""
    a, columns = a.copy(), []
    least = np.diag(a).max(initial=0) * len(a) * np.finfo(float).eps
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(a)))
        if a[pivot, pivot] <= least:
            break
        column = a[:, pivot] / np.sqrt(a[pivot, pivot])
        columns.append(column)
        a -= np.outer(column, column)
        a[pivot, :] = a[:, pivot] = 0
    return np.array(columns).T.reshape(len(a), -1)


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal, by one-sided Jacobi.

    Each step rotates disjoint pairs of columns, all at once; a sweep meets every pair.
    """
    w = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(w.shape[1])
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(max(len(order) - 1, 0)):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = w[:, p], w[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(np.maximum(aa * bb, np.finfo(float).tiny))
            largest = max(largest, float(cosine.max()))
            turn = cosine > 1e-16
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
            t = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.hypot(1, zeta)) * turn
            c = 1 / np.hypot(1, t)
            w[:, p], w[:, q] = c * (a - t * b), c * (t * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])  # the next round of pairs
        if largest < 1e-14:
            break
    return w[:, : factor.shape[1]] if factor.shape[1] % 2 == 0 else w[:, np.argsort((w * w).sum(axis=0))[1:]]


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest directions of the distinct vectors x of ``fit``; None if nothing varies."""
    n = fit.count()
    if n < 2:
        return None
    sums = np.array([r.total for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])
    whole = sums // n
    rest = (sums - whole * n) / n  # what the whole part of the mean leaves
    total = _scatter(fit, whole) - n * np.outer(rest, rest)
    columns = orthogonal_columns(pivoted_cholesky(total))
    eigenvalues = (columns**2).sum(axis=0)
    strongest = np.argsort(-eigenvalues, kind="stable")[:components]
    if not len(strongest):
        return None
    units = (columns[:, strongest] / np.sqrt(eigenvalues[strongest])).T
    return Whitening(n, sums, units, eigenvalues[strongest] / n, float(np.trace(total)) / n)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    names = [f"w{k}" for k in range(len(model.variances))]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in model.whitened(_matrix(batch.column(0))).T], names=names)

    whitened = fit.select("x").mapInArrow(whiten, ", ".join(f"{name} double" for name in names))
    pairs = [(a, b) for a in names for b in names if a <= b]
    found = whitened.agg(*[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs]).first()
    return max(abs(value - (a == b)) for (a, b), value in zip(pairs, found, strict=True))


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every usable row and component.

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance
    from their mean times n squared, in whole steps, ``explained`` the component's
    share of the variance.
    """
    rows = integer_vectors(embeddings)
    fit = written(rows.select("x").distinct(), "distinct_vectors")
    model = fit_whitening(fit, components)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and model:
                x = _matrix(batch.column(1))
                values = pa.array(list(model.whitened(x)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(x), pa.int64()), values], names=["vec_id", "deviation", "values"])

    whitened = rows.mapInArrow(whiten, f"vec_id {id_type}, deviation long, values array<double>")
    shares = F.lit([float(v / model.total_variance) for v in model.variances] if model else [0.0])
    return whitened.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"),
        F.lit(identity_error(fit, model) if model else 0.0).alias("identity_error"),
    )


def whiten_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four strongest components."""
    return whiten_embeddings(table(spark, data_dir, "embeddings"))
