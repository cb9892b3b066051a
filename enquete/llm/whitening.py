"""Whitening of embeddings: uncorrelated components of unit variance.

The rows are centred and orthogonalised by shifted Cholesky QR: tasks sum up the
products of their rows (a Gram matrix), the Cholesky factor R of the sum turns the rows
into orthonormal ones through a triangular solve, and this is repeated until they are
orthonormal to rounding. Squared condition numbers, which spoil a covariance matrix, do no
harm this way. The singular values and vectors of the product of all R are those of the
centred rows. Only matrices of the vectors' length squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATRICES = 16  # sums that reach the driver, whatever the number of tasks
PASSES = 12


@dataclass
class Whitening:
    """Mean, components and variances of ``n`` vectors of one length."""

    n: int = 0
    sums: np.ndarray = field(default_factory=lambda: np.zeros(0))
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))  # a column for each component
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))  # falling
    total_variance: float = 0.0
    identity_error: float = 0.0  # largest difference between the whitened rows' covariance and the identity

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows."""
        return (rows - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def usable(vector: str | Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    vectors = batch.column(column)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over blocks of rows: by task, then in ``MATRICES`` tasks, then here."""
    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_rows(batch, "vector"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"vector": pa.array([total.reshape(-1).tolist()], pa.list_(kind))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_rows(batch, "vector").sum(axis=0) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"vector": pa.array([total.tolist()], pa.list_(kind))})

    sample = measure(np.zeros((1, vectors.length), dtype=vectors.kind))
    kind, schema = ((pa.int64(), "vector array<bigint>") if sample.dtype.kind == "i" else
                    (pa.float64(), "vector array<double>"))
    parts = vectors.rows.mapInArrow(by_task, schema).repartition(MATRICES).mapInArrow(add, schema).collect()
    return sum(np.array(r["vector"], dtype=sample.dtype) for r in parts).reshape(sample.shape)


@dataclass
class _Vectors:
    """Usable vectors of one length."""

    rows: DataFrame
    length: int
    kind: type


def fit(vectors: DataFrame, vector_col: str = "embedding", most: int = 32) -> Whitening:
    """Learn up to ``most`` components from all usable vectors of the commonest length.

    Null vectors, empty ones and those with null or non-finite entries are left out. If
    several lengths are equally common the largest counts. Directions without variance
    are no components, so equal or too few rows give fewer, and an empty table none.
    Repeated rows count each time. Sums of integer vectors are exact.
    """
    rows = vectors.where(usable(vector_col)).select(F.col(vector_col).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if sizes is None:
        return Whitening()
    n, length = sizes["count"], sizes["length"]
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    rows = _Vectors(rows.where(F.size("vector") == length), length, np.int64 if whole else np.float64)
    sums = _summed(rows, lambda x: x.sum(axis=0, dtype=np.int64 if whole else np.float64))
    mean = sums / n

    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = (x - mean).T
        for factor in factors:
            x = np.linalg.solve(factor.T, x)
        return x @ x.T

    total = 0.0
    for _ in range(PASSES):
        products = _summed(rows, gram)
        if not factors:
            total = float(np.trace(products))
            if total == 0:
                return Whitening(n, sums, np.zeros((length, 0)))
        # Orthonormal columns, or zero where a column depends on those before it.
        elif np.abs(products @ products - products).max() < 1e-11:
            break
        factors.append(_factor(products, n, shifted=not factors))

    composed = np.eye(length)
    for factor in factors:
        composed = factor @ composed
    # The last products are the identity but for dependent columns, which they take out.
    _, values, directions = np.linalg.svd(products @ composed)
    real = values[:most] > length * np.finfo(float).eps * 8 * values[0]
    model = Whitening(n, sums, directions[:most][real].T, values[:most][real] ** 2 / n, total / n)
    model.identity_error = _identity_error(rows, model)
    return model


def _factor(products: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor. The shift makes up for rounding that left the matrix indefinite."""
    if not shifted:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:
            pass
    length = len(products)
    shift = 11 * (n * length + length * (length + 1)) * np.finfo(float).eps / 2 * np.trace(products)
    return np.linalg.cholesky(products + shift * np.eye(length)).T


def _identity_error(rows: _Vectors, model: Whitening) -> float:
    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.apply(x), np.ones(len(x))])
        return white.T @ white

    found = _summed(rows, products) / model.n
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])  # the means are zero to rounding
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with a column ``whitened``: the values of every component.

    Only rows that the model was or could have been fitted to are returned.
    """
    length = len(model.sums)
    rows = vectors.where(usable(vector_col) & (F.size(vector_col) == length)).drop("whitened")
    schema = rows.withColumn("whitened", F.lit(None).cast("array<double>")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = model.apply(_rows(batch, vector_col))
                ends = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, white.reshape(-1))],
                                                 [*batch.schema.names, "whitened"])

    return rows.mapInArrow(apply, schema)
