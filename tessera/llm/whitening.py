"""Whitened principal components of embeddings, from variances alone.

The variance of a sum of two dimensions is that of each plus twice their covariance. So it
is enough to add up squares of centred values, for every dimension and every sum of two, and
to take differences. All of it is done in whole numbers, so nothing is lost to rounding and
the order in which tasks end does not matter; only the eigenvectors are floating point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table


def whole_vectors(rows: DataFrame, vector: str = "embedding", steps: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole ``steps``-ths rounded down, of complete vectors.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are
    those whose length is not the most frequent one (the greater, if two are).
    """
    entry = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    some = rows.where(F.size(vector) > 0).where(~F.exists(vector, entry))
    length = some.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    same = some.where(F.size(vector) == (length["n"] if length else 0))
    return same.select("vec_id", F.transform(vector, lambda c: F.floor(c.cast("double") * steps)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _exact(values: np.ndarray) -> np.ndarray:
    """``values`` in a type in which sums of their squares over a batch cannot overflow."""
    return values if np.abs(values).max(initial=0) < 1 << 20 else values.astype(object)


def _totals(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Column sums of what ``measure`` gives for batches of vectors, as whole numbers.

    Every task sends one row per column; the driver gets one row per column in all.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))],
                names=["place", "total"],
            )

    parts = fit.select("x").mapInArrow(add, "place int, total decimal(38,0)")
    return np.array([int(r[1]) for r in sorted(parts.groupBy("place").agg(F.sum("total")).collect())], object)


def _squares(values: np.ndarray) -> np.ndarray:
    """For i <= j in rows of the upper triangle: summed squares of column i, or of i plus j."""
    out = []
    for i in range(values.shape[1]):
        both = values[:, i:] + values[:, i : i + 1]
        both[:, 0] = values[:, i]
        out.append((both * both).sum(axis=0))
    return np.concatenate(out)


@dataclass(frozen=True)
class Whitening:
    """What a fit list says: ``n`` vectors with ``sums`` by dimension, their exact ``covariance``
    (as doubles), and its largest ``eigenvalues`` with unit eigenvectors as columns of ``axes``."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    eigenvalues: np.ndarray
    axes: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` on the components at unit variance; NaN where a component has none."""
        mean = np.array([s / self.n for s in self.sums])
        some = self.eigenvalues > np.trace(self.covariance) * 1e-13
        return (x - mean) @ self.axes / np.sqrt(np.where(some, self.eigenvalues, np.nan))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sums over dimensions of (n * x - sum)**2, from values near the mean."""
        middle = self.sums // self.n
        rest = self.sums - self.n * middle
        near = _exact(x - middle.astype(np.int64))
        squares, cross = (near * near).sum(axis=1).astype(object), (near * rest.astype(np.int64)).sum(axis=1).astype(object)
        return self.n * (self.n * squares - 2 * cross) + int((rest * rest).sum())


def fit_whitening(fit: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from the column ``x`` of all rows of ``fit``; None without rows.

    The work grows with the rows times the square of the dimensions, as for any covariance.
    Values are moved by a whole number close to their mean before they are squared, and the
    exact rest of the mean is taken off the sums.
    """
    sums = _totals(fit, lambda x: np.append(_exact(x).sum(axis=0), len(x)))
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    middle = sums // n
    rest, shift = sums - n * middle, middle.astype(np.int64)
    found = _totals(fit, lambda x: _squares(_exact(x - shift)))
    dims = len(sums)
    variance = np.zeros((dims, dims), object)
    for at, i, j in zip(range(len(found)), *np.triu_indices(dims)):
        mean = rest[i] if i == j else rest[i] + rest[j]
        variance[i, j] = n * int(found[at]) - int(mean) ** 2
    own = np.diag(variance)
    covariance = np.zeros((dims, dims))
    for i, j in zip(*np.triu_indices(dims)):
        both = 2 * own[i] if i == j else variance[i, j] - own[i] - own[j]
        covariance[i, j] = covariance[j, i] = both / (2 * n * n)
    values, axes = np.linalg.eigh(covariance)
    top = slice(None, -components - 1, -1)
    axes = axes[:, top]
    return Whitening(n, sums, covariance, values[top], axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]))


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """Whitened components of every complete vector, one row per vector and component.

    ``rows`` has ``vec_id`` and ``vector``; see ``whole_vectors`` for the rows left out. Equal
    vectors count once in the fit. Added are ``component`` (from 1, by falling eigenvalue), ``n``
    (vectors in the fit), ``deviation`` (exact), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error``, how far the covariance of the whitened fit list is from
    the identity. Without variance along a component ``whitened`` is null, and without any
    variance so are ``explained`` and ``identity_error``.
    """
    spark, id_type = rows.sparkSession, rows.schema["vec_id"].dataType.simpleString()
    whole = whole_vectors(rows, vector)
    fit = keep(whole.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], f"vec_id {id_type}, {columns}")
    count = len(model.eigenvalues)

    def lists(values: np.ndarray) -> pa.Array:
        flat = pa.array(values.ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * count, pa.int32()), flat)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([lists(model.project(_matrix(batch)))], names=["w"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            deviation = pa.array([Decimal(int(v)) for v in model.deviation(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, lists(model.project(x))], names=["vec_id", "deviation", "w"])

    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    seen = fit.mapInArrow(project, "w array<double>").agg(*(F.covar_pop(F.col("w")[a], F.col("w")[b]) for a, b in pairs)).first()
    errors = [abs(v - (a == b)) for v, (a, b) in zip(seen, pairs) if v is not None]
    trace = float(np.trace(model.covariance))
    share = F.lit([float(e) / trace if trace else None for e in model.eigenvalues]).cast("array<double>")
    described = whole.mapInArrow(describe, f"vec_id {id_type}, deviation decimal(38,0), w array<double>")
    return described.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(max(errors, default=None)).cast("double").alias("identity_error"),
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of the dataset's embeddings.

    A ``deviation`` beyond the range of a long, which takes millions of vectors, is null.
    """
    found = whiten(read_dataset_table(spark, sf_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
