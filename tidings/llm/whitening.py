"""Whitening of embeddings, from an exact covariance that bit counts give.

Every vector is rounded to integers. Each task cuts its integers, shifted to
start at zero, into bit planes and packs every plane of a dimension across rows
into 64-bit words. The cross-product of two dimensions is then the weighted
number of bits that their planes have in common. Sums of these products are
exact, and so is the covariance matrix centred from them, however far the data
lie from zero; only its eigenvectors are computed in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

COMPONENTS = 16
STEPS_PER_UNIT, SHIFT = 64, 1_000_000
LARGEST = 1 << 24  # components farther from zero count as this far
BLOCK_ROWS = 1 << 13
EXACT = "decimal(38,0)"


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned from ``n`` distinct vectors."""

    n: int
    sums: np.ndarray  # of every dimension, as Python integers
    components: np.ndarray  # one unit eigenvector in each column, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of each component in the total variance
    identity_error: float  # how far the covariance of the whitened vectors is from the identity


def with_integers(df: DataFrame, vector: str, name: str) -> DataFrame:
    """The rows of ``df`` whose vector is whole and finite, with its components as integers in ``name``."""
    values = F.col(f"`{vector}`").cast("array<double>")
    finite = ~F.exists(values, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    bounded = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c))
    return df.where(F.col(f"`{vector}`").isNotNull() & finite).withColumn(
        name, F.transform(values, lambda c: F.floor(bounded(c) * STEPS_PER_UNIT) + SHIFT))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of non-negative integers (rows, dimensions), packed across rows: (planes, dimensions, words)."""
    rows = np.pad(values, ((0, -len(values) % 64), (0, 0)))
    planes = max(1, int(rows.max(initial=0)).bit_length())
    columns = np.ascontiguousarray(rows.T)
    return np.stack([np.packbits((columns >> p & 1).astype(np.uint8), axis=1).view(np.uint64) for p in range(planes)])


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two dimensions, as Python integers."""
    low = values.min(axis=0)
    packed = bit_planes(values - low)
    planes, size, _ = packed.shape
    total = np.zeros((size, size), object)
    for p in range(planes):
        for q in range(p, planes):
            common = np.stack([np.bitwise_count(plane & packed[q]).sum(axis=1, dtype=np.int64) for plane in packed[p]]).astype(object)
            total += (common if p == q else common + common.T) << (p + q)
    sums = (values - low).sum(axis=0).astype(object)
    low = low.astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(values) * np.outer(low, low)


def _scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and cross-products of the integer vectors in the column ``x``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                values = _matrix(batch.column(0).slice(start, BLOCK_ROWS), size)
                total[0, 0] += len(values)
                total[0, 1:] += values.sum(axis=0).astype(object)
                total[1:, 1:] += cross_products(values)
        row, column = np.triu_indices(size + 1)
        sums = pa.array([Decimal(v) for v in total[row, column]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), sums], names=["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(run, f"i long, j long, total {EXACT}")
    total = np.zeros((size + 1, size + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[i, j] = total[j, i] = int(value)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the distinct vectors of ``df``; None if no two differ.

    Vectors count once however often they occur, after rounding to 1/64.
    Those that are null or hold a null or non-finite component are left out.
    So are those whose length differs from the first one's. What reaches one
    machine is a matrix with a row and a column for each dimension, whatever
    the number of vectors. Directions without variance are no components.
    """
    vectors = with_integers(df.select(vector), vector, "x").select("x").where(F.size("x") > 0)
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    n, sums, products = _scatter(vectors.where(F.size("x") == first[0]).distinct(), first[0])
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / n**2).astype(float)
    variances, vectors_ = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max() * len(variances) * np.finfo(float).eps]
    if not len(order):
        return None
    chosen, variance = vectors_[:, order], variances[order]
    scaled = chosen / np.sqrt(variance)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max()
    return Whitening(n, sums, chosen, variance, variance / np.trace(covariance), float(error))


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's uncorrelated components of unit variance, and its ``deviation``.

    ``deviation`` is the exact squared distance from the mean vector times the
    squared number of fitted vectors. Rows whose vector :func:`fit_whitening`
    leaves out are dropped, and without a model all are. Columns that already
    have these names are replaced.
    """
    added = StructType([StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))])
    usable = with_integers(df.drop(*added.names), vector, "__x__").where(F.size("__x__") == (len(model.sums) if model else -1))
    kept = usable.columns[:-1]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            size, scaled = len(model.sums), model.components / (np.sqrt(model.variances) * model.n)
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = _matrix(part.column(len(kept)), size)
                farthest = max(abs(model.n * int(edge) - s) for edge in (values.min(), values.max()) for s in model.sums)
                exact = np.int64 if farthest**2 * size < 2**63 else object
                apart = model.n * values.astype(exact) - model.sums.astype(exact)
                squares = (apart**2).sum(axis=1)
                deviation = (pa.array(squares).cast(pa.decimal128(38, 0)) if exact is np.int64
                             else pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0)))
                whitened = (apart.astype(float) @ scaled).ravel()
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * scaled.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(whitened)), deviation],
                                                 names=[*kept, *added.names])

    return usable.mapInArrow(run, StructType([*usable.schema.fields[:-1], *added.fields]))
