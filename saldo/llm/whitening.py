"""Whitening of embeddings from exact sums of squares.

Components become whole numbers.  Besides each dimension's own squares, the
squares of the sum of every two dimensions are added up: what those exceed the
squares of both by is twice their product, so sums of squares give the whole
covariance.  They are exact whatever the number of rows; rounding only begins
when the covariance matrix is decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import materialize
from saldo.tables import read_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: the exact ``sums`` of their
    dimensions, the ``axes`` (unit eigenvectors of the covariance, one per
    column, most variance first), the ``variances`` along them, and the
    ``total`` variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the components as whole numbers.

    A component c becomes floor(1024 c) + 100000, which must fit 64 bits.  Rows
    whose vector is null, empty, or holds null or non-finite components are left
    out, as are vectors of another length than most.  Repeated rows all count.
    """
    wide = F.col(vector).cast("array<double>")
    finite = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c)
                      & (F.abs(c) < float("inf")))
    usable = table.where(finite & (F.size(wide) > 0)).select("vec_id", F.transform(
        wide, lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))
    usual = (usable.groupBy(F.size("x").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    return usable.where(F.size("x") == (usual["width"] if usual else 0))


def _rows(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """Whole numbers as they are if no result exceeds 64 bits, else as Python's,
    which have no bounds."""
    return values if most < 2 ** 63 else values.astype(object)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]
           ) -> list[int]:
    """Exact totals over all vectors of what ``measure`` sums up for some."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_rows(batch.column(0))).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch(
                [pa.array(range(len(total)), pa.int32()),
                 pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))],
                names=["place", "total"])
    parts = vectors.select("x").mapInArrow(run, "place int, total decimal(38,0)")
    return [int(r["total"]) for r in parts.groupBy("place").agg(
        F.sum("total").alias("total")).orderBy("place").collect()]


def _sums(x: np.ndarray) -> np.ndarray:
    exact = _exact(x, len(x) * int(np.abs(x).max()))
    return np.append(exact.sum(0), len(x))


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Squares of the sum of every two centred dimensions, each with itself too."""
    def measure(x: np.ndarray) -> np.ndarray:
        d = x - centre
        d = _exact(d, len(d) * (2 * int(np.abs(d).max())) ** 2)
        return np.concatenate([((d[:, i:] + d[:, i:i + 1]) ** 2).sum(0)
                               for i in range(d.shape[1])])
    return measure


def _centre(sums: list[int], n: int) -> np.ndarray:
    """The whole numbers next to the means."""
    return np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, each dimension's sum, and the covariance matrix
    (divisor n) of a stored table with ``x``.

    Values are centred on the whole number next to their mean before they are
    squared; what remains of the mean is taken off exactly at the end.  Each task
    sends one number for every two dimensions, so the driver holds a matrix.
    """
    *sums, n = _total(vectors, _sums) or [0]
    width = len(sums)
    if not n:
        return 0, [], np.zeros((0, 0))
    centre = _centre(sums, n)
    pairs = np.zeros((width, width), object)
    pairs[np.triu_indices(width)] = _total(vectors, _squares(centre))
    left = [s - n * int(c) for s, c in zip(sums, centre)]
    matrix = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            # A dimension added to itself has four times its squares.
            product = (4 * pairs[i, j] - pairs[i, i] - pairs[j, j]) // 8 if i < j \
                else pairs[i, i] // 4
            matrix[i, j] = matrix[j, i] = (n * product - left[i] * left[j]) / n ** 2
    return n, sums, matrix


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the axes of most variance.  Axes along which the vectors don't
    vary, but for rounding, are left out: nothing can scale them to one."""
    n, sums, matrix = covariance(vectors)
    values, axes = np.linalg.eigh(matrix) if n else (np.zeros(0), matrix)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max(initial=0) * len(values) * 1e-15]
    return Whitening(n, sums, axes[:, order], values[order], float(np.trace(matrix)))


def whiten(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one number per axis) and ``deviation``: the sum
    over dimensions of (n x - sum)^2, exact."""
    n = learned.n
    centre = _centre(learned.sums, n) if n else np.zeros(0, np.int64)
    left = [s - n * int(c) for s, c in zip(learned.sums, centre)]
    axes = learned.axes / np.sqrt(learned.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            d = _rows(batch.column(1)) - centre
            most = int(np.abs(d).max())
            exact = _exact(d, len(centre) * most * max(most, *map(abs, left), 1))
            squares = (exact ** 2).sum(1)
            mixed = exact @ np.array(left, exact.dtype)
            rest = sum(r * r for r in left)
            deviation = [Decimal(n * n * int(q) - 2 * n * int(m) + rest)
                         for q, m in zip(squares, mixed)]
            found = (d - np.array([r / n for r in left])) @ axes
            yield pa.record_batch(
                [batch.column(0), pa.array(list(found), pa.list_(pa.float64())),
                 pa.array(deviation, pa.decimal128(38, 0))],
                names=["vec_id", "whitened", "deviation"])
    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        run, "vec_id long, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: its
    largest difference in any entry."""
    part = lambda i: F.get("whitened", F.lit(i))
    entries = [F.abs(F.covar_pop(part(i), part(j)) - (1.0 if i == j else 0.0))
               for i in range(components) for j in range(i, components)]
    return max(whitened.agg(*entries).first()) if entries else 0.0


def whitened_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight axes of most variance, a row per axis."""
    vectors = materialize(whole_vectors(read_table(spark, data_dir, "embeddings")),
                          "whole_vectors")
    learned = fit(vectors)
    whitened = materialize(whiten(vectors, learned), "whitened")
    error = identity_error(whitened, len(learned.variances))
    shares = F.array(*[F.lit(float(v / learned.total)) for v in learned.variances]
                     ).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened")
                            .alias("axis", "whitened"))
            .select("vec_id", (F.col("axis") + 1).alias("component"),
                    F.lit(learned.n).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened",
                    F.get(shares, F.col("axis")).alias("explained"),
                    F.lit(error).alias("identity_error")))
