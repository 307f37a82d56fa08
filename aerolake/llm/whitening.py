"""Whitening of embeddings: coordinates along the main axes of their spread, scaled to unit variance.

The covariances come from squares alone. For two dimensions a and b, the variance of
their sum is var(a) + var(b) + 2 cov(a, b), so summing squared centred values for every
dimension and every sum of two dimensions gives all covariances. Embeddings are held as
whole numbers, which makes these sums exact in whatever order tasks add them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.storage import cut_lineage
from aerolake.sources.tables import read_table

#: Steps that an embedding's entries are rounded down to: 64 to the unit, counted from a number below all of them.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this size do not fit the whole numbers.
MAX_ENTRY = 1e15
#: Axes along which the vectors vary this much less than along the first hold rounding errors only.
LEAST_SPREAD = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``n`` vectors with the entry sums ``sums``; ``axes`` holds one scaled axis a row."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Entries less their means, subtracted as whole numbers first so that nothing is rounded away."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (steps - whole) - rest

    def transform(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.axes.T


def as_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, steps`` of the rows whose vector holds finite numbers only; entries become whole numbers."""
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < MAX_ENTRY))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET)
    return vectors.where(usable & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), steps.alias("steps"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def exact_sums(values: np.ndarray) -> list[int]:
    """Column sums of whole numbers, exact beyond 64 bits too."""
    low, high = values & 0xFFFFFFFF, values >> 32
    return [int(a) + (int(b) << 32) for a, b in zip(low.sum(0), high.sum(0))]


def squared_sums(centred: np.ndarray) -> list[int]:
    """Exact sums of squares of every column, then of every sum of two columns, in order."""
    if np.abs(centred).max(initial=0) >= 1 << 30:
        centred = centred.astype(object)
    sums = []
    for i in range(centred.shape[1]):
        paired = np.concatenate([centred[:, i : i + 1], centred[:, i : i + 1] + centred[:, i + 1 :]], axis=1)
        squares = paired * paired
        sums += exact_sums(squares) if squares.dtype != object else [int(s) for s in squares.sum(0)]
    return sums


def _total(vectors: DataFrame, measure) -> list[int]:
    """``measure`` of every batch of vectors, added up by position; it gives one list of whole numbers a batch."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[int] = []
        for batch in batches:
            if len(batch):
                found = measure(_matrix(batch["steps"]))
                total = [a + b for a, b in zip(total, found)] if total else found
        kind = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, kind)], ["place", "value"])

    parts = vectors.select("steps").mapInArrow(per_task, "place int, value decimal(38,0)")
    return [int(r["value"]) for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of ``distinct`` (a column ``steps``) along its main axes; None where nothing varies.

    Two passes: the sums, then the squares of entries less the whole part of their mean. What
    the driver gets are one number a dimension and one a pair of dimensions.
    """
    first = _total(distinct, lambda steps: [len(steps), *exact_sums(steps)])
    if not first:
        return None
    n, *sums = first
    middle = np.array([s // n for s in sums], np.int64)
    squares = iter(_total(distinct, lambda steps: squared_sums(steps - middle)))
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    size = len(sums)
    spread: dict[tuple[int, int], Fraction] = {}
    for i in range(size):
        for j in range(i, size):
            mean = rest[i] + (rest[j] if j > i else 0)
            spread[i, j] = Fraction(n * next(squares) - mean * mean, n * n)
    covariance = np.zeros((size, size))
    for (i, j), variance in spread.items():
        shared = variance if i == j else (variance - spread[i, i] - spread[j, j]) / 2
        covariance[i, j] = covariance[j, i] = float(shared)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values[:components] > LEAST_SPREAD * max(values[0], 0)).sum())
    if values[0] <= 0:
        return None
    return Whitening(n, sums, (vectors[:, :kept] / np.sqrt(values[:kept])).T, values[:kept] / np.trace(covariance))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference in any entry."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(fitted.axes)
        total = np.zeros((kept + 1, kept))
        for batch in batches:
            if len(batch):
                white = fitted.transform(_matrix(batch["steps"]))
                total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    parts = distinct.select("steps").mapInArrow(products, "place int, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    table = np.array([r["value"] for r in sums]).reshape(-1, len(fitted.axes)) / fitted.n
    return float(np.abs(table[:-1] - np.outer(table[-1], table[-1]) - np.eye(len(fitted.axes))).max())


def deviations(steps: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Squared distance of each vector from the mean, times ``n`` squared, exact; None where it exceeds a long."""
    whole = np.array([s // fitted.n for s in fitted.sums], np.int64)
    rest = [s % fitted.n for s in fitted.sums]
    near = steps - whole
    if (np.abs(near).max(initial=0) + 1.0) * fitted.n < 2**31 / np.sqrt(steps.shape[1]):
        apart = near * fitted.n - np.array(rest, np.int64)
        return (apart * apart).sum(1).tolist()
    apart = near.astype(object) * fitted.n - np.array(rest, object)
    return [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(1)]


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: each vector along up to ``components`` axes.

    The axes are those of the distinct vectors, so copies do not pull them. ``n`` counts
    these, ``deviation`` is the squared distance from their mean times n², ``explained`` an
    axis' share of the spread, and ``identity_error`` the check that whitening worked. Rows
    without a vector, with an empty one, or with a null or not finite entry are left out;
    the other vectors must have equal lengths. Axes along which nothing varies are left
    out, so equal vectors give no rows, as does an empty table. Other columns play no part.
    """
    rows = cut_lineage(as_steps(vectors, id_col, vector_col))
    distinct = cut_lineage(rows.select("steps").distinct())
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {schema}"
    fitted = fit(distinct, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, fitted)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(fitted.axes)
        for batch in batches:
            if not len(batch):
                continue
            steps = _matrix(batch["steps"])
            row = np.repeat(np.arange(len(steps)), kept)
            columns = {
                "id": batch["id"].take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(steps))),
                "n": pa.array(np.full(len(row), fitted.n)),
                "deviation": pa.array(deviations(steps, fitted), pa.int64()).take(pa.array(row)),
                "whitened": pa.array(fitted.transform(steps).ravel()),
                "explained": pa.array(np.tile(fitted.explained, len(steps))),
                "identity_error": pa.array(np.full(len(row), error)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(convert, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along the 16 axes of their largest spread."""
    return whitened(read_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
