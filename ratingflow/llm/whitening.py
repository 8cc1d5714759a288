"""Whitening of embeddings: components of equal variance without correlation.

Equal vectors are one entry with a count, so a vector that a third of all rows
share is centred, multiplied and projected once.  Sums are exact whole numbers,
and covariances are taken of centred values, so a large common offset of the
vectors costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored

#: Components of less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """What was fitted to the vectors of one length."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean."""
        return (self.n * x - self.total) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variance)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact sum of (n x - total)^2 over the dimensions."""
        apart = self.n * x - self.total
        if np.abs(apart).max(initial=0) < 2 ** 31 / max(1, x.shape[1]) ** 0.5:
            return pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([sum(int(v) ** 2 for v in row) for row in apart], pa.decimal128(38, 0))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch by length, with their row numbers."""
    vectors = batch.column("x")
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for width in np.unique(lengths):
        rows = np.flatnonzero(lengths == width)
        yield int(width), rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)


def _products(entries: DataFrame, right: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per vector length, the weighted sum of products of ``right(width, x)`` with itself over all vectors.

    Each task multiplies its own blocks; one small matrix a task is then added up.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch.column("weight").to_numpy().astype(float)
            for width, rows, x in _matrices(batch):
                y = right(width, x)
                sums[width] = sums.get(width, 0) + (y * weight[rows, None]).T @ y
        for width, total in sums.items():
            yield pa.RecordBatch.from_pydict({"width": np.full(total.size, width), "cell": np.arange(total.size),
                                              "value": np.asarray(total, float).ravel()})

    cells = entries.select("x", "weight").mapInArrow(multiply, "width long, cell long, value double")
    found: dict[int, dict[int, float]] = {}
    for width, cell, value in cells.groupBy("width", "cell").agg(F.sum("value")).collect():
        found.setdefault(width, {})[cell] = value
    return {width: np.array([v[k] for k in range(len(v))]).reshape(int(len(v) ** 0.5), -1) for width, v in found.items()}


def _sums(entries: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per vector length, the number of vectors and their exact sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            for width, rows, x in _matrices(batch):
                total = np.concatenate([[weight[rows].sum()], weight[rows] @ x])
                yield pa.RecordBatch.from_pydict({"width": np.full(width + 1, width), "place": np.arange(width + 1),
                                                  "value": total})

    found: dict[int, dict[int, int]] = {}
    parts = entries.select("x", "weight").mapInArrow(add, "width long, place long, value long")
    for width, place, value in parts.groupBy("width", "place").agg(F.sum("value")).collect():
        found.setdefault(width, {})[place] = value
    return {width: (v[0], np.array([v[k + 1] for k in range(width)], np.int64)) for width, v in found.items()}


def whitened_vectors(vectors: DataFrame, most: int, id_column: str = "vec_id", vector_column: str = "x",
                     by_copies: bool = True) -> DataFrame:
    """Whiten vectors of whole numbers on their first ``most`` principal components.

    Returns one row per input row whose vector is not null and holds no null:
    its id, ``n`` (sum of the fit's weights), ``deviation`` (exact sum of
    (n x - sum of x)^2 over the dimensions, a decimal), ``whitened`` (one value
    per component, by falling variance), ``explained`` (each component's share
    of all variance) and ``identity_error``, the largest difference between
    the covariance of the whitened vectors and the identity, measured over all
    of them.

    The fit weighs each different vector by its number of copies, or by one
    where ``by_copies`` is false.  Vectors of different lengths are fitted
    apart.  Components without variance are left out, so equal vectors, or
    vectors without entries, have empty lists.  An empty table gives no rows;
    repeated rows and null ids are rows like others.

    The driver holds one matrix per vector length, as wide as the vectors.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("x"))
            .where(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull())))
    count = F.count(F.lit(1)) if by_copies else F.lit(1).cast("long")
    entries = stored(rows.groupBy("x").agg(count.alias("weight")), "different-vectors")

    sums = _sums(entries)
    means = {width: Whitening(n, total, *[np.zeros(0)] * 3) for width, (n, total) in sums.items()}
    products = _products(entries, lambda width, x: means[width].centred(x))
    fits = {}
    for width, (n, total) in sums.items():
        covariance = products[width] / n if width else np.zeros((0, 0))
        variance, components = np.linalg.eigh(covariance)
        variance, components = variance[::-1], components[:, ::-1]
        kept = np.flatnonzero(variance > LEAST_SHARE * variance.max(initial=0))[:most]
        fits[width] = Whitening(n, total, components[:, kept], variance[kept], variance[kept] / np.trace(covariance))

    shared = spark.sparkContext.broadcast(fits)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, x in _matrices(batch):
                fit = shared.value[width]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x").take(pa.array(at)), pa.array(np.full(len(x), fit.n)), fit.deviation(x),
                     pa.array(list(fit.whiten(x)), pa.list_(pa.float64()))], ["x", "n", "deviation", "whitened"])

    whitened = entries.mapInArrow(whiten, "x array<long>, n long, deviation decimal(38,0), whitened array<double>")
    error = {width: np.abs(p / fits[width].n - np.eye(len(p))).max(initial=0)
             for width, p in _products(entries, lambda width, x: shared.value[width].whiten(x)).items()}
    facts = spark.createDataFrame([(w, f.explained.tolist(), float(error.get(w, 0))) for w, f in fits.items()],
                                  "width int, explained array<double>, identity_error double")
    whitened = whitened.join(F.broadcast(facts), F.size("x") == F.col("width"))
    return rows.join(whitened, "x").select(F.col("id").alias(id_column), "n", "deviation", "whitened", "explained",
                                           "identity_error")
