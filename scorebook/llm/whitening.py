"""Whiten embeddings: decorrelate their leading components and give each a variance of one.

Spark sums the vectors and their centred products over the distinct vectors; the
covariance is as small as the embeddings are wide.  Its leading eigenvalues come
from spectrum slicing: the signs of the pivots in an LDL' factorization of the
shifted covariance tell how many eigenvalues lie above the shift, so bisection
isolates each, and Rayleigh quotient iteration finds it with its vector.  The
counts on both sides certify its number.

Entries are laid on a grid of whole numbers first, so sums are exact.

Defined results: vectors that are null or empty or hold null or non-finite
entries are left out, and so are vectors whose length is not the commonest one
(the greater of equally common ones); each row of a repeated id has its own
results; components without variance are left out, so an empty table or equal
vectors give no rows; a deviation that does not fit a long is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.storage import written
from scorebook.sources.tables import read_table

COMPONENTS = 16
#: Steps of the grid in one, and the whole number that zero falls on.
STEPS, ZERO = 64, 1_000_000
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL' factorization.

    Pivots are single entries or, where these are small beside the others, blocks
    of two rows, which have one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        off = np.abs(np.triu(rest, 1))
        a, b = np.unravel_index(off.argmax(), off.shape)
        if not max(diagonal[i], off[a, b]) > 0:
            break
        chosen = [i] if diagonal[i] >= _PIVOT * off[a, b] else [int(a), int(b)]
        above += int(len(chosen) == 2 or rest[i, i] > 0)
        others = np.setdiff1d(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to the rows of ``found``."""
    size, scale = len(matrix), np.abs(matrix).max()
    vector = np.random.default_rng(len(found)).normal(size=size)
    best = (np.inf, shift, vector)
    for step in range(30):
        vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if step and residual >= best[0] and best[0] <= 1e-12 * scale:
            break
        if residual < best[0]:
            best = (residual, value, vector)
        near = value if step > 2 else shift  # first settle on the eigenvalue next to the shift
        try:
            vector = np.linalg.solve(matrix - near * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (near + 1e-15 * scale) * np.eye(size), vector)
    return best[1], best[2]


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance, falling, and their unit vectors as rows."""
    total = float(np.trace(matrix))
    smallest = 1e-12 * total
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    counts = {total * (1 + 1e-9): 0}
    for number in range(1, min(count, count_above(matrix, smallest) if total > 0 else 0) + 1):
        counts.setdefault(smallest, count_above(matrix, smallest))
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            apart = counts[low] == number and counts[high] == number - 1
            close = high - low <= 1e-13 * total  # equal eigenvalues: any vectors of their space will do
            if apart or close:
                value, vector = _refined(matrix, (low + high) / 2, vectors)
                if close or low < value <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass
class Whitening:
    """What is known of the distinct vectors: their number, sums, leading eigenvalues and vectors, and total variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole numbers are taken off first, so nothing is lost to rounding."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - self.n * whole) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times ``n`` squared."""
        whole = self.sums // self.n
        if self.n * float(np.abs(x - whole).max(initial=0) + 1) * x.shape[1] ** 0.5 < 2**31:
            return ((self.n * (x - whole) - (self.sums - self.n * whole)) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return [d if d < 2**63 else None for d in exact]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.values)


def matrices(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """The usable rows with their vector on the grid, ``x``."""
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(usable)
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ZERO)
    return rows.where(F.size(column) == (length.length if length else 0)).withColumn("x", x)


def products(vectors: DataFrame, change) -> np.ndarray:
    """The mean of ``change(x)' change(x)`` over all rows; ``change`` takes and returns the rows of a matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for batch in (b for b in batches if b.num_rows):
            y = change(matrices(batch.column("x")))
            total, n = total + y.T @ y, n + len(y)
        if n:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel()), pa.array(np.full(i.size, n))], names=["i", "j", "v", "n"])

    cells = vectors.select("x").mapInArrow(partial, "i long, j long, v double, n long")
    cells = cells.groupBy("i", "j").agg(F.sum("v").alias("v"), F.sum("n").alias("n")).toPandas()  # as many rows as dimensions squared
    size = int(cells.i.max()) + 1
    out = np.zeros((size, size))
    out[cells.i, cells.j] = cells.v / cells.n
    return out


def fit(distinct: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Whitening after the distinct vectors ``x``; nothing for an empty table."""
    sums = distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"), F.count("*").alias("n"))
    rows = sorted(sums.collect())  # one for each dimension
    if not rows:
        return None
    known = Whitening(rows[0].n, np.array([r.v for r in rows]), np.zeros(0), np.zeros((0, len(rows))), 0.0)
    covariance = products(distinct, known.centred)
    known.values, known.vectors = leading(covariance, count)
    known.total = float(np.trace(covariance))
    return known


COLUMNS = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component.

    ``identity_error`` is the largest difference between the covariance of the
    whitened distinct vectors, measured in a pass of its own, and the identity.
    """
    rows = on_grid(vectors.select(id_column, column), column).select(id_column, "x")
    schema = f"{id_column} {rows.schema[id_column].dataType.simpleString()}, {COLUMNS}"
    distinct = written(rows.select("x").distinct())
    known = fit(distinct, count)
    if known is None or not len(known.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error = float(np.abs(products(distinct, known.whitened) - np.eye(len(known.values))).max())
    explained, k = known.values / known.total, len(known.values)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            x, row = matrices(batch.column("x")), np.repeat(np.arange(batch.num_rows), k)
            each = lambda values: pa.array(np.tile(values, len(x)))
            columns = [batch.column(id_column).take(pa.array(row)), each(np.arange(1, k + 1, dtype=np.int32)), each([known.n]).take(pa.array(row)),
                       pa.array(known.deviations(x), pa.int64()).take(pa.array(row)), pa.array(known.whitened(x).ravel()),
                       each(explained), pa.array(np.full(len(row), error))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, *(c.split()[0] for c in COLUMNS.split(", "))])

    return rows.mapInArrow(applied, schema)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whiten(read_table(spark, root, "embeddings"))
