"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of all distinct vectors is added up in tasks; only this matrix,
as large as the vectors are wide, comes to the driver.  Its leading
eigenvalues are found by slicing the spectrum: an LDLᵀ factorization of the
matrix less a shift has as many negative pivots as eigenvalues lie below the
shift.  Such counts isolate an eigenvalue in an interval, Rayleigh quotient
iteration takes it from there to full precision, and two more counts confirm
that it is the one with the wanted number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.session import materialize, new_run_dir

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
#: Entries beyond this do not fit the exact sums.
LARGEST = 1e9
#: Eigenvalues closer than this share of the trace count as equal, and smaller ones as zero.
RESOLUTION = 1e-12
STEPS = 60


def negative_pivots(matrix: np.ndarray) -> int:
    """Number of negative eigenvalues of a symmetric matrix, from the pivots of its LDLᵀ factorization.

    Every step takes the largest diagonal entry as pivot, or the two rows of the
    largest other entry if that is clearly larger, so rounding errors stay small.
    """
    a = np.array(matrix, np.float64)
    negative = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        one = int(diagonal.argmax())
        others = np.abs(a - np.diag(np.diagonal(a)))
        i, j = np.unravel_index(int(others.argmax()), a.shape)
        if diagonal[one] >= 0.64 * others[i, j]:
            if diagonal[one] == 0:
                return negative
            negative += int(a[one, one] < 0)
            rest = np.arange(len(a)) != one
            a = a[np.ix_(rest, rest)] - np.outer(a[rest, one], a[rest, one]) / a[one, one]
        else:  # such a block has one negative and one positive eigenvalue
            negative += 1
            rest = np.ones(len(a), bool)
            rest[[i, j]] = False
            side = a[np.ix_(rest, [i, j])]
            a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_([i, j], [i, j])], side.T)
            a = (a + a.T) / 2
    return negative


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues above zero, falling, and their unit eigenvectors as columns.

    Fewer come back if the matrix has fewer such eigenvalues.  Equal
    eigenvalues get orthogonal vectors of their common space.
    """
    width, trace = len(matrix), float(np.trace(matrix))
    values, vectors = [], np.zeros((width, 0))
    if not trace > 0:
        return np.array(values), vectors
    gap = RESOLUTION * trace
    unit = np.eye(width)
    starts = np.random.default_rng(0).normal(size=(width, width))

    def above(shift: float) -> int:
        return width - negative_pivots(matrix - shift * unit)

    for number in range(1, min(k, above(gap)) + 1):
        low, high = gap, (values[-1] if values else trace) + 2 * gap  # above(low) >= number
        low_count, high_count = above(low), above(high)
        while True:
            # Keep high above this eigenvalue and low below it, until no other lies between.
            while high - low > gap and (low_count > number or high_count < number - 1):
                middle = (low + high) / 2
                count = above(middle)
                if count >= number:
                    low, low_count = middle, count
                else:
                    high, high_count = middle, count
            vector, value = starts[:, number - 1], (low + high) / 2
            for step in range(STEPS):
                vector = vector - vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                if step > 1:  # the first steps stay with the interval's middle
                    value = float(vector @ matrix @ vector)
                if step > 2 and np.linalg.norm(matrix @ vector - value * vector) <= 4e-15 * trace:
                    break
                try:
                    vector = np.linalg.solve(matrix - value * unit, vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                    vector = np.linalg.solve(matrix - (value + 1e-15 * trace) * unit, vector)
            value = float(vector @ matrix @ vector)
            if above(value - gap) >= number > above(value + gap) or high - low <= gap:
                break
            middle = (low + high) / 2  # it went to another eigenvalue: start closer
            if above(middle) >= number:
                low = middle
            else:
                high = middle
            low_count, high_count = above(low), above(high)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the array that ``of_rows`` gives for some of them, flat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_rows(_matrix(batch.column(0), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = vectors.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place")
    # As many rows as the array has entries, whatever the number of vectors.
    return parts.agg(F.sum("value").alias("total")).toPandas().sort_values("place")["total"].to_numpy()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """(id_col, component, n, deviation, whitened, explained, identity_error) for every usable row and component.

    Entries c count as x = floor(64 * c) + 1,000,000.  Means and covariances
    are those of the ``n`` distinct vectors x, whose sum is S.  ``deviation`` is the
    sum of (n * x - S)² over the dimensions, null where that exceeds a long;
    ``explained`` the component's share of the variance; ``identity_error`` the largest
    entry by which the covariance of ``whitened`` differs from the identity.
    Vectors that are null or hold a null, a non-finite entry or one beyond
    a billion are left out.  Shorter vectors count as filled up with zeros.
    Components without variance have no rows.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "whitening")
    usable = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("c")).where(
        F.col(vector_col).isNotNull() & usable)
    width = rows.agg(F.max(F.size("c"))).first()[0] or 0
    filled = F.concat("c", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("c")))
    rows = materialize(rows.select("id", F.transform(filled, lambda c: F.floor(SCALE * c) + OFFSET).alias("x")),
                       f"{run_dir}/rows")
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    fit = materialize(rows.select("x").distinct(), f"{run_dir}/distinct")
    n = fit.count()
    if not n or not width:
        return spark.createDataFrame([], schema).toDF(*names)
    total = _total(fit, width, lambda x: x.sum(0), "long").astype(np.int64)
    base = total // n
    rest = (total - base * n) / n  # the mean is base + rest, so no digits go lost in the difference

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest

    def squares(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _total(fit, width, squares, "double").reshape(width, width) / n
    values, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema).toDF(*names)
    project = directions / np.sqrt(values)

    def whitened_squares(x: np.ndarray) -> np.ndarray:
        return (centred(x) @ project).T @ (centred(x) @ project)

    error = float(np.abs(_total(fit, width, whitened_squares, "double").reshape(k, k) / n - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            fits = n * n * (centred(x) ** 2).sum(1) < 2.0 ** 63
            deviation = ((n * (x - base) - (total - base * n)) ** 2).sum(1)
            fits &= deviation >= 0  # a sum just beyond the largest long comes out negative
            yield pa.record_batch(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(k * len(x), n)),
                 pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array((centred(x) @ project).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(k * len(x), error))],
                names=["id", *names[1:]])

    return rows.mapInArrow(run, schema).toDF(*names)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every vector of ``embeddings``."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
