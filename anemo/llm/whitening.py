"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance of the distinct vectors,
found by the Jacobi-Davidson method.  The covariance is never formed: Spark
multiplies the centred vectors by a few directions at a time, and only the
small products reach the driver.  The search space there is refined by
correction equations, which MINRES solves with the same products, until the
residual of every component is at the limit of double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.session import run_folder

COMPONENTS = 4
UNITS = 256
#: Steps of MINRES for one correction, and the size at which the search space starts again from its best part.
INNER_STEPS, LARGEST_SPACE = 6, 96
MOST_ROUNDS = 200
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


def _whole_units(vector: Column) -> Column:
    """Each entry in whole 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * UNITS).cast("long"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Spread:
    """The distinct vectors, stored, with their number and exact sums."""

    vectors: DataFrame
    n: int
    sums: np.ndarray

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times each column, from one pass over the vectors.

        Every task adds up its own share; Spark adds those, entry by entry.
        """
        mean = self.sums / self.n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(directions.shape)
            for batch in batches:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ (centred @ directions)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        return self._added(run, "double").reshape(directions.shape) / self.n

    def total_variance(self) -> float:
        """The trace of the covariance."""
        mean = self.sums / self.n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(float(((_matrix(batch.column(0)) - mean) ** 2).sum()) for batch in batches)
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([float(total)])], ["at", "value"])

        return float(self._added(run, "double")[0]) / self.n

    def _added(self, run: Callable, kind: str) -> np.ndarray:
        parts = self.vectors.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
        return np.array([row.value for row in sorted(parts.collect(), key=lambda r: r["at"])])


def _distinct_vectors(vectors: DataFrame) -> Spread:
    """Store the distinct vectors, so that every pass reads them and no lost executor costs more than its share."""
    folder = run_folder(vectors.sparkSession, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(folder)
    stored = vectors.sparkSession.read.parquet(folder)
    sums = stored.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"), F.count("*").alias("n"))
    rows = sorted(sums.collect(), key=lambda r: r["at"])
    return Spread(stored, rows[0].n if rows else 0, np.array([r.value for r in rows], np.int64))


def _minres(product: Product, shifts: np.ndarray, found: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """For each column, solve (covariance - shift) t = right across the directions ``found``, roughly.

    The columns go through the same steps side by side, so that each step
    costs one product for all.  Returns the solutions, followed by the
    directions of all steps.
    """
    def across(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    tiny = np.finfo(float).tiny
    new = across(right)
    beta = rest = np.linalg.norm(new, axis=0)
    v_old = w_old = w = solution = np.zeros_like(right)
    c_old = c = np.ones(right.shape[1])
    s_old = s = np.zeros(right.shape[1])
    tried = []
    for _ in range(steps):
        v = new / np.maximum(beta, tiny)
        tried.append(v)
        image = across(product(v) - shifts * v)
        alpha = (v * image).sum(axis=0)
        new = image - alpha * v - beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        delta = c * alpha - c_old * s * beta
        length = np.maximum(np.hypot(delta, beta_new), tiny)
        w, w_old = (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / length, w
        c_old, c, s_old, s = c, delta / length, s, beta_new / length
        solution = solution + c * rest * w
        rest, v_old, beta = -s * rest, v, beta_new
    return across(np.hstack([solution, *tried]))


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that add the span of ``new`` to an orthonormal basis."""
    for _ in range(2):
        sizes = np.linalg.norm(new, axis=0)
        new = new[:, sizes > 0] / sizes[sizes > 0]
        new = new - basis @ (basis.T @ new)
        left, strength, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, strength > 1e-8]
    return new


def leading_components(product: Product, width: int, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of the covariance, largest first.

    A component whose residual is at the limit of precision is locked: it
    gets no further corrections, and the others are kept at right angles to it.
    Besides the corrections, the search space takes up the directions that
    MINRES went through: one product serves them all, and fewer rounds are needed.
    """
    wanted = min(wanted, width)
    space = _orthonormal(np.random.default_rng(width).standard_normal((width, min(2 * wanted, width))), np.empty((width, 0)))
    image = product(space)
    smallest = np.inf
    for _ in range(MOST_ROUNDS):
        small = space.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found = space @ turns[:, :wanted]
        residual = image @ turns[:, :wanted] - values[:wanted] * found
        sizes = np.linalg.norm(residual, axis=0)
        open_ = sizes > 4 * np.finfo(float).eps * np.sqrt(width) * max(values[0], 0)
        # Rounding may leave a residual just above the limit, where corrections no longer make it smaller.
        if not open_.any() or space.shape[1] == width or (sizes.max() < 1e-12 * values[0] and sizes.max() > smallest / 2):
            break
        smallest = min(smallest, sizes.max())
        corrections = _minres(product, values[:wanted][open_], found, -residual[:, open_], INNER_STEPS)
        new = _orthonormal(corrections, space)
        if not new.shape[1]:
            break
        if space.shape[1] + new.shape[1] > LARGEST_SPACE:
            kept = turns[:, : 2 * wanted]
            space, image = space @ kept, image @ kept
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(wanted)])
    return values[:wanted], found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the leading components, scaled to unit variance over the distinct vectors.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Entries
    count in whole 1/256.  Rows are left out if their vector is null, empty,
    holds null or non-finite entries, or is of another length than most.
    Returns one row per vector and component: its number from 1 by falling
    variance, ``n`` distinct vectors, ``deviation`` (squared distance from
    the mean times n squared, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity).  Components without variance
    are left out, so equal vectors alone, like an empty table, give no rows.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], RESULT)
    rows = usable.where(F.size("embedding") == widths.width).select(F.col("vec_id").cast("long"), _whole_units(F.col("embedding")).alias("x"))
    fit = _distinct_vectors(rows)
    values, found = leading_components(fit.product, widths.width, components)
    varied = values > 1e-12 * max(values[0], 1)
    values, found = values[varied], found[:, varied]
    if not len(values):
        return spark.createDataFrame([], RESULT)
    scaled = found / np.sqrt(values)
    error = float(np.abs(scaled.T @ fit.product(scaled) - np.eye(len(values))).max())
    explained, n, sums = values / fit.total_variance(), fit.n, fit.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            whitened = (x - sums / n) @ scaled
            each = len(values)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), each))),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * each, n)),
                pa.array(np.repeat(deviation, each)), pa.array(whitened.ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * each, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

    return rows.mapInArrow(run, RESULT)
