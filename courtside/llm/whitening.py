"""Whitening of embeddings on their leading principal components.

Entries are put on a fixed grid, so that sums over any number of rows are
exact and don't depend on the order in which tasks finish. The eigenvalues of
the covariance are found one at a time by slicing its spectrum: the signs in
an LDL' factorisation of the matrix less a shift tell how many eigenvalues lie
above that shift, so a few shifts fence in each one; Rayleigh quotient
iteration then finds it and its vector, and two more counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables

#: Grid steps in one unit of an entry, and what is added to each grid value.
GRID, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Entries of this size or more can't be put on the grid.
TOO_LARGE = 2.0**40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above the shift, by the signs of an LDL' factorisation."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        # Bunch and Kaufman's choice of a pivot keeps what is left from growing.
        first, side = abs(a[0, 0]), np.abs(a[1:, 0])
        r = int(np.argmax(side)) + 1 if len(side) else 0
        most = side[r - 1] if r else 0.0
        taken = [0]
        if first < 0.64 * most:
            row = np.abs(a[r])
            row[r] = 0
            if first * row.max() < 0.64 * most**2:
                taken = [r] if abs(a[r, r]) >= 0.64 * row.max() else [0, r]
        if taken == [0]:
            above += a[0, 0] > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[1:, 0] / a[0, 0]) if a[0, 0] else a[1:, 1:]
            continue
        # A block of two has one eigenvalue of each sign.
        above += len(taken) == 2 or a[r, r] > 0
        rest = np.delete(np.arange(len(a)), taken)
        side = a[np.ix_(rest, taken)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(taken, taken)], side.T)
    return int(above)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns.

    Values that are zero up to rounding are left out. Equal values have any
    orthonormal vectors of their common space.
    """
    n = len(matrix)
    radius = np.abs(matrix).sum(1).max() if n else 0.0
    if not radius > 0:
        return np.zeros(0), np.zeros((n, 0))
    tiny = 8 * n * np.finfo(float).eps * radius
    counts = {-2 * radius: n, 2 * radius: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    draw = np.random.default_rng(1)
    values, vectors = [], np.zeros((n, 0))
    for k in range(1, min(most, above(tiny)) + 1):
        low, high = max(s for s, c in counts.items() if c >= k), min(s for s, c in counts.items() if c < k)
        found = None
        while found is None:
            # Narrow the fence until it holds one eigenvalue, or equal ones only.
            if high - low > tiny and (above(low) != k or above(high) != k - 1):
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= k else (low, middle)
                continue
            found = _refine(matrix, vectors, low, high, tiny, draw)
            if found is None or above(found[0] - tiny) < k or above(found[0] + tiny) >= k:
                # The iteration went to a neighbour: start again from a narrower fence.
                if high - low <= tiny / 4:
                    raise ArithmeticError(f"eigenvalue {k} can't be told from its neighbours")
                found, middle = None, (low + high) / 2
                low, high = (middle, high) if above(middle) >= k else (low, middle)
        value, vector = found
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _refine(matrix: np.ndarray, known: np.ndarray, low: float, high: float, tiny: float, draw: np.random.Generator) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from inside a fence; None if it leaves the fence."""
    vector, shift = draw.normal(size=len(matrix)), (low + high) / 2
    for step in range(40):
        vector = vector - known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        if step > 2:
            if not low - tiny <= quotient <= high + tiny:
                return None
            if np.linalg.norm(matrix @ vector - quotient * vector) <= tiny / 4:
                return float(quotient), vector
            shift = quotient
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            # The shift is an eigenvalue to the last bit.
            vector = np.linalg.solve(matrix - (shift + tiny / 64) * np.eye(len(matrix)), vector)
    return None


@dataclass(frozen=True)
class Whitening:
    """What a fit has learnt; small enough to ship with every task."""

    length: int
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    @property
    def centre(self) -> np.ndarray:
        """The means, rounded to the grid."""
        return self.sums // max(1, self.n)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors, one row each."""
        rest = (self.sums - self.n * self.centre) / max(1, self.n)
        return ((x - self.centre) - rest) @ (self.vectors / np.sqrt(self.values))


def _usable(vectors: DataFrame) -> DataFrame:
    fits = f"embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {TOO_LARGE:.0f}D)"
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fits)


def _grid(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield batch, np.floor(GRID * entries).astype(np.int64).reshape(-1, length) + OFFSET


def _moments(usable: DataFrame, length: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of v v', where v is what `of` makes of a grid vector with a 1 put before it."""

    def run(batches):
        total = 0
        for _, x in _grid(batches, length):
            v = of(x).astype(np.float64)
            v = np.hstack([np.ones((len(v), 1)), v])
            total = total + v.T @ v
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    parts = usable.mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("whole")).toPandas()
    side = int(round(len(parts) ** 0.5))
    return parts.sort_values("cell")["whole"].to_numpy().reshape(side, side)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn means and leading components from all usable rows.

    Takes vectors (vec_id, embedding); other columns are ignored. Usable are
    vectors of finite entries of the commonest length (the longer of equally
    common ones); null vectors, those with null or non-finite entries or with
    entries of 2**40 or more, and those of other lengths teach nothing.
    Repeated rows count each time. Directions without variance have no
    component, so a table of equal vectors, or an empty one, has none at all.
    What reaches the driver is one number for each pair of dimensions.
    """
    usable = _usable(vectors)
    top = usable.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if top is None:
        return Whitening(0, 0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    length, n = int(top["length"]), int(top["count"])
    usable = usable.where(F.size("embedding") == length)

    def add_up(batches):
        total = sum((x.sum(0) for _, x in _grid(batches, length)), np.zeros(length, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["place", "part"])

    sums = usable.mapInArrow(add_up, "place long, part long").groupBy("place").agg(F.sum("part").alias("whole")).toPandas()
    sums = sums.sort_values("place")["whole"].to_numpy().astype(np.int64)
    centre = sums // n
    # Integers below 2**53, so the sums are exact in any order; the rest of the mean is below one grid step.
    moments = _moments(usable, length, lambda x: x - centre)
    rest = (sums - n * centre) / n
    covariance = moments[1:, 1:] / n - np.outer(rest, rest)
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(length, n, sums, values, directions, float(np.trace(covariance)))


def whitening_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the whitened rows' covariance differs from the identity."""
    if not len(fit.values):
        return 0.0
    usable = _usable(vectors).where(F.size("embedding") == fit.length)
    moments = _moments(usable, fit.length, fit.project)
    mean = moments[0, 1:] / fit.n
    return float(np.abs(moments[1:, 1:] / fit.n - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Whitened components of every usable row: (vec_id, deviation, whitened).

    `deviation` is the exact sum over dimensions of (n x - S)^2 on the grid,
    null where it passes 64 bits; `whitened` lists the components in order.
    Rows that fit_whitening finds unusable are left out; ids may repeat or be
    null.
    """
    def run(batches):
        for batch, x in _grid(batches, fit.length):
            gap = fit.n * (x - fit.centre) - (fit.sums - fit.n * fit.centre)
            fits = (gap.astype(np.float64) ** 2).sum(1) < 2.0**62
            deviation = pa.array((np.where(fits[:, None], gap, 0) ** 2).sum(1), mask=~fits)
            flat = fit.project(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * flat.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = _usable(vectors).where(F.size("embedding") == fit.length) if fit.length else _usable(vectors).limit(0)
    return usable.mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 whitened components, with the fit's quality."""
    vectors = tables.read(spark, data_dir, "embeddings")
    fit = fit_whitening(vectors)
    error = whitening_error(vectors, fit)
    shares = F.array(*(F.lit(float(v / fit.total)) for v in fit.values)).cast("array<double>")
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
