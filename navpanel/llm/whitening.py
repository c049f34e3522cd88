"""Whiten vectors onto their leading principal components, found by contour integration.

Spark sums the vectors and their centred products; what is left to solve has the width of
a vector, not the length of the table.  The FEAST method finds the components: a few
solves of the covariance, shifted to complex points on a circle, project onto the
eigenvectors whose eigenvalues lie inside it, and a Rayleigh-Ritz step separates those.
How many there must be is known beforehand from the inertia of the shifted covariance,
so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries from this size on, which have no exact whole number, count as not finite.
LARGEST = 2.0**42
#: Quadrature points on the upper half of a circle.
POINTS = 8
#: Eigenvalues that one circle should hold at most, unless they are equal.
TOGETHER = 8
#: Eigenvectors are exact if nothing above this is left of them (of a spectrum up to 1).
EXACT = 1e-9
#: An interval of this width (of a spectrum up to 1) is not divided further.
NARROW = 1e-6
#: Eigenvalues below this share of the largest count as zero: such a component cannot be scaled.
LEAST_SHARE = 1e-12
#: Vectors that are multiplied at a time.
ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - shift - b * b / pivot
        pivot = pivot or tiny
        count += pivot > 0
    return count


def _intervals(diagonal: np.ndarray, beside: np.ndarray, wanted: int, low: float, high: float) -> list[tuple[float, float, int]]:
    """Disjoint intervals, highest first, that hold the ``wanted`` largest eigenvalues, and their counts."""
    above = lambda shift: count_above(diagonal, beside, shift)
    found, reached, waiting = [], 0, [(low, high)]
    while waiting and reached < wanted:
        a, b = waiting.pop()
        count = above(a) - above(b)
        if count > TOGETHER and b - a > NARROW:
            cut = a + (b - a) * 0.4142  # no round share, on which an eigenvalue might lie
            waiting += [(a, cut), (cut, b)]
        elif count:
            least, beyond, all_above = a, b, above(a)
            while beyond - least > 0.01 * (beyond - a):  # how far down the interval is empty
                middle = (least + beyond) / 2
                least, beyond = (middle, beyond) if above(middle) == all_above else (least, middle)
            found.append(((a + least) / 2, b, count))  # keeps clear of many eigenvalues just below
            reached += count
    return found


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, with unit eigenvectors as columns."""
    centre, radius = (high + low) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), count + count // 2 + 4))))[0]
    best = (np.inf, None, None)
    for _ in range(60):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(len(matrix)) - matrix, basis)
            projected += (weight / 2) * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, within = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ within
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        if len(inside) == count:
            missing = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0).max(initial=0)
            better = missing < 0.9 * best[0]
            if missing < best[0]:
                best = (missing, values[inside], basis[:, inside])
            if not better:  # as exact as doubles allow
                break
    if best[0] > EXACT:
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but the projection did not find them")
    return best[1], best[2]


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; zeros are left out."""
    size = float(np.abs(covariance).sum(axis=1).max(initial=0))
    if not size:
        return np.zeros(0), np.zeros((len(covariance), 0))
    scaled = covariance / size
    diagonal, beside = tridiagonal(scaled)
    found = [eigenpairs_between(scaled, *interval) for interval in _intervals(diagonal, beside, wanted, LEAST_SHARE, 1.1)]
    values, vectors = (np.concatenate(parts, axis=-1)[..., :wanted] for parts in zip(*found)) if found else (np.zeros(0), np.zeros((len(covariance), 0)))
    return values * size, vectors


@dataclass
class Whitening:
    n: int
    sums: np.ndarray          # of the whole-number vectors, exact
    directions: np.ndarray    # one column for each component, scaled to unit variance
    explained: np.ndarray     # share of the whole variance


def _usable(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """``vec_id`` and the whole-number vector of every row whose entries are all finite."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # false for NaN, too
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows if width is None else rows.where(F.size("embedding") == width)
    return rows.select(F.col("vec_id").cast("long"), F.transform(
        entries, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x * SCALE).cast("long") + OFFSET)).alias("x"))


def _matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _covariance(rows: DataFrame, column: str, centre: np.ndarray, n: int) -> np.ndarray:
    """Mean product of the centred entries: each task sums its own rows first."""
    width = len(centre)
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                centred = _matrix(batch[column].slice(at, ROWS), np.float64) - centre
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["place", "total"])

    found = rows.select(column).mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    covariance = np.zeros((width, width))
    covariance[upper[0][found["place"].to_numpy()], upper[1][found["place"].to_numpy()]] = found["total"].to_numpy() / n
    return covariance + np.triu(covariance, 1).T


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learn the whitening from all usable rows of ``vectors`` (``vec_id``, ``embedding``).

    Vectors that are null or empty or hold null or non-finite entries take no part, nor do
    those of another width than most rows have.  Components without variance are left out.
    """
    rows = _usable(vectors)
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    width, n = widths
    rows = _usable(vectors, width)
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toArrow()["total"].to_numpy()
    covariance = _covariance(rows, "x", sums / n, n)
    values, directions = leading_components(covariance, components)
    return Whitening(n, sums, directions / np.sqrt(values), values / np.trace(covariance) if len(values) else values)


def _squared_deviation(x: np.ndarray, fitted: Whitening) -> list[int]:
    """Sum of (n * x - sums)**2 of each row, exact at any size."""
    off = fitted.n * x.astype(object) - fitted.sums.astype(object) if fitted.n * int(np.abs(x).max(initial=0)) >= 1 << 62 else fitted.n * x - fitted.sums
    if len(off) and off.shape[1] * int(np.abs(off).max()) ** 2 >= 1 << 63:
        off = off.astype(object)
    return (off * off).sum(axis=1).tolist()


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry per component) of all usable rows.

    ``deviation`` is the sum over all dimensions of (n * x - sums)**2, where x is the
    whole-number vector: the squared distance from the mean times n squared, exact.
    Repeated rows get equal results, and other columns are ignored.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Decimal

        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                x = _matrix(some["x"])
                whitened = (x - model.sums / model.n) @ model.directions
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], pa.array(whitened.ravel()))
                deviation = pa.array(map(Decimal, _squared_deviation(x, model)), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([some["vec_id"], deviation, lists], ["vec_id", "deviation", "whitened"])

    return _usable(vectors, len(fitted.sums)).mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened rows minus the identity."""
    size = fitted.directions.shape[1]
    if not size:
        return 0.0
    sums = whitened.select(F.posexplode("whitened")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos").toArrow()["mean"].to_numpy()
    return float(np.abs(_covariance(whitened, "whitened", sums, fitted.n) - np.eye(size)).max())
