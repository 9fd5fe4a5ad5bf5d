"""Whitening of embeddings: principal components scaled to unit variance.

Entries are put on a fixed integer grid, floor(scale * entry) + shift, so that sums are exact and equal on
every run. Spark sums the vectors and then the products of their centred entries; what reaches the driver
is one number per dimension or pair of dimensions. The components are found there by contour integration:

1. Inertia counts, from the signs of a symmetric factorisation's pivots, tell how many eigenvalues lie
   above any value. They cut the range into intervals with a few eigenvalues each, from the top down.
2. For each interval, solves with complex shifts of the covariance on a circle around it project random
   vectors onto the interval's eigenvectors.
3. Rayleigh-Ritz on the projected vectors gives eigenvalues and vectors; steps 2 and 3 repeat until they
   stand still. The number found must equal the inertia count, so that none is missed.

Vectors count when they are not null, have the commonest length, and hold only finite entries below 2**50
in size; other rows are left out. Ids may be null or repeat. Directions without variance have no component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.workers import map_batches

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
_MOST_ROWS = 4096
_NODES = 16
_INTERVAL = 16


def _grid_vectors(batches, size: int | None = None):
    """(rows, matrix): the usable vectors of each length as integers, with their row numbers in the batch."""
    for whole in batches:
        for low in range(0, len(whole), _MOST_ROWS):
            batch = whole.slice(low, _MOST_ROWS)
            column = batch.column("embedding")
            lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            for length in [size] if size else np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == length)
                entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                fine = (np.abs(entries) < 2.0**50).all(axis=1)
                yield batch, rows[fine], np.floor(SCALE * entries[fine]).astype(np.int64) + SHIFT


def _exact_sum(values: np.ndarray, axis: int) -> np.ndarray:
    """Sums of integers, in Python's own integers where 64 bits might not hold them."""
    if values.size and float(np.abs(values).max()) * values.shape[axis] >= 2.0**62:
        values = values.astype(object)
    return values.sum(axis=axis)


def _vector_sums(batches):
    for _, rows, x in _grid_vectors(batches):
        if len(rows):
            size = x.shape[1]
            sums = [int(v) for v in _exact_sum(x, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([len(rows)] * size, pa.int64()), pa.array(sums, pa.decimal128(38, 0))],
                ["size", "at", "n", "total"],
            )


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive: its inertia, from a pivoted factorisation."""
    rest, positive = matrix.copy(), 0
    while len(rest):
        size = np.abs(rest)
        single = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(rest))
        if size[i, j] == 0:
            break
        # A pair of rows is the pivot where no diagonal entry is large enough; it has one eigenvalue of either sign.
        pivot = [single] if size[single, single] >= 0.64 * size[i, j] else [i, j]
        positive += 1 if len(pivot) == 2 else int(rest[single, single] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        link = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - link @ np.linalg.solve(rest[np.ix_(pivot, pivot)], link.T)
    return positive


def interval_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues between `low` and `high`, falling, and their unit vectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    turn = radius * np.exp(1j * np.pi * (np.arange(_NODES) + 0.5) / _NODES)
    shifted = (centre + turn)[:, None, None] * np.eye(size) - matrix
    vectors = np.random.default_rng(1).standard_normal((size, min(size, 2 * count + 8)))
    before = np.inf
    for _ in range(200):
        solved = np.linalg.solve(shifted, np.broadcast_to(vectors, (_NODES, *vectors.shape)))
        basis, _ = np.linalg.qr((turn[:, None, None] * solved).real.mean(axis=0))
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        found = values[inside], vectors[:, inside]
        error = np.abs(matrix @ found[1] - found[1] * found[0]).max(initial=0)
        if len(inside) == count and (error == 0 or (error >= before / 2 and error < 1e-11 * max(abs(low), abs(high)))):
            return found
        before = error if len(inside) == count else np.inf
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {len(inside)} were found")


def top_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Fewer come back where fewer lie above the rounding of the matrix.
    """

    def above(value: float) -> int:
        return positive_eigenvalues(matrix - value * np.eye(len(matrix)))

    def lower_edge(high: float, done: int) -> tuple[float, int]:
        """Where an interval below `high` ends, and how many eigenvalues it holds."""
        if rank - done <= _INTERVAL:
            return floor, rank - done
        bottom, top = floor, high
        while top - bottom > 1e-9 * high:
            middle = (bottom + top) / 2
            found = above(middle) - done
            if found > _INTERVAL:
                bottom = middle
            elif found < min(count - done, _INTERVAL // 2):
                top = middle
            else:
                return middle, found
        return bottom, above(bottom) - done  # more equal eigenvalues than an interval usually holds

    floor = float(np.trace(matrix)) * len(matrix) * np.finfo(float).eps
    rank = above(floor) if floor > 0 else 0
    count, done = min(count, rank), 0
    high = float(np.abs(matrix).sum(axis=0).max(initial=0)) * 1.001
    values, vectors = [], []
    while done < count:
        low, found = lower_edge(high, done)
        value, vector = interval_eigenpairs(matrix, low, high, found)
        values.append(value)
        vectors.append(vector.T)
        high, done = low, done + found
    if not count:
        return np.zeros(0), np.zeros((0, len(matrix)))
    return np.concatenate(values)[:count], np.concatenate(vectors)[:count]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: `n` vectors, their `sums` on the grid, eigenvalues and components by rank."""

    n: int
    sums: tuple[int, ...]
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
        """Fit to all usable rows of `vectors` (embedding)."""
        rows = vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))
        summed = map_batches(rows, _vector_sums, "size int, at int, n long, total decimal(38,0)").groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        by_size: dict[int, dict] = {}
        for row in summed.collect():  # one row per dimension
            by_size.setdefault(row["size"], {})[row["at"]] = (row["n"], int(row["total"]))
        if not by_size:
            return cls(0, (), 0.0, np.zeros(0), np.zeros((0, 0)))
        size = max(by_size, key=lambda s: (by_size[s][0][0], s))
        n, sums = by_size[size][0][0], tuple(by_size[size][i][1] for i in range(size))
        middle = np.array([round(s / n) for s in sums], np.int64)

        def products(batches):
            # Whole numbers near 0, whose products double precision holds exactly.
            total = np.zeros((size, size))
            for _, _, x in _grid_vectors(batches, size):
                centred = (x - middle).astype(float)
                total += centred.T @ centred
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["pair", "product"])

        covariance = np.zeros(size * size)
        for row in map_batches(rows, products, "pair long, product double").groupBy("pair").agg(F.sum("product").alias("product")).collect():  # one row per pair of dimensions
            covariance[row["pair"]] = row["product"] / n
        off = np.array([(s - int(m) * n) / n for s, m in zip(sums, middle, strict=True)])
        covariance = covariance.reshape(size, size) - np.outer(off, off)
        values, found = top_eigenpairs((covariance + covariance.T) / 2, components)
        signs = np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)]) if len(found) else np.zeros(0)
        return cls(n, sums, float(np.trace(covariance)), values, found * signs[:, None])

    def transform(self, vectors: DataFrame) -> DataFrame:
        """(vec_id, deviation, whitened) for every usable row of `vectors` (vec_id, embedding).

        `whitened` holds the scaled components. `deviation` is the sum over the dimensions of
        (n * x - sum of x) squared, exact; null where a long cannot hold it.
        """
        n, size = self.n, len(self.sums)
        middle = np.array([round(s / n) for s in self.sums], np.int64)
        off = [s - int(m) * n for s, m in zip(self.sums, middle, strict=True)]
        mean_off = np.array([o / n for o in off])
        to_unit = (self.components / np.sqrt(self.eigenvalues)[:, None]).T

        def project(batches):
            for batch, rows, x in _grid_vectors(batches, size):
                centred = x - middle
                largest = float(np.abs(centred).max(initial=0) + 1) * n
                whole = np.int64 if largest**2 * size < 2.0**62 else object
                apart = n * centred.astype(whole) - np.array(off, whole)
                deviation = [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]
                whitened = (centred - mean_off) @ to_unit
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * to_unit.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.reshape(-1)))],
                    ["vec_id", "deviation", "whitened"],
                )

        rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        if not n:
            return rows.select("vec_id", F.lit(0).cast("long").alias("deviation"), F.col("embedding").alias("whitened")).where(F.lit(False))
        return map_batches(rows, project, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of `whitened` (whitened) minus the identity."""
    first = whitened.select("whitened", F.posexplode("whitened").alias("i", "a"))
    pairs = first.select("i", "a", F.posexplode("whitened").alias("j", "b")).where("j >= i")
    measured = pairs.groupBy("i", "j").agg(F.covar_pop("a", "b").alias("covariance"))
    return measured.agg(F.max(F.abs(F.col("covariance") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)))).first()[0] or 0.0
