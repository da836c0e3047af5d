"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The principal components of the centred rows X come from their bidiagonalisation (Golub,
Kahan and Lanczos). Each step multiplies a direction v by X, which gives a number u for
every row, and u by the transpose of X, which gives the next direction. Both are kept at
right angles to all earlier ones. Between the directions, X is a small matrix with two
diagonals. Its singular values and vectors are those of X.

Spark computes both products in one pass over the rows for each step. A u is as long as the
table and is never stored: it is X times a short vector, by which later steps compute it
again. Only sums as long as a vector come back, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.sources.outputs import materialize

COMPONENTS = 8
# Lengths below this share of the strongest direction's are rounding errors.
TINY = 1e-12
# So far may a component be from its final direction, as a share of the strongest one.
TOLERANCE = 1e-14


class Whitening(NamedTuple):
    """What is learned from ``rows`` vectors: components are unit rows, with their variances."""

    rows: int
    sums: list[int]  # of each dimension
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Integer vectors less their mean, without rounding the large common part."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        return (vectors - whole) - np.array([s % self.rows / self.rows for s in self.sums])

    def squared_distances(self, vectors: np.ndarray) -> list[int]:
        """Exact sums of (rows * x - sum)² over the dimensions."""
        away = vectors - np.array([s // self.rows for s in self.sums], np.int64)
        most = self.rows * (int(np.abs(away).max(initial=0)) + 1)
        exact = np.int64 if vectors.shape[1] * most**2 < 2**63 else object
        scaled = away.astype(exact) * self.rows - np.array([s % self.rows for s in self.sums], exact)
        return [int(x) for x in (scaled * scaled).sum(axis=1)]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The total of an array that ``products`` makes of each block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(_vectors(b.column(0))) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    found = vectors.select("vector").mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part")).collect()
    return np.array([total for _, total in sorted(found)])


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    value = F.col(vector)
    return rows.where(value.isNotNull() & (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull()))


def _orthogonal(vector: np.ndarray, to: list[np.ndarray]) -> np.ndarray:
    """A vector without its parts along others; the second time removes what rounding left."""
    basis = np.array(to).reshape(len(to), len(vector))
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def _bidiagonalise(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int, energy: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The strongest directions of the centred rows as unit rows, and their singular values.

    ``energy`` is the sum of all squared singular values. The steps end when the wanted
    directions stand still and what is left unexplored is weaker than the last of them, so
    that none can be missed, not even among equally strong ones. At the latest they end with
    as many steps as a vector has entries.
    """
    random = np.random.default_rng(3)
    rights: list[np.ndarray] = []  # the directions v
    lefts: list[np.ndarray] = []  # each u is X times one of these
    images: list[np.ndarray] = []  # the transpose of X times each u
    small = np.zeros((size, size))
    right, link = random.standard_normal(size), 0.0
    right /= np.linalg.norm(right)
    for k in range(size):
        rights.append(right)
        new = right - link * lefts[-1] if link else right
        combined = np.array([*lefts, new]).T

        def products(block: np.ndarray, combined: np.ndarray = combined) -> np.ndarray:
            x = centred(block)
            seen = x @ combined
            return np.concatenate([seen.T @ seen[:, -1], x.T @ seen[:, -1]])

        found = _sums(vectors, products)
        along, square, image = found[:k], found[k], found[k + 1 :]
        if k:  # full reorthogonalisation of u
            new, image, square = new - np.array(lefts).T @ along, image - np.array(images).T @ along, square - along @ along
        length = np.sqrt(max(square, 0.0))
        if length <= TINY * np.sqrt(energy):
            if not link:  # even a random direction finds nothing more
                rights.pop()
                break
            new, image, length = np.zeros(size), np.zeros(size), 0.0
        else:
            new, image = new / length, image / length
        lefts.append(new)
        images.append(image)
        small[k, k] = length
        if k:
            small[k - 1, k] = link
        step = _orthogonal(image - length * right, rights)
        link = float(np.linalg.norm(step))
        outer, values, _ = np.linalg.svd(small[: k + 1, : k + 1])
        unexplored = energy - (values**2).sum()
        if k + 1 >= wanted and link * np.abs(outer[-1, :wanted]).max() <= TOLERANCE * values[0] and unexplored < values[wanted - 1] ** 2:
            break
        if link <= TINY * np.sqrt(energy):  # start again beside all directions so far
            step, link = _orthogonal(random.standard_normal(size), rights), 0.0
        if k + 1 < size:
            right = step / np.linalg.norm(step)
    n = len(rights)
    _, values, inner = np.linalg.svd(small[:n, :n])
    return (inner @ np.array(rights).reshape(n, size))[:wanted], values[:wanted]


def fit(rows: DataFrame, components: int = COMPONENTS, vector: str = "vector") -> Whitening:
    """Learn a whitening from all rows of a table of equally long vectors of 64-bit integers.

    Real numbers come as integers after scaling, so that sums are exact. Rows whose vector is
    null, empty or holds a null take no part; repeated rows count each. There are as many
    components as asked for, but no more than the vectors have directions with any variance.
    """
    vectors = materialize(rows.sparkSession, _usable(rows, vector).select(F.col(vector).cast("array<long>").alias("vector")), "whitening-vectors")
    n, shortest, longest = vectors.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if n and shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries")
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)

    def halves(block: np.ndarray) -> np.ndarray:  # sums of 24 bits at a time are exact as doubles
        return np.concatenate([((block >> shift) & 0xFFFFFF if shift < 48 else block >> shift).sum(axis=0) for shift in (0, 24, 48)]).astype(float)

    low, middle, high = _sums(vectors, halves).reshape(3, -1)
    sums = [int(a) + (int(b) << 24) + (int(c) << 48) for a, b, c in zip(low, middle, high)]
    empty = Whitening(n, sums, np.zeros((0, longest)), np.zeros(0), 0.0)
    energy = float(_sums(vectors, lambda block: np.square(empty.centred(block)).sum(axis=0)).sum())
    if not energy:
        return empty
    found, values = _bidiagonalise(vectors, empty.centred, longest, energy, min(components, longest))
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    some = values > TINY * values[0]
    return Whitening(n, sums, found[some], values[some] ** 2 / n, energy / n)


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """Add each row's whitened components and its exact distance from the mean.

    ``whitened`` is an array with an entry for each component. ``deviation`` is the sum of
    (n * x - sum)² over the dimensions, a whole number; null if it has over 38 digits. Both
    replace columns of these names. Rows that ``fit`` leaves out are left out here.
    """
    kept = _usable(rows.drop("whitened", "deviation"), vector).withColumn(vector, F.col(vector).cast("array<long>"))
    number = T.DecimalType(38, 0)
    schema = T.StructType([*kept.schema.fields, T.StructField("deviation", number), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch.column(batch.schema.get_field_index(vector)))
            found = model.centred(x) @ model.components.T / np.sqrt(model.variances)
            away = [d if d < 10**38 else None for d in model.squared_distances(x)]
            offsets = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
            added = [pa.array(away, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, found.ravel())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "deviation", "whitened"])

    return kept.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened components is from the identity, at most."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    value = F.col("whitened")
    found = whitened.agg(*[F.covar_pop(value[i], value[j]) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None), default=0.0)
