"""Whitened embeddings: centred, and turned and scaled so that their covariance is the identity.

Entries become whole numbers, ``STEP`` to one, and every sum over vectors is exact. For the
products of all pairs of dimensions, each task packs the bits of a dimension across its
vectors into 64-bit words, one plane for each binary digit above the dimension's smallest
value. The sum of products of two dimensions is then the number of bits that two planes
share, times the worth of both digits, added up over all pairs of planes. Spark adds up the
tasks' sums, and the driver gets one number for each pair of dimensions. It subtracts the
means while numbers are still whole, and only then divides and finds the eigenvectors.

Vectors that occur several times count once in means and covariance, and each row gets a
result.

Defined results: rows whose vector is null, empty or holds a null or non-finite entry are
left out, and so are those with another length than most (the longer of equally frequent
ones counts). Entries beyond a 64-bit number are cut to it. ``deviation`` is null where it
doesn't fit one. ``whitened`` is null for a component without variance. Extra columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.files import in_arrow, written

STEP = 256
COMPONENTS = 4
#: Sums leave a task in pieces of so many bits, which Spark can add up as long integers.
PIECE_BITS = 40
PIECES = 5
#: Components with a smaller share of the largest variance than this count as having none.
LEAST_VARIANCE = 1e-13


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector ``x`` in whole numbers, of all usable rows."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEP))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths.length if lengths else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of all pairs of columns."""
    low = x.min(axis=0)
    above = x.astype(np.uint64) - low.astype(np.uint64)  # wraps, so every distance fits
    bits = [int(top).bit_length() for top in above.max(axis=0)]
    exact = np.int64 if 2 * max(int(np.abs(x.astype(float)).max()).bit_length() + 1, *bits) + len(x).bit_length() + 2 < 63 else object

    planes, worth, first = [], [], []
    for column, n_bits in enumerate(bits):
        first.append(len(planes))
        for bit in range(max(n_bits, 1)):
            planes.append((above[:, column] >> np.uint64(bit) & np.uint64(1)).astype(bool))
            worth.append(1 << bit)
    packed = np.packbits(planes, axis=1)
    words = np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)
    shared = np.array([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words]).astype(exact)
    worth = np.array(worth, exact)
    products = np.add.reduceat(np.add.reduceat(shared * worth * worth[:, None], first, axis=0), first, axis=1)

    # Back from distances above the smallest value to the values themselves.
    sums = np.add.reduceat(np.array([plane.sum() for plane in planes]).astype(exact) * worth, first)
    low = low.astype(exact)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors ``x``, their sums, and their exact cross products (Python integers)."""
    names = ["a", "b", *(f"piece_{i}" for i in range(PIECES))]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _matrix(batch["x"])
            # A first column of ones: its products are the number of vectors and their sums.
            if len(x):
                total += cross_products(np.column_stack([np.ones(len(x), np.int64), x])).astype(object)
        if not isinstance(total, int):
            a, b = np.triu_indices(len(total))
            pieces = [total[a, b] >> PIECE_BITS * i for i in range(PIECES)]
            pieces = [piece & (1 << PIECE_BITS) - 1 for piece in pieces[:-1]] + pieces[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in (a, b, *pieces)], names)

    sums = in_arrow(vectors.select("x"), task, ", ".join(f"{name} long" for name in names))
    rows = sums.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in names[2:]]).collect()
    size = max((row.b for row in rows), default=0) + 1
    total = np.zeros((size, size), object)
    for a, b, *pieces in rows:
        total[a, b] = total[b, a] = sum(piece << PIECE_BITS * i for i, piece in enumerate(pieces))
    return total[0, 0], total[0, 1:], total[1:, 1:]


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones; ``projection`` has a column for each component,
    not yet divided by the root of its variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n * x - sums``, and whether the sum of its squares fits a long integer."""
        wrapped = np.array([s & 2**64 - 1 for s in self.sums], np.uint64)
        exact = (x.astype(np.uint64) * np.uint64(self.n) - wrapped).view(np.int64)
        near = self.n * x.astype(float) - self.sums.astype(float)
        return np.where(np.abs(near) < 2.0**62, exact, near), (near**2).sum(axis=1) < 2.0**63


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from distinct ``vectors``."""
    n, sums, products = scatter(vectors)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in row] for row in centred], float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    some = values > LEAST_VARIANCE * max(values[0], 0)
    scaled = directions[:, some] / np.sqrt(values[some])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(some.sum())).max() if some.any() else None
    explained = values / np.trace(covariance) if some.any() else np.full(len(values), np.nan)
    return Whitening(n, sums, directions, np.where(some, values, np.nan), explained, error)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component: ``whitened``, the share of all variance
    that the component explains, and how far the vector lies from the mean."""
    rows = written(whole_vectors(embeddings), "whole-vectors")
    model = fit(rows.select("x").distinct(), components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [part.split()[0] for part in schema.split(", ")]
    count = len(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            apart, fits = model.deviations(_matrix(batch["x"]))
            whole = np.where(fits[:, None], apart, 0).astype(np.int64)
            deviation = pa.array((whole * whole).sum(axis=1), mask=~fits)
            whitened = (apart.astype(float) / model.n) @ model.projection / np.sqrt(model.variances)
            each = np.repeat(np.arange(len(batch)), count)
            size = len(each)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(size, model.n, np.int64)),
                    deviation.take(pa.array(each)),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(np.tile(model.explained, len(batch)), from_pandas=True),
                    pa.array([model.identity_error] * size, pa.float64()),
                ],
                names,
            )

    return in_arrow(rows.select("vec_id", "x"), apply, schema)
