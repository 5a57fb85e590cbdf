"""Whitening of vectors by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it. Each pass over
the vectors multiplies the covariance by a narrow block of directions. A Chebyshev polynomial
of such products damps all directions whose eigenvalue lies below the block's smallest one;
then the block is made orthonormal and rotated to its best eigenvectors (Rayleigh-Ritz), until
what is left of ``V q - e q`` certifies them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.vectors import matrix, whole_vectors
from quarry.session import materialize
from quarry.sources.tables import read_table

# Directions followed for each component that is wanted.
WIDTH = 3
# Most products in one polynomial, and how much more it may stretch the first direction than
# the damped ones, so that the others keep enough digits.
DEGREE, STRETCH = 12, 1e10
# Remainders, as a share of the largest eigenvalue: certified at once, and certified if a
# further round does not lower them (the rounding of the sums is reached).
SURE, ROUNDING = 1e-14, 1e-10
# Eigenvalues below this share of the largest count as zero: no spread to whiten.
FLAT = 1e-12


def add_up(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``make(vectors)`` over all batches of ``rows.x``; None without rows.

    Tasks add up their own batches, then about the square root of as many tasks add up these
    sums, so that the driver gets few of them however large the table is."""

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        made = None
        for part in parts:
            made = part if made is None else made + part
        if made is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([pickle.dumps(made)], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(make(matrix(b)) for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(pickle.loads(p) for b in batches for p in b.column("part").to_pylist())

    parts = rows.select("x").mapInArrow(first, "part binary")
    tasks = isqrt(rows.rdd.getNumPartitions())
    if tasks > 4:
        parts = parts.repartition(tasks).mapInArrow(again, "part binary")
    found = [pickle.loads(r.part) for r in parts.collect()]
    return sum(found[1:], found[0]) if found else None


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, falling,
    and their unit eigenvectors as columns. ``product(q)`` is the matrix times ``q``.

    Where close eigenvalues keep a round from getting much nearer, the block is widened; once
    it spans the whole space, the result is exact."""
    random = np.random.default_rng(7)
    block = np.linalg.qr(random.standard_normal((size, min(size, WIDTH * count))))[0]
    last = np.inf
    while True:
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        rest = np.linalg.norm((image - block * values)[:, :count], axis=0).max()
        rounded = rest <= ROUNDING * values[0] and rest > last / 2
        if block.shape[1] == size or rest <= SURE * values[0] or rounded:
            return values[:count], block[:, :count]
        # The damped interval reaches from zero to the smallest value of the block.
        half = max(values[-1], FLAT * values[0]) / 2
        degree = int(np.log(STRETCH) / np.arccosh(max(values[0] / half - 1, 1 + 1e-9)))
        before, now = block, (image - half * block) / half
        for _ in range(min(max(degree, 1), DEGREE) - 1):
            before, now = now, 2 * (product(now) - half * now) / half - before
        if rest > last / 4:
            more = min(size - now.shape[1], now.shape[1])
            now = np.hstack([now / np.linalg.norm(now, axis=0), random.standard_normal((size, more))])
        block, last = np.linalg.qr(now)[0], rest


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the distinct vectors, the kept eigenvalues and eigenvectors, the sum
    of all eigenvalues, and how far the whitened covariance is from the identity."""

    count: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """count * x - sums, exactly: as longs, or as Python's numbers where these may overflow."""
        return _deviations(x, self.count, self.sums)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(float) / self.count @ (self.axes / np.sqrt(self.values))


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    middle = np.array([s // count for s in sums])
    rest = np.array([s - count * int(m) for s, m in zip(sums, middle, strict=True)])
    near = x - middle
    if len(x) and int(np.abs(near).max()) * count >= 2**62:
        near = near.astype(object)
    return near * count - rest


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors ``x`` (arrays of longs of one length).

    Components without any spread are left out; None if no vectors are given."""
    fit = materialize(vectors.select("x").distinct())
    made = add_up(fit, lambda x: np.array([len(x), *x.astype(object).sum(axis=0)], dtype=object))
    if made is None:
        return None
    count, sums = int(made[0]), [int(s) for s in made[1:]]

    def centred(x: np.ndarray) -> np.ndarray:
        return _deviations(x, count, sums).astype(float) / count

    def product(block: np.ndarray) -> np.ndarray:
        return add_up(fit, lambda x: (c := centred(x)).T @ (c @ block)) / count

    trace = float(add_up(fit, lambda x: np.square(centred(x)).sum())) / count
    size = len(sums)
    values, axes = np.zeros(0), np.zeros((size, 0))
    if trace > 0:
        values, axes = leading_eigenpairs(product, size, min(components, size))
        kept = values > FLAT * values[0]
        values, axes = values[kept], axes[:, kept]
    model = Whitening(count, sums, values, axes, trace, 0.0)
    if not len(values):
        return model
    means = add_up(fit, lambda x: model.apply(model.deviations(x)).sum(axis=0)) / count
    spread = add_up(fit, lambda x: (w := model.apply(model.deviations(x)) - means).T @ w) / count
    return Whitening(count, sums, values, axes, trace, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Append ``deviation`` (the squared length of count * x - sums; null beyond 64 bits) and
    ``whitened`` (an array with one value per component) to rows with a vector ``x``.

    Input columns of these names are replaced; all others pass unchanged."""
    new = StructType.fromDDL("deviation long, whitened array<double>")
    rows = vectors.drop(*new.names)
    schema = StructType([*rows.schema.fields, *new.fields])
    kinds = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = model.deviations(matrix(batch))
            if np.square(far.astype(float)).sum(axis=1).max() >= 2**62:
                far = far.astype(object)
            squares = [int(s) if s < 2**63 else None for s in (far * far).sum(axis=1)]
            made = [pa.array(squares, kinds[0]), pa.array(list(model.apply(far)), kinds[1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen whitened components of every embedding, one row each.

    Embeddings are first rounded down to 64ths. Rows with a null vector, or with a null or
    non-finite component, are left out."""
    vectors = whole_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), 64, 1_000_000)
    vectors = vectors.select("vec_id", "x")
    model = fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
