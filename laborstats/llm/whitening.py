"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X that stays distributed.
Each step multiplies X by a short vector v and its transpose by the long vector
that comes out; both kinds of vectors are kept orthogonal to all earlier ones.
That leaves a small bidiagonal matrix, whose singular values and vectors give
the components of X and the deviations along them.

The long vectors are not stored.  The coefficients that made them fit on the
driver, and every task makes its own rows of them again, so a lost executor
costs only the work of its tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborstats.llm.common import checkpointed, read_table

#: Components that are returned, at most.
COMPONENTS = 16
#: Bytes of vectors that one task reads, about.
PART_BYTES = 64 << 20
#: A direction with less than this share of the whole length holds only rounding errors.
_NOTHING = 1e-13


@dataclass
class Centre:
    """The mean of ``n`` whole-numbered vectors, as exact as their sums: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def apart(self, column: pa.Array) -> np.ndarray:
        """``n`` times how far each vector of a column lies from the mean, exactly."""
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(self.whole))
        return self.n * (x - self.whole) - self.rest


def _centre(vectors: DataFrame) -> Centre:
    sums = (vectors.select(F.posexplode("x").alias("i", "value")).groupBy("i")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n"))
            .orderBy("i").collect())
    n = sums[0]["n"] if sums else 0
    parts = [divmod(int(r["total"]), n) for r in sums]
    return Centre(n, *np.array(parts, np.int64).reshape(-1, 2).T)


def _total(vectors: DataFrame, centre: Centre, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the numbers that ``of`` gives for each block of centred vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of(centre.apart(b.column(0)) / centre.n) for b in batches if b.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["i", "value"])

    sums = vectors.mapInArrow(add, "i int, value double").groupBy("i").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])  # one row a number, few enough to sort here


def _left(x: np.ndarray, right: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows of the left vectors U that belong to the rows ``x``, from ``x @ right = U @ upper``."""
    left = x @ right
    for j in range(right.shape[1]):
        left[:, j] -= left[:, :j] @ upper[:j, j]
        left[:, j] *= 1 / upper[j, j] if upper[j, j] else 0
    return left


def bidiagonalise(vectors: DataFrame, centre: Centre, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal ``right`` vectors, and the matrix ``upper`` with ``X @ right = U @ upper`` for
    orthonormal left vectors U.  But for rounding errors, ``upper`` is bidiagonal.

    ``length`` is the root of the summed squares of X.  There is one pass over
    ``vectors`` for each dimension, so that deviations that several directions
    share are found as often as they occur.
    """
    size = len(centre.whole)
    right, upper = np.zeros((size, 0)), np.zeros((size, size))
    images = np.zeros((size, 0))  # of the left vectors, under the transpose of X
    following = np.cos(np.arange(size) ** 2 + 1.0)
    for j in range(size):
        if np.linalg.norm(following) <= _NOTHING * length:  # nothing new follows: start again elsewhere
            following = np.eye(size)[np.argmin((right ** 2).sum(axis=1))]
        for _ in range(3):
            following = following - right @ (right.T @ following)
            following /= np.linalg.norm(following)
        shares = np.zeros(j)
        while True:
            def products(x: np.ndarray, right=right, upper=upper[:j, :j].copy(), v=following, shares=shares) -> np.ndarray:
                left = _left(x, right, upper)
                new = x @ v - left @ shares
                return np.r_[new @ new, left.T @ new, x.T @ new]

            found = _total(vectors, centre, products)
            square, more, image = found[0], found[1:j + 1], found[j + 1:]
            shares, rest = shares + more, square - more @ more
            if rest > square / 4 or square <= (_NOTHING * length) ** 2:
                break  # else too much was taken off for the rest to be exact: once more
        image = image - images @ more
        norm = np.sqrt(rest) if rest > (_NOTHING * length) ** 2 else 0.0
        image = image / norm if norm else np.zeros(size)
        upper[:j, j], upper[j, j] = shares, norm
        right, images = np.c_[right, following], np.c_[images, image]
        following = image - right @ (right.T @ image)
    return right, upper


def whiten(vectors: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """The vectors along their main components, each scaled to a deviation of one.

    ``column`` holds arrays of whole numbers (BIGINT), so that sums are exact:
    scale and round other numbers first.  Components are fitted to the list of
    distinct vectors, of which there are ``n``.  Per row and component: ``key``,
    ``component`` (from 1, by falling deviation), ``n``, ``deviation`` (the squares
    of ``n`` times the distance from the mean, added up exactly; NULL beyond a
    BIGINT), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (the largest error of the whitened list's covariance).

    Rows whose array is NULL, has a NULL entry or is shorter than the longest are
    left out.  Repeated rows are all returned.  Directions in which the vectors do
    not differ are no components, so equal vectors, and an empty table, give no rows.
    """
    longest = vectors.agg(F.max(F.size(column))).first()[0] or 0
    usable = vectors.select(F.col(column).cast("array<bigint>").alias("x"), F.col(key).alias(key)).where(
        (F.size("x") == max(longest, 1)) & F.forall("x", lambda c: c.isNotNull()))
    result = StructType([vectors.schema[key], *StructType.fromDDL(
        "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")])
    distinct = checkpointed(usable.select("x").distinct())
    centre = _centre(distinct)
    # There are many passes over the list, so it stands in no more parts than keep all cores busy.
    parts = centre.n * len(centre.whole) * 8 // PART_BYTES + distinct.sparkSession.sparkContext.defaultParallelism
    distinct = distinct.coalesce(parts)
    variance = _total(distinct, centre, lambda x: np.array([(x * x).sum()])) if centre.n else np.zeros(1)
    if not variance[0]:
        return vectors.sparkSession.createDataFrame([], result)
    right, upper = bidiagonalise(distinct, centre, float(np.sqrt(variance[0])))
    _, lengths, turned = np.linalg.svd(upper)
    lengths = lengths[:components]
    lengths = lengths[lengths > _NOTHING * lengths[0]]
    # from a centred vector to its whitened components
    scaled = right @ turned.T[:, :len(lengths)] / lengths * np.sqrt(centre.n)
    covariance = _total(distinct, centre, lambda x: ((x @ scaled).T @ (x @ scaled)).ravel()) / centre.n
    error = float(np.abs(covariance.reshape(len(lengths), -1) - np.eye(len(lengths))).max())
    explained = lengths ** 2 / variance[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = centre.apart(batch.column(0))
            far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            rows, kinds = len(apart), len(lengths)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(np.repeat(np.arange(rows), kinds))),
                pa.array(np.tile(np.arange(1, kinds + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kinds, centre.n)),
                pa.array(np.repeat((apart * apart).sum(axis=1), kinds), mask=np.repeat(far, kinds)),
                pa.array((apart / centre.n @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * kinds, error))], result.names)

    return usable.mapInArrow(project, result)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings that are complete, whitened on a grid of 64 steps a unit."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is larger
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(rows.where(finite).select("vec_id", grid.alias("x")), "vec_id", "x")
