"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the centred vectors, one a row. Starting from a random direction v, the method alternates
u = Xv and v = X'u, each made orthogonal to all earlier ones and scaled to length one. The products
u'Xv form a small bidiagonal matrix whose singular values and vectors give those of X.

The vectors u are as long as the table, so they are never stored: each is X times a short vector
that the driver keeps, and its products with earlier ones follow from the short vectors too. One
step is one pass over the rows: every task multiplies its own blocks of rows by the short vector and
back, and the results, as long as one embedding, are summed up in a tree of tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000  # an entry c is taken as the whole number floor(SCALE * c) + SHIFT
LARGEST = float(1 << 40)  # vectors with larger entries are left out: whole numbers that size lose digits
COMPONENTS = 32
TASK_VALUES = 1 << 20  # entries that one task of a pass handles, about
CONVERGED, NEGLIGIBLE = 1e-12, 1e-9  # relative to the largest singular value
CONFIRMING = 8  # steps from a new random direction, to find further copies of equal singular values


def whole_numbers(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of an Arrow list column that can be used, and their entries as whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == width)
    flat = pc.fill_null(column.take(pa.array(rows)).flatten().cast(pa.float64()), np.nan)
    values = np.asarray(flat).reshape(len(rows), width)
    good = (np.abs(values) <= LARGEST).all(1)  # false for what is not a number
    return rows[good], np.floor(values[good] * SCALE).astype(np.int64) + SHIFT


def singular_directions(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, wanted: int,
                        seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of a tall matrix X and their right vectors, as columns.

    ``multiply(q)`` returns the length of u = Xq, and X'u."""
    random = np.random.default_rng(seed)
    right, short, back = (np.zeros((0, width)) for _ in range(3))  # v; p with u = Xp; X'u

    def new_direction(v):
        for _ in range(2):
            v = v - (right @ v) @ right
        return v

    def unit(v):
        return v / np.linalg.norm(v)

    v, calm = unit(random.standard_normal(width)), 0
    while True:
        q = v
        for _ in range(2):
            q = q - (back @ q) @ short
        length, returned = multiply(q)
        largest = max(np.linalg.norm(back, axis=1), default=length)
        scale = 1 / length if length > NEGLIGIBLE * largest else 0.0
        right, short, back = (np.vstack(x) for x in [(right, v), (short, q * scale), (back, returned * scale)])

        left, values, turned = np.linalg.svd(back @ right.T)
        directions = right.T @ turned.T
        missing = (back.T @ left - directions * values)[:, :wanted]
        errors = np.linalg.norm(missing, axis=0)
        calm = calm + 1 if len(right) >= wanted and errors.max() <= CONVERGED * values[0] else 0
        if len(right) == width or calm > CONFIRMING:
            return values[:wanted], directions[:, :wanted]
        # After a new start the latest product no longer holds all that is missing.
        v = new_direction(back[-1] if calm else missing[:, errors.argmax()])
        if calm == 1 or np.linalg.norm(v) <= CONVERGED * max(values[0], 1e-300):
            v = new_direction(random.standard_normal(width))
        v = unit(new_direction(unit(v)))


class Whitening:
    """A linear map after which embeddings have uncorrelated components of variance one.

    Vectors that are null, hold null or non-finite entries or such beyond 2**40, or do not have the
    most common number of entries are neither fitted nor mapped. Repeated rows count as often as
    they occur. Directions without any variance yield no component, so a table of equal vectors, or
    an empty one, has none."""

    def __init__(self, vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS):
        self.vector_col = vector_col
        sizes = (vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size"))
                 .agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).limit(1).collect())
        self.width = sizes[0]["size"] if sizes else 0
        self.n, self.sums = 0, np.zeros(self.width, object)
        self.directions, self.variances, self.explained = np.zeros((self.width, 0)), np.zeros(0), np.zeros(0)
        self.identity_error = 0.0
        if self.width:
            blocks = self._blocks(vectors, -(-sizes[0]["rows"] * self.width // TASK_VALUES))
            try:
                self._fit(blocks, min(components, self.width))
            finally:
                blocks.unpersist()

    def _blocks(self, vectors: DataFrame, tasks: int):
        """The usable vectors as matrices of whole numbers, kept by the executors between passes."""
        width = self.width

        def convert(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([whole_numbers(batch["v"], width)[1].tobytes()])], ["x"])

        return (vectors.select(F.col(self.vector_col).cast("array<double>").alias("v")).mapInArrow(convert, "x binary")
                .coalesce(tasks).rdd.map(lambda row: np.frombuffer(row.x, np.int64).reshape(-1, width))
                .persist(StorageLevel.MEMORY_AND_DISK))

    def _fit(self, blocks, wanted: int) -> None:
        def over_blocks(zero, part):
            return blocks.treeAggregate(zero, lambda total, block: total + part(block), add)

        counted = over_blocks(np.zeros(self.width + 1, object),
                              lambda x: np.append(x.sum(0), len(x)).astype(object))
        self.n, self.sums = int(counted[-1]), counted[:-1]
        if not self.n:
            return
        centred = self._centred()
        total = over_blocks(0.0, lambda x: float((centred(x) ** 2).sum()))
        if not total:
            return

        def multiply(q):
            def both_ways(x):
                rows = centred(x)
                u = rows @ q
                return np.append(u @ rows, u @ u)

            found = over_blocks(np.zeros(self.width + 1), both_ways)
            length = float(np.sqrt(found[-1]))
            return length, found[:-1]

        values, directions = singular_directions(multiply, self.width, wanted)
        real = values > NEGLIGIBLE * values[0]
        self.directions, self.variances = directions[:, real], values[real] ** 2 / self.n
        self.explained = self.variances * self.n / total

        mapped, k = self._mapped(), int(real.sum())
        found = over_blocks(np.zeros((k + 1, k)), lambda x: np.vstack([mapped(x).T @ mapped(x), mapped(x).sum(0)]))
        mean = found[-1] / self.n
        self.identity_error = float(np.abs(found[:-1] / self.n - np.outer(mean, mean) - np.eye(k)).max())

    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        """Whole part of the mean, and the rest times the number of vectors."""
        whole = self.sums // max(self.n, 1)
        return whole.astype(np.int64), (self.sums - whole * self.n).astype(np.int64)

    def _centred(self) -> Callable[[np.ndarray], np.ndarray]:
        (whole, rest), n = self._mean(), self.n
        return lambda x: (x - whole) - rest / n

    def _mapped(self) -> Callable[[np.ndarray], np.ndarray]:
        centred, turn = self._centred(), self.directions / np.sqrt(self.variances)
        return lambda x: centred(x) @ turn

    def transform(self, vectors: DataFrame, id_col: str = "vec_id") -> DataFrame:
        """One row for each usable vector and component.

        Returns ``id_col``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
        ``deviation`` (squared distance of the whole numbers from their mean, times n squared, exact;
        null if it exceeds a long), ``whitened``, ``explained`` (the component's share of the variance)
        and ``identity_error`` (largest difference between the whitened covariance and the identity)."""
        width, n, (whole, rest), k = self.width, self.n, self._mean(), len(self.variances)
        mapped, centred, explained, error = self._mapped(), self._centred(), self.explained, self.identity_error
        names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

        def apply(batches):
            for batch in batches if k else []:
                rows, x = whole_numbers(batch["v"], width)
                away = x - whole  # the products below may overflow on the way, not in the end
                squares = n * n * (away * away).sum(1) - 2 * n * (away * rest).sum(1) + (rest * rest).sum()
                fits = (centred(x) ** 2).sum(1) * float(n) ** 2 < 2.0 ** 63 * (1 - 1e-12)
                each = np.repeat(np.arange(len(rows)), k)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), n)), pa.array(squares[each], mask=~fits[each]),
                    pa.array(mapped(x).ravel()), pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error))], names)

        kind = vectors.select(id_col).dtypes[0][1]
        return (vectors.select(F.col(id_col).alias("id"), F.col(self.vector_col).cast("array<double>").alias("v"))
                .mapInArrow(apply, f"id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                   "explained double, identity_error double").withColumnRenamed("id", id_col))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` mapped to their 32 leading components of variance one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return Whitening(vectors).transform(vectors)
