"""Whitening of embeddings: centred, decorrelated and of unit variance along their main directions.

Vectors are first put on a grid of whole numbers, on which sums are exact. Mean and covariance come from each
distinct vector once. Tasks add up centred products, so only one matrix per table reaches the driver, where its
leading eigenvectors are found. Every task then projects its vectors on these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.eigen import leading
from fanin.llm.tables import read, stored, with_results

#: Steps of the grid for each unit, and the number that 0 becomes.
SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Entries of so many grid steps or more count as not finite.
LARGEST = 1 << 40
#: Vectors that a task works on at a time.
BLOCK = 4_096
_WHOLE = 1 << 62


@dataclass
class Whitening:
    """A fitted projection. `base` and `rest` make up the mean: base + rest / n, both of whole numbers."""

    n: int
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = field(default=0.0)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.base) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance of n times each vector from the sum of all, exact; None if it exceeds 64 bits."""
        apart = vectors - self.base
        if max(np.abs(apart).max(initial=0) ** 2, np.abs(apart).max(initial=0) * self.n) * len(self.base) >= _WHOLE:
            apart = apart.astype(object)
        squares, products = (apart * apart).sum(axis=1), (apart * self.rest).sum(axis=1)
        rest = sum(int(r) ** 2 for r in self.rest)
        exact = (self.n**2 * int(s) - 2 * self.n * int(p) + rest for s, p in zip(squares, products, strict=True))
        return [x if x < 1 << 63 else None for x in exact]


def on_grid(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows with usable vectors, as whole numbers in the column _grid.

    Vectors are left out if they are null or empty, if an entry is null, not finite or beyond LARGEST grid steps,
    or if their length isn't the most common one.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * SCALE < LARGEST, F.lit(False)) & ~F.isnan(c))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + ORIGIN)
    rows = vectors.where(usable & (F.size(vector) > 0)).withColumn("_grid", grid)
    common = rows.groupBy(F.size("_grid").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("_grid") == (common.size if common else 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            column = batch.slice(start, BLOCK)["_grid"]
            yield column.flatten().to_numpy().reshape(len(column), -1)


def added_up(vectors: DataFrame, matrix: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a matrix that is made of each block of vectors.

    kind: long or double. Each task sends the rows of its own sum; the sums of a row meet in one task, one after the other.
    """
    schema = f"row int, total array<{kind}>"

    def sent(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["row", "total"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _matrices(batches):
            part = matrix(block)
            total = part if total is None else total + part
        if total is not None:
            yield sent(dict(enumerate(total)))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch["row"].to_pylist(), batch["total"], strict=True):
                totals[row] = totals.get(row, 0) + part.values.to_numpy()
        yield sent(totals)

    rows = vectors.select("_grid").mapInArrow(own, schema).repartition("row").mapInArrow(together, schema)
    return np.array([r.total for r in sorted(rows.collect(), key=lambda r: r.row)])


def fit(grid: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """The projection on up to k components, from each distinct vector once; None if there is no vector.

    Directions without variance have no component.
    """
    distinct = stored(grid.select("_grid").distinct())
    n = distinct.count()
    if n == 0:
        return None
    sums = [int(s) for s in added_up(distinct, lambda x: (x - ORIGIN).sum(axis=0, keepdims=True), "long")[0]]
    base = [round(s / n) for s in sums]
    rest = np.array([s - n * b for s, b in zip(sums, base, strict=True)])
    model = Whitening(n, np.array(base) + ORIGIN, rest, np.zeros((len(base), 0)), np.zeros(0))

    def products(block: np.ndarray) -> np.ndarray:
        centred = model.centred(block)
        return centred.T @ centred

    covariance = added_up(distinct, products, "double") / n
    values, vectors = leading((covariance + covariance.T) / 2, k)
    if len(values) == 0:
        return model
    fitted = Whitening(n, model.base, rest, vectors / np.sqrt(values), values / np.trace(covariance))
    whitened = lambda block: fitted.centred(block) @ fitted.components
    mean = added_up(distinct, lambda block: whitened(block).sum(axis=0, keepdims=True), "double")[0] / n

    def spread(block: np.ndarray) -> np.ndarray:
        centred = whitened(block) - mean
        return centred.T @ centred

    fitted.identity_error = float(np.abs(added_up(distinct, spread, "double") / n - np.eye(len(values))).max())
    return fitted


def whiten(vectors: DataFrame, vector: str = "embedding", k: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The columns of `vectors` but the vector, with deviation and whitened (array<double>), and the fitted projection.

    `on_grid` says which rows are left out. Repeated rows are whitened alike and count once in the fit. Other columns
    pass through, except columns named like a result. A table without a usable vector gives an empty result, and
    one with a single distinct vector empty arrays.
    """
    kept, schema = with_results(vectors, "deviation long, whitened array<double>", vector)
    grid = on_grid(vectors, vector)
    model = fit(grid, k)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                (block,) = _matrices([part])
                whitened = projection.centred(block) @ projection.components
                lists = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(projection.deviations(block), pa.int64()), lists], schema.names)

    return grid.select(*kept, "_grid").mapInArrow(project, schema), model


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the leading components, a row each, with figures that tell how well the projection fits."""
    rows, model = whiten(read(spark, folder, "embeddings", "vec_id", "embedding"))
    shares = model.explained.tolist() if model else []
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
