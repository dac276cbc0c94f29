"""Near-duplicate vectors by lattice hashing.

Several random projections take each vector to eight dimensions, where the E8 lattice splits space into
cells. A vector is entered in its own cell and in the nearest neighbouring ones. Vectors that meet in a
cell are compared by their cosine in double precision.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.arrays import scrambled
from fanin.llm.graph import components
from fanin.llm.tables import cut, read

#: At a cosine of 0.9, five tables with four cells each bring over 99 in 100 pairs together.
TABLES, CELLS, WIDTH, SIMILARITY = 5, 4, 1.4, 0.9
#: Vectors of one cell that a comparison takes from each side; a larger cell is split into blocks.
BLOCK = 2_000


@lru_cache(1)
def _neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors."""
    whole = [s for s in itertools.product((-1, 0, 1), repeat=8) if np.abs(s).sum() == 2]
    halves = [s for s in itertools.product((-0.5, 0.5), repeat=8) if sum(s) % 2 == 0]
    return np.array([*whole, *halves], float)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row: even-sum whole numbers, or the same moved by a half."""
    best = []
    for shift in (0.0, 0.5):
        rounded = np.rint(x - shift)
        error = x - shift - rounded
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        rounded[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        best.append(rounded + shift)
    closer = ((x - best[0]) ** 2).sum(axis=1) <= ((x - best[1]) ** 2).sum(axis=1)
    return np.where(closer[:, None], *best)


def cells(units: np.ndarray) -> np.ndarray:
    """Hashes of each unit vector's cells: rows by TABLES by CELLS."""
    random = np.random.default_rng([64, units.shape[1]])
    found = np.empty((len(units), TABLES, CELLS), np.uint64)
    for table in range(TABLES):
        x = units @ (random.normal(size=(units.shape[1], 8)) / WIDTH) + random.uniform(0, 2, 8)
        own = nearest_points(x)
        ahead = (x - own) @ _neighbours().T
        near = np.argpartition(-ahead, CELLS - 2, axis=1)[:, : CELLS - 1]
        points = np.concatenate([own[:, None], own[:, None] + _neighbours()[near]], axis=1)
        total = np.full(points.shape[:2], table * 1_000_003 + units.shape[1], np.uint64)
        for k in range(8):
            total = scrambled(total + np.rint(2 * points[:, :, k]).astype(np.int64).astype(np.uint64))
        found[:, table] = total
    return found


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["vector"].to_pylist()
        sizes = np.array([len(v) for v in lists])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            found = cells(unit(np.array([lists[i] for i in rows]))).reshape(len(rows), -1)
            yield pa.RecordBatch.from_arrays([pa.array(list(found.view(np.int64))), *(batch[c].take(pa.array(rows)) for c in ("id", "copies", "vector"))], ["cells", "id", "copies", "vector"])


def _first_meeting(table: int, cell: np.uint64, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether two vectors meet in this cell first: in no earlier table, and in no cell of this one with a smaller hash."""
    first = np.ones(len(left), bool)
    for t in range(table + 1):
        for a, b in itertools.product(range(CELLS), repeat=2):
            same = left[:, t, a] == right[:, t, b]
            first &= ~(same & (left[:, t, a] < cell)) if t == table else ~same
    return first


def _compare(rows: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Within one cell: which vectors have links, how many they are met with here first, and the smallest id they connect to."""
    vectors = unit(np.stack(rows["vector"]))
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= similarity, 1))
    if rows["left"][0] != rows["right"][0]:  # two blocks of a large cell: only pairs between them
        between = rows["block"][a] != rows["block"][b]
        a, b = a[between], b[between]
    ids, group = rows["id"], rows["id"].copy()
    while True:
        before = group.copy()
        least = np.minimum(group[a], group[b])
        np.minimum.at(group, a, least)
        np.minimum.at(group, b, least)
        if (group == before).all():
            break
    placed = np.stack(rows["cells"]).view(np.uint64).reshape(len(ids), TABLES, CELLS)
    links = np.zeros(len(ids))
    for i in range(0, len(a), 100_000):
        x, y = a[i : i + 100_000], b[i : i + 100_000]
        first = _first_meeting(int(rows["table"][0]), np.uint64(rows["cell"][:1].view(np.uint64)[0]), placed[x], placed[y])
        links += np.bincount(x[first], rows["copies"][y[first]], len(ids)) + np.bincount(y[first], rows["copies"][x[first]], len(ids))
    linked = np.unique(np.concatenate([a, b]))
    return linked, links.astype(np.int64), group


def _link(similarity: float):
    keys = ["table", "cell", "left", "right"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell and blocks; a group may go on in the next batch."""
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not rest.num_rows:
                continue
            marks = np.stack([rest[k].to_numpy() for k in keys])
            edges = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
            edges = [0, *edges, *([rest.num_rows] if batch is None else [])]
            columns = {name: rest[name].to_numpy() for name in rest.column_names}
            found = []
            for start, stop in itertools.pairwise(edges):
                if stop - start > 1:
                    rows = {name: column[start:stop] for name, column in columns.items()}
                    linked, links, group = _compare(rows, similarity)
                    found.append((rows["id"][linked], links[linked], group[linked]))
            rest = rest.slice(edges[-1])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "links", "b"])

    return link


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """For every row: its key, n_links (other rows linked directly), component_id (smallest key that links reach) and kept.

    Equal vectors are compared once and count as often as they occur. Vectors that are null, empty or zero, or
    hold null or non-finite numbers, have no links, as have vectors of different lengths. Zero and negative
    zero are equal. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = cut(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    placed = distinct.select("id", "copies", "vector").mapInArrow(_place, f"cells array<long>, id long, copies long, vector {dict(rows.dtypes)['vector']}")
    entries = placed.select("*", F.posexplode("cells").alias("place", "cell")).withColumn("table", (F.col("place") / CELLS).cast("int")).drop("place")
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    split = entries.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    split = split.select("table", "cell", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "id", "copies", "vector", "cells")
    grouped = split.repartition("cell", "left", "right").sortWithinPartitions("table", "cell", "left", "right")
    found = cut(grouped.mapInArrow(_link(similarity), "a long, links long, b long"))

    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "first")
    groups = components(found).select(F.col("id").alias("first"), "component")
    members = rows.join(distinct.select("vector", F.col("id").alias("first"), "copies"), "vector", "left").drop("vector")
    joined = members.join(links, "first", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", "id")
    n_links = F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))
    return joined.select(F.col("id").alias(key), n_links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return linked_vectors(read(spark, folder, "embeddings", "vec_id", "embedding"))
