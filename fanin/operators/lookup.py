"""Partition providers: asking for the partitions of each listed topic.

A provider takes a table of lookups, one row each with the column ``topic`` and perhaps others such as
``poll_ts``, and returns these columns with ``partition`` and ``error``: a row for each partition found, one
with a null partition if a topic has none, and one with an error if its lookup failed. So a failed lookup is
reported and says nothing about the other topics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PartitionProvider = Callable[[DataFrame], DataFrame]

FAILED, FOUND, NONE = "failed", "found", "none"


def each_topic(lookup: Callable[[str], Iterable[int]], at_once: int = 8) -> PartitionProvider:
    """A provider from a plain function of a topic's name, such as a call to a broker.

    It runs in the executors, in ``at_once`` tasks.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, partitions, errors = [], [], []
            for row, topic in enumerate(batch["topic"].to_pylist()):
                try:
                    found, error = sorted(set(lookup(topic))) or [None], None
                except Exception as e:
                    found, error = [None], f"{type(e).__name__}: {e}"
                rows += [row] * len(found)
                partitions += found
                errors += [error] * len(found)
            asked = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*asked.columns, pa.array(partitions, pa.int32()), pa.array(errors, pa.string())],
                [*asked.schema.names, "partition", "error"],
            )

    def provider(lookups: DataFrame) -> DataFrame:
        schema = T.StructType([*lookups.schema, T.StructField("partition", T.IntegerType()), T.StructField("error", T.StringType())])
        return lookups.repartition(at_once).mapInArrow(ask, schema)

    return provider


def from_snapshots(partition_meta: DataFrame) -> PartitionProvider:
    """A provider from metadata snapshots, for lookups with a ``poll_ts``.

    A lookup fails if a partition of the topic was unavailable at that poll.
    """
    known = partition_meta.groupBy("poll_ts", "topic").agg(
        F.collect_set("partition").alias("_partitions"),
        F.count_if(F.col("end_offset").isNull()).alias("_unavailable"),
    )

    def provider(lookups: DataFrame) -> DataFrame:
        error = F.when(F.col("_unavailable") > 0, F.format_string("%d partitions unavailable", "_unavailable"))
        partitions = F.when(error.isNull(), F.col("_partitions"))
        asked = lookups.join(known, ["poll_ts", "topic"], "left")
        return asked.select(*lookups.columns, F.explode_outer(partitions).alias("partition"), error.alias("error"))

    return provider


def lookup_report(looked_up: DataFrame) -> DataFrame:
    """Per (poll_ts, topic): the outcome, the distinct partitions returned, and those that no earlier poll returned for it.

    A failed lookup counts no partition, so what it missed is new at the next one that succeeds.
    """
    pairs = looked_up.groupBy("poll_ts", "topic", "partition").agg(F.max("error").alias("error"))
    first = pairs.where(F.col("partition").isNotNull()).groupBy("topic", "partition").agg(F.min("poll_ts").alias("_first"))
    marked = pairs.join(first, ["topic", "partition"], "left")
    outcome = F.when(F.count("error") > 0, FAILED).when(F.count("partition") > 0, FOUND).otherwise(NONE)
    return marked.groupBy("poll_ts", "topic").agg(
        outcome.alias("outcome"),
        F.count("partition").alias("n_partitions"),
        F.count_if(F.col("_first") == F.col("poll_ts")).alias("n_new"),
    )
