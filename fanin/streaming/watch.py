"""Watching a live registry: a table of bare topic names that may change at any time.

A clock drives the stream. At every tick the job takes the time, reads the registry table afresh, asks a
partition provider for the partitions of its topics, and emits those it has never found before. The
stream's checkpoint numbers the polls, and the table of emitted pairs is all the state there is, so a restart
or a retried poll emits no pair again.

What a poll lists is metadata, one row for each partition of the listed topics, and passes through the
driver like a reader's own list of partitions.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.operators.lookup import PartitionProvider

log = logging.getLogger(__name__)

FOUND = "topic string, partition int, first_poll long, discovered_at timestamp"
NULL_NAME = "the registry holds a null topic name"


@dataclass(frozen=True)
class Poll:
    """One poll's outcome. ``failure`` says why it found nothing; ``failed_lookups`` has the topics that could not be looked up."""

    number: int
    polled_at: dt.datetime
    listed: tuple[tuple[str, int], ...] = ()
    new: tuple[tuple[str, int], ...] = ()
    failed_lookups: tuple[tuple[str, str], ...] = ()
    failure: str | None = None


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class RegistryWatch:
    """Polls ``registry`` and appends new (topic, partition) pairs to the table in the folder ``found``.

    ``registry`` returns a fresh read of a table with the column ``topic_name``. The folder must be
    shared by the cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: Callable[[], DataFrame],
        partitions: PartitionProvider,
        found: str,
        clock: Callable[[], dt.datetime] = now,
    ):
        self.spark = spark
        self.registry = registry
        self.partitions = partitions
        self.found = found
        self.clock = clock
        self.known: set[tuple[str, int]] = set()
        self.stamps: dict[int, dt.datetime] = {}
        for r in discovered(spark, found).collect():
            self.known.add((r.topic, r.partition))
            self.stamps[r.first_poll] = r.discovered_at.astimezone(dt.timezone.utc)

    def poll(self, number: int) -> Poll:
        """Poll number ``number``, counting from 1. A poll that fails is logged, and its news wait for the next one."""
        polled_at = self.stamps.get(number) or self.clock()  # a retried poll keeps the time of its first attempt
        try:
            result = self._look(number, polled_at)
        except Exception as e:  # whatever the registry or the provider raises: polling goes on
            result = Poll(number, polled_at, failure=f"{type(e).__name__}: {e}")
        if result.failure:
            log.warning("poll %d at %s failed: %s", number, polled_at, result.failure)
            return result
        log.info("poll %d at %s: %s", number, polled_at, ", ".join(f"{t}:{p}" for t, p in result.listed))
        for topic, error in result.failed_lookups:
            log.warning("poll %d: no partitions of %r: %s", number, topic, error)
        if result.new:
            rows = [(topic, partition, number, polled_at) for topic, partition in result.new]
            self.spark.createDataFrame(rows, FOUND).coalesce(1).write.mode("append").parquet(self.found)
            self.known.update(result.new)
            self.stamps[number] = polled_at
        return result

    def _look(self, number: int, polled_at: dt.datetime) -> Poll:
        # A registry is small: in one partition, its distinct names take no shuffle.
        names = self.registry().select(F.col("topic_name").alias("topic")).coalesce(1).distinct()
        looked_up = self.partitions(names.where("topic IS NOT NULL")).select("topic", "partition", "error")
        unnamed = names.where("topic IS NULL").select("topic", F.lit(None).cast("int").alias("partition"), F.lit(NULL_NAME).alias("error"))
        rows = looked_up.unionByName(unnamed).collect()
        if any(r.topic is None for r in rows):
            return Poll(number, polled_at, failure=NULL_NAME)
        listed = sorted({(r.topic, r.partition) for r in rows if r.partition is not None})
        failed = sorted({(r.topic, r.error) for r in rows if r.error is not None})
        return Poll(number, polled_at, tuple(listed), tuple(p for p in listed if p not in self.known), tuple(failed))


def discovered(spark: SparkSession, found: str) -> DataFrame:
    """The pairs found so far, with the number and time of the poll that found each."""
    try:
        return spark.read.schema(FOUND).parquet(found)
    except AnalysisException:  # nothing was found yet
        return spark.createDataFrame([], FOUND)


def start(spark: SparkSession, watch: RegistryWatch, checkpoint: str, interval: str = "5 seconds"):
    """Poll every ``interval`` until the returned query is stopped."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    poll = ticks.writeStream.foreachBatch(lambda _, number: watch.poll(number + 1) and None)
    return poll.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
