"""Shared derivations for jobs over one archive folder.

A :class:`Replay` reads the archive tables of one folder and derives, lazily and
once per instance, the frames most jobs start from: valid registry rows, the
partition listing, the descriptors table, and the deduplicated record projections.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fanin.operators import discovery, records, registry
from fanin.operators.joins import materialize
from fanin.sources.tables import archive


class Replay:
    """Batch replay of one archive folder through discovery and admission."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_id: str = discovery.DEFAULT_GROUP_ID,
        policy: str = discovery.LATEST,
    ):
        self.spark = spark
        self.tables = archive(spark, root)
        self.group_id = group_id
        self.policy = policy

    # metadata -----------------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return self.tables.registry()

    @cached_property
    def partition_meta(self) -> DataFrame:
        """Partition metadata snapshots."""
        return self.tables.partition_meta()

    @cached_property
    def listing(self) -> DataFrame:
        """Available partitions per poll; computed once, as most steps start from it."""
        return materialize(discovery.partition_listing(self.partition_meta))

    @cached_property
    def valid_registry(self) -> DataFrame:
        return registry.registry_topics(self.registry)

    @cached_property
    def expanded(self) -> DataFrame:
        return discovery.expand_listing(self.registry, self.listing)

    @cached_property
    def descriptors(self) -> DataFrame:
        """(topic, partition, discovered_at, start_offset, source)."""
        commits = None if self.policy == discovery.EARLIEST else self.tables.committed_offsets()
        found = discovery.new_descriptors(self.expanded)
        return materialize(
            discovery.start_offsets(found, self.listing, commits, self.group_id, self.policy, listed=True)
        )

    # records --------------------------------------------------------------------
    def raw(self, *columns: str) -> DataFrame:
        """The record log projected to ``columns`` (repeats kept; schema checked)."""
        return self.tables.raw_records().select(*columns)

    def admitted(self, *columns: str, keep: tuple[str, ...] = (), once: bool = True) -> DataFrame:
        """Admitted records projected to ``columns`` (+ descriptor ``keep`` columns).

        Each comes once, unless ``once`` is false: then copies stay and no record is shuffled.
        """
        cols = list(dict.fromkeys(["topic", "partition", "offset", *columns]))
        adm = records.admit(self.raw(*cols), self.descriptors, keep=keep)
        return records.distinct_records(adm) if once else adm

    def counted(self, *columns: str) -> DataFrame:
        """Admitted records with a valid event time, each once (what the replay counts)."""
        cols = list(dict.fromkeys(["timestamp", "timestampType", *columns]))
        adm = records.admit(self.raw("topic", "partition", "offset", *cols), self.descriptors)
        return records.event_time(adm)
