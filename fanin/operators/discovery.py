"""Discovery: from registry and partition-metadata snapshots to source descriptors.

At each valid poll every registry row is expanded into the partitions its topic has
at that poll (an exact, bytewise name match). A (topic, partition) becomes a source
descriptor at the first valid poll that lists it; later listings, removal from the
registry and re-adding change nothing. Its start offset is the reading group's last
valid commit at discovery, else the reset policy (end of the log for ``latest``,
0 for ``earliest``).

All inputs here are metadata: their size grows with topics, partitions and polls,
never with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanin.operators.registry import registry_topics

DEFAULT_GROUP_ID = "fanin-reader"
LATEST = "latest"
EARLIEST = "earliest"


def partition_listing(partition_meta: DataFrame) -> DataFrame:
    """Available partitions per poll: one row per (poll_ts, topic, partition), end_offset known."""
    return (
        partition_meta.where(F.col("end_offset").isNotNull())
        .select("poll_ts", "topic", "partition", "leader", "end_offset")
        .dropDuplicates(["poll_ts", "topic", "partition"])
    )


def expand_partitions(registry: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """One row per (valid registry row, partition of the topic it names) at the same poll."""
    return expand_listing(registry, partition_listing(partition_meta))


def expand_listing(registry: DataFrame, listing: DataFrame) -> DataFrame:
    """As ``expand_partitions``, from an already built partition listing."""
    reg = registry_topics(registry).select("poll_ts", F.col("topic_name").alias("topic"))
    listing = listing.select("poll_ts", "topic", "partition", "end_offset")
    return reg.join(listing, ["poll_ts", "topic"]).select("poll_ts", "topic", "partition", "end_offset")


def _not_null(c: str, what: str):
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"source descriptor with null {what}"))).otherwise(
        F.col(c)
    )


def source_descriptors(expanded: DataFrame) -> DataFrame:
    """Distinct (poll_ts, topic, partition) listings; a null topic or partition is an error."""
    return expanded.select(
        "poll_ts",
        _not_null("topic", "topic").alias("topic"),
        _not_null("partition", "partition").alias("partition"),
    ).distinct()


def partition_zero_descriptors(registry: DataFrame) -> DataFrame:
    """One descriptor per valid registry row, at partition 0, with no metadata lookup."""
    return registry_topics(registry).select(
        "poll_ts", F.col("topic_name").alias("topic"), F.lit(0).alias("partition")
    )


def new_descriptors(expanded: DataFrame) -> DataFrame:
    """Each listed (topic, partition) once, stamped with the first valid poll listing it."""
    return expanded.groupBy("topic", "partition").agg(F.min("poll_ts").alias("discovered_at"))


def group_commits(committed_offsets: DataFrame, group_id: str) -> DataFrame:
    """The commits of one consumer group, repeated rows once."""
    return (
        committed_offsets.where(F.col("group_id") == F.lit(group_id))
        .select("topic", "partition", "committed_offset", "commit_ts")
        .dropDuplicates(["topic", "partition", "commit_ts"])
    )


def start_offsets(
    discovered: DataFrame,
    partition_meta: DataFrame,
    committed_offsets: DataFrame | None,
    group_id: str = DEFAULT_GROUP_ID,
    policy: str = LATEST,
    listed: bool = False,
) -> DataFrame:
    """Add ``start_offset`` and its ``source`` ('committed' or 'reset') to new descriptors.

    ``partition_meta`` is the raw snapshot table, or the partition listing when ``listed``.
    """
    if policy not in (LATEST, EARLIEST):
        raise ValueError(f"policy must be {LATEST!r} or {EARLIEST!r}, got {policy!r}")
    listing = partition_meta if listed else partition_listing(partition_meta)
    ends = listing.select(
        F.col("poll_ts").alias("discovered_at"), "topic", "partition", F.col("end_offset").alias("_end")
    )
    d = discovered.join(ends, ["topic", "partition", "discovered_at"], "left")
    if committed_offsets is not None:
        commits = group_commits(committed_offsets, group_id)
        last = (
            d.select("topic", "partition", "discovered_at")
            .join(commits, ["topic", "partition"])
            .where(F.col("commit_ts") <= F.col("discovered_at"))
            .groupBy("topic", "partition")
            .agg(F.max_by("committed_offset", "commit_ts").alias("_committed"))
        )
        d = d.join(last, ["topic", "partition"], "left")
    else:
        d = d.withColumn("_committed", F.lit(None).cast("long"))
    usable = (
        F.col("_committed").isNotNull()
        & (F.col("_committed") >= 0)
        & (F.col("_committed") <= F.col("_end"))
    )
    reset = F.col("_end") if policy == LATEST else F.lit(0).cast("long")
    return d.select(
        "topic",
        "partition",
        "discovered_at",
        F.when(usable, F.col("_committed")).otherwise(reset).alias("start_offset"),
        F.when(usable, F.lit("committed")).otherwise(F.lit("reset")).alias("source"),
    )


def discover(
    registry: DataFrame,
    partition_meta: DataFrame,
    committed_offsets: DataFrame | None,
    group_id: str = DEFAULT_GROUP_ID,
    policy: str = LATEST,
) -> DataFrame:
    """The descriptors table: (topic, partition, discovered_at, start_offset, source)."""
    found = new_descriptors(expand_partitions(registry, partition_meta))
    return start_offsets(found, partition_meta, committed_offsets, group_id, policy)


def discovery_report(registry: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """Per valid poll: how many pairs are listed, and the listing as 'topic:partition,...'.

    Pairs are sorted by topic (bytewise) then partition number, repeats kept.
    """
    polls = registry_topics(registry).select("poll_ts").distinct()
    listed = (
        expand_partitions(registry, partition_meta)
        .groupBy("poll_ts")
        .agg(
            F.count(F.lit(1)).alias("n_listed"),
            F.sort_array(F.collect_list(F.struct("topic", "partition"))).alias("_pairs"),
        )
    )
    joined = polls.join(listed, "poll_ts", "left")
    text = F.array_join(
        F.transform(F.col("_pairs"), lambda p: F.concat(p["topic"], F.lit(":"), p["partition"].cast("string"))),
        ",",
    )
    return joined.select(
        "poll_ts",
        F.coalesce(F.col("n_listed"), F.lit(0).cast("long")).alias("n_listed"),
        F.coalesce(text, F.lit("")).alias("listing"),
    )
