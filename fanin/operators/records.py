"""The record path: read once, admit, decode, key, and take event time.

Records are identified by (topic, partition, offset); an archive may hold a record
more than once (retried writes), and the copies are equal. Filters and the admission
join run before deduplication so that only admitted records are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanin import schemas
from fanin.functions.columns import decode_utf8, group_key, has_event_time
from fanin.operators.joins import BROADCAST_BYTES, bounded_broadcast
from fanin.sources.tables import require_columns

REJECT_NO_TIMESTAMP = "no_timestamp"
REJECT_NOT_CREATE_TIME = "not_create_time"


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; hash-partitioned on all three, so a hot
    partition spreads over many tasks."""
    return records.dropDuplicates(schemas.RECORD_ID)


def multi_topic_read(raw: DataFrame) -> DataFrame:
    """All topics as one source with the broker's record schema, headers dropped, each record once."""
    require_columns(raw, schemas.RAW_RECORD_FIELDS, "records")
    return distinct_records(raw.select(*schemas.RAW_RECORD_FIELDS))


def topic_filter(descriptors: DataFrame) -> Column:
    """``topic IN (...)`` over the descriptors' topics.

    A static filter on the record scan lets Spark skip whole topic folders of an
    archive stored partitioned by topic, and row groups of other layouts. Only the
    distinct topic names (bounded by the cluster's topic count) reach the driver.
    """
    return F.col("topic").isin([r.topic for r in descriptors.select("topic").distinct().collect()])


def range_filter(ranges: DataFrame) -> Column:
    """Per topic, the span of offsets that ``ranges`` (topic, partition, lo, hi) covers, as a scan filter.

    It has one term for each topic with something to read, so that Spark skips the row
    groups of a topic's records that were read long ago.
    """
    spans = ranges.groupBy("topic").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()
    terms = [(F.col("topic") == s.topic) & (F.col("offset") >= s.lo) & (F.col("offset") < s.hi) for s in spans]
    while len(terms) > 1:  # joined in pairs, which keeps the expression shallow
        terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) // 2 * 2 :]
    return terms[0] if terms else F.lit(False)


def admit(
    records: DataFrame,
    descriptors: DataFrame,
    keep: Sequence[str] = (),
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Records of discovered partitions at or after the partition's start offset.

    The scan is first narrowed to the descriptors' topics; ``descriptors`` (one row
    per (topic, partition)) is then broadcast if it is small, so the record
    side is filtered in place without a shuffle. ``keep`` names descriptor columns to
    carry along (e.g. ``discovered_at``).
    """
    records = records.where(topic_filter(descriptors))
    d = descriptors.select("topic", "partition", F.col("start_offset").alias("_start"), *keep)
    d = bounded_broadcast(d, max_broadcast_bytes)
    r, s = records.alias("_r"), d.alias("_d")
    cond = [
        F.col("_r.topic") == F.col("_d.topic"),
        F.col("_r.partition") == F.col("_d.partition"),
        F.col("_r.offset") >= F.col("_d._start"),
    ]
    return r.join(s, cond, "inner").select(
        *[F.col(f"_r.{c}") for c in records.columns], *[F.col(f"_d.{c}") for c in keep]
    )


def skipped(records: DataFrame, descriptors: DataFrame, max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Records of discovered partitions below the start offset, with that start offset."""
    d = bounded_broadcast(
        descriptors.select("topic", "partition", F.col("start_offset").alias("_start")), max_broadcast_bytes
    )
    r, s = records.alias("_r"), d.alias("_d")
    cond = [
        F.col("_r.topic") == F.col("_d.topic"),
        F.col("_r.partition") == F.col("_d.partition"),
        F.col("_r.offset") < F.col("_d._start"),
    ]
    return r.join(s, cond, "inner").select(
        *[F.col(f"_r.{c}") for c in records.columns], F.col("_d._start").alias("start_offset")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (invalid bytes replaced, nulls kept)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Each record with its grouping key ``topic_partition``."""
    return records.select("topic", "partition", "offset", group_key().alias("group_key"))


def event_time(records: DataFrame) -> DataFrame:
    """Records stamped with a producer create time, with ``event_ts``."""
    return records.where(has_event_time()).withColumn("event_ts", F.col("timestamp"))


def rejected(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records without a usable event time, with the reason (the quarantine output)."""
    reason = F.when(F.col("timestamp").isNull(), F.lit(REJECT_NO_TIMESTAMP)).otherwise(
        F.lit(REJECT_NOT_CREATE_TIME)
    )
    return records.where(~has_event_time()).select(
        "topic", "partition", "offset", "timestamp", "timestampType", reason.alias("reason"), *keep
    )
