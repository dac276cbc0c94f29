"""Batch jobs on what the record log holds: committed data, current state, payload fields, backfill gaps."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin import schemas
from fanin.functions.columns import is_valid_utf8
from fanin.functions.payloads import JSON_TYPES, as_utf8, json_object
from fanin.operators import discovery
from fanin.operators import records as rec
from fanin.operators.joins import bounded_broadcast, interval_lookup, materialize
from fanin.plans.context import Replay
from fanin.plans.oracle_views import REPLAY_CTES, with_ctes
from fanin.session import run_dir
from fanin.sources.tables import ArchiveTables, archive

# Offset ranges with the state of their transaction, and per partition the first range still open.
TRANSACTION_CTES = """
ranges AS (
  SELECT DISTINCT b.*, t.producer, t.started_at, coalesce(t.state, 'open') AS state
  FROM transaction_batches b LEFT JOIN producer_transactions t USING (txn_id)
),
stable AS (
  SELECT topic, "partition", min(first_offset) AS stable_end, arg_min(txn_id, first_offset) AS txn_id
  FROM ranges WHERE state = 'open' GROUP BY ALL
)
"""

COMMITTED_ONLY_READ_SQL = with_ctes(
    REPLAY_CTES,
    TRANSACTION_CTES,
    body="""
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType
FROM records r LEFT JOIN stable s ON s.topic = r.topic AND s."partition" = r."partition"
WHERE (s.stable_end IS NULL OR r."offset" < s.stable_end)
  AND NOT EXISTS (SELECT 1 FROM ranges a WHERE a.state = 'aborted' AND a.topic = r.topic
                  AND a."partition" = r."partition" AND r."offset" BETWEEN a.first_offset AND a.last_offset)
""",
)

TRANSACTION_HOLDBACK_SQL = with_ctes(
    REPLAY_CTES,
    TRANSACTION_CTES,
    body="""
SELECT s.topic, s."partition", s.stable_end, s.txn_id, t.producer, t.started_at,
       (SELECT count(*) FROM records r
        WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.stable_end) AS n_withheld
FROM stable s LEFT JOIN producer_transactions t USING (txn_id)
""",
)

DESCRIPTOR_START_GAPS_SQL = with_ctes(
    REPLAY_CTES,
    """gaps AS (
  SELECT d.topic, d."partition", d.discovered_at, d.source, l.end_offset,
         CASE d.source WHEN 'committed' THEN d.start_offset ELSE 0 END AS from_offset
  FROM descriptors d
  JOIN listing l ON l.poll_ts = d.discovered_at AND l.topic = d.topic AND l."partition" = d."partition"
)""",
    body="""
SELECT g.topic, g."partition", g.discovered_at, g.from_offset, g.end_offset, g.source,
       (SELECT count(*) FROM records r WHERE r.topic = g.topic AND r."partition" = g."partition"
          AND r."offset" >= g.from_offset AND r."offset" < g.end_offset) AS n_records
FROM gaps g
""",
)

COMPACTED_TOPIC_STATE_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic, "partition", key, value, "offset", "timestamp", timestampType
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS newest
      FROM records WHERE key IS NOT NULL
        AND topic IN (SELECT topic FROM topic_config WHERE cleanup_policy IN ('compact', 'compact,delete')))
WHERE newest = 1 AND value IS NOT NULL
""",
)

STATE_COLUMNS = ["topic", "partition", "key", "value", "offset", "timestamp", "timestampType"]


def _transaction_ranges(tables: ArchiveTables) -> DataFrame:
    """Each offset range [lo, hi) that a transaction wrote, with its producer, start and state.

    A transaction of unknown outcome counts as open.
    """
    known = tables.read("producer_transactions").select("txn_id", "producer", "started_at", "state")
    ranges = tables.read("transaction_batches").join(known, "txn_id", "left")
    state = F.when(F.col("state").isin("committed", "aborted"), F.col("state")).otherwise("open")
    return ranges.select(
        "topic",
        "partition",
        F.col("first_offset").alias("lo"),
        (F.col("last_offset") + 1).alias("hi"),
        "txn_id",
        "producer",
        "started_at",
        state.alias("state"),
    ).distinct()


def _stable_ends(ranges: DataFrame) -> DataFrame:
    """Per partition with an open transaction: the offset where the first one starts, and that transaction."""
    first = F.min_by(F.struct("txn_id", "producer", "started_at"), "lo").alias("t")
    ends = ranges.where("state = 'open'").groupBy("topic", "partition").agg(F.min("lo").alias("stable_end"), first)
    return ends.select("topic", "partition", "stable_end", "t.*")


def committed_only_read(spark: SparkSession, root: str) -> DataFrame:
    """The archived records that a committed-only reader sees, each once.

    It stops in each partition where the first open transaction starts, and skips what aborted ones wrote.
    A live broker read gets the same isolation through ``sources.kafka.reader_options``.
    """
    tables = archive(spark, root)
    ranges = _transaction_ranges(tables)
    ends = bounded_broadcast(_stable_ends(ranges).select("topic", "partition", "stable_end"))
    records = tables.raw_records()
    stable = records.join(ends, ["topic", "partition"], "left").where("stable_end IS NULL OR offset < stable_end")
    aborted = ranges.where("state = 'aborted'").select("topic", "partition", "lo", "hi", "state")
    marked = interval_lookup(stable, F.col("offset"), aborted, keys=["topic", "partition"], payload=["state"], how="left")
    return rec.distinct_records(marked.where("state IS NULL").select(*records.columns))


def transaction_holdback(spark: SparkSession, root: str) -> DataFrame:
    """Partitions where an open transaction keeps committed-only readers from the rest, and how much it withholds."""
    tables = archive(spark, root)
    ends = materialize(_stable_ends(_transaction_ranges(tables)))
    records = tables.raw_records().select(*schemas.RECORD_ID)
    withheld = records.join(bounded_broadcast(ends.select("topic", "partition", "stable_end")), ["topic", "partition"]).where("offset >= stable_end")
    counts = rec.distinct_records(withheld).groupBy("topic", "partition").agg(F.count("*").alias("n_withheld"))
    return ends.join(counts, ["topic", "partition"], "left").select(
        "topic", "partition", "stable_end", "txn_id", "producer", "started_at", F.coalesce("n_withheld", F.lit(0).cast("long")).alias("n_withheld")
    )


def descriptor_start_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per discovered partition, the records that a reader skips if it starts at the end of the log, to size a backfill."""
    r = Replay(spark, root)
    found = discovery.new_descriptors(r.expanded)
    starts = discovery.start_offsets(
        found, r.listing, r.tables.committed_offsets(), r.group_id, discovery.EARLIEST, listed=True
    ).withColumnRenamed("start_offset", "from_offset")
    ends = r.listing.select("topic", "partition", F.col("poll_ts").alias("discovered_at"), "end_offset")
    gaps = materialize(starts.join(ends, ["topic", "partition", "discovered_at"]))
    spans = bounded_broadcast(gaps.select("topic", "partition", "from_offset", "end_offset"))
    skipped = r.raw(*schemas.RECORD_ID).join(spans, ["topic", "partition"]).where("offset >= from_offset AND offset < end_offset")
    counts = rec.distinct_records(skipped).groupBy("topic", "partition").agg(F.count("*").alias("n_records"))
    return gaps.join(counts, ["topic", "partition"], "left").select(
        "topic", "partition", "discovered_at", "from_offset", "end_offset", "source", F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records")
    )


def newest_per_key(records: DataFrame) -> DataFrame:
    """The record with the highest offset of each (topic, partition, key), deletions included."""
    newest = F.max_by(F.struct("value", "offset", "timestamp", "timestampType"), "offset").alias("r")
    return records.where("key IS NOT NULL").groupBy("topic", "partition", "key").agg(newest).select("topic", "partition", "key", "r.*")


def advance_state(records: DataFrame, after: str, before: str | None = None) -> DataFrame:
    """Write the state of compacted topics to the folder ``after`` and return its live rows.

    ``before`` is the folder of an earlier state. Of each partition, only records beyond the highest
    offset in it are applied, so a log must be archived in offset order. Deletions stay in the
    written table, so that a later run knows how far the log was applied.
    """
    spark = records.sparkSession
    records = records.select(*STATE_COLUMNS)
    if before is not None:
        state = spark.read.parquet(before)
        applied = state.groupBy("topic", "partition").agg(F.max("offset").alias("applied"))
        new = records.join(applied, ["topic", "partition"], "left").where("applied IS NULL OR offset > applied")
        records = state.unionByName(new.drop("applied"))
    newest_per_key(records).write.parquet(after)
    return spark.read.parquet(after).where("value IS NOT NULL")


def compacted_topic_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest value of every key of the compacted topics, without deleted keys."""
    tables = archive(spark, root)
    compacted = tables.read("topic_config").where("cleanup_policy IN ('compact', 'compact,delete')").select("topic")
    return advance_state(tables.raw_records().join(compacted, "topic", "left_semi"), run_dir(spark, "compacted-topic-state"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and topic: how many objects have each (field, type), and in a row without a field how many objects there are."""
    for batch in batches:
        counts: Counter = Counter()
        for topic, value in zip(batch["topic"].to_pylist(), batch["value"].to_pylist(), strict=True):
            found = json_object(value)
            if found is not None:
                counts[topic, None, None] += 1
                counts.update((topic, as_utf8(name), JSON_TYPES[type(v)]) for name, v in found.items())
        rows = [(*key, n) for key, n in counts.items()]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        types = (pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["topic", "field", "type", "n"])


def topic_payload_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, the fields of its JSON objects with their types and how often they occur.

    Values that aren't one JSON object in UTF-8 are left out.
    """
    like_object = F.col("value").isNotNull() & is_valid_utf8("value") & F.col("value").cast("string").rlike(r"\A[ \t\r\n]*\{")
    records = rec.distinct_records(Replay(spark, root).raw(*schemas.RECORD_ID, "value").where(like_object))
    counts = records.select("topic", "value").mapInArrow(_members, "topic string, field string, type string, n long")
    counts = counts.groupBy("topic", "field", "type").agg(F.sum("n").alias("n_records"))
    objects = counts.where("type IS NULL").select("topic", F.col("n_records").alias("n_objects"))
    return counts.where("type IS NOT NULL").join(objects, "topic").select(
        "topic", "field", "type", "n_records", "n_objects", (F.col("n_records") / F.col("n_objects")).alias("share")
    )
