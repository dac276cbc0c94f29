"""Batch jobs over the archived record log: reading, admission, decoding, windows, counts.

Every function takes ``(spark, root)``, where ``root`` is a folder holding the
archive tables, and returns a lazy DataFrame. ``run_archive_replay`` also writes
the job's tables (descriptors, quarantine, window counts).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanin.functions.columns import MICROS_PER_MINUTE, has_append_time, window_start
from fanin.operators import records as rec
from fanin.operators import windows as win
from fanin.operators.discovery import EARLIEST
from fanin.operators.joins import bounded_broadcast
from fanin.plans.context import Replay
from fanin.plans.oracle_views import REPLAY_CTES, with_ctes

log = logging.getLogger(__name__)

DEFAULT_PEAK_K = 10

# Exact count per topic-partition key and one-second window, over admitted records with
# a create time, each record once.
ARCHIVE_REPLAY_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic || '_' || CAST("partition" AS VARCHAR) AS group_key,
       date_trunc('second', "timestamp") AS window_start,
       date_trunc('second', "timestamp") + INTERVAL 1 SECOND AS window_end,
       count(*) AS n_records
FROM counted GROUP BY ALL
""",
)

# The same count over the whole log, registered or not.
WINDOW_COUNTS_SQL = """
WITH records AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value(timestampType) AS tt
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic || '_' || CAST("partition" AS VARCHAR) AS group_key,
       date_trunc('second', ts) AS window_start,
       date_trunc('second', ts) + INTERVAL 1 SECOND AS window_end,
       count(*) AS n_records
FROM records WHERE tt = 0 AND ts IS NOT NULL GROUP BY ALL
"""

WINDOW_COUNTS_BY_APPEND_TIME_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic || '_' || CAST("partition" AS VARCHAR) AS group_key,
       date_trunc('second', "timestamp") AS window_start,
       date_trunc('second', "timestamp") + INTERVAL 1 SECOND AS window_end,
       count(*) AS n_records
FROM admitted WHERE timestampType = 1 AND "timestamp" IS NOT NULL GROUP BY ALL
""",
)

# The record log with the broker schema, each (topic, partition, offset) once.
MULTI_TOPIC_READ_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records
"""

# Each record once with its key, topic + '_' + partition.
KEYED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", topic || '_' || CAST("partition" AS VARCHAR) AS group_key
FROM topic_records
"""

# Records stamped at create time, each once, with their event time.
EVENT_TIME_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS event_ts
FROM topic_records WHERE timestampType = 0 AND "timestamp" IS NOT NULL
"""

# Records of the whole log without a usable event time, each once, with the reason.
EVENT_TIME_REJECTS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType,
       CASE WHEN "timestamp" IS NULL THEN 'no_timestamp' ELSE 'not_create_time' END AS reason
FROM topic_records WHERE NOT (timestampType = 0 AND "timestamp" IS NOT NULL)
"""

# Each valid record's one-second window.
TUMBLING_WINDOWS_SQL = """
SELECT DISTINCT topic, "partition", "offset", date_trunc('second', "timestamp") AS window_start,
       date_trunc('second', "timestamp") + INTERVAL 1 SECOND AS window_end
FROM topic_records WHERE timestampType = 0 AND "timestamp" IS NOT NULL
"""

# Admitted records: discovered partitions from their start offset on.
ADMIT_RECORDS_SQL = with_ctes(
    REPLAY_CTES,
    body='SELECT topic, "partition", "offset", "timestamp", timestampType FROM admitted',
)

# Admitted records without a usable event time, with the reason.
REJECTED_RECORDS_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic, "partition", "offset", "timestamp", timestampType,
       CASE WHEN "timestamp" IS NULL THEN 'no_timestamp' ELSE 'not_create_time' END AS reason
FROM admitted WHERE NOT (timestampType = 0 AND "timestamp" IS NOT NULL)
""",
)

# Every discovered partition read from offset 0.
BACKFILL_FROM_EARLIEST_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT r.topic || '_' || CAST(r."partition" AS VARCHAR) AS group_key,
       date_trunc('second', r."timestamp") AS window_start,
       date_trunc('second', r."timestamp") + INTERVAL 1 SECOND AS window_end,
       count(*) AS n_records
FROM records r JOIN found f ON r.topic = f.topic AND r."partition" = f."partition"
WHERE r.timestampType = 0 AND r."timestamp" IS NOT NULL
GROUP BY ALL
""",
)

# Per topic and minute: counted records and their distinct partitions.
TOPIC_MINUTE_COUNTS_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic, date_trunc('minute', "timestamp") AS minute_start,
       count(*) AS n_records, count(DISTINCT "partition") AS n_partitions
FROM counted GROUP BY ALL
""",
)

# Top k one-second windows per key by count, ties kept (k = 10).
PEAK_SECONDS_TOPK_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT group_key, window_start, n_records, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY group_key ORDER BY n_records DESC) AS rnk FROM (
    SELECT topic || '_' || CAST("partition" AS VARCHAR) AS group_key,
           date_trunc('second', "timestamp") AS window_start, count(*) AS n_records
    FROM counted GROUP BY ALL))
WHERE rnk <= 10
""",
)

# Per descriptor: valid and rejected counts, offset and event-time ranges.
ADMITTED_SUMMARY_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT d.topic, d."partition",
       count(a."offset") FILTER (WHERE a.timestampType = 0 AND a."timestamp" IS NOT NULL) AS n_valid,
       count(a."offset") FILTER (WHERE NOT (a.timestampType = 0 AND a."timestamp" IS NOT NULL)) AS n_rejected,
       min(a."offset") AS min_offset, max(a."offset") AS max_offset,
       min(a."timestamp") FILTER (WHERE a.timestampType = 0) AS min_event_ts,
       max(a."timestamp") FILTER (WHERE a.timestampType = 0) AS max_event_ts
FROM descriptors d LEFT JOIN admitted a ON a.topic = d.topic AND a."partition" = d."partition"
GROUP BY d.topic, d."partition"
""",
)

# Per descriptor: records below its start offset.
SKIPPED_BEFORE_DISCOVERY_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT d.topic, d."partition", d.start_offset, count(*) AS n_skipped,
       min(r."timestamp") AS first_ts, max(r."timestamp") AS last_ts
FROM descriptors d JOIN records r
  ON r.topic = d.topic AND r."partition" = d."partition" AND r."offset" < d.start_offset
GROUP BY d.topic, d."partition", d.start_offset
""",
)

# Pairs in the log that were never discovered.
UNREAD_PARTITION_TRAFFIC_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT r.topic, r."partition", count(*) AS n_records,
       min(r."timestamp") AS first_ts, max(r."timestamp") AS last_ts,
       r.topic IN (SELECT topic_name FROM topic_registry WHERE topic_name IS NOT NULL) AS registered
FROM records r ANTI JOIN descriptors d ON r.topic = d.topic AND r."partition" = d."partition"
GROUP BY r.topic, r."partition"
""",
)


def multi_topic_read(spark: SparkSession, root: str) -> DataFrame:
    """Every topic's archived records as one source with the broker schema, each once."""
    return rec.multi_topic_read(Replay(spark, root).tables.raw_records())


def admit_records(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    return r.admitted("timestamp", "timestampType").select(
        "topic", "partition", "offset", "timestamp", "timestampType"
    )


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    return rec.decode_records(rec.distinct_records(r.raw("topic", "partition", "offset", "key", "value")))


def keyed_records(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    return rec.keyed_records(rec.distinct_records(r.raw("topic", "partition", "offset")))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    valid = rec.event_time(r.raw("topic", "partition", "offset", "timestamp", "timestampType"))
    return rec.distinct_records(valid.select("topic", "partition", "offset", "event_ts"))


def event_time_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine side of ``event_time``: records with no create time, with the reason."""
    r = Replay(spark, root)
    return rec.distinct_records(rec.rejected(r.raw("topic", "partition", "offset", "timestamp", "timestampType")))


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    return win.tumbling_windows(event_time(spark, root)).select(
        "topic", "partition", "offset", "window_start", "window_end"
    )


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact count per key and one-second window over the whole log, registered or not."""
    r = Replay(spark, root)
    valid = rec.event_time(r.raw("topic", "partition", "offset", "timestamp", "timestampType"))
    return win.count_windows(valid)


def window_counts_by_append_time(spark: SparkSession, root: str) -> DataFrame:
    """Exact count per key and one-second window of log-append time, over admitted records.

    Records stamped by the broker (timestamp type 1) carry no create time, so the
    ingestion rule sets them aside; this counts them on the time the broker gave them,
    so that topics configured for log-append time can still be charted. Copies of a
    record count once.
    """
    r = Replay(spark, root)
    adm = rec.admit(r.raw("topic", "partition", "offset", "timestamp", "timestampType"), r.descriptors)
    return win.count_windows(adm.where(has_append_time()), ts="timestamp")


def archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Discovery, admission and exact one-second counts per key; lateness ignored."""
    return win.count_windows(Replay(spark, root).counted())


def backfill_from_earliest(spark: SparkSession, root: str) -> DataFrame:
    """As ``archive_replay`` but every discovered partition starts at offset 0."""
    return win.count_windows(Replay(spark, root, policy=EARLIEST).counted())


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    return rec.rejected(r.admitted("timestamp", "timestampType"))


def window_groups(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    return win.window_groups(r.counted("key", "value"))


def topic_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and minute: counted records and distinct partitions, for dashboards."""
    c = Replay(spark, root).counted().withColumn("minute_start", window_start("timestamp", MICROS_PER_MINUTE))
    per_partition = c.groupBy("topic", "minute_start", "partition").agg(
        F.count_distinct("offset").alias("n")
    )
    return per_partition.groupBy("topic", "minute_start").agg(
        F.sum("n").cast("long").alias("n_records"), F.count(F.lit(1)).cast("long").alias("n_partitions")
    )


def peak_seconds_topk(spark: SparkSession, root: str, k: int = DEFAULT_PEAK_K) -> DataFrame:
    """The k busiest one-second windows per key, ties kept.

    ``rank() <= k`` lets Spark keep only the top rows of each key before the shuffle.
    """
    counts = archive_replay(spark, root)
    w = Window.partitionBy("group_key").orderBy(F.col("n_records").desc())
    return (
        counts.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("group_key", "window_start", "n_records", F.col("rank").cast("int"))
    )


def admitted_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per descriptor: valid and rejected counts, offset range and event-time range."""
    r = Replay(spark, root)
    a = r.admitted("timestamp", "timestampType")
    valid = (F.col("timestampType") == 0) & F.col("timestamp").isNotNull()
    per = a.groupBy("topic", "partition").agg(
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min(F.when(valid, F.col("timestamp"))).alias("min_event_ts"),
        F.max(F.when(valid, F.col("timestamp"))).alias("max_event_ts"),
    )
    return (
        r.descriptors.select("topic", "partition")
        .join(per, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
            "min_offset",
            "max_offset",
            "min_event_ts",
            "max_event_ts",
        )
    )


def skipped_before_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Per descriptor: archived records below its start offset, never read."""
    r = Replay(spark, root)
    s = rec.skipped(r.raw("topic", "partition", "offset", "timestamp"), r.descriptors)
    s = rec.distinct_records(s)
    return s.groupBy("topic", "partition", "start_offset").agg(
        F.count(F.lit(1)).alias("n_skipped"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def unread_partition_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic of pairs that were never discovered, and whether the topic was ever registered."""
    r = Replay(spark, root)
    d = r.descriptors.select("topic", "partition")
    raw = r.raw("topic", "partition", "offset", "timestamp").join(
        bounded_broadcast(d), ["topic", "partition"], "left_anti"
    )
    per = raw.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("n_records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    names = r.registry.where(F.col("topic_name").isNotNull()).select(
        F.col("topic_name").alias("topic"), F.lit(True).alias("registered")
    ).distinct()
    return per.join(names, "topic", "left").select(
        "topic",
        "partition",
        "n_records",
        "first_ts",
        "last_ts",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def run_archive_replay(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Run the replay job and write its tables under ``out``.

    Writes ``descriptors``, ``quarantine`` (admitted records without a create time)
    and ``window_counts`` as Parquet, each overwritten as a whole so a retried run
    leaves the same result. Returns the paths written.
    """
    r = Replay(spark, root)
    paths = {name: f"{out}/{name}" for name in ("descriptors", "quarantine", "window_counts")}
    r.descriptors.write.mode("overwrite").parquet(paths["descriptors"])
    descriptors = spark.read.parquet(paths["descriptors"])
    adm = rec.admit(
        r.raw("topic", "partition", "offset", "timestamp", "timestampType"), descriptors
    )
    rec.distinct_records(rec.rejected(adm)).write.mode("overwrite").parquet(paths["quarantine"])
    win.count_windows(rec.event_time(adm)).write.mode("overwrite").parquet(paths["window_counts"])
    log.info("archive replay of %s written to %s", root, out)
    return paths

