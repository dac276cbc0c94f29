"""What the archive still covers: its ends, the offsets to reprocess a period, and unread records about to expire.

Each job reduces the record log to a row per partition, from its id and time columns alone. What the log is
compared with is metadata and broadcast within bounds, so only ids are ever shuffled, and only where copies of a
record would count twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin import schemas
from fanin.functions.columns import plus_micros, ts_from_micros
from fanin.operators import records as rec
from fanin.operators.joins import bounded_broadcast, latest_micros, materialize
from fanin.plans.audit_jobs import CONSUMER_GROUP_LAG_SQL, consumer_group_lag
from fanin.plans.context import Replay
from fanin.plans.oracle_views import REPLAY_CTES, with_ctes

PERIOD = (dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc))
DEFAULT_RETENTION_MS = 7 * 24 * 3600 * 1000

ARCHIVE_LOG_ENDS_SQL = """
WITH held AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS archive_end FROM topic_records GROUP BY ALL
),
reported AS (
  SELECT topic, "partition", arg_max(end_offset, poll_ts) FILTER (WHERE end_offset IS NOT NULL) AS reported_end
  FROM partition_meta GROUP BY ALL
)
SELECT topic, "partition", first_offset, archive_end, reported_end,
       CASE WHEN reported_end IS NOT NULL AND archive_end IS NOT NULL THEN greatest(reported_end - archive_end, 0) END AS offsets_behind
FROM held FULL JOIN reported USING (topic, "partition")
"""

PERIOD_REPLAY_RANGES_SQL = with_ctes(
    REPLAY_CTES,
    """spans AS (
  SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS to_offset, count(*) AS n_period
  FROM records WHERE "timestamp" >= TIMESTAMPTZ '2026-02-09 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-02-10 00:00:00+00'
  GROUP BY ALL
)""",
    body="""
SELECT d.topic, d."partition", s.from_offset, s.to_offset, coalesce(s.n_period, 0) AS n_period,
       (SELECT count(*) FROM records r WHERE r.topic = d.topic AND r."partition" = d."partition"
          AND r."offset" >= s.from_offset AND r."offset" < s.to_offset) AS n_range
FROM descriptors d LEFT JOIN spans s USING (topic, "partition")
""",
)

UNREAD_EXPIRY_SQL = with_ctes(
    REPLAY_CTES,
    f"lags AS ({CONSUMER_GROUP_LAG_SQL})",
    """unread AS (
  SELECT l.group_id, l.topic, l."partition", r."offset",
         CASE WHEN coalesce(c.retention_ms, 604800000) >= 0
              THEN r."timestamp" + to_milliseconds(coalesce(c.retention_ms, 604800000)) END AS expiry
  FROM lags l JOIN topic_config c ON c.topic = l.topic AND c.cleanup_policy IN ('delete', 'compact,delete')
  LEFT JOIN records r ON r.topic = l.topic AND r."partition" = l."partition"
    AND r."offset" >= l.committed_offset AND r."offset" < l.end_offset
  WHERE l.valid
)""",
    body="""
SELECT group_id, topic, "partition", count("offset") AS n_unread,
       count(*) FILTER (WHERE expiry <= (SELECT max(poll_ts) FROM partition_meta)) AS n_expired,
       min(expiry) FILTER (WHERE expiry > (SELECT max(poll_ts) FROM partition_meta)) AS next_expiry
FROM unread GROUP BY ALL
""",
)


def archive_log_ends(spark: SparkSession, root: str) -> DataFrame:
    """Per partition, where the archived log begins and ends and how far it trails the end that the broker last reported."""
    r = Replay(spark, root)
    held = r.raw(*schemas.RECORD_ID).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("archive_end")
    )
    known = r.partition_meta.groupBy("topic", "partition").agg(
        F.max_by("end_offset", F.when(F.col("end_offset").isNotNull(), F.col("poll_ts"))).alias("reported_end")
    )
    behind = F.col("reported_end") - F.col("archive_end")
    return held.join(known, ["topic", "partition"], "full").select(
        "topic",
        "partition",
        "first_offset",
        "archive_end",
        "reported_end",
        F.when(behind.isNotNull(), F.greatest(behind, F.lit(0).cast("long"))).alias("offsets_behind"),
    )


def period_replay_ranges(
    spark: SparkSession, root: str, start: dt.datetime = PERIOD[0], end: dt.datetime = PERIOD[1]
) -> DataFrame:
    """Per discovered partition, the least offset range with every record stamped from ``start`` until before ``end``.

    Times don't follow offsets, so the range may hold records of other times; ``n_range`` counts them all.
    """
    r = Replay(spark, root)
    stamped = r.raw(*schemas.RECORD_ID, "timestamp").where(rec.topic_filter(r.descriptors))
    period = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    spans = stamped.where(period).groupBy("topic", "partition")
    spans = materialize(spans.agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("to_offset")))
    inside = stamped.join(bounded_broadcast(spans), ["topic", "partition"]).where("offset >= from_offset AND offset < to_offset")
    counts = rec.distinct_records(inside).groupBy("topic", "partition").agg(
        F.count_if(period).alias("n_period"), F.count("*").alias("n_range")
    )
    found = r.descriptors.select("topic", "partition").join(spans, ["topic", "partition"], "left")
    return found.join(counts, ["topic", "partition"], "left").fillna(0, ["n_period", "n_range"])


def unread_expiry(spark: SparkSession, root: str, default_retention_ms: int = DEFAULT_RETENTION_MS) -> DataFrame:
    """Per consumer group and partition, how many unread records have outlived their retention, and when the next one does.

    Only topics that delete by age count. A negative retention keeps records for good.
    """
    r = Replay(spark, root)
    config = r.tables.read("topic_config").where("cleanup_policy IN ('delete', 'compact,delete')")
    retention = F.coalesce("retention_ms", F.lit(default_retention_ms)).alias("retention")
    groups = materialize(
        consumer_group_lag(spark, root)
        .where("valid")
        .join(config.select("topic", retention), "topic")
        .select("group_id", "topic", "partition", "committed_offset", "end_offset", "retention")
    )
    records = r.raw(*schemas.RECORD_ID, "timestamp").where(rec.topic_filter(groups))
    unread = records.join(bounded_broadcast(groups), ["topic", "partition"]).where("offset >= committed_offset AND offset < end_offset")
    unread = unread.dropDuplicates(["group_id", *schemas.RECORD_ID])
    expiry = F.when(F.col("retention") >= 0, plus_micros("timestamp", F.col("retention") * 1000))
    now = ts_from_micros(latest_micros(r.partition_meta, "poll_ts"))
    counts = unread.withColumn("expiry", expiry).groupBy("group_id", "topic", "partition").agg(
        F.count("*").alias("n_unread"),
        F.count_if(F.col("expiry") <= now).alias("n_expired"),
        F.min(F.when(F.col("expiry") > now, F.col("expiry"))).alias("next_expiry"),
    )
    keys = ["group_id", "topic", "partition"]
    return groups.select(*keys).join(counts, keys, "left").fillna(0, ["n_unread", "n_expired"])
