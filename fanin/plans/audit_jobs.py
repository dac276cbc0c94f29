"""Audits of the archive and of the broker metadata, to run before or beside ingestion.

Record audits deduplicate on (topic, partition, offset), which hash-partitions on
the offset too, so a hot partition spreads over many tasks; per-record flags are
computed before that shuffle so that payloads do not travel. Metadata audits work
on snapshot tables whose size grows with partitions and polls only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanin.functions.columns import (
    MICROS_PER_SECOND,
    decode_utf8,
    has_event_time,
    is_valid_utf8,
    ts_from_micros,
)
from fanin.operators import progress as prog
from fanin.operators import records as rec
from fanin.operators.discovery import partition_listing
from fanin.operators.joins import bounded_broadcast, interval_lookup, latest_micros
from fanin.plans.context import Replay
from fanin.plans.oracle_views import REPLAY_CTES, with_ctes

DEFAULT_HOT_KEYS_K = 5
DISORDER_QUANTILES = (0.5, 0.9, 0.99)
# Span of one forward fill of commits onto polls (a day): bounds the rows one window task sorts.
LAG_CHUNK_MICROS = 24 * 3600 * MICROS_PER_SECOND
# Offsets per chunk of the running-maximum scan: bounds the rows one window task sorts.
DISORDER_CHUNK_OFFSETS = 1 << 16

TIMESTAMP_TYPE_AUDIT_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT r.topic,
       count(*) FILTER (WHERE timestampType = 0 AND "timestamp" IS NOT NULL) AS n_create,
       count(*) FILTER (WHERE timestampType = 1 AND "timestamp" IS NOT NULL) AS n_append,
       count(*) FILTER (WHERE NOT (timestampType IN (0, 1) AND "timestamp" IS NOT NULL)) AS n_none,
       any_value(c.timestamp_type) AS configured,
       r.topic IN (SELECT topic_name FROM valid_registry) AS registered
FROM records r LEFT JOIN topic_config c ON c.topic = r.topic
GROUP BY r.topic
""",
)

# Bytes are well-formed UTF-8 when DuckDB can decode them to text.
DECODE_ERROR_AUDIT_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT utf8_ok_key) AS n_bad_key,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT utf8_ok_value) AS n_bad_value,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE octet_length(value) = 0) AS n_empty_value
FROM (SELECT *, try(decode(key)) IS NOT NULL AS utf8_ok_key, try(decode(value)) IS NOT NULL AS utf8_ok_value
      FROM records)
GROUP BY topic
""",
)

DUPLICATE_RECORD_AUDIT_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n,
         count(DISTINCT (key, value, "timestamp", timestampType, headers)) AS n_variants
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", count(*) AS n_repeated_offsets, CAST(sum(n - 1) AS BIGINT) AS n_extra_rows,
       count(*) FILTER (WHERE n_variants > 1) AS n_conflicting
FROM per_offset WHERE n > 1 GROUP BY topic, "partition"
"""

PARTITION_SKEW_SQL = with_ctes(
    REPLAY_CTES,
    """pairs AS (
  SELECT DISTINCT topic, "partition" FROM partition_meta WHERE poll_ts = (SELECT max(poll_ts) FROM partition_meta)
  UNION SELECT DISTINCT topic, "partition" FROM records
)""",
    """counts AS (
  SELECT p.topic, p."partition", count(r."offset") AS n_records
  FROM pairs p LEFT JOIN records r ON r.topic = p.topic AND r."partition" = p."partition"
  GROUP BY p.topic, p."partition"
)""",
    body="""
SELECT topic, "partition", n_records,
       CASE WHEN sum(n_records) OVER t > 0 THEN n_records / sum(n_records) OVER t END AS share,
       CASE WHEN sum(n_records) OVER t > 0
            THEN n_records / (sum(n_records) OVER t / count(*) OVER t) END AS ratio
FROM counts WINDOW t AS (PARTITION BY topic)
""",
)

# Top 5 keys per topic by record count, ties kept (the decoded key text is left out).
HOT_KEY_COUNTS_TOPK_SQL = with_ctes(
    REPLAY_CTES,
    """per_key AS (
  SELECT topic, key, count(*) AS n_records, count(DISTINCT "partition") AS n_partitions
  FROM records WHERE key IS NOT NULL GROUP BY topic, key
)""",
    """ranked AS (
  SELECT *, n_records / sum(n_records) OVER (PARTITION BY topic) AS share,
         rank() OVER (PARTITION BY topic ORDER BY n_records DESC) AS rnk
  FROM per_key
)""",
    body="""
SELECT topic, key, n_records, share, CAST(rnk AS INTEGER) AS rank, n_partitions FROM ranked WHERE rnk <= 5
""",
)

OFFSET_RATE_PER_TOPIC_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT poll_ts, topic, CAST(sum(advance) AS BIGINT) AS offsets_advanced, count(*) AS n_partitions
FROM (SELECT poll_ts, topic, "partition",
             end_offset - lag(end_offset) OVER (PARTITION BY topic, "partition" ORDER BY poll_ts) AS advance
      FROM listing)
WHERE advance IS NOT NULL GROUP BY poll_ts, topic
""",
)

CONSUMER_GROUP_LAG_SQL = """
WITH last_poll AS (SELECT max(poll_ts) AS p FROM partition_meta),
commits AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_ts FROM committed_offsets
            WHERE commit_ts <= (SELECT p FROM last_poll)),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, commit_ts) AS committed_offset,
                  max(commit_ts) AS commit_ts FROM commits GROUP BY ALL),
ends AS (SELECT topic, "partition", any_value(end_offset) AS end_offset FROM partition_meta
         WHERE poll_ts = (SELECT p FROM last_poll) GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.commit_ts, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL AND l.committed_offset BETWEEN 0 AND e.end_offset
            THEN e.end_offset - l.committed_offset END AS lag,
       coalesce(e.end_offset IS NOT NULL AND l.committed_offset BETWEEN 0 AND e.end_offset, false) AS valid
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""

CONSUMER_LAG_PER_POLL_SQL = with_ctes(
    REPLAY_CTES,
    """positions AS (
  SELECT group_id, topic, "partition", commit_ts, max(committed_offset) AS committed_offset
  FROM committed_offsets
  WHERE group_id IS NOT NULL AND commit_ts IS NOT NULL AND committed_offset IS NOT NULL
  GROUP BY ALL
)""",
    """first_commits AS (
  SELECT group_id, topic, "partition", min(commit_ts) AS first_commit FROM positions GROUP BY ALL
)""",
    """cells AS (
  SELECT f.group_id, l.topic, l."partition", l.poll_ts, l.end_offset
  FROM first_commits f JOIN listing l ON l.topic = f.topic AND l."partition" = f."partition"
  WHERE l.poll_ts >= f.first_commit
)""",
    body="""
SELECT c.group_id, c.topic, c."partition", c.poll_ts, p.committed_offset, p.commit_ts, c.end_offset,
       CASE WHEN p.committed_offset BETWEEN 0 AND c.end_offset THEN c.end_offset - p.committed_offset END AS lag,
       coalesce(p.committed_offset BETWEEN 0 AND c.end_offset, false) AS valid
FROM cells c ASOF JOIN positions p
  ON c.group_id = p.group_id AND c.topic = p.topic AND c."partition" = p."partition" AND c.poll_ts >= p.commit_ts
""",
)

COMMITTED_OFFSET_ANOMALIES_SQL = with_ctes(
    REPLAY_CTES,
    "commits AS (SELECT DISTINCT group_id, topic, \"partition\", committed_offset, commit_ts FROM committed_offsets)",
    """ends AS (
  SELECT c.*, coalesce(
      (SELECT arg_min(l.end_offset, l.poll_ts) FROM listing l
        WHERE l.topic = c.topic AND l."partition" = c."partition" AND l.poll_ts >= c.commit_ts),
      (SELECT arg_max(l.end_offset, l.poll_ts) FROM listing l
        WHERE l.topic = c.topic AND l."partition" = c."partition")) AS end_offset
  FROM commits c
)""",
    body="""
SELECT group_id, topic, "partition", committed_offset, commit_ts, end_offset,
       CASE WHEN committed_offset < 0 THEN 'negative' ELSE 'beyond_end' END AS reason
FROM ends WHERE committed_offset < 0 OR committed_offset > end_offset
""",
)

END_OFFSET_ANOMALIES_SQL = """
WITH meta AS (SELECT DISTINCT poll_ts, topic, "partition", end_offset FROM partition_meta),
polls AS (SELECT DISTINCT poll_ts FROM partition_meta),
firsts AS (SELECT topic, "partition", min(poll_ts) AS first_poll FROM meta GROUP BY ALL),
unavailable AS (SELECT poll_ts, topic, "partition", 'unavailable' AS fault FROM meta WHERE end_offset IS NULL),
missing AS (
  SELECT p.poll_ts, f.topic, f."partition", 'missing' AS fault
  FROM firsts f JOIN polls p ON p.poll_ts > f.first_poll
  WHERE NOT EXISTS (SELECT 1 FROM meta m WHERE m.poll_ts = p.poll_ts AND m.topic = f.topic
                      AND m."partition" = f."partition")
),
regressed AS (
  SELECT poll_ts, topic, "partition", 'regressed' AS fault FROM (
    SELECT *, last_value(end_offset IGNORE NULLS) OVER (PARTITION BY topic, "partition" ORDER BY poll_ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM meta) WHERE end_offset < prev_end
)
SELECT * FROM unavailable UNION ALL SELECT * FROM missing UNION ALL SELECT * FROM regressed
"""


def timestamp_type_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records stamped at create time, at append time, or not at all."""
    r = Replay(spark, root)
    d = rec.distinct_records(r.raw("topic", "partition", "offset", "timestamp", "timestampType"))
    stamped = F.col("timestamp").isNotNull()
    per = d.groupBy("topic").agg(
        F.count_if(has_event_time()).alias("n_create"),
        F.count_if((F.col("timestampType") == 1) & stamped).alias("n_append"),
        F.count_if(~(F.col("timestampType").isin(0, 1) & stamped)).alias("n_none"),
    )
    config = r.tables.topic_config().select("topic", F.col("timestamp_type").alias("configured"))
    listed = r.valid_registry.select(F.col("topic_name").alias("topic")).distinct().withColumn(
        "registered", F.lit(True)
    )
    return (
        per.join(config, "topic", "left")
        .join(listed, "topic", "left")
        .select(
            "topic", "n_create", "n_append", "n_none", "configured",
            F.coalesce("registered", F.lit(False)).alias("registered"),
        )
    )


def decode_error_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: keys and values that are not well-formed UTF-8, null, or empty."""
    r = Replay(spark, root)
    flags = r.raw("topic", "partition", "offset", "key", "value").select(
        "topic",
        "partition",
        "offset",
        (F.col("key").isNotNull() & ~is_valid_utf8("key")).alias("bad_key"),
        (F.col("value").isNotNull() & ~is_valid_utf8("value")).alias("bad_value"),
        F.col("key").isNull().alias("null_key"),
        F.col("value").isNull().alias("null_value"),
        (F.octet_length("value") == 0).alias("empty_value"),
    )
    d = rec.distinct_records(flags)
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("bad_key").alias("n_bad_key"),
        F.count_if("bad_value").alias("n_bad_value"),
        F.count_if("null_key").alias("n_null_key"),
        F.count_if("null_value").alias("n_null_value"),
        F.count_if(F.coalesce("empty_value", F.lit(False))).alias("n_empty_value"),
    )


def duplicate_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic-partition: offsets held more than once, extra rows, and copies that differ.

    Rows of one offset differ when the least and greatest digests of their other columns
    differ (nulls compare equal to nulls), so no payload is shuffled.
    """
    raw = Replay(spark, root).tables.raw_records(with_headers=True)
    shown = lambda c: F.coalesce(F.hex(c), F.lit("-"))
    parts = [shown("key"), shown("value"), shown(F.unix_micros("timestamp")), shown("timestampType")]
    if "headers" in raw.columns:
        pair = lambda h: F.when(h.isNull(), "~").otherwise(F.concat(shown(h["key"]), F.lit(":"), shown(h["value"])))
        parts.append(F.coalesce(F.concat(F.lit("["), F.array_join(F.transform("headers", pair), ","), F.lit("]")), F.lit("-")))
    row = F.sha2(F.concat_ws("|", *parts), 256)
    per_offset = raw.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    repeated = per_offset.where(F.col("n") > 1)
    return repeated.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_repeated_offsets"),
        F.sum(F.col("n") - 1).cast("long").alias("n_extra_rows"),
        F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("n_conflicting"),
    )


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per topic-partition: its share of the topic's records and its ratio to an even spread."""
    r = Replay(spark, root)
    meta = r.partition_meta
    last_poll = ts_from_micros(latest_micros(meta, "poll_ts"))
    current = meta.where(F.col("poll_ts") == last_poll).select("topic", "partition").distinct()
    counts = r.raw("topic", "partition", "offset").groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("n_records")
    )
    pairs = current.join(counts, ["topic", "partition"], "full_outer").select(
        "topic", "partition", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")
    )
    per_topic = pairs.groupBy("topic").agg(
        F.sum("n_records").alias("_total"), F.count(F.lit(1)).alias("_n_parts")
    )
    j = pairs.join(per_topic, "topic")
    nonzero = F.col("_total") > 0
    return j.select(
        "topic",
        "partition",
        "n_records",
        F.when(nonzero, F.col("n_records") / F.col("_total")).alias("share"),
        F.when(nonzero, F.col("n_records") / (F.col("_total") / F.col("_n_parts"))).alias("ratio"),
    )


def hot_keys_topk(spark: SparkSession, root: str, k: int = DEFAULT_HOT_KEYS_K) -> DataFrame:
    """Per topic, the k message keys with the most records (ties kept), compared as raw bytes.

    Counts aggregate partially per task, so a key holding a large share of a topic
    never gathers in one task; ``rank() <= k`` is cut per task before the final shuffle.
    """
    r = Replay(spark, root)
    keyed = r.raw("topic", "partition", "offset", "key").where(F.col("key").isNotNull())
    per_partition = keyed.groupBy("topic", "key", "partition").agg(F.count_distinct("offset").alias("n"))
    per_key = per_partition.groupBy("topic", "key").agg(
        F.sum("n").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_partitions")
    )
    totals = per_key.groupBy("topic").agg(F.sum("n_records").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("n_records").desc())
    top = per_key.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "topic").select(
        "topic",
        "key",
        decode_utf8("key").alias("key_text"),
        "n_records",
        (F.col("n_records") / F.col("_total")).alias("share"),
        F.col("rank").cast("int"),
        "n_partitions",
    )


def event_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Per valid record: seconds its event time falls behind the largest one earlier in its partition.

    A segmented scan: partitions are cut into chunks of consecutive offsets; the
    maximum of each chunk is carried forward over a chunk-level window, and each
    record's running maximum is taken within its chunk only, so no task sorts more
    than one chunk.
    """
    r = Replay(spark, root)
    valid = rec.event_time(r.raw("topic", "partition", "offset", "timestamp", "timestampType"))
    chunked = valid.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.floor(F.col("offset") / F.lit(DISORDER_CHUNK_OFFSETS)).alias("chunk"),
    )
    once = chunked.repartition("topic", "partition", "chunk").dropDuplicates(
        ["topic", "partition", "chunk", "offset"]
    )
    chunk_max = once.groupBy("topic", "partition", "chunk").agg(F.max("timestamp").alias("_chunk_max"))
    carried = chunk_max.select(
        "topic",
        "partition",
        "chunk",
        F.max("_chunk_max")
        .over(Window.partitionBy("topic", "partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    within = Window.partitionBy("topic", "partition", "chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = once.withColumn("_within", F.max("timestamp").over(within)).join(
        carried, ["topic", "partition", "chunk"]
    )
    ahead = F.greatest("_within", "_carried")
    behind = (F.unix_micros(ahead) - F.unix_micros("timestamp")) / F.lit(float(MICROS_PER_SECOND))
    return scanned.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0)).alias("disorder"),
    )


def event_disorder_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: approximate 50th, 90th and 99th percentile and exact maximum of disorder."""
    d = event_disorder(spark, root)
    q = F.percentile_approx("disorder", list(DISORDER_QUANTILES), 10_000)
    agg = d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"), q.alias("_q"), F.max("disorder").alias("max_disorder")
    )
    return agg.select(
        "topic",
        "n_records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_disorder",
    )


def offset_rate_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per poll and topic: how far end offsets advanced since each partition's previous poll."""
    listing = Replay(spark, root).listing
    w = Window.partitionBy("topic", "partition").orderBy("poll_ts")
    adv = listing.withColumn("advance", F.col("end_offset") - F.lag("end_offset").over(w))
    return (
        adv.where(F.col("advance").isNotNull())
        .groupBy("poll_ts", "topic")
        .agg(F.sum("advance").cast("long").alias("offsets_advanced"), F.count(F.lit(1)).alias("n_partitions"))
    )


def consumer_group_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per group and partition: the latest commit by the last poll and how far it trails the log end."""
    r = Replay(spark, root)
    meta = r.partition_meta
    p = ts_from_micros(latest_micros(meta, "poll_ts"))
    commits = r.tables.committed_offsets().where(F.col("commit_ts") <= p)
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", "commit_ts").alias("committed_offset"), F.max("commit_ts").alias("commit_ts")
    )
    ends = (
        meta.where(F.col("poll_ts") == p)
        .dropDuplicates(["topic", "partition"])
        .select("topic", "partition", "end_offset")
    )
    j = latest.join(ends, ["topic", "partition"], "left")
    ok = (
        F.col("end_offset").isNotNull()
        & (F.col("committed_offset") >= 0)
        & (F.col("committed_offset") <= F.col("end_offset"))
    )
    return j.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "commit_ts",
        "end_offset",
        F.when(ok, F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def consumer_lag_per_poll(spark: SparkSession, root: str) -> DataFrame:
    """Per group and partition, at every poll from the group's first commit to it on: the
    latest commit at or before the poll and how far it trails the log end at that poll.

    Charts lag over time where ``consumer_group_lag`` gives only the last poll. Polls
    where the partition's end offset is unknown have no row. Commits without a group,
    time or offset are ignored; of commits at the same time the larger offset counts.

    The as-of join is a forward fill: commit rows and poll rows are unioned, ordered
    by time (a commit before a poll of the same time, a larger offset after a smaller
    one) and the latest commit is carried onto each poll row. The fill runs per
    (group, topic, partition, day), so one window task holds one day of a pair's polls
    and commits however long the history; the latest commit of earlier days comes from
    a table with one row per (pair, day). The (group, partition) pairs are broadcast
    within the row bound, so the listing is not shuffled for the join.
    """
    r = Replay(spark, root)
    key = ["group_id", "topic", "partition"]
    commits = (
        r.tables.committed_offsets()
        .where(F.col("group_id").isNotNull())
        .where(F.col("commit_ts").isNotNull() & F.col("committed_offset").isNotNull())
        .select(*key, "committed_offset", "commit_ts")
    )
    pairs = bounded_broadcast(commits.groupBy(*key).agg(F.min("commit_ts").alias("_first")))
    polls = (
        r.listing.select("topic", "partition", "poll_ts", "end_offset")
        .join(pairs, ["topic", "partition"])
        .where(F.col("poll_ts") >= F.col("_first"))
        .select(
            *key,
            F.col("poll_ts").alias("_t"),
            F.lit(1).alias("_kind"),
            "end_offset",
            F.lit(None).cast("long").alias("committed_offset"),
            F.lit(None).cast("timestamp").alias("commit_ts"),
        )
    )
    events = (
        commits.select(
            *key,
            F.col("commit_ts").alias("_t"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("long").alias("end_offset"),
            "committed_offset",
            "commit_ts",
        )
        .unionByName(polls)
        .withColumn("_chunk", F.floor(F.unix_micros("_t") / F.lit(LAG_CHUNK_MICROS)))
    )

    # the latest commit of each (pair, day), then the latest of the days before each day
    latest = F.struct(F.col("_t").alias("ts"), F.col("committed_offset").alias("offset"))
    per_day = events.groupBy(*key, "_chunk").agg(F.max(F.when(F.col("_kind") == 0, latest)).alias("_last"))
    before = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = per_day.select(*key, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_in"))

    w = (
        Window.partitionBy(*key, "_chunk")
        .orderBy("_t", "_kind", "committed_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = events.select(
        *key,
        "_chunk",
        "_t",
        "_kind",
        "end_offset",
        F.last("committed_offset", ignorenulls=True).over(w).alias("_offset"),
        F.last("commit_ts", ignorenulls=True).over(w).alias("_ts"),
    ).where(F.col("_kind") == 1)
    j = filled.join(carried_in, [*key, "_chunk"], "left").select(
        *key,
        F.col("_t").alias("poll_ts"),
        F.coalesce("_offset", "_in.offset").alias("committed_offset"),
        F.coalesce("_ts", "_in.ts").alias("commit_ts"),
        "end_offset",
    )
    ok = (F.col("committed_offset") >= 0) & (F.col("committed_offset") <= F.col("end_offset"))
    return j.select(
        *key,
        "poll_ts",
        "committed_offset",
        "commit_ts",
        "end_offset",
        F.when(ok, F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def committed_offset_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Commits below 0 or beyond the partition's end offset at the first poll at or after the commit."""
    r = Replay(spark, root)
    listing = partition_listing(r.partition_meta).select("topic", "partition", "poll_ts", "end_offset")
    w = Window.partitionBy("topic", "partition").orderBy("poll_ts")
    # A commit at t takes the end offset of the first poll at or after t: polls own the
    # ranges (previous poll, poll]; the last poll also owns everything after it.
    owned = listing.select(
        "topic",
        "partition",
        F.unix_micros(F.lag("poll_ts").over(w)).alias("lo"),
        F.when(F.lead("poll_ts").over(w).isNotNull(), F.unix_micros("poll_ts")).alias("hi"),
        "end_offset",
    )
    commits = r.tables.committed_offsets().dropDuplicates(["group_id", "topic", "partition", "commit_ts"])
    found = interval_lookup(
        commits,
        F.unix_micros("commit_ts") - 1,
        owned,
        keys=["topic", "partition"],
        payload=["end_offset"],
        how="left",
    )
    bad = (F.col("committed_offset") < 0) | (F.col("committed_offset") > F.col("end_offset"))
    return found.where(bad).select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "commit_ts",
        "end_offset",
        F.when(F.col("committed_offset") < 0, F.lit("negative")).otherwise(F.lit("beyond_end")).alias("reason"),
    )


def end_offset_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Partition metadata faults per poll: unavailable, missing, or an end offset gone back."""
    r = Replay(spark, root)
    meta = r.partition_meta.dropDuplicates(["poll_ts", "topic", "partition"]).select(
        "poll_ts", "topic", "partition", "end_offset"
    )
    unavailable = meta.where(F.col("end_offset").isNull()).select(
        "poll_ts", "topic", "partition", F.lit("unavailable").alias("fault")
    )
    w = Window.partitionBy("topic", "partition").orderBy("poll_ts")
    prev = F.last("end_offset", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    regressed = (
        meta.withColumn("_prev", prev)
        .where(F.col("end_offset") < F.col("_prev"))
        .select("poll_ts", "topic", "partition", F.lit("regressed").alias("fault"))
    )
    polls = prog.indexed_polls(meta)
    firsts = meta.groupBy("topic", "partition").agg(F.min("poll_ts").alias("discovered_at"))
    grid = prog.poll_grid(firsts, polls)
    missing = (
        grid.where(F.col("poll_ts") > F.col("discovered_at"))
        .join(meta, ["poll_ts", "topic", "partition"], "left_anti")
        .select("poll_ts", "topic", "partition", F.lit("missing").alias("fault"))
    )
    return unavailable.unionByName(missing).unionByName(regressed)
