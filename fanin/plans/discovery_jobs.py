"""Jobs over the registry and partition metadata: what is listed, discovered and where reading starts.

Every function takes ``(spark, root)`` with ``root`` a folder of archive tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanin.operators import discovery, lookup, registry
from fanin.operators.joins import materialize
from fanin.plans.context import Replay
from fanin.plans.oracle_views import REPLAY_CTES, with_ctes

log = logging.getLogger(__name__)

# White space trimmed before a near-match: space, tab, line feed, carriage return,
# form feed and vertical tab.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

REGISTRY_SCAN_SQL = "SELECT poll_ts, topic_name FROM topic_registry"

# Polls whose registry read fails because a row has a null topic_name.
FAILED_REGISTRY_POLLS_SQL = """
SELECT poll_ts, count(*) AS n_rows, count(*) FILTER (WHERE topic_name IS NULL) AS n_null_names,
       'null topic_name' AS reason
FROM topic_registry GROUP BY poll_ts HAVING count(*) FILTER (WHERE topic_name IS NULL) > 0
"""

REGISTRY_LIMIT_SQL = REGISTRY_SCAN_SQL

# What looking up each listed topic gives if a topic with an unavailable partition can't be looked up.
PARTITION_LOOKUP_REPORT_SQL = with_ctes(
    REPLAY_CTES,
    """lookups AS (
  SELECT v.poll_ts, v.topic_name, count(m.poll_ts) > count(m.end_offset) AS failed, count(DISTINCT m."partition") AS n
  FROM (SELECT DISTINCT * FROM valid_registry) v
  LEFT JOIN partition_meta m ON m.poll_ts = v.poll_ts AND m.topic = v.topic_name GROUP BY ALL
),
first_returned AS (
  SELECT l.topic_name, m."partition", min(l.poll_ts) AS poll_ts
  FROM lookups l JOIN partition_meta m ON m.poll_ts = l.poll_ts AND m.topic = l.topic_name
  WHERE NOT l.failed GROUP BY ALL
)""",
    body="""
SELECT l.poll_ts, l.topic_name,
       CASE WHEN l.failed THEN 'failed' WHEN l.n > 0 THEN 'found' ELSE 'none' END AS outcome,
       CASE WHEN l.failed THEN 0 ELSE l.n END AS n_partitions,
       (SELECT count(*) FROM first_returned f WHERE f.poll_ts = l.poll_ts AND f.topic_name = l.topic_name) AS n_new
FROM lookups l
""",
)

REGISTRY_TOPICS_SQL = with_ctes(REPLAY_CTES, body="SELECT poll_ts, topic_name FROM valid_registry")

PARTITION_LISTING_SQL = with_ctes(
    REPLAY_CTES, body='SELECT poll_ts, topic, "partition", leader, end_offset FROM listing'
)

EXPAND_PARTITIONS_SQL = with_ctes(
    REPLAY_CTES, body='SELECT poll_ts, topic, "partition", end_offset FROM expanded'
)

SOURCE_DESCRIPTORS_SQL = with_ctes(
    REPLAY_CTES, body='SELECT DISTINCT poll_ts, topic, "partition" FROM expanded'
)

PARTITION_ZERO_DESCRIPTORS_SQL = with_ctes(
    REPLAY_CTES, body='SELECT poll_ts, topic_name AS topic, 0 AS "partition" FROM valid_registry'
)

NEW_DESCRIPTORS_SQL = with_ctes(REPLAY_CTES, body='SELECT topic, "partition", discovered_at FROM found')

START_OFFSETS_SQL = with_ctes(
    REPLAY_CTES, body='SELECT topic, "partition", discovered_at, start_offset, source FROM descriptors'
)

DYNAMIC_SUBSCRIPTION_SQL = with_ctes(
    REPLAY_CTES, body='SELECT topic, "partition", discovered_at, start_offset FROM descriptors'
)

DISCOVERY_REPORT_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT v.poll_ts, count(e.topic) AS n_listed,
       coalesce(string_agg(e.topic || ':' || CAST(e."partition" AS VARCHAR), ','
                           ORDER BY e.topic, e."partition"), '') AS listing
FROM valid_polls v LEFT JOIN expanded e ON e.poll_ts = v.poll_ts
GROUP BY v.poll_ts
""",
)

REGISTRY_DIFF_SQL = with_ctes(
    REPLAY_CTES,
    "ordered AS (SELECT poll_ts, row_number() OVER (ORDER BY poll_ts) AS i FROM valid_polls)",
    "names AS (SELECT DISTINCT o.i, o.poll_ts, r.topic_name FROM valid_registry r JOIN ordered o USING (poll_ts))",
    body="""
SELECT cur.poll_ts, cur.topic_name, 'added' AS change
FROM names cur WHERE cur.i > 1 AND NOT EXISTS
  (SELECT 1 FROM names p WHERE p.i = cur.i - 1 AND p.topic_name = cur.topic_name)
UNION ALL
SELECT o.poll_ts, prev.topic_name, 'removed' AS change
FROM names prev JOIN ordered o ON o.i = prev.i + 1
WHERE NOT EXISTS (SELECT 1 FROM names c WHERE c.i = prev.i + 1 AND c.topic_name = prev.topic_name)
""",
)

REGISTRY_NAME_ANOMALIES_SQL = with_ctes(
    REPLAY_CTES,
    "listed AS (SELECT DISTINCT poll_ts, topic_name FROM valid_registry)",
    """matched AS (
  SELECT DISTINCT l.topic_name FROM listed l
  JOIN partition_meta m ON m.poll_ts = l.poll_ts AND m.topic = l.topic_name
)""",
    r"""near AS (
  SELECT l.topic_name, min(c.topic) AS near_match
  FROM (SELECT DISTINCT topic_name FROM listed) l JOIN topic_config c
    ON lower(regexp_replace(c.topic, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))
     = lower(regexp_replace(l.topic_name, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))
  GROUP BY l.topic_name
)""",
    body="""
SELECT l.topic_name, min(l.poll_ts) AS first_poll, max(l.poll_ts) AS last_poll,
       count(*) AS n_polls, any_value(n.near_match) AS near_match
FROM listed l LEFT JOIN near n USING (topic_name)
WHERE l.topic_name NOT IN (SELECT topic_name FROM matched)
GROUP BY l.topic_name
""",
)

PARTITION_GROWTH_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT d.topic, d."partition",
       (SELECT min(m.poll_ts) FROM partition_meta m
        WHERE m.topic = d.topic AND m."partition" = d."partition") AS first_seen,
       d.discovered_at, d.start_offset
FROM descriptors d
WHERE d.discovered_at > (SELECT min(e.discovered_at) FROM descriptors e WHERE e.topic = d.topic)
""",
)


def registry_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every registry row as stored: (poll_ts, topic_name), repeats and nulls kept."""
    return registry.registry_scan(Replay(spark, root).registry)


def registry_limit(spark: SparkSession, root: str, n: int = registry.DEFAULT_REGISTRY_LIMIT) -> DataFrame:
    """Each poll's registry read capped at ``n`` rows."""
    return registry.registry_limit(Replay(spark, root).registry, n)


def registry_topics(spark: SparkSession, root: str) -> DataFrame:
    """Rows of polls whose read succeeded; failed polls are reported by ``report_failed_polls``."""
    return registry.registry_topics(Replay(spark, root).registry)


def failed_registry_polls(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose registry read failed (a null topic_name), with the reason."""
    return registry.failed_polls(Replay(spark, root).registry)


def report_failed_polls(spark: SparkSession, root: str) -> int:
    """Log one warning per failed registry poll; returns how many there were.

    One row per failed poll reaches the driver: the table is bounded by the number of polls.
    """
    failed = failed_registry_polls(spark, root).orderBy("poll_ts").collect()
    for row in failed:
        log.warning(
            "registry read at %s failed: %d of %d rows have a null topic_name",
            row["poll_ts"],
            row["n_null_names"],
            row["n_rows"],
        )
    return len(failed)


def partition_listing(spark: SparkSession, root: str) -> DataFrame:
    return Replay(spark, root).listing


def expand_partitions(spark: SparkSession, root: str) -> DataFrame:
    return Replay(spark, root).expanded


def source_descriptors(spark: SparkSession, root: str) -> DataFrame:
    return discovery.source_descriptors(Replay(spark, root).expanded)


def partition_zero_descriptors(spark: SparkSession, root: str) -> DataFrame:
    return discovery.partition_zero_descriptors(Replay(spark, root).registry)


def new_descriptors(spark: SparkSession, root: str) -> DataFrame:
    return discovery.new_descriptors(Replay(spark, root).expanded)


def start_offsets(
    spark: SparkSession,
    root: str,
    group_id: str = discovery.DEFAULT_GROUP_ID,
    policy: str = discovery.LATEST,
) -> DataFrame:
    r = Replay(spark, root, group_id=group_id)
    found = discovery.new_descriptors(r.expanded)
    return discovery.start_offsets(found, r.partition_meta, r.tables.committed_offsets(), group_id, policy)


def dynamic_subscription(spark: SparkSession, root: str) -> DataFrame:
    """The descriptors table of a replay of every poll: each pair once, with discovery time and start."""
    return Replay(spark, root).descriptors.select("topic", "partition", "discovered_at", "start_offset")


def discovery_report(spark: SparkSession, root: str) -> DataFrame:
    r = Replay(spark, root)
    return discovery.discovery_report(r.registry, r.partition_meta)


def registry_diff(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_diff(Replay(spark, root).registry)


def registry_name_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Registry names that never matched an existing topic, and the topic they probably meant."""
    r = Replay(spark, root)
    listed = r.valid_registry.select("poll_ts", "topic_name").distinct()
    existing = r.partition_meta.select("poll_ts", F.col("topic").alias("topic_name")).distinct()
    matched = listed.join(existing, ["poll_ts", "topic_name"], "left_semi").select("topic_name").distinct()
    unmatched = listed.join(matched, "topic_name", "left_anti")
    per_name = unmatched.groupBy("topic_name").agg(
        F.min("poll_ts").alias("first_poll"),
        F.max("poll_ts").alias("last_poll"),
        F.count(F.lit(1)).alias("n_polls"),
    )

    def folded(c: str):
        return F.lower(F.regexp_replace(F.col(c), _EDGE_SPACE, ""))

    config = r.tables.topic_config().select(F.col("topic").alias("near_match"), folded("topic").alias("_fold"))
    near = (
        per_name.select("topic_name", folded("topic_name").alias("_fold"))
        .join(config, "_fold")
        .groupBy("topic_name")
        .agg(F.min("near_match").alias("near_match"))
    )
    return per_name.join(near, "topic_name", "left").select(
        "topic_name", "first_poll", "last_poll", "n_polls", "near_match"
    )


def partition_growth(spark: SparkSession, root: str) -> DataFrame:
    """Partitions discovered after their topic's first discovery, with when they first existed."""
    r = Replay(spark, root)
    d = r.descriptors
    first_of_topic = F.min("discovered_at").over(Window.partitionBy("topic"))
    added = d.withColumn("_topic_first", first_of_topic).where(F.col("discovered_at") > F.col("_topic_first"))
    first_seen = r.partition_meta.groupBy("topic", "partition").agg(F.min("poll_ts").alias("first_seen"))
    return added.join(first_seen, ["topic", "partition"], "left").select(
        "topic", "partition", "first_seen", "discovered_at", "start_offset"
    )


def partition_lookup_report(
    spark: SparkSession, root: str, provider: lookup.PartitionProvider | None = None
) -> DataFrame:
    """How the lookup of each listed topic's partitions went at each valid poll.

    ``provider`` is asked once for every poll and distinct topic name; by default it answers from the
    metadata snapshots. Failed lookups are rows of the report and change nothing for other topics.
    """
    r = Replay(spark, root)
    names = r.valid_registry.select("poll_ts", F.col("topic_name").alias("topic")).distinct()
    looked_up = (provider or lookup.from_snapshots(r.partition_meta))(names)
    return lookup.lookup_report(materialize(looked_up)).withColumnRenamed("topic", "topic_name")
