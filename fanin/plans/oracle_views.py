"""DuckDB statements of the discovery and admission rules, used as independent checks.

Each job module states some of its results as DuckDB SQL over the archive tables,
registered as views named after them (``topic_records``, ``topic_registry``,
``partition_meta``, ``committed_offsets``, ``topic_config``). The common steps
below are written as CTEs that those statements start from. They restate the rules
declaratively, row by row, with no attention to cost.
"""

from __future__ import annotations

# Valid polls, the partition listing, the expansion of registry rows into partitions,
# the descriptors (first valid listing, start offset by the reading group's last valid
# commit or the end of the log), and the deduplicated, admitted and counted records.
REPLAY_CTES = """
valid_polls AS (
  SELECT poll_ts FROM topic_registry GROUP BY poll_ts HAVING count(*) = count(topic_name)
),
valid_registry AS (
  SELECT r.poll_ts, r.topic_name FROM topic_registry r JOIN valid_polls v ON r.poll_ts = v.poll_ts
),
listing AS (
  SELECT poll_ts, topic, "partition", any_value(leader) AS leader, any_value(end_offset) AS end_offset
  FROM partition_meta WHERE end_offset IS NOT NULL
  GROUP BY poll_ts, topic, "partition"
),
expanded AS (
  SELECT l.poll_ts, l.topic, l."partition", l.end_offset
  FROM valid_registry r JOIN listing l ON l.poll_ts = r.poll_ts AND l.topic = r.topic_name
),
found AS (
  SELECT topic, "partition", min(poll_ts) AS discovered_at FROM expanded GROUP BY topic, "partition"
),
group_commits AS (
  SELECT DISTINCT topic, "partition", committed_offset, commit_ts
  FROM committed_offsets WHERE group_id = 'fanin-reader'
),
last_commit AS (
  SELECT f.topic, f."partition", arg_max(c.committed_offset, c.commit_ts) AS committed
  FROM found f JOIN group_commits c
    ON c.topic = f.topic AND c."partition" = f."partition" AND c.commit_ts <= f.discovered_at
  GROUP BY f.topic, f."partition"
),
descriptors AS (
  SELECT f.topic, f."partition", f.discovered_at,
         CASE WHEN c.committed >= 0 AND c.committed <= l.end_offset
              THEN c.committed ELSE l.end_offset END AS start_offset,
         CASE WHEN c.committed >= 0 AND c.committed <= l.end_offset
              THEN 'committed' ELSE 'reset' END AS source
  FROM found f
  JOIN listing l ON l.poll_ts = f.discovered_at AND l.topic = f.topic AND l."partition" = f."partition"
  LEFT JOIN last_commit c ON c.topic = f.topic AND c."partition" = f."partition"
),
records AS (
  SELECT topic, "partition", "offset",
         any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType
  FROM topic_records GROUP BY topic, "partition", "offset"
),
admitted AS (
  SELECT r.*, d.discovered_at FROM records r JOIN descriptors d
    ON r.topic = d.topic AND r."partition" = d."partition" AND r."offset" >= d.start_offset
),
counted AS (
  SELECT * FROM admitted WHERE timestampType = 0 AND "timestamp" IS NOT NULL
)
"""

# Per record of ``admitted``: the poll whose batch first reads it, and per poll the
# low watermark before (``wm``) and after (``wm_after``) its batch.
PROGRESS_CTES = """
meta_polls AS (SELECT DISTINCT poll_ts FROM partition_meta),
first_read AS (
  SELECT a.topic, a."partition", a."offset", min(l.poll_ts) AS first_poll
  FROM admitted a JOIN listing l
    ON l.topic = a.topic AND l."partition" = a."partition" AND l.end_offset > a."offset"
  GROUP BY a.topic, a."partition", a."offset"
),
arrivals AS (
  SELECT a.*, greatest(a.discovered_at, f.first_poll) AS batch_poll
  FROM admitted a JOIN first_read f USING (topic, "partition", "offset")
),
processed AS (
  SELECT * FROM arrivals WHERE timestampType = 0 AND "timestamp" IS NOT NULL
),
progress AS (
  SELECT p.poll_ts, d.topic, d."partition", d.discovered_at,
         greatest(d.discovered_at, max(CASE WHEN r.batch_poll < p.poll_ts THEN r."timestamp" END)) AS progress_before,
         greatest(d.discovered_at, max(CASE WHEN r.batch_poll <= p.poll_ts THEN r."timestamp" END)) AS progress_after
  FROM meta_polls p JOIN descriptors d ON d.discovered_at <= p.poll_ts
  LEFT JOIN processed r ON r.topic = d.topic AND r."partition" = d."partition"
  GROUP BY p.poll_ts, d.topic, d."partition", d.discovered_at
),
watermarks AS (
  SELECT poll_ts, least(poll_ts, min(progress_before)) AS wm, least(poll_ts, min(progress_after)) AS wm_after
  FROM progress GROUP BY poll_ts
),
judged AS (
  SELECT r.*, w.wm,
         date_trunc('second', r."timestamp") + INTERVAL 1 SECOND <= w.wm AS late
  FROM processed r JOIN watermarks w ON w.poll_ts = r.batch_poll
),
final_wm AS (
  SELECT wm_after AS wm FROM watermarks ORDER BY poll_ts DESC LIMIT 1
),
on_time_windows AS (
  SELECT topic || '_' || CAST("partition" AS VARCHAR) AS group_key,
         date_trunc('second', "timestamp") AS window_start,
         date_trunc('second', "timestamp") + INTERVAL 1 SECOND AS window_end,
         count(*) AS n_records
  FROM judged WHERE NOT late GROUP BY ALL
)
"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n" + body
