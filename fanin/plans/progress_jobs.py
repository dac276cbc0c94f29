"""Jobs that replay the streaming ingestion poll by poll: batches, watermark, lateness, windows.

They state in batch form what the micro-batch job in ``fanin.streaming.ingest``
produces as it runs: the record batches of each poll, the low watermark, late
records, windows emitted once closed and windows left open, and reconciliations of
the stream against the plain replay.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.functions.columns import (
    MICROS_PER_SECOND,
    group_key,
    has_event_time,
    plus_micros,
    report_line,
    seconds_between,
    ts_from_micros,
    utc_date,
    window_start,
)
from fanin.operators import progress as prog
from fanin.operators import records as rec
from fanin.operators import registry
from fanin.operators.joins import bounded_broadcast, interval_lookup, latest_micros, materialize
from fanin.operators.windows import log_report
from fanin.plans.context import Replay
from fanin.plans.oracle_views import PROGRESS_CTES, REPLAY_CTES, with_ctes
from fanin.session import run_dir

DEFAULT_IDLE_HOURS = 6.0

ARRIVAL_BATCHES_SQL = with_ctes(
    REPLAY_CTES, PROGRESS_CTES, body='SELECT topic, "partition", "offset", batch_poll FROM arrivals'
)

LOW_WATERMARK_SQL = with_ctes(REPLAY_CTES, PROGRESS_CTES, body="SELECT poll_ts, wm AS watermark FROM watermarks")

LATE_RECORDS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT topic, "partition", "offset", "timestamp" AS event_ts, batch_poll, wm AS watermark
FROM judged WHERE late
""",
)

CLOSED_WINDOWS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT o.group_key, o.window_start, o.window_end, o.n_records,
       (SELECT min(w.poll_ts) FROM watermarks w WHERE o.window_end <= w.wm_after) AS closed_at
FROM on_time_windows o WHERE o.window_end <= (SELECT wm FROM final_wm)
""",
)

DYNAMIC_TOPIC_INGEST_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT group_key, window_start, window_end, n_records
FROM on_time_windows WHERE window_end <= (SELECT wm FROM final_wm)
""",
)

OPEN_WINDOWS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT group_key, window_start, window_end, n_records
FROM on_time_windows WHERE window_end > (SELECT wm FROM final_wm)
""",
)

GROUP_REPORT_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT group_key, window_start, window_end, n_records,
       'Entry with key ' || group_key || ' has ' || CAST(n_records AS VARCHAR) || ' elements.' AS line
FROM on_time_windows WHERE window_end <= (SELECT wm FROM final_wm)
""",
)

WATERMARK_HOLDBACK_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT p.poll_ts, p.topic, p."partition", p.progress_before AS progress,
       (epoch_us(p.poll_ts) - epoch_us(p.progress_before)) / 1e6 AS lag_seconds
FROM progress p JOIN watermarks w ON w.poll_ts = p.poll_ts
WHERE w.wm < w.poll_ts AND p.progress_before = w.wm
""",
)

LATE_RATE_BY_PARTITION_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT topic, "partition", CAST(timezone('UTC', batch_poll) AS DATE) AS day,
       count(*) AS n_processed, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM judged GROUP BY ALL
""",
)

STREAM_REPLAY_RECONCILIATION_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT c.topic || '_' || CAST(c."partition" AS VARCHAR) AS group_key,
       count(*) AS replayed,
       count(*) FILTER (WHERE j.late = false AND date_trunc('second', c."timestamp") + INTERVAL 1 SECOND
                              <= (SELECT wm FROM final_wm)) AS emitted,
       count(*) FILTER (WHERE j.late) AS late,
       count(*) FILTER (WHERE j.late = false AND date_trunc('second', c."timestamp") + INTERVAL 1 SECOND
                              > (SELECT wm FROM final_wm)) AS open,
       count(*) FILTER (WHERE j."offset" IS NULL) AS unarrived
FROM counted c LEFT JOIN judged j USING (topic, "partition", "offset")
GROUP BY ALL
""",
)

DROPPED_WINDOW_COUNTS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT l.group_key, l.window_start, l.window_start + INTERVAL 1 SECOND AS window_end, l.n_late,
       EXISTS (SELECT 1 FROM on_time_windows o
               WHERE o.group_key = l.group_key AND o.window_start = l.window_start
                 AND o.window_end <= (SELECT wm FROM final_wm)) AS emitted
FROM (SELECT topic || '_' || CAST("partition" AS VARCHAR) AS group_key,
             date_trunc('second', "timestamp") AS window_start, count(*) AS n_late
      FROM judged WHERE late GROUP BY ALL) l
""",
)

PARTITION_PROGRESS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT d.topic, d."partition", d.discovered_at, count(a."offset") AS n_read, max(a."offset") AS last_offset,
       max(a."timestamp") FILTER (WHERE a.timestampType = 0) AS max_event_ts,
       greatest(d.discovered_at, max(a."timestamp") FILTER (WHERE a.timestampType = 0)) AS progress
FROM descriptors d LEFT JOIN arrivals a ON a.topic = d.topic AND a."partition" = d."partition"
GROUP BY d.topic, d."partition", d.discovered_at
""",
)

IDLE_PARTITIONS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT topic, "partition", discovered_at, last_batch,
       (epoch_us((SELECT max(poll_ts) FROM meta_polls)) - epoch_us(greatest(discovered_at, last_batch))) / 3.6e9
         AS idle_hours
FROM (SELECT d.topic, d."partition", d.discovered_at, max(p.batch_poll) AS last_batch
      FROM descriptors d LEFT JOIN processed p ON p.topic = d.topic AND p."partition" = d."partition"
      GROUP BY d.topic, d."partition", d.discovered_at)
WHERE last_batch IS NULL
   OR last_batch < (SELECT max(poll_ts) FROM meta_polls) - INTERVAL 6 HOUR
""",
)

BATCH_VOLUME_PER_POLL_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    body="""
SELECT batch_poll, topic, count(*) AS n_records, count(DISTINCT "partition") AS n_partitions
FROM arrivals GROUP BY ALL
""",
)

REMOVED_STILL_READ_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    "ordered AS (SELECT poll_ts, row_number() OVER (ORDER BY poll_ts) AS i FROM valid_polls)",
    "names AS (SELECT DISTINCT o.i, o.poll_ts, r.topic_name AS topic FROM valid_registry r JOIN ordered o USING (poll_ts))",
    """removals AS (
  SELECT prev.topic, o.poll_ts AS removed_at
  FROM names prev JOIN ordered o ON o.i = prev.i + 1
  WHERE prev.topic IN (SELECT topic FROM descriptors)
    AND NOT EXISTS (SELECT 1 FROM names c WHERE c.i = prev.i + 1 AND c.topic = prev.topic)
)""",
    body="""
SELECT r.topic, r.removed_at,
       (SELECT count(*) FROM arrivals a WHERE a.topic = r.topic AND a.batch_poll >= r.removed_at) AS n_after,
       (SELECT min(n.poll_ts) FROM names n WHERE n.topic = r.topic AND n.poll_ts > r.removed_at) AS relisted_at
FROM removals r
""",
)


class StreamReplay(Replay):
    """A :class:`Replay` that also models the micro-batches and the watermark."""

    @cached_property
    def polls(self) -> DataFrame:
        """Poll times of the metadata snapshots, with their order ``i``."""
        return materialize(prog.indexed_polls(self.partition_meta.select("poll_ts")))

    @cached_property
    def reads(self) -> DataFrame:
        """Admitted records, copies included, with ``batch_poll`` (null when read after the last poll)."""
        adm = self.admitted("timestamp", "timestampType", keep=("discovered_at",), once=False)
        return prog.arrival_batches(adm, self.listing, how="left")

    @cached_property
    def arrivals_all(self) -> DataFrame:
        """Like ``reads``, each record once."""
        return rec.distinct_records(self.reads)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.arrivals_all.where(F.col("batch_poll").isNotNull())

    @cached_property
    def processed(self) -> DataFrame:
        return self.arrivals.where(has_event_time())

    @cached_property
    def deliveries(self) -> DataFrame:
        """Like ``processed``, but with copies: enough for a maximum, and free of a record shuffle."""
        return self.reads.where(F.col("batch_poll").isNotNull() & has_event_time())

    @cached_property
    def progress(self) -> DataFrame:
        return materialize(prog.progress_grid(prog.poll_grid(self.descriptors, self.polls), self.deliveries))

    @cached_property
    def watermarks(self) -> DataFrame:
        return materialize(prog.watermark_series(self.descriptors, self.polls, self.deliveries))

    @cached_property
    def final_watermark(self):
        """The watermark after the last poll's batch, in epoch microseconds (one value)."""
        row = self.watermarks.orderBy(F.col("i").desc()).select(F.unix_micros("watermark_after")).first()
        return None if row is None else row[0]

    @cached_property
    def judged(self) -> DataFrame:
        """Processed records with the watermark of their batch and the ``late`` flag."""
        return prog.judge(self.processed, self.watermarks)

    def on_time_windows(self) -> DataFrame:
        on_time = self.judged.where(~F.col("late"))
        counts = on_time.groupBy("topic", "partition", window_start("timestamp").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_records")
        )
        return counts.select(
            group_key().alias("group_key"),
            "window_start",
            plus_micros("window_start", MICROS_PER_SECOND).alias("window_end"),
            "n_records",
        )

    def closes(self, windows: DataFrame) -> DataFrame:
        """Split marker: ``window_end`` at or before the final watermark."""
        final = self.final_watermark
        if final is None:
            return windows.where(F.lit(False))
        return windows.where(F.col("window_end") <= ts_from_micros(final))

    def still_open(self, windows: DataFrame) -> DataFrame:
        final = self.final_watermark
        if final is None:
            return windows
        return windows.where(F.col("window_end") > ts_from_micros(final))


def arrival_batches(spark: SparkSession, root: str) -> DataFrame:
    return StreamReplay(spark, root).arrivals.select("topic", "partition", "offset", "batch_poll")


def low_watermark(spark: SparkSession, root: str) -> DataFrame:
    return StreamReplay(spark, root).watermarks.select("poll_ts", "watermark")


def late_records(spark: SparkSession, root: str) -> DataFrame:
    j = StreamReplay(spark, root).judged.where("late")
    return j.select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_ts"), "batch_poll", "watermark"
    )


def closed_windows(spark: SparkSession, root: str) -> DataFrame:
    s = StreamReplay(spark, root)
    closed = s.closes(s.on_time_windows())
    return interval_lookup(
        closed,
        F.unix_micros("window_end") - 1,
        prog.closing_intervals(s.watermarks),
        payload=["closed_at"],
        how="left",
    )


def dynamic_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The windows the streaming job emits by the end of the log, each once."""
    s = StreamReplay(spark, root)
    return s.closes(s.on_time_windows())


def open_windows(spark: SparkSession, root: str) -> DataFrame:
    s = StreamReplay(spark, root)
    return s.still_open(s.on_time_windows())


def group_report(spark: SparkSession, root: str) -> DataFrame:
    """Each emitted window with its report line, which also goes to a log of text files in a new folder."""
    emitted = dynamic_topic_ingest(spark, root)
    report = materialize(emitted.withColumn("line", report_line("group_key", "n_records")))
    log_report(report, run_dir(spark, "group-report"))
    return report


def watermark_holdback(spark: SparkSession, root: str) -> DataFrame:
    s = StreamReplay(spark, root)
    held = s.watermarks.where(F.col("watermark") < F.col("poll_ts")).select("poll_ts", "watermark")
    p = s.progress.join(bounded_broadcast(held), "poll_ts").where(F.col("progress_before") == F.col("watermark"))
    return p.select(
        "poll_ts",
        "topic",
        "partition",
        F.col("progress_before").alias("progress"),
        seconds_between("poll_ts", "progress_before").alias("lag_seconds"),
    )


def late_rate_by_partition(spark: SparkSession, root: str) -> DataFrame:
    j = StreamReplay(spark, root).judged
    g = j.groupBy("topic", "partition", utc_date("batch_poll").alias("day")).agg(
        F.count(F.lit(1)).alias("n_processed"), F.count_if("late").alias("n_late")
    )
    return g.withColumn("late_share", F.col("n_late") / F.col("n_processed"))


def stream_replay_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per key: replayed = emitted + late + open + unarrived."""
    s = StreamReplay(spark, root)
    counted = s.arrivals_all.where(has_event_time())
    j = prog.judge(counted, s.watermarks)
    end = plus_micros(window_start("timestamp"), MICROS_PER_SECOND)
    final = s.final_watermark
    closed = end <= ts_from_micros(final) if final is not None else F.lit(False)
    arrived = F.col("batch_poll").isNotNull()
    g = j.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("replayed"),
        F.count_if(arrived & ~F.col("late") & closed).alias("emitted"),
        F.count_if(arrived & F.col("late")).alias("late"),
        F.count_if(arrived & ~F.col("late") & ~closed).alias("open"),
        F.count_if(~arrived).alias("unarrived"),
    )
    return g.select(group_key().alias("group_key"), "replayed", "emitted", "late", "open", "unarrived")


def dropped_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per window with late records: how many, and whether the window was emitted without them."""
    s = StreamReplay(spark, root)
    per = s.judged.groupBy("topic", "partition", window_start("timestamp").alias("window_start")).agg(
        F.count_if("late").alias("n_late"), F.count_if(~F.col("late")).alias("_on_time")
    )
    window_end = plus_micros("window_start", MICROS_PER_SECOND)
    final = s.final_watermark
    closed = window_end <= ts_from_micros(final) if final is not None else F.lit(False)
    return per.where(F.col("n_late") > 0).select(
        group_key().alias("group_key"),
        "window_start",
        window_end.alias("window_end"),
        "n_late",
        ((F.col("_on_time") > 0) & closed).alias("emitted"),
    )


def partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per descriptor, the state after the last poll: records read, last offset, event-time progress."""
    s = StreamReplay(spark, root)
    per = s.arrivals.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.max("offset").alias("last_offset"),
        F.max(F.when(has_event_time(), F.col("timestamp"))).alias("max_event_ts"),
    )
    return (
        s.descriptors.select("topic", "partition", "discovered_at")
        .join(per, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            "discovered_at",
            F.coalesce("n_read", F.lit(0)).cast("long").alias("n_read"),
            "last_offset",
            "max_event_ts",
            F.greatest("discovered_at", "max_event_ts").alias("progress"),
        )
    )


def idle_partitions(spark: SparkSession, root: str, hours: float = DEFAULT_IDLE_HOURS) -> DataFrame:
    """Discovered partitions with no valid record batch within ``hours`` of the last poll."""
    s = StreamReplay(spark, root)
    last_poll = latest_micros(s.partition_meta, "poll_ts")
    per = s.deliveries.groupBy("topic", "partition").agg(F.max("batch_poll").alias("last_batch"))
    d = s.descriptors.select("topic", "partition", "discovered_at").join(per, ["topic", "partition"], "left")
    p = ts_from_micros(last_poll)
    cutoff = F.timestamp_micros(F.unix_micros(p) - F.lit(int(hours * 3600 * MICROS_PER_SECOND)))
    idle = d.where(F.col("last_batch").isNull() | (F.col("last_batch") < cutoff))
    return idle.select(
        "topic",
        "partition",
        "discovered_at",
        "last_batch",
        (seconds_between(p, F.greatest("discovered_at", "last_batch")) / 3600.0).alias("idle_hours"),
    )


def batch_volume_per_poll(spark: SparkSession, root: str) -> DataFrame:
    """Records each poll's batch reads per topic, and over how many partitions."""
    a = StreamReplay(spark, root).arrivals
    per_partition = a.groupBy("batch_poll", "topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per_partition.groupBy("batch_poll", "topic").agg(
        F.sum("n").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_partitions")
    )


def removed_still_read(spark: SparkSession, root: str) -> DataFrame:
    """Topics dropped from the registry whose partitions are still read afterwards."""
    s = StreamReplay(spark, root)
    diff = registry.registry_diff(s.registry).where(F.col("change") == "removed")
    topics = s.descriptors.select("topic").distinct()
    removals = diff.select(F.col("topic_name").alias("topic"), F.col("poll_ts").alias("removed_at")).join(
        topics, "topic", "left_semi"
    )
    per_batch = s.arrivals.groupBy("topic", "batch_poll").agg(F.count(F.lit(1)).alias("n"))
    after = (
        removals.join(per_batch, "topic", "left")
        .where(F.col("batch_poll").isNull() | (F.col("batch_poll") >= F.col("removed_at")))
        .groupBy("topic", "removed_at")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_after"))
    )
    listed = s.valid_registry.select(F.col("topic_name").alias("topic"), "poll_ts").distinct()
    relisted = (
        removals.join(listed, "topic")
        .where(F.col("poll_ts") > F.col("removed_at"))
        .groupBy("topic", "removed_at")
        .agg(F.min("poll_ts").alias("relisted_at"))
    )
    return (
        removals.join(after, ["topic", "removed_at"], "left")
        .join(relisted, ["topic", "removed_at"], "left")
        .select(
            "topic",
            "removed_at",
            F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"),
            "relisted_at",
        )
    )

