"""Records per topic and hour, current after every poll: late records correct past hours instead of being dropped.

Each batch writes the counts that it changed, and whole tables of current counts for the days it touched. A small
list says which batch has a day's latest table. So a batch's work follows the days that its records fall on,
however long the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanin.functions.columns import MICROS_PER_MINUTE, floor_micros, utc_date
from fanin.operators.joins import bounded_broadcast, materialize
from fanin.plans.oracle_views import PROGRESS_CTES, REPLAY_CTES, with_ctes
from fanin.session import run_dir
from fanin.streaming.ingest import IngestLayout, JudgedBatch, replay

LIVE_TOPIC_COUNTS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    """added AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour_start, batch_poll AS revised_at, count(*) AS n_added
  FROM processed GROUP BY ALL
)""",
    body="""
SELECT *, (sum(n_added) OVER (PARTITION BY topic, hour_start ORDER BY revised_at))::BIGINT AS n_records
FROM added
""",
)

HOUR = ["topic", "hour_start"]
REVISION = "topic string, hour_start timestamp, revised_at timestamp, n_added long, n_records long"
CURRENT = "topic string, hour_start timestamp, n_records long, day date, batch long"
DAYS = "day date, batch long"


class TopicHours:
    """Output of the ingestion job: revised counts per topic and hour, and a table of current ones."""

    payload = ()

    def __init__(self, spark: SparkSession, layout: IngestLayout):
        self.spark = spark
        self.layout = layout

    def _days(self, number: int) -> DataFrame:
        """After a batch: each day with records, and the batch that last wrote its counts."""
        if number < 0:
            return self.spark.createDataFrame([], DAYS)
        return self.spark.read.schema(DAYS).parquet(self.layout.state("topic_days", number))

    def _keep(self, days: DataFrame, number: int) -> None:
        days.coalesce(1).write.mode("overwrite").parquet(self.layout.state("topic_days", number))

    def _counts(self, days: DataFrame) -> DataFrame:
        """Current counts of the given days; only files of the batches that wrote them are read."""
        batches = [r.batch for r in days.select("batch").distinct().collect()]
        if not batches:
            return self.spark.createDataFrame([], CURRENT).drop("batch")
        written = self.spark.read.schema(CURRENT).option("basePath", self.layout.output("topic_hours"))
        written = written.parquet(*(self.layout.batch_output("topic_hours", b) for b in batches))
        return written.join(bounded_broadcast(days), ["day", "batch"], "left_semi").select(*HOUR, "n_records", "day")

    def current(self, number: int) -> DataFrame:
        """One row per topic and hour, as of the end of a batch."""
        return self._counts(self._days(number)).drop("day")

    def write(self, batch: JudgedBatch) -> None:
        hour = floor_micros("timestamp", 60 * MICROS_PER_MINUTE)
        timed = batch.records.where("late IS NOT NULL")
        added = timed.groupBy("topic", hour.alias("hour_start"), F.col("batch_poll").alias("revised_at")).agg(F.count("*").alias("n_added"))
        added = materialize(added.withColumn("day", utc_date("hour_start")))
        touched = added.select("day").distinct()
        known = self._days(batch.number - 1)
        before = materialize(self._counts(known.join(touched, "day", "left_semi")))

        so_far = F.sum("n_added").over(Window.partitionBy(*HOUR).orderBy("revised_at"))
        revised = added.withColumn("_added", so_far).join(before.drop("day"), HOUR, "left")
        revised = revised.select(*HOUR, "revised_at", "n_added", (F.coalesce("n_records", F.lit(0)) + F.col("_added")).alias("n_records"))
        revised.write.mode("overwrite").parquet(self.layout.batch_output("topic_hour_revisions", batch.number))

        counts = before.unionByName(added.select(*HOUR, F.col("n_added").alias("n_records"), "day"))
        counts = counts.groupBy(*HOUR, "day").agg(F.sum("n_records").alias("n_records"))
        counts.write.mode("overwrite").parquet(self.layout.batch_output("topic_hours", batch.number))
        rest = known.join(touched, "day", "left_anti")
        self._keep(rest.unionByName(touched.withColumn("batch", F.lit(batch.number).cast("long"))), batch.number)

    def skip(self, number: int) -> None:
        self._keep(self._days(number - 1), number)


def revisions(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Every count written so far; the latest ``revised_at`` of a topic's hour has the current one."""
    written = spark.read.schema(REVISION).parquet(layout.output("topic_hour_revisions"))
    return written.select(*HOUR, "revised_at", "n_added", "n_records")


def live_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """The revised counts that the ingestion stream writes over the archive of ``root``."""
    layout = IngestLayout(run_dir(spark, "live-topic-counts"))
    replay(spark, root, layout, [TopicHours(spark, layout)])
    return revisions(spark, layout)
