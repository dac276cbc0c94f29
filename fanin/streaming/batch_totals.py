"""Totals of each batch of the ingestion stream, logged as the batch ends.

Each poll has a row: the partitions it discovered, the records it read, how many of them were rejected, late or
emitted, and how many then wait in open windows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fanin.operators.joins import materialize
from fanin.operators.progress import POLLS_PER_SLICE
from fanin.plans.oracle_views import PROGRESS_CTES, REPLAY_CTES, with_ctes
from fanin.session import run_dir
from fanin.streaming.ingest import IngestLayout, JudgedBatch, replay

log = logging.getLogger(__name__)

INGEST_BATCH_TOTALS_SQL = with_ctes(
    REPLAY_CTES,
    PROGRESS_CTES,
    """closed AS (
  SELECT (SELECT min(w.poll_ts) FROM watermarks w WHERE o.window_end <= w.wm_after) AS poll_ts, o.n_records
  FROM on_time_windows o WHERE o.window_end <= (SELECT wm FROM final_wm)
),
totals AS (
  SELECT poll_ts,
         (SELECT count(*) FROM descriptors d WHERE d.discovered_at = p.poll_ts) AS n_discovered,
         (SELECT count(*) FROM arrivals a WHERE a.batch_poll = p.poll_ts) AS n_read,
         (SELECT count(*) FROM arrivals a WHERE a.batch_poll = p.poll_ts AND (a.timestampType <> 0 OR a."timestamp" IS NULL)) AS n_rejected,
         (SELECT count(*) FROM judged j WHERE j.batch_poll = p.poll_ts AND j.late) AS n_late,
         (SELECT count(*) FROM closed c WHERE c.poll_ts = p.poll_ts) AS n_windows,
         coalesce((SELECT sum(n_records) FROM closed c WHERE c.poll_ts = p.poll_ts), 0)::BIGINT AS n_emitted
  FROM meta_polls p
)""",
    body="SELECT *, (sum(n_read - n_rejected - n_late - n_emitted) OVER (ORDER BY poll_ts))::BIGINT AS n_held FROM totals",
)

COUNTS = ["n_discovered", "n_read", "n_rejected", "n_late", "n_windows", "n_emitted"]
TOTALS = ", ".join(["poll_ts timestamp", *(f"{name} long" for name in COUNTS), "n_held long"])


class BatchTotals:
    """Output of the ingestion job: the totals of each poll, and a log line for each batch."""

    payload = ()

    def __init__(self, spark: SparkSession, layout: IngestLayout):
        self.spark = spark
        self.layout = layout

    def _held(self, number: int) -> int:
        """Records in open windows after a batch."""
        if number < 0:
            return 0
        return self.spark.read.schema("n_held long").parquet(self.layout.state("held_total", number)).first()[0]

    def _keep(self, held: int, number: int) -> None:
        state = self.spark.createDataFrame([(held,)], "n_held long").coalesce(1)
        state.write.mode("overwrite").parquet(self.layout.state("held_total", number))

    def write(self, batch: JudgedBatch) -> None:
        found = batch.descriptors.groupBy(F.col("discovered_at").alias("poll_ts")).agg(F.count("*").alias("n_discovered"))
        read = batch.records.groupBy(F.col("batch_poll").alias("poll_ts")).agg(
            F.count("*").alias("n_read"), F.count_if(F.isnull("late")).alias("n_rejected"), F.count_if("late").alias("n_late")
        )
        closed = batch.windows.groupBy(F.col("closed_at").alias("poll_ts")).agg(
            F.count("*").alias("n_windows"), F.sum("n_records").alias("n_emitted")
        )
        polls = batch.polls.join(found, "poll_ts", "left").join(read, "poll_ts", "left").join(closed, "poll_ts", "left")
        polls = polls.fillna(0, COUNTS).withColumn("_slice", F.floor(F.col("i") / POLLS_PER_SLICE))
        polls = materialize(polls.withColumn("_kept", F.expr("n_read - n_rejected - n_late - n_emitted")))

        # A running sum over slices of the polls, so that no task sorts them all.
        slices = polls.groupBy("_slice").agg(F.sum("_kept").alias("_kept"))
        earlier = F.sum("_kept").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        slices = slices.select("_slice", (F.coalesce(earlier, F.lit(0)) + self._held(batch.number - 1)).alias("_before"))
        so_far = F.sum("_kept").over(Window.partitionBy("_slice").orderBy("i"))
        totals = polls.withColumn("_kept", so_far).join(F.broadcast(slices), "_slice")
        totals = totals.select("poll_ts", *COUNTS, (F.col("_before") + F.col("_kept")).alias("n_held"))

        seen = Observation()
        sums = [F.sum(name).alias(name) for name in COUNTS]
        observed = totals.observe(seen, *sums, F.max_by("n_held", "poll_ts").alias("n_held"))
        observed.write.mode("overwrite").parquet(self.layout.batch_output("totals", batch.number))
        log.info("batch %d: %s", batch.number, ", ".join(f"{name[2:]} {n}" for name, n in seen.get.items()))
        self._keep(seen.get["n_held"], batch.number)

    def skip(self, number: int) -> None:
        self._keep(self._held(number - 1), number)


def batch_totals(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The totals written so far, a row for each poll."""
    return spark.read.schema(TOTALS).parquet(layout.output("totals")).select("poll_ts", *COUNTS, "n_held")


def ingest_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals that the ingestion stream logs over the archive of ``root``."""
    layout = IngestLayout(run_dir(spark, "ingest-batch-totals"))
    replay(spark, root, layout, [BatchTotals(spark, layout)])
    return batch_totals(spark, layout)
