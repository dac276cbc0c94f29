"""Emitting closed windows with their whole records.

Records that came in time are appended to a table of their own, once, and stay there until their window
closes. Windows close in the order of their ends, so those that a batch closes are one stretch of event time:
only files of batches that still held open windows are read, and in them only row groups of that stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.functions.columns import MICROS_PER_SECOND, report_line, ts_from_micros
from fanin.operators import windows as win
from fanin.session import run_dir
from fanin.streaming.ingest import IngestLayout, JudgedBatch, replay

# The batches with records of open windows: the latest event time each one holds, in microseconds,
# and the start of the first second not yet closed.
HELD = "batch long, latest long, open_from long"
RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
GROUP = (
    "group_key string, window_start timestamp, window_end timestamp, "
    "records array<struct<offset: bigint, key: string, value: string, event_ts: timestamp>>, line string"
)


class RecordGroups:
    """Output of the ingestion job: each closed window once, as a group of its records in offset order.

    A group is one partition's records of one second, held in an array.
    """

    payload = ("key", "value")

    def __init__(self, spark: SparkSession, layout: IngestLayout):
        self.spark = spark
        self.layout = layout

    def _held(self, number: int) -> list[tuple[int, int, int]]:
        """State after a batch; a row per batch that still holds open windows, and one with a null batch if there is none."""
        if number < 0:
            return []
        return [tuple(r) for r in self.spark.read.schema(HELD).parquet(self.layout.state("held_records", number)).collect()]

    def _keep(self, rows: list[tuple], number: int) -> None:
        state = self.spark.createDataFrame(rows, HELD).coalesce(1)
        state.write.mode("overwrite").parquet(self.layout.state("held_records", number))

    def _place(self, number: int) -> str:
        return self.layout.batch_output("held_records", number)

    def write(self, batch: JudgedBatch) -> None:
        before = self._held(batch.number - 1)
        done = max((r[2] for r in before if r[2] is not None), default=None)
        on_time = batch.records.where("NOT late").select("topic", "partition", "offset", "timestamp", "key", "value")
        on_time.sortWithinPartitions("timestamp").write.mode("overwrite").parquet(self._place(batch.number))
        written = self.spark.read.schema(RECORD).parquet(self._place(batch.number))
        latest = written.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        held = [(r[0], r[1]) for r in before if r[0] is not None] + [(batch.number, latest)] * (latest is not None)

        # A window is closed if it ends by the watermark, so if it lies in a second before the watermark's own.
        reached = done if batch.watermark is None else batch.watermark // MICROS_PER_SECOND * MICROS_PER_SECOND
        records = self.spark.createDataFrame([], RECORD)
        if held and reached is not None:
            records = self.spark.read.schema(RECORD).parquet(*(self._place(number) for number, _ in held))
            records = records.where(F.col("timestamp") < ts_from_micros(reached))
            if done is not None:
                records = records.where(F.col("timestamp") >= ts_from_micros(done))
        groups = win.window_groups(records, "timestamp").withColumn("line", report_line("group_key", F.size("records")))
        groups.write.mode("overwrite").parquet(self.layout.batch_output("groups", batch.number))
        emitted = self.spark.read.schema(GROUP).parquet(self.layout.batch_output("groups", batch.number))
        win.log_report(emitted, self.layout.batch_output("group_log", batch.number))
        still_open = [(number, latest, reached) for number, latest in held if reached is None or latest >= reached]
        self._keep(still_open or [(None, None, reached)], batch.number)

    def skip(self, number: int) -> None:
        self._keep(self._held(number - 1), number)


def emitted_groups(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The groups written so far."""
    groups = spark.read.schema(GROUP).parquet(layout.output("groups"))
    return groups.select("group_key", "window_start", "window_end", "records")


def stream_record_groups(spark: SparkSession, root: str) -> DataFrame:
    """The record groups that the ingestion stream emits over the archive of ``root``."""
    layout = IngestLayout(run_dir(spark, "stream-record-groups"))
    replay(spark, root, layout, [RecordGroups(spark, layout)])
    return emitted_groups(spark, layout)
