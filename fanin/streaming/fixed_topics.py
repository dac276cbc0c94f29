"""One-second window counts for a fixed set of topics, on Spark's own event-time watermark.

This is the plain Structured Streaming form of the ingestion job, for when the set
of topics does not change while the query runs: filter to the topics, take the
create time as event time, drop retried copies within the watermark, count per
(topic, partition, window) and emit each window once in append mode when the
watermark (the largest event time seen, minus ``delay``) passes its end.

Spark's watermark follows the fastest input, so a lagging partition loses records
as late; the registry-driven job in ``fanin.streaming.ingest`` follows the slowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.functions.columns import group_key, has_event_time
from fanin.operators.joins import bounded_broadcast
from fanin.session import run_dir
from fanin.sources.streams import record_stream
from fanin.sources.tables import archive

DEFAULT_DELAY = "10 seconds"
WINDOW = "1 second"


def windowed_counts(
    records: DataFrame, topics: DataFrame, delay: str = DEFAULT_DELAY, dedupe: bool = True
) -> DataFrame:
    """Streaming counts per key and one-second window for the topics listed in ``topics``.

    ``topics`` is a static DataFrame with a ``topic`` column; it is broadcast into a
    stream-static semi-join, so it should be small (a list of topic names).

    With ``dedupe`` a retried copy of a record counts once; the deduplication drops a
    record whose own event time is behind the watermark, which is stricter than the
    aggregation's rule (the window's end behind the watermark).
    """
    chosen = records.join(bounded_broadcast(topics.select("topic").distinct()), "topic", "left_semi")
    valid = chosen.where(has_event_time()).withColumn("event_ts", F.col("timestamp"))
    once = valid.withWatermark("event_ts", delay)
    if dedupe:
        once = once.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    counts = once.groupBy("topic", "partition", F.window("event_ts", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return counts.select(
        group_key().alias("group_key"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_records",
    )


def run(
    spark: SparkSession,
    records: DataFrame,
    topics: DataFrame,
    out_dir: str,
    delay: str = DEFAULT_DELAY,
    available_now: bool = True,
):
    """Start the stream into a Parquet table at ``out_dir`` (checkpoint beside it)."""
    writer = (
        windowed_counts(records, topics, delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/windows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def fixed_topic_stream_counts(spark: SparkSession, root: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Run the stream over the archive of ``root`` for the topics registered at the last valid poll.

    Returns the emitted windows; windows still open when the input ends are not emitted.
    """
    tables = archive(spark, root)
    reg = tables.registry()
    status = reg.groupBy("poll_ts").agg((F.count(F.lit(1)) == F.count("topic_name")).alias("valid"))
    last_valid = status.where("valid").agg(F.max("poll_ts").alias("poll_ts"))
    topics = reg.join(last_valid, "poll_ts", "left_semi").select(F.col("topic_name").alias("topic"))
    out = run_dir(spark, "fixed-topic-stream")
    query = run(spark, record_stream(spark, root), topics, out, delay)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/windows")
