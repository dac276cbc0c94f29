"""Batch totals and live counts of the ingestion stream: their rules, and that restarts, retries and any batching change nothing."""

from __future__ import annotations

import logging
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fanin.plans import progress_jobs
from fanin.sources.streams import table_stream
from fanin.sources.tables import archive
from fanin.streaming import batch_totals, ingest, topic_hours

import archive_builder
from conftest import folder
from oracle import assert_same, spark_rows
from test_streaming import stage_polls


@pytest.fixture(scope="module")
def small_archive(spark):
    return archive_builder.build(spark, tempfile.mkdtemp(prefix="fanin-archive-"))


def run(spark, root, work):
    layout = ingest.IngestLayout(os.path.join(work, "job"))
    tables = archive(spark, root)
    hours = topic_hours.TopicHours(spark, layout)
    job = ingest.DynamicIngest(
        spark,
        layout,
        registry=lambda: archive(spark, root).registry(),
        records=ingest.ArchiveRangeReader(tables.raw_records),
        committed_offsets=tables.committed_offsets,
        outputs=[batch_totals.BatchTotals(spark, layout), hours],
    )
    snapshots = table_stream(spark, os.path.join(work, "snapshots"), max_files_per_trigger=2)
    ingest.start(spark, snapshots, job, os.path.join(work, "checkpoint"), available_now=True).awaitTermination()
    job.flush()
    return job, layout, hours


@pytest.mark.parametrize(
    "job,sql",
    [
        (batch_totals.ingest_batch_totals, batch_totals.INGEST_BATCH_TOTALS_SQL),
        (topic_hours.live_topic_counts, topic_hours.LIVE_TOPIC_COUNTS_SQL),
    ],
)
def test_outputs_match_duckdb_on_dirty_tables(spark, job, sql):
    root = folder("odd")
    assert_same(job(spark, root), root, sql)


def test_restart_and_retry_change_nothing(spark, small_archive, caplog):
    work = tempfile.mkdtemp(prefix="fanin-outputs-")
    stage_polls(small_archive, os.path.join(work, "snapshots"), 0, 3)
    run(spark, small_archive, work)
    stage_polls(small_archive, os.path.join(work, "snapshots"), 3)
    with caplog.at_level(logging.INFO, logger=batch_totals.__name__):
        job, layout, hours = run(spark, small_archive, work)
    totals = spark_rows(batch_totals.ingest_batch_totals(spark, small_archive))
    counts = spark_rows(topic_hours.live_topic_counts(spark, small_archive))
    assert spark_rows(batch_totals.batch_totals(spark, layout)) == totals
    assert spark_rows(topic_hours.revisions(spark, layout)) == counts
    assert [m for m in caplog.messages if "held" in m][-1].endswith(f"held {max(totals)[-1]}")
    held = progress_jobs.open_windows(spark, small_archive).agg(F.sum("n_records")).first()[0]
    assert max(totals)[-1] == held

    # the last batch again, as after a failure before it was committed
    job.process(spark.createDataFrame([], ingest.HELD_STATE), job.last_batch, final=True)
    assert spark_rows(batch_totals.batch_totals(spark, layout)) == totals
    assert spark_rows(topic_hours.revisions(spark, layout)) == counts
    newest = {}
    for topic, hour, revised, _, n in counts:
        newest[topic, hour] = max(newest.get((topic, hour), (0, 0)), (revised, n))
    current = spark_rows(hours.current(job.last_batch))
    assert current == sorted(((*key, n) for key, (_, n) in newest.items()), key=repr)
