"""Record groups from the ingestion stream: what they hold, and that restarts, retries and any batching change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fanin.functions.columns import group_key, window_start
from fanin.operators import records as rec
from fanin.plans import progress_jobs
from fanin.sources.streams import table_stream
from fanin.sources.tables import archive
from fanin.streaming import ingest, record_groups

import archive_builder
from oracle import spark_rows
from test_streaming import stage_polls


@pytest.fixture(scope="module")
def small_archive(spark):
    return archive_builder.build(spark, tempfile.mkdtemp(prefix="fanin-archive-"))


@pytest.fixture(scope="module")
def whole_run(spark, small_archive):
    return spark_rows(record_groups.stream_record_groups(spark, small_archive))


def run(spark, root, work):
    layout = ingest.IngestLayout(os.path.join(work, "job"))
    tables = archive(spark, root)
    job = ingest.DynamicIngest(
        spark,
        layout,
        registry=lambda: archive(spark, root).registry(),
        records=ingest.ArchiveRangeReader(tables.raw_records),
        committed_offsets=tables.committed_offsets,
        outputs=[record_groups.RecordGroups(spark, layout)],
    )
    snapshots = table_stream(spark, os.path.join(work, "snapshots"), max_files_per_trigger=2)
    ingest.start(spark, snapshots, job, os.path.join(work, "checkpoint"), available_now=True).awaitTermination()
    job.flush()
    return job, layout


def test_groups_hold_the_counted_records(spark, small_archive, whole_run):
    groups = record_groups.stream_record_groups(spark, small_archive)
    counts = groups.select("group_key", "window_start", "window_end", F.size("records").cast("long").alias("n_records"))
    assert spark_rows(counts) == spark_rows(progress_jobs.dynamic_topic_ingest(spark, small_archive))
    assert max(len(g[3]) for g in whole_run) > 1
    assert all([r[0] for r in g[3]] == sorted({r[0] for r in g[3]}) for g in whole_run)
    texts = rec.decode_records(rec.distinct_records(archive(spark, small_archive).raw_records()))
    held = groups.select("group_key", F.explode("records").alias("r")).select("group_key", "r.offset", "r.key", "r.value")
    known = texts.select(group_key().alias("group_key"), "offset", F.col("key_text").alias("key"), F.col("value_text").alias("value"))
    assert held.exceptAll(known).count() == 0
    stamps = groups.select("window_start", F.explode("records.event_ts").alias("t"))
    assert stamps.where(window_start("t") != F.col("window_start")).count() == 0


def test_restart_and_retry_change_no_group(spark, small_archive, whole_run):
    work = tempfile.mkdtemp(prefix="fanin-groups-")
    stage_polls(small_archive, os.path.join(work, "snapshots"), 0, 3)
    run(spark, small_archive, work)
    stage_polls(small_archive, os.path.join(work, "snapshots"), 3)
    job, layout = run(spark, small_archive, work)
    assert spark_rows(record_groups.emitted_groups(spark, layout)) == whole_run
    # the last batch again, as after a failure before it was committed
    job.process(spark.createDataFrame([], ingest.HELD_STATE), job.last_batch, final=True)
    assert spark_rows(record_groups.emitted_groups(spark, layout)) == whole_run
    lines = spark.read.text(layout.output("group_log"))
    assert sorted(r.value for r in lines.collect()) == sorted(f"Entry with key {g[0]} has {len(g[3])} elements." for g in whole_run)
