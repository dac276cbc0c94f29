"""The streaming jobs: registry-driven ingestion against its batch statement, restarts, retries,
and Spark's own watermark on a fixed set of topics."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fanin.plans import discovery_jobs, progress_jobs
from fanin.sources.streams import table_stream
from fanin.sources.tables import archive
from fanin.streaming import fixed_topics, ingest

import archive_builder
from oracle import spark_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def small_archive(spark):
    return archive_builder.build(spark, tempfile.mkdtemp(prefix="fanin-archive-"))


def stage_polls(root: str, out: str, first: int = 0, last: int | None = None) -> None:
    """Write the metadata snapshots of polls ``first..last`` as one file per poll."""
    table = pq.read_table(os.path.join(root, "partition_meta.parquet"))
    polls = sorted(set(table.column("poll_ts").to_pylist()))
    os.makedirs(out, exist_ok=True)
    for i, p in enumerate(polls[first : last if last is not None else len(polls)], start=first):
        path = os.path.join(out, f"poll-{i:04d}.parquet")
        pq.write_table(table.filter(pc.equal(table.column("poll_ts"), p)), path, coerce_timestamps="us")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def make_job(spark, root: str, layout: ingest.IngestLayout) -> ingest.DynamicIngest:
    tables = archive(spark, root)
    return ingest.DynamicIngest(
        spark,
        layout,
        registry=lambda: archive(spark, root).registry(),
        records=ingest.ArchiveRangeReader(tables.raw_records),
        committed_offsets=tables.committed_offsets,
    )


def run_stream(spark, root: str, work: str, files_per_batch: int = 1) -> ingest.IngestLayout:
    layout = ingest.IngestLayout(os.path.join(work, "job"))
    job = make_job(spark, root, layout)
    snapshots = table_stream(spark, os.path.join(work, "snapshots"), max_files_per_trigger=files_per_batch)
    ingest.start(spark, snapshots, job, os.path.join(work, "checkpoint"), available_now=True).awaitTermination()
    job.flush()
    return layout


@pytest.fixture(scope="module")
def full_run(spark, small_archive):
    work = tempfile.mkdtemp(prefix="fanin-stream-")
    stage_polls(small_archive, os.path.join(work, "snapshots"))
    return run_stream(spark, small_archive, work)


def windows_of(spark, layout):
    return ingest.emitted_windows(spark, layout).select(
        "group_key", "window_start", "window_end", "n_records", "closed_at"
    )


def test_emitted_windows_equal_the_batch_statement(spark, small_archive, full_run):
    want = progress_jobs.closed_windows(spark, small_archive)
    got = windows_of(spark, full_run)
    assert len(spark_rows(want)) > 10
    assert spark_rows(got) == spark_rows(want)


def test_each_window_is_emitted_once_with_its_report_line(spark, full_run):
    w = ingest.emitted_windows(spark, full_run)
    assert w.count() == w.select("group_key", "window_start").distinct().count()
    bad = w.where(F.col("line") != F.format_string("Entry with key %s has %d elements.", "group_key", "n_records"))
    assert bad.count() == 0


def test_late_side_output_equals_the_batch_statement(spark, small_archive, full_run):
    got = spark.read.parquet(full_run.output("late"))
    want = progress_jobs.late_records(spark, small_archive)
    assert len(spark_rows(want)) > 0
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_descriptors_table_equals_discovery(spark, small_archive, full_run):
    got = spark.read.parquet(full_run.output("descriptors")).select(
        "topic", "partition", "discovered_at", "start_offset"
    )
    assert spark_rows(got) == spark_rows(discovery_jobs.dynamic_subscription(spark, small_archive))


def test_discovery_report_logged_at_every_valid_poll(spark, small_archive, full_run):
    got = spark.read.parquet(full_run.output("discovery_report"))
    assert spark_rows(got.select("poll_ts", "n_listed", "listing")) == spark_rows(
        discovery_jobs.discovery_report(spark, small_archive)
    )


def test_quarantine_holds_read_records_without_create_time(spark, small_archive, full_run):
    got = spark.read.parquet(full_run.output("quarantine")).select("topic", "partition", "offset")
    s = progress_jobs.StreamReplay(spark, small_archive)
    want = s.arrivals.where(~((F.col("timestampType") == 0) & F.col("timestamp").isNotNull())).select(
        "topic", "partition", "offset"
    )
    assert spark_rows(got) == spark_rows(want)
    assert got.count() > 0


def test_restart_from_checkpoint_and_retried_batch_change_nothing(spark, small_archive, full_run):
    work = tempfile.mkdtemp(prefix="fanin-restart-")
    stage_polls(small_archive, os.path.join(work, "snapshots"), 0, 3)
    run_stream(spark, small_archive, work)
    stage_polls(small_archive, os.path.join(work, "snapshots"), 3)
    layout = run_stream(spark, small_archive, work)
    assert spark_rows(windows_of(spark, layout)) == spark_rows(windows_of(spark, full_run))

    # run batch 4 again, as Spark does after a failure before the batch commits
    job = make_job(spark, small_archive, layout)
    table = pq.read_table(os.path.join(small_archive, "partition_meta.parquet"))
    polls = sorted(set(table.column("poll_ts").to_pylist()))
    snapshot = spark.read.parquet(os.path.join(small_archive, "partition_meta.parquet")).where(
        F.col("poll_ts") == F.lit(polls[4])
    )
    job.process(snapshot, 4)
    assert spark_rows(windows_of(spark, layout)) == spark_rows(windows_of(spark, full_run))


@pytest.mark.parametrize("files_per_batch", [3, 100])
def test_batches_of_several_polls_emit_the_same_windows(spark, small_archive, full_run, files_per_batch):
    work = tempfile.mkdtemp(prefix="fanin-multi-")
    stage_polls(small_archive, os.path.join(work, "snapshots"))
    layout = run_stream(spark, small_archive, work, files_per_batch)
    assert spark_rows(windows_of(spark, layout)) == spark_rows(windows_of(spark, full_run))
    late = spark.read.parquet(layout.output("late")).select("topic", "partition", "offset", "watermark")
    want = progress_jobs.late_records(spark, small_archive).select("topic", "partition", "offset", "watermark")
    assert spark_rows(late) == spark_rows(want)


def test_whole_metadata_table_as_the_stream(spark, small_archive):
    got = ingest.dynamic_topic_ingest(spark, small_archive)
    assert spark_rows(got) == spark_rows(progress_jobs.dynamic_topic_ingest(spark, small_archive))


def test_spark_watermark_closes_windows_on_the_fastest_input(spark):
    """Append mode with no delay: a window is emitted once the largest event time passes its end."""
    work = tempfile.mkdtemp(prefix="fanin-fixed-")
    src = os.path.join(work, "records")
    os.makedirs(src)
    steps = [
        [("a", 0, 1, 10100), ("a", 0, 2, 10900), ("b", 0, 1, 10500)],
        [("a", 0, 3, 12500)],
        [("b", 0, 2, 11200), ("a", 0, 4, 10950), ("a", 0, 5, 12100)],
        [("a", 0, 6, 13000)],
    ]
    schema = archive_builder.REC
    topics = spark.createDataFrame([("a",), ("b",)], "topic string")
    emitted = []
    query = None
    for i, step in enumerate(steps):
        rows = [
            (None, None, t, p, o, dt.datetime.fromtimestamp(ms / 1000, UTC), 0) for t, p, o, ms in step
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        if query is None:
            stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
            counts = fixed_topics.windowed_counts(stream, topics, delay="0 seconds", dedupe=False)
            query = counts.writeStream.outputMode("append").format("memory").queryName("fixed_out").start()
        query.processAllAvailable()
        now = {
            (r.group_key, r.ws, r.n_records)
            for r in spark.sql("SELECT group_key, unix_millis(window_start) AS ws, n_records FROM fixed_out").collect()
        }
        emitted.append(now - set().union(*[set(e) for e in emitted]) if emitted else now)
    query.stop()
    assert emitted[0] == set()
    assert emitted[1] == {("a_0", 10000, 2), ("b_0", 10000, 1)}
    assert emitted[2] == set()
    assert emitted[3] == {("a_0", 12000, 2)}


def test_retried_records_count_once_in_the_fixed_topic_stream(spark):
    work = tempfile.mkdtemp(prefix="fanin-retry-")
    src = os.path.join(work, "records")
    rows = [(None, b"v", "a", 0, o, dt.datetime.fromtimestamp(20.2, UTC), 0) for o in (1, 2)]
    topics = spark.createDataFrame([("a",)], "topic string")
    for _ in range(2):  # the same batch written twice
        spark.createDataFrame(rows, archive_builder.REC).coalesce(1).write.mode("append").parquet(src)
    later = [(None, b"v", "a", 0, 3, dt.datetime.fromtimestamp(40.0, UTC), 0)]
    spark.createDataFrame(later, archive_builder.REC).coalesce(1).write.mode("append").parquet(src)
    out = os.path.join(work, "out")
    stream = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1").parquet(src)
    fixed_topics.run(spark, stream, topics, out, delay="5 seconds").awaitTermination()
    got = {(r.group_key, r.n_records) for r in spark.read.parquet(os.path.join(out, "windows")).collect()}
    assert got == {("a_0", 2)}


def test_run_ingest_entry_point_on_an_archive(spark, small_archive, full_run):
    work = tempfile.mkdtemp(prefix="fanin-entry-")
    stage_polls(small_archive, os.path.join(work, "snapshots"))
    query = ingest.run_ingest(
        spark,
        registry_table=os.path.join(small_archive, "topic_registry.parquet"),
        snapshots=os.path.join(work, "snapshots"),
        state_dir=os.path.join(work, "state"),
        archive_dir=small_archive,
        committed_offsets=os.path.join(small_archive, "committed_offsets.parquet"),
        interval="1 second",
    )
    query.processAllAvailable()
    query.stop()
    layout = ingest.IngestLayout(os.path.join(work, "state", "job"))
    # a live job keeps the newest poll until the next one shows that it is complete
    newest = spark.read.parquet(os.path.join(small_archive, "partition_meta.parquet")).agg(F.max("poll_ts")).first()[0]
    want = windows_of(spark, full_run).where(F.col("closed_at") < F.lit(newest))
    assert spark_rows(windows_of(spark, layout)) == spark_rows(want)


def test_poll_split_over_batches_is_processed_whole(spark, small_archive):
    work = tempfile.mkdtemp(prefix="fanin-split-")
    stage_polls(small_archive, whole := os.path.join(work, "whole"))
    os.makedirs(parts := os.path.join(work, "snapshots"))
    files = []
    for i, name in enumerate(sorted(os.listdir(whole))):
        rows = pq.read_table(os.path.join(whole, name))
        half = rows.num_rows // 2
        files += [rows.slice(0, half), rows.slice(half)] if i == 2 else [rows]
    for i, rows in enumerate(files):  # of three files a batch, the third is the first half of a poll
        pq.write_table(rows, path := os.path.join(parts, f"part-{i:04d}.parquet"), coerce_timestamps="us")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    layout = run_stream(spark, small_archive, work, 3)
    assert spark_rows(windows_of(spark, layout)) == spark_rows(progress_jobs.closed_windows(spark, small_archive))
    got = spark.read.parquet(layout.output("descriptors")).select("topic", "partition", "discovered_at", "start_offset")
    assert spark_rows(got) == spark_rows(discovery_jobs.dynamic_subscription(spark, small_archive))


def test_missing_state_fails(spark, small_archive):
    job = make_job(spark, small_archive, ingest.IngestLayout(tempfile.mkdtemp(prefix="fanin-lost-")))
    with pytest.raises(ingest.AnalysisException):
        job.process(spark.read.parquet(os.path.join(small_archive, "partition_meta.parquet")), 5)


def test_queries_see_files_that_arrive_during_the_session(spark, small_archive):
    root = tempfile.mkdtemp(prefix="fanin-grown-")
    for name in os.listdir(small_archive):
        if name != "partition_meta.parquet":
            os.symlink(os.path.join(small_archive, name), os.path.join(root, name))
    stage_polls(small_archive, folder := os.path.join(root, "partition_meta.parquet"), 0, 2)
    before = discovery_jobs.partition_listing(spark, root).count()
    stage_polls(small_archive, folder, 2)
    whole = discovery_jobs.partition_listing(spark, small_archive).count()
    assert before < discovery_jobs.partition_listing(spark, root).count() == whole


def test_run_ingest_needs_one_record_source(spark):
    with pytest.raises(ValueError):
        ingest.run_ingest(spark, "reg", "snaps", "state")


def test_ingestion_stream_on_dirty_tables_matches_duckdb(spark):
    from conftest import folder
    from oracle import assert_same

    root = folder("odd")
    assert_same(ingest.dynamic_topic_ingest(spark, root), root, progress_jobs.DYNAMIC_TOPIC_INGEST_SQL)


def test_fixed_topic_stream_on_dirty_tables_never_overcounts(spark):
    from conftest import folder

    from fanin.plans import replay_jobs

    root = folder("odd")
    streamed = fixed_topics.fixed_topic_stream_counts(spark, root)
    exact = replay_jobs.window_counts(spark, root)
    j = streamed.alias("s").join(exact.alias("e"), ["group_key", "window_start"], "left")
    assert j.where(F.col("e.n_records").isNull() | (F.col("s.n_records") > F.col("e.n_records"))).count() == 0
