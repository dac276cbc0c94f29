"""Landing decoded records: the same rows from one run, several runs and a run that failed half-way."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fanin.operators import records as rec
from fanin.plans import landing_jobs, replay_jobs
from fanin.plans.context import Replay

import archive_builder
from conftest import folder
from oracle import duck_rows, spark_rows


@pytest.fixture(scope="module")
def small_archive(spark):
    return archive_builder.build(spark, tempfile.mkdtemp(prefix="fanin-archive-"))


@pytest.fixture(scope="module")
def whole(spark, small_archive):
    return spark_rows(landing_jobs.land_topic_records(spark, small_archive))


def grow(root: str, grown: str, part: int, parts: int = 3) -> None:
    """Give the archive in ``grown`` its next part of the log, and registry polls up to a later hour."""
    os.makedirs(os.path.join(grown, "topic_records.parquet"), exist_ok=True)
    log = pq.read_table(os.path.join(root, "topic_records.parquet"))
    rows = [i for i in range(log.num_rows) if i % parts == part]
    pq.write_table(log.take(rows), os.path.join(grown, "topic_records.parquet", f"part-{part}.parquet"), coerce_timestamps="us")
    for name in ("partition_meta", "topic_registry", "committed_offsets"):
        table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        if "poll_ts" in table.column_names and part < parts - 1:
            polls = sorted(set(table.column("poll_ts").to_pylist()))[: 2 * part + 2]
            table = table.take([i for i, p in enumerate(table.column("poll_ts").to_pylist()) if p in polls])
        pq.write_table(table, os.path.join(grown, f"{name}.parquet"), coerce_timestamps="us")


def test_landed_records_on_dirty_tables(spark):
    root = folder("odd")
    landed = landing_jobs.land_topic_records(spark, root)
    facts = landed.select("topic", "event_date", "partition", "offset", "event_ts", F.isnull("key_text"), F.isnull("value_text"))
    assert spark_rows(facts) == duck_rows(root, landing_jobs.LANDED_SQL)
    texts = replay_jobs.decode_records(spark, root)
    assert landed.select(texts.columns).exceptAll(texts).count() == 0


def test_runs_add_only_what_is_new(spark, small_archive, whole):
    grown, table = tempfile.mkdtemp(prefix="fanin-grown-"), tempfile.mkdtemp(prefix="fanin-landed-")
    sizes = []
    for part in range(3):
        grow(small_archive, grown, part)
        for _ in range(2):  # the second run of each pair has nothing to add
            sizes.append(landing_jobs.land_topic_records(spark, grown, table).count())
    assert spark_rows(landing_jobs.Landing(spark, table).landed()) == whole
    assert sizes[0] == sizes[1] < sizes[2] == sizes[3] < sizes[4] == sizes[5]


def test_a_failed_run_is_made_good(spark, small_archive, whole, monkeypatch):
    table = tempfile.mkdtemp(prefix="fanin-landed-")

    def fail(self, rows):
        raise OSError("disk full")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(landing_jobs.Landing, "_reject", fail)
        landing_jobs.land_topic_records(spark, small_archive, table)
    assert spark_rows(landing_jobs.land_topic_records(spark, small_archive, table)) == whole
    replay = Replay(spark, small_archive)
    wanted = rec.rejected(replay.admitted("timestamp", "timestampType")).select("topic", "partition", "offset", "reason")
    assert spark_rows(landing_jobs.Landing(spark, table).quarantined().select(wanted.columns)) == spark_rows(wanted)
