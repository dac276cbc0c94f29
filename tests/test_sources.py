"""Readers: schema checks on archive tables and live-broker reader options."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pytest

from fanin.plans import replay_jobs
from fanin.sources import kafka
from fanin.sources.tables import SchemaError, archive

from conftest import folder
from oracle import spark_rows


def test_record_schema_is_checked(spark):
    root = tempfile.mkdtemp(prefix="fanin-bad-")
    spark.createDataFrame([("a", 0, 1)], "topic string, partition int, offset int").write.parquet(
        os.path.join(root, "topic_records.parquet")
    )
    with pytest.raises(SchemaError):
        replay_jobs.multi_topic_read(spark, root)


def test_archive_read_selects_only_needed_columns(spark):
    df = archive(spark, folder("sf0.001")).raw_records()
    assert df.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_reader_options_read_committed_and_exact_subscription():
    opts = kafka.reader_options("broker:9092", ["payments.events", "a+b", "payments.events"])
    assert opts["kafka.isolation.level"] == "read_committed"
    refused = {"auto.offset.reset", "key.deserializer", "value.deserializer", "enable.auto.commit", "interceptor.classes"}
    assert not {f"kafka.{name}" for name in refused} & {*opts, *kafka.range_options("broker:9092", [("a", 0, 5, 9)])}
    assert "failOnDataLoss" not in opts  # Spark then reports lost records
    pattern = re.compile(opts["subscribePattern"])
    assert pattern.fullmatch("payments.events") and pattern.fullmatch("a+b")
    assert not pattern.fullmatch("paymentsXevents") and not pattern.fullmatch("aab")


def test_reader_options_refuse_empty_subscription():
    with pytest.raises(ValueError):
        kafka.reader_options("broker:9092", [])


def test_range_options():
    opts = kafka.range_options("broker:9092", [("a", 0, 5, 9), ("a", 1, 0, 3), ("b", 0, 7, 8)])
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": 5, "1": 0}, "b": {"0": 7}}
    assert json.loads(opts["endingOffsets"]) == {"a": {"0": 9, "1": 3}, "b": {"0": 8}}
    assert json.loads(opts["assign"]) == {"a": [0, 1], "b": [0]}


def test_replay_job_writes_its_tables(spark, scratch_dir):
    root = folder("sf0.001")
    paths = replay_jobs.run_archive_replay(spark, root, scratch_dir)
    counts = spark.read.parquet(paths["window_counts"])
    assert spark_rows(counts) == spark_rows(replay_jobs.archive_replay(spark, root))
    assert spark_rows(spark.read.parquet(paths["quarantine"])) == spark_rows(replay_jobs.rejected_records(spark, root))
    assert spark.read.parquet(paths["descriptors"]).count() == replay_jobs.Replay(spark, root).descriptors.count()
