"""Physical plans keep their scale properties.

Every batch job must be free of Python UDFs, cartesian products and nested-loop
joins; the record side of admission is filtered by a broadcast hash join; counts
aggregate partially before their shuffle; top-k lists cut rows per task.
"""

from __future__ import annotations

import inspect
import os

import pytest

from fanin.plans import audit_jobs, discovery_jobs, progress_jobs, replay_jobs

from conftest import folder
from oracle import spark_rows
from plans_util import plan_text

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "NestedLoopJoin")


def _jobs():
    out = []
    for m in (discovery_jobs, replay_jobs, progress_jobs, audit_jobs):
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and params[:2] == ["spark", "root"] and not name.startswith(("run_", "report_")):
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("fn", _jobs())
def test_no_python_udf_no_nested_loops(spark, fn):
    text = plan_text(fn(spark, folder("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


def test_admission_broadcasts_descriptors(spark):
    text = plan_text(replay_jobs.archive_replay(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,timestampType:int>" in text


def test_counts_aggregate_before_the_shuffle(spark):
    text = plan_text(replay_jobs.window_counts(spark, folder("sf0.001")))
    first_exchange = text.index("Exchange")
    assert "HashAggregate" in text[first_exchange:]
    assert text.count("HashAggregate") >= 4


@pytest.mark.parametrize("fn", [audit_jobs.hot_keys_topk, replay_jobs.peak_seconds_topk])
def test_topk_cuts_rows_before_the_shuffle(spark, fn):
    assert "WindowGroupLimit" in plan_text(fn(spark, folder("sf0.001")))


def test_arrival_lookup_is_an_equi_join(spark):
    text = plan_text(progress_jobs.arrival_batches(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in text


def test_dedup_spreads_a_hot_partition_by_offset(spark):
    text = plan_text(replay_jobs.multi_topic_read(spark, folder("sf0.001")))
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert exchanges and all("offset" in line for line in exchanges)


def test_running_maximum_is_chunked(spark):
    text = plan_text(audit_jobs.event_disorder_quantiles(spark, folder("sf0.001")))
    per_record = [
        line for line in text.splitlines() if "windowspecdefinition(topic" in line and "offset" in line
    ]
    assert per_record and all("chunk" in line for line in per_record)


def test_topic_partitioned_archive_is_pruned_to_registered_topics(spark, scratch_dir):
    src = folder("sf0.001")
    for name in ("topic_registry", "partition_meta", "committed_offsets", "topic_config"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(scratch_dir, f"{name}.parquet")
        )
    spark.read.parquet(os.path.join(src, "topic_records.parquet")).write.partitionBy("topic").parquet(
        os.path.join(scratch_dir, "topic_records.parquet")
    )
    df = replay_jobs.archive_replay(spark, scratch_dir)
    scan_filters = [line for line in plan_text(df).splitlines() if line.startswith("PartitionFilters:")]
    assert any("INSET" in line and "payments.events" in line for line in scan_filters)
    assert not any("ads.impressions" in line for line in scan_filters)  # never registered
    assert spark_rows(df) == spark_rows(replay_jobs.archive_replay(spark, src))
