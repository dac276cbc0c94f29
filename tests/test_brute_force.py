"""Jobs without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fanin.plans import audit_jobs, log_jobs, replay_jobs
from fanin.streaming import fixed_topics

from conftest import folder
from oracle import spark_rows


def records_frame(root: str) -> pd.DataFrame:
    t = pq.read_table(os.path.join(root, "topic_records.parquet"))
    df = t.select(["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]).to_pandas()
    return df.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


def text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_decode_records_match_python(spark, name):
    root = folder(name)
    pdf = records_frame(root)
    want = sorted(
        (t, p, o, text(k), text(v)) for t, p, o, k, v in zip(pdf.topic, pdf.partition, pdf.offset, pdf.key, pdf.value)
    )
    got = sorted(tuple(r) for r in replay_jobs.decode_records(spark, root).collect())
    assert got == want


def test_window_groups_hold_the_counted_records(spark):
    root = folder("sf0.001")
    groups = replay_jobs.window_groups(spark, root)
    counts = replay_jobs.archive_replay(spark, root)
    sizes = groups.select("group_key", "window_start", F.size("records").cast("long").alias("n_records"))
    assert spark_rows(sizes) == spark_rows(counts.select("group_key", "window_start", "n_records"))

    pdf = records_frame(root).set_index(["topic", "partition", "offset"])
    for g in groups.collect():
        offsets = [r.offset for r in g.records]
        assert offsets == sorted(offsets)
        topic, _, part = g.group_key.rpartition("_")
        for r in g.records:
            row = pdf.loc[(topic, int(part), r.offset)]
            assert r.key == text(row.key) and r.value == text(row.value)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_committed_read_skips_aborted_and_stops_at_open_transactions(spark, name):
    root = folder(name)
    batches = pd.read_parquet(f"{root}/transaction_batches.parquet")
    batches = batches.merge(pd.read_parquet(f"{root}/producer_transactions.parquet"), on="txn_id")
    aborted = batches[batches.state == "aborted"]
    hidden = {(r.topic, r.partition, o) for r in aborted.itertuples() for o in range(r.first_offset, r.last_offset + 1)}
    ends = batches[batches.state == "open"].groupby(["topic", "partition"]).first_offset.min().to_dict()
    everything = {(r.topic, r.partition, r.offset) for r in replay_jobs.multi_topic_read(spark, root).collect()}
    want = {r for r in everything - hidden if r[2] < ends.get(r[:2], r[2] + 1)}
    got = [(r.topic, r.partition, r.offset) for r in log_jobs.committed_only_read(spark, root).collect()]
    assert sorted(got) == sorted(want) and len(want) < len(everything - hidden) < len(everything)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_disorder_quantiles_within_rank_bounds(spark, name):
    root = folder(name)
    pdf = records_frame(root)
    pdf = pdf[(pdf.timestampType == 0) & pdf.timestamp.notna()].sort_values(["topic", "partition", "offset"])
    us = pdf.timestamp.astype("int64") // 1000 if str(pdf.timestamp.dtype).endswith("[ns, UTC]") else None
    if us is None:
        us = pdf.timestamp.map(lambda t: int(t.timestamp() * 1_000_000))
    pdf = pdf.assign(us=us.values)
    prev = pdf.groupby(["topic", "partition"]).us.transform(lambda s: s.cummax().shift(1))
    pdf = pdf.assign(disorder=((prev - pdf.us) / 1e6).clip(lower=0).fillna(0.0))
    got = {r.topic: r for r in audit_jobs.event_disorder_quantiles(spark, root).collect()}
    assert set(got) == set(pdf.topic.unique())
    for topic, grp in pdf.groupby("topic"):
        vals = sorted(grp.disorder.tolist())
        n = len(vals)
        r = got[topic]
        assert r.n_records == n
        assert math.isclose(r.max_disorder, vals[-1], abs_tol=1e-6)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo_rank = min(max(math.floor((q - 0.01) * n), 1), n)
            hi_rank = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo_rank - 1] - 1e-6 <= v <= vals[hi_rank - 1] + 1e-6


def test_fixed_topic_stream_never_overcounts(spark):
    root = folder("sf0.001")
    streamed = fixed_topics.fixed_topic_stream_counts(spark, root, delay="1 hour")
    exact = replay_jobs.window_counts(spark, root)
    j = streamed.alias("s").join(exact.alias("e"), ["group_key", "window_start"], "left")
    assert j.where(F.col("e.n_records").isNull() | (F.col("s.n_records") > F.col("e.n_records"))).count() == 0
    assert streamed.count() > 0
