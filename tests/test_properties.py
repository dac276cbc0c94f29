"""Properties of discovery on random registries and metadata (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanin.operators import discovery

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 3, 6, tzinfo=UTC)
REG = "poll_ts timestamp, topic_name string"
META = "poll_ts timestamp, topic string, partition int, leader int, end_offset long"

names = st.sampled_from(["a", "b", "c", "a ", "A", ""])
registries = st.lists(
    st.lists(st.one_of(names, st.none().map(lambda _: None)), max_size=4), min_size=1, max_size=5
)


def build(spark, polls_names, partitions=2):
    reg = [(T0 + dt.timedelta(hours=i), n) for i, ns in enumerate(polls_names) for n in ns]
    meta = [
        (T0 + dt.timedelta(hours=i), t, p, 1, 10 * i + p)
        for i in range(len(polls_names))
        for t in ("a", "b", "c")
        for p in range(partitions)
    ]
    return spark.createDataFrame(reg, REG), spark.createDataFrame(meta, META)


def descriptors(spark, polls_names):
    reg, meta = build(spark, polls_names)
    d = discovery.discover(reg, meta, None).select("topic", "partition", F.unix_micros("discovered_at").alias("us"))
    return {(r.topic, r.partition): r.us for r in d.collect()}


def model(polls_names, partitions=2):
    """Brute force: the first valid poll listing each existing pair."""
    out = {}
    for i, ns in enumerate(polls_names):
        if not ns or any(n is None for n in ns):
            continue
        for n in ns:
            if n in ("a", "b", "c"):
                for p in range(partitions):
                    out.setdefault((n, p), int((T0 + dt.timedelta(hours=i)).timestamp()) * 1_000_000)
    return out


@settings(max_examples=12, deadline=None)
@given(registries)
def test_discovery_matches_the_first_valid_listing(spark, polls_names):
    assert descriptors(spark, polls_names) == model(polls_names)


@settings(max_examples=8, deadline=None)
@given(registries)
def test_descriptors_only_grow(spark, polls_names):
    shorter = descriptors(spark, polls_names[:-1])
    longer = descriptors(spark, polls_names)
    assert set(shorter) <= set(longer)
    assert all(longer[k] == v for k, v in shorter.items())


@settings(max_examples=8, deadline=None)
@given(registries)
def test_a_repeated_poll_changes_nothing(spark, polls_names):
    reg, meta = build(spark, polls_names)
    twice_reg = reg.unionByName(reg)
    twice_meta = meta.unionByName(meta)
    once = discovery.discover(reg, meta, None).orderBy("topic", "partition").collect()
    again = discovery.discover(twice_reg, twice_meta, None).orderBy("topic", "partition").collect()
    assert once == again
    assert discovery.discover(reg, meta, None).where(F.col("start_offset").isNull()).count() == 0
