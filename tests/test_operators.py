"""Operators on small tables built here, including odd rows (nulls, repeats, empty names)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fanin.operators import discovery, progress, records, registry, windows
from fanin.operators.joins import bounded_broadcast, interval_lookup, order_index
from fanin.sources.tables import SchemaError

from plans_util import plan_text

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 3, 6, 0, tzinfo=UTC)


def poll(h: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=h)


REG_SCHEMA = "poll_ts timestamp, topic_name string"
META_SCHEMA = "poll_ts timestamp, topic string, partition int, leader int, end_offset long"
COMMIT_SCHEMA = "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp"


def test_empty_registry_gives_nothing(spark):
    reg = spark.createDataFrame([], REG_SCHEMA)
    meta = spark.createDataFrame([(poll(0), "a", 0, 1, 5)], META_SCHEMA)
    assert discovery.discover(reg, meta, None).count() == 0
    assert registry.registry_scan(reg).count() == 0


def test_registry_without_topic_name_fails(spark):
    reg = spark.createDataFrame([(poll(0), "a")], "poll_ts timestamp, name string")
    with pytest.raises(SchemaError):
        registry.registry_scan(reg)


def test_null_name_fails_the_whole_poll(spark):
    reg = spark.createDataFrame([(poll(0), "a"), (poll(0), None), (poll(1), "a"), (poll(1), "")], REG_SCHEMA)
    kept = registry.registry_topics(reg).collect()
    assert sorted((r.poll_ts.hour, r.topic_name) for r in kept) == [(7, ""), (7, "a")]
    failed = registry.failed_polls(reg).collect()
    assert [(r.poll_ts.hour, r.n_null_names) for r in failed] == [(6, 1)]


def test_registry_cap_counts_repeats(spark):
    reg = spark.createDataFrame([(poll(0), n) for n in ["c", "a", "a", "b"]], REG_SCHEMA)
    got = sorted(r.topic_name for r in registry.registry_limit(reg, 3).collect())
    assert got == ["a", "a", "b"]


def test_expand_keeps_repeats_and_new_descriptors_once(spark):
    reg = spark.createDataFrame([(poll(0), "a"), (poll(0), "a"), (poll(0), "ghost")], REG_SCHEMA)
    meta = spark.createDataFrame([(poll(0), "a", 0, 1, 5), (poll(0), "a", 1, 1, 7)], META_SCHEMA)
    assert discovery.expand_partitions(reg, meta).count() == 4
    assert discovery.new_descriptors(discovery.expand_partitions(reg, meta)).count() == 2


def test_names_match_bytewise(spark):
    reg = spark.createDataFrame([(poll(0), "A"), (poll(0), "a "), (poll(0), "é")], REG_SCHEMA)
    meta = spark.createDataFrame(
        [(poll(0), "a", 0, 1, 5), (poll(0), "é", 0, 1, 5), (poll(0), "é", 0, 1, 5)], META_SCHEMA
    )
    got = [r.topic for r in discovery.expand_partitions(reg, meta).collect()]
    assert got == ["é"]


def test_partition_zero_descriptors(spark):
    reg = spark.createDataFrame([(poll(0), "a"), (poll(0), "b")], REG_SCHEMA)
    got = sorted((r.topic, r.partition) for r in discovery.partition_zero_descriptors(reg).collect())
    assert got == [("a", 0), ("b", 0)]


def test_removal_withdraws_nothing_and_readding_adds_nothing(spark):
    reg = spark.createDataFrame([(poll(0), "a"), (poll(1), "b"), (poll(2), "a"), (poll(2), "b")], REG_SCHEMA)
    meta = spark.createDataFrame(
        [(poll(h), t, 0, 1, 10 * h) for h in range(3) for t in ("a", "b")], META_SCHEMA
    )
    d = {(r.topic): r.discovered_at.hour for r in discovery.discover(reg, meta, None).collect()}
    assert d == {"a": 6, "b": 7}


@pytest.mark.parametrize(
    "commits,policy,want",
    [
        ([], "latest", (7, "reset")),
        ([], "earliest", (0, "reset")),
        ([("fanin-reader", 3, -2), ("other", 5, -1)], "latest", (3, "committed")),
        ([("fanin-reader", 9, -1)], "latest", (7, "reset")),
        ([("fanin-reader", -1, -1)], "latest", (7, "reset")),
        ([("fanin-reader", 3, -2), ("fanin-reader", 4, 1)], "latest", (3, "committed")),
    ],
)
def test_start_offsets(spark, commits, policy, want):
    reg = spark.createDataFrame([(poll(0), "a")], REG_SCHEMA)
    meta = spark.createDataFrame([(poll(0), "a", 0, 1, 7)], META_SCHEMA)
    rows = [(g, "a", 0, off, poll(0) + dt.timedelta(minutes=m)) for g, off, m in commits]
    co = spark.createDataFrame(rows, COMMIT_SCHEMA)
    d = discovery.discover(reg, meta, co, policy=policy).first()
    assert (d.start_offset, d.source) == want


def test_admission_from_start_offset(spark):
    desc = spark.createDataFrame([("a", 0, 7)], "topic string, partition int, start_offset long")
    recs = spark.createDataFrame(
        [("a", 0, o) for o in (6, 7, 8, 8)] + [("b", 0, 9)], "topic string, partition int, offset long"
    )
    got = sorted(r.offset for r in records.distinct_records(records.admit(recs, desc)).collect())
    assert got == [7, 8]


def test_counts_include_null_and_repeated_payloads(spark):
    ts = dt.datetime(2026, 2, 3, 6, 0, 0, 500000, tzinfo=UTC)
    rows = [("a", 0, 1, b"x", ts), ("a", 0, 2, b"x", ts), ("a", 0, 3, None, ts), ("a", 0, 3, None, ts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, event_ts timestamp")
    assert windows.count_windows(df).first().n_records == 3


def test_groups_keep_records_in_offset_order(spark):
    ts = dt.datetime(2026, 2, 3, 6, 0, 0, 500000, tzinfo=UTC)
    rows = [("a", 0, 2, None, b"v2", ts), ("a", 0, 1, b"k", None, ts)]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset long, key binary, value binary, event_ts timestamp"
    )
    g = windows.window_groups(df).first()
    assert [(r.offset, r.key, r.value) for r in g.records] == [(1, "k", None), (2, None, "v2")]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=200), min_size=1, max_size=12, unique=True),
    st.lists(st.integers(min_value=-20, max_value=260), min_size=1, max_size=40),
    st.booleans(),
    st.booleans(),
)
def test_interval_lookup_matches_brute_force(spark, cuts, values, open_lo, open_hi):
    cuts = sorted(cuts)
    bounds = ([None] if open_lo else []) + cuts + ([None] if open_hi else [])
    if len(bounds) < 2:
        return
    ivs = [(i, bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1)]
    iv = spark.createDataFrame(ivs, "tag int, lo long, hi long")
    left = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    got = {r.id: r.tag for r in interval_lookup(left, F.col("v"), iv, payload=["tag"], how="left").collect()}

    def brute(v):
        for tag, lo, hi in ivs:
            if (lo is None or v >= lo) and (hi is None or v < hi):
                return tag
        return None

    assert got == {i: brute(v) for i, v in enumerate(values)}


def test_interval_lookup_per_key(spark):
    iv = spark.createDataFrame(
        [("a", None, 10, 1), ("a", 10, 20, 2), ("b", None, 5, 3), ("c", None, None, 4)],
        "k string, lo long, hi long, tag int",
    )
    left = spark.createDataFrame([("a", 3), ("a", 15), ("a", 25), ("b", 5), ("c", 99), ("d", 1)], "k string, v long")
    got = sorted(
        (r.k, r.v, r.tag) for r in interval_lookup(left, F.col("v"), iv, keys=["k"], payload=["tag"], how="left").collect()
    )
    assert got == [("a", 3, 1), ("a", 15, 2), ("a", 25, None), ("b", 5, None), ("c", 99, 4), ("d", 1, None)]


def test_order_index_ranks_without_gaps(spark):
    rnd = random.Random(7)
    vals = rnd.sample(range(-10_000, 1_000_000), 500)
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = {r.v: r.i for r in order_index(df, "v", "i", n_slices=7).collect()}
    assert got == {v: i for i, v in enumerate(sorted(vals))}


def test_bounded_broadcast_falls_back_beyond_the_bound(spark):
    big = spark.range(100_000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(big.join(bounded_broadcast(small, max_bytes=50 * 24), "k"))
        assert "BroadcastHashJoin" not in plan_text(big.join(bounded_broadcast(small, max_bytes=5 * 24), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_null_descriptor_part_is_an_error(spark):
    df = spark.createDataFrame([(poll(0), None, 0)], "poll_ts timestamp, topic string, partition int")
    with pytest.raises(PySparkException):
        discovery.source_descriptors(df).collect()


@pytest.mark.parametrize("chunk_minutes", [60, 7])
def test_arrival_intervals_same_for_any_fill_span(spark, chunk_minutes):
    # an end offset that goes back, one that stalls, and a partition with a single poll
    t0 = dt.datetime(2026, 2, 3, 6, 0, 0)
    ends = {("a", 0): [5, 5, 9, 7, 12, 12, 30], ("a", 1): [0, 3, 3, 8, 2, 9, 9], ("b", 0): [4]}
    rows = [
        (t0 + dt.timedelta(minutes=13 * i), t, p, 1, e) for (t, p), es in ends.items() for i, e in enumerate(es)
    ]
    listing = spark.createDataFrame(
        rows, "poll_ts timestamp, topic string, partition int, leader int, end_offset long"
    )
    whole = progress.arrival_intervals(listing, chunk_micros=10 * 365 * 24 * 3600 * 1_000_000)
    chunked = progress.arrival_intervals(listing, chunk_micros=chunk_minutes * 60 * 1_000_000)
    assert sorted(map(tuple, chunked.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    a0 = whole.where("topic = 'a' AND partition = 0").collect()
    assert sorted(((r.lo, r.hi) for r in a0), key=lambda x: x[1]) == [(None, 5), (5, 9), (9, 12), (12, 30)]
