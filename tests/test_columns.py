"""Column expressions: decoding, keys, window bounds, report lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanin.functions import columns as C

UTC = dt.timezone.utc


def test_decode_replaces_each_ill_formed_subsequence(spark):
    rows = [(b"a\xffb",), (None,), (b"",), ("héllo ✓ 日本 😀".encode(),), (b"\xe2\x82",), (b"\xed\xa0\x80x",)]
    df = spark.createDataFrame(rows, "b binary").select(C.decode_utf8("b").alias("t"))
    got = [r.t for r in df.collect()]
    want = [None if b is None else b.decode("utf-8", errors="replace") for (b,) in rows]
    assert got == want
    assert got[0] == "a�b"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_decode_agrees_with_unicode_practice(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "b binary")
    got = [r.t for r in df.select(C.decode_utf8("b").alias("t")).collect()]
    assert got == [b.decode("utf-8", errors="replace") for b in blobs]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_validity_agrees_with_python(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "b binary")
    got = [r.ok for r in df.select(C.is_valid_utf8("b").alias("ok")).collect()]

    def ok(b):
        try:
            b.decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    assert got == [ok(b) for b in blobs]


def test_group_key_is_unambiguous(spark):
    df = spark.createDataFrame([("a_1", 2), ("a", 12)], "topic string, partition int")
    assert [r.k for r in df.select(C.group_key().alias("k")).collect()] == ["a_1_2", "a_12"]


def test_windows_are_epoch_aligned_and_half_open(spark):
    millis = [-1, 0, 999, 1000]
    df = spark.createDataFrame([(m,) for m in millis], "ms long").select(
        F.timestamp_millis("ms").alias("ts")
    )
    got = df.select(F.unix_millis(C.window_start("ts")).alias("w")).collect()
    assert [r.w for r in got] == [-1000, 0, 0, 1000]


def test_event_time_rule(spark):
    schema = T.StructType(
        [T.StructField("timestampType", T.IntegerType()), T.StructField("timestamp", T.TimestampType())]
    )
    ts = dt.datetime(2026, 2, 3, tzinfo=UTC)
    df = spark.createDataFrame([(0, ts), (1, ts), (-1, None), (0, None)], schema)
    assert [r.v for r in df.select(C.has_event_time().alias("v")).collect()] == [True, False, False, False]


def test_report_line(spark):
    df = spark.createDataFrame([("a_0", 3)], "k string, n long")
    assert df.select(C.report_line("k", "n")).first()[0] == "Entry with key a_0 has 3 elements."


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 2, 3, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(C.utc_date("ts")).first()[0] == dt.date(2026, 2, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
