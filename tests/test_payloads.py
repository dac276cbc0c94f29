"""Payload formats, and landing payloads as typed columns. All payloads here are made up for the tests."""

from __future__ import annotations

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from fanin.functions import payloads
from fanin.plans import landing_jobs

import archive_builder
from conftest import folder
from oracle import assert_same, spark_rows

FIELDS = {"name": "string", "size": "double", "n": "bigint"}


def test_deeply_nested_objects_are_read_like_others():
    rng = random.Random(1)

    def outline(members):
        return {k: type(v)() if isinstance(v, (dict, list)) else v for k, v in members.items()}

    def expected(text):
        try:
            value = payloads._parse(text)
        except ValueError:
            return None
        return outline(value) if isinstance(value, dict) else None

    def found(text):
        try:
            return payloads.deep_members(text)
        except ValueError:
            return None

    whole = json.dumps({"a": [1, {"b": None}], "c\n": "x\\\"é", "d": {}, "e": -2.5e-7, "f": True, "": "1"})
    for _ in range(5_000):  # deliberately corrupted texts
        text = whole
        for _ in range(rng.randint(0, 2)):
            place = rng.randrange(len(text) + 1)
            text = text[:place] + rng.choice(["", *',"{}[]:10-.\\ e']) + text[place + rng.randint(0, 1) :]
        assert found(text) == expected(text), text
    assert found('{"a":' + "[" * 100_000 + "]" * 100_000 + ',"b":1}') == {"a": [], "b": 1}


def test_json_fields_by_type(spark):
    fitting = {
        b"{}": (None, None, None),
        b' {"n": -9223372036854775808, "size": 1, "name": "\\u00e9\\n", "N": []}\n': ("é\n", 1.0, -(2**63)),
        b'{"size": 1e3, "n": null, "other": {"n": "x"}}': (None, 1000.0, None),
        b'{"size": ' + b"9" * 5000 + b"}": (None, float("inf"), None),
        b'{"name": "\\ud800"}': ("?", None, None),  # half of a surrogate pair
        b'{"n": 7, "deep": ' + b"[" * 50_000 + b"]" * 50_000 + b"}": (None, None, 7),
    }
    unfit = [
        *(b'{"n": %s}' % n for n in (b"1.0", b"1e3", b"9223372036854775808", b'"1"', b"true", b"[]", b"01")),
        *(b'{"size": %s}' % n for n in (b'"1"', b"false", b"NaN", b"{}")),
        *(b'{"name": %s}' % n for n in (b"1", b"true", b'"\xff"')),
        *(b"", b"[]", b"null", b'{"n": 1} x', b'{"n": 1}{"n": 1}', b"\xef\xbb\xbf{}", b"{'n': 1}"),
        None,
    ]
    rows = spark.createDataFrame([(v,) for v in [*fitting, *unfit]], "value binary")
    read = rows.select("value", payloads.json_fields(FIELDS)(F.col("value")).alias("p")).collect()
    found = {None if r.value is None else bytes(r.value): None if r.p is None else tuple(r.p) for r in read}
    assert found == {**fitting, **dict.fromkeys(unfit)}


def test_unknown_field_types_are_refused():
    with pytest.raises(ValueError):
        payloads.json_fields({"at": "timestamp"})


def test_typed_records_match_duckdb_on_dirty_tables(spark):
    root = folder("odd")
    assert_same(landing_jobs.typed_topic_records(spark, root), root, landing_jobs.TYPED_TOPIC_RECORDS_SQL)


def test_typed_runs_set_misfits_aside_and_take_topics_added_later(spark):
    root = archive_builder.build(spark, tempfile.mkdtemp(prefix="fanin-archive-"))
    table = tempfile.mkdtemp(prefix="fanin-typed-")
    landed = landing_jobs.land_topic_records(spark, root)

    def small(value):  # only single digits fit
        text = value.cast("string")
        return F.when(F.length(text) == 7, F.struct(F.substring(text, 6, 1).cast("int").alias("n")))

    for topics in (["a"], ["a"], ["a", "b"]):
        typed = landing_jobs.typed_topic_records(spark, root, table, topics, small)
        wanted = landed.where(F.col("topic").isin(topics))
        n = F.regexp_extract("value_text", "[0-9]+", 0).cast("int")
        fit = wanted.where(n < 10).select("topic", "partition", "offset", "event_ts", n.alias("n"))
        assert spark_rows(typed) == spark_rows(fit)
        misfits = landing_jobs.TypedLanding(spark, table, topics, small).misfits()
        unfit = wanted.where(n > 9).select("topic", "partition", "offset", "event_ts", F.encode("value_text", "utf-8").alias("value"))
        assert spark_rows(misfits) == spark_rows(unfit)
