"""State of compacted topics over several runs, and fields of JSON payloads, on small tables built here."""

from __future__ import annotations

import datetime as dt

from fanin import schemas
from fanin.plans import log_jobs

TS = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)


def log(spark, rows):
    """Rows of (key, value, offset) in one partition."""
    return spark.createDataFrame(
        [(k, v, "t", 0, o, TS, 0) for k, v, o in rows], schemas.struct_of(schemas.RAW_RECORD_FIELDS)
    )


def test_state_goes_on_from_an_earlier_run(spark, scratch_dir):
    first = [(b"a", b"1", 0), (b"b", b"1", 1), (b"b", b"1", 1), (None, b"x", 2), (b"a", None, 3), (b"A", b"", 4)]
    later = [(b"a", b"2", 5), (b"b", None, 6), (b"\xff", b"3", 7)]
    live = lambda df: sorted((bytes(r.key), bytes(r.value), r.offset) for r in df.collect())
    assert live(log_jobs.advance_state(log(spark, first), f"{scratch_dir}/1")) == [(b"A", b"", 4), (b"b", b"1", 1)]
    want = [(b"A", b"", 4), (b"a", b"2", 5), (b"\xff", b"3", 7)]
    assert live(log_jobs.advance_state(log(spark, later), f"{scratch_dir}/2", f"{scratch_dir}/1")) == want
    assert live(log_jobs.advance_state(log(spark, first + later), f"{scratch_dir}/3", f"{scratch_dir}/1")) == want
    assert live(log_jobs.advance_state(log(spark, first + later), f"{scratch_dir}/4")) == want


def test_payload_fields(spark, scratch_dir):
    values = [
        b'{"a": 1, "b": null}',
        b' \n{"a": "1", "\\u0061 ": [1], "b": {"c": 2}} ',
        b'{"a": 2.5e3, "b": true}',
        b'{"a": 1} {"a": 1}',
        b'{"a": NaN}',
        b'{"a": 1,}',
        b'{"a": "\xff"}',
        b"[1]",
        b"",
        None,
        b"{}",
        b'{"a": ' + b"9" * 5000 + b"}",
    ]
    rows = [(None, v, i) for i, v in enumerate(values)]
    log(spark, rows + rows[:3]).write.parquet(f"{scratch_dir}/topic_records.parquet")
    got = {(r.field, r.type): (r.n_records, r.n_objects) for r in log_jobs.topic_payload_schema(spark, scratch_dir).collect()}
    assert got == {
        ("a", "number"): (3, 5),
        ("a", "string"): (1, 5),
        ("a ", "array"): (1, 5),
        ("b", "null"): (1, 5),
        ("b", "object"): (1, 5),
        ("b", "boolean"): (1, 5),
    }
