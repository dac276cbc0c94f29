"""Lag per poll: the as-of join of commits to polls, checked against plain Python.

The commit history below is made up for the test; it carries the odd rows real
histories have: a commit exactly at a poll, two commits at one time, an exact
repeat, a committed offset of -1 and one beyond the log end, rows without a group,
time or offset, and commits before the first and after the last poll.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from fanin.plans import audit_jobs

from archive_builder import T0, build, poll_time
from oracle import spark_rows

COMMIT_SCHEMA = (
    "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, metadata string"
)


def commit_history():
    m = dt.timedelta(minutes=1)
    return [
        ("g1", "a", 0, 105, T0 - 10 * m, None),  # before the first poll
        ("g1", "a", 0, 112, poll_time(2), None),  # exactly at a poll
        ("g1", "a", 0, 112, poll_time(2), None),  # an exact repeat
        ("g1", "a", 0, 111, poll_time(2), None),  # same time, smaller offset
        ("g1", "a", 0, 500, poll_time(4) + m, None),  # beyond the log end
        ("g1", "a", 0, -1, poll_time(6) + 5 * m, None),  # after the last poll
        ("g1", "b", 0, -1, poll_time(3) - m, None),  # none yet
        ("g1", "b", 0, 4, poll_time(5) - m, "x"),
        ("g2", "a", 1, 3, poll_time(1) + m, None),
        ("g2", "a", 1, None, poll_time(3) + m, None),  # no offset: ignored
        ("g2", "a", 2, 1, None, None),  # no time: ignored
        (None, "a", 0, 7, poll_time(1), None),  # no group: ignored
        ("g3", "gone", 0, 5, poll_time(1), None),  # a partition never listed
    ]


def _naive(v: dt.datetime) -> dt.datetime:
    """UTC wall time without a zone, so stored and built times compare."""
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def brute_force(root: str) -> list[tuple]:
    meta = pq.read_table(os.path.join(root, "partition_meta.parquet")).to_pylist()
    ends = {}
    for r in meta:
        if r["end_offset"] is not None:
            ends[(_naive(r["poll_ts"]), r["topic"], r["partition"])] = r["end_offset"]
    commits = {}
    for g, t, p, off, ts, _ in commit_history():
        if g is None or off is None or ts is None:
            continue
        k = (g, t, p, _naive(ts))
        commits[k] = max(commits.get(k, off), off)
    out = []
    for g, t, p in {(g, t, p) for g, t, p, _ in commits}:
        mine = sorted((ts, off) for (g2, t2, p2, ts), off in commits.items() if (g2, t2, p2) == (g, t, p))
        for (poll, t2, p2), end in ends.items():
            if (t2, p2) != (t, p) or poll < mine[0][0]:
                continue
            ts, off = [c for c in mine if c[0] <= poll][-1]
            ok = 0 <= off <= end
            out.append((g, t, p, poll, off, ts, end, end - off if ok else None, ok))
    return out


def _micros(v: dt.datetime) -> int:
    return (v.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(
        microseconds=1
    )


@pytest.mark.parametrize("chunk_minutes", [24 * 60, 60, 7])
def test_lag_per_poll_matches_python(spark, scratch_dir, monkeypatch, chunk_minutes):
    # short fill spans make commits carry across many spans, some with polls only
    monkeypatch.setattr(audit_jobs, "LAG_CHUNK_MICROS", chunk_minutes * 60 * 1_000_000)
    root = build(spark, os.path.join(scratch_dir, "archive"))
    spark.createDataFrame(commit_history(), COMMIT_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(root, "committed_offsets.parquet")
    )
    got = spark_rows(audit_jobs.consumer_lag_per_poll(spark, root), 6)
    want = sorted(
        (tuple(_micros(v) if isinstance(v, dt.datetime) else v for v in row) for row in brute_force(root)),
        key=repr,
    )
    assert got == want
    # a commit at a poll's time counts for it; the larger of two same-time offsets wins
    # (a/0 is unavailable at poll 2, so poll 3 shows the commit made at poll 2)
    at3 = [r for r in got if r[:4] == ("g1", "a", 0, _micros(poll_time(3)))]
    assert [(r[4], r[5]) for r in at3] == [(112, _micros(poll_time(2)))]
    assert not any(r[0] == "g3" for r in got)
