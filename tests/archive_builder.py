"""A small archive of broker tables built for tests, with the odd rows real archives have.

All names, keys and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 3, 6, 0, 2, tzinfo=UTC)
N_POLLS = 7


def poll_time(i: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=i, seconds=i % 3)


REC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _records():
    """(record tuple, append time) for each record; append order follows offsets."""
    out = []

    def add(topic, part, start, n, every_min, first_min, stamp=lambda k, t: (t, 0), key=b"k"):
        for k in range(n):
            appended = T0 + dt.timedelta(minutes=first_min + k * every_min, seconds=k % 5)
            ts, tt = stamp(k, appended - dt.timedelta(milliseconds=300))
            out.append(((key, f'{{"n":{k}}}'.encode(), topic, part, start + k, ts, tt), appended))

    # topic a: two partitions from the start, a third from hour 3; partition 1 lags by hours
    add("a", 0, 100, 40, 9, -30)
    add("a", 1, 0, 30, 12, -20, stamp=lambda k, t: (t - dt.timedelta(hours=2), 0))
    add("a", 2, 0, 12, 10, 185)
    # topic b, registered from poll 2: some records stamped days back (late), some stamped by
    # the broker, some not stamped at all
    def b_stamp(k, t):
        if k % 11 == 3:
            return None, -1
        if k % 13 == 5:
            return t, 1
        return (t - dt.timedelta(days=2) if k % 7 == 6 else t), 0

    add("b", 0, 0, 35, 10, -60, stamp=b_stamp)
    # topic c: registered, removed at poll 2, registered again at poll 4
    add("c", 0, 0, 20, 18, 0, key=None)
    # never registered
    add("z", 0, 0, 8, 40, 0)
    # a few records seconds apart land in the same one-second window
    add("a", 3, 0, 6, 0.001, 70)
    return out


def build(spark: SparkSession, root: str) -> str:
    recs = _records()
    polls = [poll_time(i) for i in range(N_POLLS)]
    rows = [r for r, _ in recs]
    # a retried write: an exact copy of one record
    rows.append(rows[5])
    spark.createDataFrame(rows, REC).write.mode("overwrite").parquet(os.path.join(root, "topic_records.parquet"))

    created = {("a", 0): -999, ("a", 1): -999, ("a", 2): 3, ("a", 3): -999, ("b", 0): -999, ("c", 0): -999,
               ("z", 0): -999}
    meta = []
    for i, p in enumerate(polls):
        for (topic, part), since in created.items():
            if i < since:
                continue
            if (topic, part) == ("z", 0) and i == 4:
                continue  # missing from one poll
            offs = [r[4] for r, appended in recs if r[2] == topic and r[3] == part and appended < p]
            base = min((r[4] for r, _ in recs if r[2] == topic and r[3] == part), default=0)
            end = max(offs) + 1 if offs else base
            if (topic, part) == ("a", 0) and i == 2:
                end = None  # unavailable at one poll
            meta.append((p, topic, part, 1, end))
    meta += [m for m in meta if m[0] == polls[3]]  # one snapshot written twice
    spark.createDataFrame(meta, "poll_ts timestamp, topic string, partition int, leader int, end_offset long").write.mode(
        "overwrite"
    ).parquet(os.path.join(root, "partition_meta.parquet"))

    listed = {
        0: ["a", "c", "A ", "ghost"],
        1: ["a", "c", None],  # the registry read fails: a null name
        2: ["a", "b"],
        3: ["a", "a", "b"],
        4: ["a", "b", "c", ""],
        6: ["a", "b", "c"],
    }  # poll 5 has no registry rows at all
    reg = [(polls[i], n, "team", None, None) for i, names in listed.items() for n in names]
    spark.createDataFrame(
        reg, "poll_ts timestamp, topic_name string, owner string, added_at timestamp, note string"
    ).write.mode("overwrite").parquet(os.path.join(root, "topic_registry.parquet"))

    commits = [
        ("fanin-reader", "a", 0, 110, T0 - dt.timedelta(minutes=5), None),
        ("fanin-reader", "c", 0, 999, T0 - dt.timedelta(minutes=5), None),
        ("other-group", "a", 1, 3, T0, "x"),
    ]
    commits.append(commits[0])
    spark.createDataFrame(
        commits,
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, metadata string",
    ).write.mode("overwrite").parquet(os.path.join(root, "committed_offsets.parquet"))

    config = [(t, T0 - dt.timedelta(days=30), 1, "CreateTime", "delete", None, 3, None) for t in "abcz"]
    spark.createDataFrame(
        config,
        "topic string, created_at timestamp, partitions int, timestamp_type string, cleanup_policy string, "
        "retention_ms long, replication int, description string",
    ).write.mode("overwrite").parquet(os.path.join(root, "topic_config.parquet"))
    return root
