"""Polling a registry of bare topic names, with partition lookups that may fail. Topics and lookups are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile
import time

import pytest

from fanin.operators import lookup
from fanin.streaming import watch


def broker():
    """A lookup that executors can run without this file."""
    partitions = {"a": [0, 1], "b": [0], "A": [5], "c ": [2, 2, 1]}

    def ask(topic: str) -> list[int]:
        if topic == "broken":
            raise TimeoutError("no answer")
        return partitions.get(topic, [])

    return ask


def ticking():
    seconds = itertools.count()
    return lambda: dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=5 * next(seconds))


@pytest.fixture()
def place():
    return tempfile.mkdtemp(prefix="fanin-watch-")


def registry(spark, place, names):
    spark.createDataFrame([(n,) for n in names], "topic_name string").write.mode("overwrite").parquet(os.path.join(place, "registry"))


def job(spark, place, clock=None):
    read = lambda: spark.read.schema("topic_name string").parquet(os.path.join(place, "registry"))
    return watch.RegistryWatch(spark, read, lookup.each_topic(broker(), 2), os.path.join(place, "found"), clock or ticking())


def found(spark, place):
    rows = watch.discovered(spark, os.path.join(place, "found")).collect()
    return sorted((r.topic, r.partition, r.first_poll) for r in rows)


def test_each_pair_is_found_once(spark, place):
    watching = job(spark, place)
    assert watching.poll(1).failure  # there is no table yet
    for number, names in enumerate([["a", "broken", "ghost", "a"], ["a", None], ["b", "A"], ["a", "c "], ["c "]], 2):
        registry(spark, place, names)
        result = watching.poll(number)
        assert bool(result.failure) == (None in names)
        assert [topic for topic, _ in result.failed_lookups] == ["broken"] * ("broken" in names)
    assert result.listed == (("c ", 1), ("c ", 2)) and result.new == ()
    everything = [("A", 5, 4), ("a", 0, 2), ("a", 1, 2), ("b", 0, 4), ("c ", 1, 5), ("c ", 2, 5)]
    assert found(spark, place) == everything

    # after a restart, and with the last poll tried again, nothing is emitted twice
    again = job(spark, place)
    registry(spark, place, ["a", "b", "c ", "A"])
    assert again.poll(6).new == () == again.poll(5).new and found(spark, place) == everything


def test_a_retried_poll_keeps_its_time(spark, place):
    registry(spark, place, ["a"])
    first = job(spark, place).poll(3)
    registry(spark, place, ["a", "b"])
    later = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert job(spark, place, lambda: later).poll(3).polled_at == first.polled_at
    times = {r.discovered_at for r in watch.discovered(spark, os.path.join(place, "found")).collect()}
    assert len(times) == 1 and found(spark, place) == [("a", 0, 3), ("a", 1, 3), ("b", 0, 3)]


def test_the_clock_drives_the_stream(spark, place):
    registry(spark, place, ["a"])
    for added in ("a", "b"):  # the second round restarts the stream from its checkpoint
        registry(spark, place, ["a", added])
        query = watch.start(spark, job(spark, place), os.path.join(place, "checkpoint"), "1 second")
        deadline = time.time() + 90
        while (added, 0) not in {f[:2] for f in found(spark, place)} and time.time() < deadline:
            time.sleep(0.5)
        query.stop()
    rows = found(spark, place)
    assert [r[:2] for r in rows] == [("a", 0), ("a", 1), ("b", 0)] and rows[2][2] > rows[0][2]


def test_failed_lookups_are_reported_and_others_go_on(spark):
    polls = [dt.datetime(2026, 2, 3, h, tzinfo=dt.timezone.utc) for h in range(3)]
    lookups = spark.createDataFrame([(p, t) for p in polls for t in ("a", "broken", "ghost")], "poll_ts timestamp, topic string")
    report = lookup.lookup_report(lookup.each_topic(broker())(lookups))
    rows = sorted((r.topic, r.outcome, r.n_partitions, r.n_new) for r in report.collect())
    assert rows == [("a", "found", 2, 0)] * 2 + [("a", "found", 2, 2)] + [("broken", "failed", 0, 0)] * 3 + [("ghost", "none", 0, 0)] * 3
