"""Tumbling event-time windows and per-(topic-partition, window) groups and counts.

Grouping is on (topic, partition, window_start); the string key ``topic_partition``
is computed after aggregation (it is a one-to-one function of topic and partition),
so the shuffle carries compact keys. Counting never goes through the grouped
records: ``count`` aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanin.functions.columns import (
    MICROS_PER_SECOND,
    decode_utf8,
    group_key,
    plus_micros,
    report_line,
    window_start,
)


def tumbling_windows(events: DataFrame, ts: str = "event_ts", size_micros: int = MICROS_PER_SECOND) -> DataFrame:
    """Add the epoch-aligned, half-open window [window_start, window_end) holding ``ts``."""
    return events.withColumn("window_start", window_start(ts, size_micros)).withColumn(
        "window_end", plus_micros("window_start", size_micros)
    )


def count_windows(
    events: DataFrame, ts: str = "event_ts", size_micros: int = MICROS_PER_SECOND, distinct_offsets: bool = True
) -> DataFrame:
    """(group_key, window_start, window_end, n_records) per non-empty window.

    With ``distinct_offsets`` each (topic, partition, offset) counts once even when the
    input holds copies: copies are equal, so they fall into the same window and one
    shuffle on the window key both removes them and counts.
    """
    w = events.select("topic", "partition", "offset", window_start(ts, size_micros).alias("window_start"))
    n = F.count_distinct("offset") if distinct_offsets else F.count(F.lit(1))
    counts = w.groupBy("topic", "partition", "window_start").agg(n.alias("n_records"))
    return counts.select(
        group_key().alias("group_key"),
        "window_start",
        plus_micros("window_start", size_micros).alias("window_end"),
        F.col("n_records").cast("long").alias("n_records"),
    )


def window_groups(events: DataFrame, ts: str = "event_ts", size_micros: int = MICROS_PER_SECOND) -> DataFrame:
    """Whole records per (group_key, window), as (offset, key, value, event_ts) in offset order.

    A group holds one partition's records of one window, so its size is bounded by
    the partition's throughput over the window length. Copies of a record are equal,
    so they lie side by side once sorted, and all but the first are dropped: one shuffle
    both groups and deduplicates, in time near-linear in the group's size.
    """
    rec = F.struct(
        F.col("offset"),
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col(ts).alias("event_ts"),
    )
    g = (
        events.withColumn("window_start", window_start(ts, size_micros))
        .groupBy("topic", "partition", "window_start")
        .agg(F.sort_array(F.collect_list(rec)).alias("records"))
    )
    first_of_offset = lambda r, i: ~r["offset"].eqNullSafe(F.get("records", i - 1)["offset"])
    return g.select(
        group_key().alias("group_key"),
        "window_start",
        plus_micros("window_start", size_micros).alias("window_end"),
        F.filter("records", first_of_offset).alias("records"),
    )


def group_report(windows: DataFrame) -> DataFrame:
    """Each emitted window unchanged, plus its report line ('Entry with key K has N elements.')."""
    return windows.select(
        "group_key",
        "window_start",
        "window_end",
        "n_records",
        report_line("group_key", "n_records").alias("line"),
    )


def log_report(windows: DataFrame, folder: str) -> None:
    """Write the report lines of emitted windows to a log of text files, one line for each window."""
    windows.select("line").write.mode("overwrite").text(folder)
