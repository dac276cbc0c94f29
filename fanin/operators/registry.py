"""The topic registry: reading it, validating each poll, capping it, and diffing polls.

A registry snapshot is the set of rows read at one poll (``poll_ts``). A poll is
*valid* when none of its rows has a null ``topic_name``; a null name makes the whole
read fail, so an invalid poll discovers nothing. Names are kept exactly as stored:
no trimming, no case folding; the empty string is a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanin.operators.joins import order_index
from fanin.sources.tables import SchemaError

DEFAULT_REGISTRY_LIMIT = 10_000


def registry_scan(registry: DataFrame) -> DataFrame:
    """(poll_ts, topic_name) of every registry row, repeats and nulls kept."""
    if "topic_name" not in registry.columns:
        raise SchemaError("registry: no topic_name column")
    return registry.select("poll_ts", "topic_name")


def poll_status(registry: DataFrame) -> DataFrame:
    """One row per poll present in the registry: row and null-name counts, and validity."""
    return registry.groupBy("poll_ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("topic_name").isNull()).alias("n_null_names"),
    ).withColumn("valid", F.col("n_null_names") == 0)


def valid_polls(registry: DataFrame) -> DataFrame:
    """The poll times whose registry read succeeded (no null topic_name)."""
    return poll_status(registry).where("valid").select("poll_ts")


def failed_polls(registry: DataFrame) -> DataFrame:
    """The polls whose registry read fails, with the reason; to be logged or stored."""
    return poll_status(registry).where(~F.col("valid")).select(
        "poll_ts",
        "n_rows",
        "n_null_names",
        F.lit("null topic_name").alias("reason"),
    )


def registry_topics(registry: DataFrame) -> DataFrame:
    """Rows of valid polls only; a poll holding a null name yields nothing."""
    scan = registry_scan(registry)
    return scan.join(valid_polls(scan), "poll_ts", "left_semi")


def registry_limit(registry: DataFrame, n: int = DEFAULT_REGISTRY_LIMIT) -> DataFrame:
    """At most ``n`` rows per poll, repeats counted; the first ``n`` by name for repeatability.

    ``row_number() <= n`` lets Spark cut each poll to ``n`` rows before the shuffle.
    """
    scan = registry_scan(registry)
    w = Window.partitionBy("poll_ts").orderBy(F.col("topic_name").asc_nulls_first())
    return scan.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def registry_diff(registry: DataFrame) -> DataFrame:
    """Names added or removed between consecutive valid polls (distinct names per poll)."""
    names = registry_topics(registry).select("poll_ts", "topic_name").distinct()
    polls = order_index(valid_polls(registry), "poll_ts", "i")
    indexed = names.join(polls, "poll_ts")
    prev = indexed.select(
        (F.col("i") + 1).alias("i"), F.col("topic_name")
    )  # the earlier poll's names, moved to the later poll's index
    added = indexed.join(prev, ["i", "topic_name"], "left_anti").where(F.col("i") > 0)
    removed = prev.join(indexed, ["i", "topic_name"], "left_anti").join(polls, "i")
    return added.select("poll_ts", "topic_name", F.lit("added").alias("change")).unionByName(
        removed.select("poll_ts", "topic_name", F.lit("removed").alias("change"))
    )
