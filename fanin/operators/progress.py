"""Event-time progress of an ingestion job, replayed poll by poll.

Batches: a record is read by the micro-batch of the first poll whose end offset for
its partition exceeds its offset, but never before its partition was discovered.

Watermark: each discovered partition's progress is the later of its discovery time
and the largest event time it has delivered; the watermark is the least progress
over discovered partitions, never later than the poll time. The slowest partition
therefore holds everyone back (unlike Spark's own watermark, which follows the
fastest input). ``before`` values count batches strictly before a poll (what a
batch is judged against), ``after`` values include the poll's own batch.

A record is late when its window ended at or before the watermark its batch was
judged against. A window closes at the first poll whose ``after`` watermark
reaches its end.

Per-record work is done with broadcast joins against metadata-sized tables (the
offset intervals of each partition, the watermark series). The watermark follows from
the moments at which progress moves. Only jobs that ask for every partition's progress at every poll
build the grid of partitions and polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanin.functions.columns import plus_micros, window_start
from fanin.operators.joins import bounded_broadcast, interval_lookup, materialize, order_index

# Span of one sort over a partition's poll history (a day): bounds the rows one window task holds.
HISTORY_CHUNK_MICROS = 24 * 3600 * 1_000_000
# Polls that one task sorts when the watermark is carried from poll to poll.
POLLS_PER_SLICE = 100_000


def arrival_intervals(listing: DataFrame, chunk_micros: int = HISTORY_CHUNK_MICROS) -> DataFrame:
    """Per (topic, partition): offset ranges ``[lo, hi)`` first made readable at ``first_poll``.

    The running maximum of the end offset over polls gives, for any offset, the first
    poll whose end offset exceeds it (an end offset that goes back never un-reads
    records). ``lo`` is null for a partition's first range.

    The running maximum is taken per (partition, day) and raised by the largest end
    offset of the days before, from a table of one row per (partition, day), so one
    window task sorts one day of one partition's polls however long the history.
    """
    snaps = listing.select(
        "topic",
        "partition",
        "poll_ts",
        "end_offset",
        F.floor(F.unix_micros("poll_ts") / F.lit(chunk_micros)).alias("_chunk"),
    )
    per_day = snaps.groupBy("topic", "partition", "_chunk").agg(F.max("end_offset").alias("_day_max"))
    before = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("topic", "partition", "_chunk", F.max("_day_max").over(before).alias("_in"))
    w = Window.partitionBy("topic", "partition", "_chunk").orderBy("poll_ts")
    run = snaps.join(carried, ["topic", "partition", "_chunk"]).withColumn(
        "hi",
        F.greatest(
            F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.col("_in")
        ),
    )
    run = run.withColumn("lo", F.coalesce(F.lag("hi").over(w), F.col("_in")))
    return run.where(F.col("lo").isNull() | (F.col("hi") > F.col("lo"))).select(
        "topic", "partition", "lo", "hi", F.col("poll_ts").alias("first_poll")
    )


def arrival_batches(admitted: DataFrame, listing: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``batch_poll`` to admitted records (which carry ``discovered_at``).

    With ``how="inner"`` records beyond the last poll's end offset are dropped; with
    ``how="left"`` they stay with a null ``batch_poll``.
    """
    found = interval_lookup(
        admitted,
        F.col("offset"),
        arrival_intervals(listing),
        keys=["topic", "partition"],
        payload=["first_poll"],
        how=how,
    )
    return found.withColumn(
        "batch_poll",
        F.when(F.col("first_poll").isNotNull(), F.greatest("discovered_at", "first_poll")),
    ).drop("first_poll")


def indexed_polls(polls: DataFrame) -> DataFrame:
    """Distinct poll times with their 0-based position ``i`` in time order."""
    return order_index(polls.select("poll_ts").distinct(), "poll_ts", "i")


def poll_grid(descriptors: DataFrame, polls_i: DataFrame) -> DataFrame:
    """One row per (descriptor, poll at or after its discovery): the progress state table."""
    n_polls = polls_i.count()  # polls are numbered 0 .. n - 1
    last = n_polls - 1 if n_polls else None
    if last is None:
        return descriptors.select("topic", "partition", "discovered_at").withColumn(
            "poll_ts", F.col("discovered_at")
        ).withColumn("i", F.lit(0).cast("long")).where(F.lit(False))
    start = polls_i.select(F.col("poll_ts").alias("discovered_at"), F.col("i").alias("_i0"))
    spans = descriptors.select("topic", "partition", "discovered_at").join(bounded_broadcast(start), "discovered_at")
    cells = spans.select(
        "topic",
        "partition",
        "discovered_at",
        F.explode(F.sequence(F.col("_i0"), F.lit(last).cast("long"))).alias("i"),
    )
    return cells.join(bounded_broadcast(polls_i), "i")


def progress_grid(grid: DataFrame, processed: DataFrame) -> DataFrame:
    """Add ``progress_before`` and ``progress_after`` to each grid cell.

    ``processed`` holds records with a batch poll and a valid event time; they are
    reduced to one maximum per (partition, batch) before meeting the grid. A maximum
    ignores copies, so they need not be deduplicated.
    """
    per_batch = processed.groupBy("topic", "partition", F.col("batch_poll").alias("poll_ts")).agg(
        F.max("timestamp").alias("_batch_max")
    )
    g = grid.join(per_batch, ["topic", "partition", "poll_ts"], "left")
    w = Window.partitionBy("topic", "partition").orderBy("i")
    upto = F.max("_batch_max").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("_batch_max").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return g.select(
        "topic",
        "partition",
        "discovered_at",
        "poll_ts",
        "i",
        F.greatest("discovered_at", before).alias("progress_before"),
        F.greatest("discovered_at", upto).alias("progress_after"),
    )


def watermark_series(
    descriptors: DataFrame, polls_i: DataFrame, processed: DataFrame, carried: DataFrame | None = None
) -> DataFrame:
    """Per poll from the first discovery on: ``watermark`` (judges the poll's batch) and ``watermark_after`` (after it).

    ``processed`` is as in ``progress_grid``; ``carried`` (topic, partition, max_event_ts) is progress made before
    the first of the polls. Only the polls at which a partition's progress can move are looked at, not every partition at every poll. Progress never falls, and a
    partition starts at its discovery time. So the least progress after a poll is the least value that
    some partition held until that poll or a later one: a value reached later is never the smaller one, and that
    of a partition not yet discovered exceeds the poll time, which caps the watermark anyway.
    """
    n_polls = polls_i.count()
    own = descriptors.select("topic", "partition", "discovered_at")
    if carried is not None:
        before = carried.select("topic", "partition", F.col("max_event_ts").alias("_carried"))
        own = own.join(before, ["topic", "partition"], "left")
        own = own.select("topic", "partition", F.greatest("discovered_at", "_carried").alias("_from"))
    else:
        own = own.withColumnRenamed("discovered_at", "_from")
    per_batch = processed.groupBy("topic", "partition", F.col("batch_poll").alias("poll_ts")).agg(
        F.max("timestamp").alias("_value")
    )
    moves = per_batch.join(bounded_broadcast(polls_i), "poll_ts").select("topic", "partition", "i", "_value")
    # Each partition's starting value counts as reached before the first poll, and its last one is held to the end.
    start = own.select("topic", "partition", F.lit(-1).cast("long").alias("i"), F.col("_from").alias("_value"))
    by_partition = Window.partitionBy("topic", "partition").orderBy("i")
    until = F.coalesce(F.lead("i").over(by_partition) - 1, F.lit(n_polls - 1).cast("long"))
    reached = F.max("_value").over(by_partition.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = start.unionByName(moves).select(until.alias("i"), reached.alias("_value"))
    held = materialize(held.groupBy("i").agg(F.min("_value").alias("_value")))  # the one pass over the records

    # The least value held until poll i or later, over slices of the polls so that no task sorts them all.
    every = polls_i.select("i").unionByName(polls_i.where("i = 0").select((F.col("i") - 1).alias("i")))
    sliced = every.join(held, "i", "left").withColumn("_slice", F.floor(F.col("i") / POLLS_PER_SLICE))
    onwards = Window.partitionBy("_slice").orderBy("i").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after_slice = Window.orderBy("_slice").rowsBetween(1, Window.unboundedFollowing)
    later = sliced.groupBy("_slice").agg(F.min("_value").alias("_least"))
    later = later.select("_slice", F.min("_least").over(after_slice).alias("_later"))
    least = sliced.withColumn("_own", F.min("_value").over(onwards)).join(F.broadcast(later), "_slice")
    least = materialize(least.select("i", F.least("_own", "_later").alias("_least")))

    previous = least.select((F.col("i") + 1).alias("i"), F.col("_least").alias("_before"))
    series = polls_i.join(least, "i").join(previous, "i")
    first = descriptors.agg(F.min(F.unix_micros("discovered_at"))).first()[0]
    return series.where(F.unix_micros("poll_ts") >= F.lit(first).cast("long")).select(
        "poll_ts",
        "i",
        F.least("poll_ts", "_before").alias("watermark"),
        F.least("poll_ts", "_least").alias("watermark_after"),
    )


def judge(processed: DataFrame, wm: DataFrame) -> DataFrame:
    """Add ``watermark`` (at the record's batch) and ``late`` to processed records."""
    series = bounded_broadcast(wm.select(F.col("poll_ts").alias("batch_poll"), "watermark"))
    j = processed.join(series, "batch_poll", "left")
    end = plus_micros(window_start("timestamp"), 1_000_000)
    return j.withColumn("late", F.coalesce(end <= F.col("watermark"), F.lit(False)))


def closing_intervals(wm: DataFrame) -> DataFrame:
    """Window-end ranges closed at each poll: ends in (W+ before, W+ at the poll], in microseconds.

    Stated as half-open ``[lo, hi)`` on ``window_end - 1 µs``; the first poll's range is
    unbounded below.
    """
    cur = wm.select("i", "poll_ts", F.unix_micros("watermark_after").alias("_w"))
    prev = cur.select((F.col("i") + 1).alias("i"), F.col("_w").alias("_pw"))
    j = cur.join(prev, "i", "left")
    return j.where(F.col("_pw").isNull() | (F.col("_w") > F.col("_pw"))).select(
        F.col("_pw").alias("lo"), F.col("_w").alias("hi"), F.col("poll_ts").alias("closed_at")
    )
