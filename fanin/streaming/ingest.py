"""Registry-driven streaming ingestion: micro-batches of polls.

The stream source is the partition metadata: every poll brings a snapshot of the
log end offset of each partition. A micro-batch holds the snapshots that arrived
since the last one (one poll when the job keeps up, many when it replays or catches
up). For its polls, in time order, the job

1. reads the registry afresh and, at each valid poll, discovers the listed
   (topic, partition) pairs not seen before; their start offset is the reading
   group's last valid commit, else the reset policy;
2. reads, for every discovered partition, the records between its read position
   and the running maximum of its end offset (a bounded range read: the archive
   here, or a broker with ``fanin.sources.kafka.range_options``), and assigns each
   to the poll that first made it readable;
3. sets aside records without a create time (quarantine) and records whose window
   ended at or before the watermark their poll was judged against (late);
4. advances per-partition progress and the watermark (the least progress over
   discovered partitions, never later than the poll time);
5. emits, once, the windows whose end a poll's watermark reached, with a report
   line each, and carries the open ones forward.

State lives in Parquet tables versioned by batch id: batch ``n`` reads version
``n - 1`` and overwrites version ``n`` and its own output folders, so a retried
batch or a restart from the stream checkpoint leaves the same rows. Spark keeps
the source position in the checkpoint. State tables hold one row per partition and
one per open window; records are never held in state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanin import schemas
from fanin.functions.columns import (
    MICROS_PER_SECOND,
    group_key,
    has_event_time,
    plus_micros,
    report_line,
    ts_from_micros,
    window_start,
)
from fanin.operators import discovery
from fanin.operators import progress as prog
from fanin.operators import records as rec
from fanin.operators import windows as win
from fanin.operators.discovery import DEFAULT_GROUP_ID, EARLIEST, LATEST
from fanin.operators.joins import bounded_broadcast, interval_lookup, latest_micros, materialize
from fanin.session import run_dir
from fanin.sources import kafka
from fanin.sources.streams import table_stream
from fanin.sources.tables import archive, table_path

log = logging.getLogger(__name__)

PARTITION_STATE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("log_hi", T.LongType()),
        T.StructField("discovered_at", T.TimestampType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("read_to", T.LongType()),
        T.StructField("n_read", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("max_event_ts", T.TimestampType()),
        T.StructField("last_poll", T.TimestampType()),
    ]
)

HELD_STATE = T.StructType(
    [
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("leader", T.IntegerType()),
        T.StructField("end_offset", T.LongType()),
    ]
)

PENDING_STATE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_records", T.LongType()),
    ]
)


class ArchiveRangeReader:
    """Reads offset ranges of partitions from an archived record log.

    ``ranges`` (topic, partition, lo, hi) has one row per partition, so it is
    broadcast and the log is filtered in place; a log stored partitioned by topic is
    pruned to the listed topics and their new offsets. Counting needs no payload, so none is read
    unless ``payload`` names its columns.
    """

    def __init__(self, records: Callable[[], DataFrame]):
        """``records`` returns a fresh read of the log, with the files that have arrived by then."""
        self.records = records

    def read(self, ranges: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
        r = bounded_broadcast(ranges.select("topic", "partition", "lo", "hi"))
        log_records = self.records().select(*schemas.STAMP_FIELDS, *payload).where(rec.range_filter(ranges))
        a, b = log_records.alias("_r"), r.alias("_g")
        cond = [
            F.col("_r.topic") == F.col("_g.topic"),
            F.col("_r.partition") == F.col("_g.partition"),
            F.col("_r.offset") >= F.col("_g.lo"),
            F.col("_r.offset") < F.col("_g.hi"),
        ]
        return rec.distinct_records(a.join(b, cond, "left_semi"))


class BrokerRangeReader:
    """Reads offset ranges of partitions from a live broker with Spark's Kafka source.

    The ranges (one row per partition) are brought to the driver to build the
    source's offset options, as that source requires; the records themselves are
    read by the executors. Needs Spark's Kafka connector on the classpath.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self.spark = spark
        self.bootstrap_servers = bootstrap_servers

    def read(self, ranges: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
        rows = ranges.select("topic", "partition", "lo", "hi").collect()
        if not rows:
            empty = self.spark.createDataFrame([], schemas.struct_of(schemas.RAW_RECORD_FIELDS))
            return empty.select(*schemas.STAMP_FIELDS, *payload)
        opts = kafka.range_options(self.bootstrap_servers, [(r.topic, r.partition, r.lo, r.hi) for r in rows])
        df = self.spark.read.format("kafka").options(**opts).load()
        return rec.distinct_records(df.select(*schemas.STAMP_FIELDS, *payload))


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one ingestion job: versioned state and per-batch outputs."""

    root: str

    def state(self, name: str, version: int) -> str:
        return f"{self.root}/state/{name}/v={version:012d}"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def batch_output(self, name: str, batch_id: int) -> str:
        return f"{self.output(name)}/batch={batch_id:012d}"


@dataclass(frozen=True)
class JudgedBatch:
    """What one micro-batch read.

    ``records`` has each record read, once, with the payload columns asked for, the poll it was read at
    (``batch_poll``) and whether it was ``late`` (null without a create time). With payload columns, it is computed when used.
    ``watermark`` is the event time reached, in microseconds: windows that end by then are closed.
    ``polls`` has the batch's polls in order (``poll_ts``, ``i`` from 0), ``descriptors`` the partitions discovered
    at them, and ``windows`` the windows they closed (``n_records``, ``closed_at``).
    """

    number: int
    records: DataFrame
    watermark: int | None
    polls: DataFrame
    descriptors: DataFrame
    windows: DataFrame


class BatchOutput(Protocol):
    """A further output of the ingestion job, fed with every batch.

    A batch may be written again after a failure, so ``write`` replaces what it wrote for that number before.
    """

    payload: Sequence[str]

    def write(self, batch: JudgedBatch) -> None: ...

    def skip(self, number: int) -> None:
        """A batch without a whole poll."""


class DynamicIngest:
    """``foreachBatch`` processor of the metadata stream; see the module docstring.

    ``registry`` and ``committed_offsets`` return a fresh read of their tables on every call.

    A poll's snapshots may come in several files and batches. Its rows are held back until
    both the metadata and the registry show a later poll, so a poll is always processed
    whole. ``flush`` processes what is held when no more polls will come. Polls up to ``complete_until``
    (microseconds) are known to have arrived as soon as one batch has them, as in a replay that takes all files at once.

    ``outputs`` receive each batch's records, such as ``record_groups.RecordGroups``.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: IngestLayout,
        registry: Callable[[], DataFrame],
        records: ArchiveRangeReader | BrokerRangeReader,
        committed_offsets: Callable[[], DataFrame] | None = None,
        group_id: str = DEFAULT_GROUP_ID,
        policy: str = LATEST,
        outputs: Sequence[BatchOutput] = (),
        complete_until: int | None = None,
    ):
        if policy not in (LATEST, EARLIEST):
            raise ValueError(f"policy must be {LATEST!r} or {EARLIEST!r}")
        self.outputs = outputs
        self.complete_until = complete_until
        self.spark = spark
        self.layout = layout
        self.registry = registry
        self.records = records
        # with the earliest policy every partition starts at 0, whatever was committed
        self.commits = None if policy == EARLIEST else committed_offsets
        self.group_id = group_id
        self.policy = policy
        self.last_batch = -1

    # state ------------------------------------------------------------------------
    def _read_state(self, name: str, schema: T.StructType, version: int) -> DataFrame:
        if version < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.layout.state(name, version))  # fails if it is missing

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def flush(self) -> None:
        """Process the polls still held, after the last batch of a bounded replay.

        The result is written as the next batch. If the stream goes on later, that batch replaces it.
        """
        if self.last_batch >= 0 and not self._read_state("held", HELD_STATE, self.last_batch).isEmpty():
            self.process(self.spark.createDataFrame([], HELD_STATE), self.last_batch + 1, final=True)

    # one batch of polls -----------------------------------------------------------
    def process(self, snapshots: DataFrame, batch_id: int, final: bool = False) -> None:
        self.last_batch = batch_id
        prev = self._read_state("partitions", PARTITION_STATE, batch_id - 1)
        pending_prev = self._read_state("pending", PENDING_STATE, batch_id - 1)
        last_done = latest_micros(prev, "last_poll") if batch_id else None
        snaps = snapshots.select(*HELD_STATE.fieldNames())
        snaps = snaps.unionByName(self._read_state("held", HELD_STATE, batch_id - 1))
        if last_done is not None:
            snaps = snaps.where(F.unix_micros("poll_ts") > F.lit(last_done))  # a poll is processed once
        snaps = materialize(snaps)
        whole = F.lit(True)
        if not final:
            newest = [latest_micros(snaps, "poll_ts"), latest_micros(self.registry(), "poll_ts")]
            whole = F.unix_micros("poll_ts") < F.lit(None if None in newest else min(newest))
            if self.complete_until is not None:
                whole = F.coalesce(whole, F.lit(False)) | (F.unix_micros("poll_ts") <= self.complete_until)
        self._write(snaps.where(~F.coalesce(whole, F.lit(False))), self.layout.state("held", batch_id))
        snaps = snaps.where(whole)
        polls = materialize(prog.indexed_polls(snaps))
        n_polls = polls.count()
        if n_polls == 0:
            self._carry(prev, pending_prev, batch_id)
            return
        listing = materialize(discovery.partition_listing(snaps))
        first_poll = polls.agg(F.min(F.unix_micros("poll_ts"))).first()[0]

        # 1. discovery at the batch's valid polls
        batch_polls = bounded_broadcast(polls.select("poll_ts"))
        registry = self.registry().join(batch_polls, "poll_ts", "left_semi")
        expanded = discovery.expand_listing(registry, listing)
        known = prev.where(F.col("discovered_at").isNotNull()).select("topic", "partition")
        found = discovery.new_descriptors(expanded).join(known, ["topic", "partition"], "left_anti")
        new = discovery.start_offsets(found, listing, self.commits and self.commits(), self.group_id, self.policy, listed=True)
        new = materialize(new)
        report = discovery.discovery_report(registry, snaps)
        self._write(report, self.layout.batch_output("discovery_report", batch_id))
        self._write(new, self.layout.batch_output("descriptors", batch_id))
        descriptors = prev.where(F.col("discovered_at").isNotNull()).select(
            "topic", "partition", "discovered_at", "start_offset"
        ).unionByName(new.select("topic", "partition", "discovered_at", "start_offset"))
        descriptors = materialize(descriptors)

        # 2. offsets readable at each poll, continuing the running maximum of end offsets
        before_first = prev.where(F.col("log_hi").isNotNull()).select(
            "topic",
            "partition",
            F.col("last_poll").alias("poll_ts"),
            F.col("log_hi").alias("end_offset"),
        )
        intervals = prog.arrival_intervals(listing.select(*before_first.columns).unionByName(before_first))
        intervals = intervals.where(F.col("first_poll") > ts_from_micros(last_done) if last_done else F.lit(True))
        ends = listing.groupBy("topic", "partition").agg(F.max("end_offset").alias("_batch_hi"))
        state = (
            prev.join(ends, ["topic", "partition"], "full_outer")
            .join(new.select("topic", "partition", "discovered_at", "start_offset"), ["topic", "partition"], "left")
            .select(
                "topic",
                "partition",
                F.greatest(prev["log_hi"], F.col("_batch_hi")).alias("log_hi"),
                F.coalesce(prev["discovered_at"], new["discovered_at"]).alias("discovered_at"),
                F.coalesce(prev["start_offset"], new["start_offset"]).alias("start_offset"),
                "read_to",
                "n_read",
                "last_offset",
                "max_event_ts",
            )
        )
        state = materialize(state)
        ranges = state.where(F.col("discovered_at").isNotNull()).select(
            "topic",
            "partition",
            "discovered_at",
            F.coalesce("read_to", "start_offset").alias("lo"),
            F.col("log_hi").alias("hi"),
        ).where(F.col("hi") > F.col("lo"))
        payload = list(dict.fromkeys(c for output in self.outputs for c in output.payload))
        read = self.records.read(ranges, payload).join(
            bounded_broadcast(descriptors.select("topic", "partition", "discovered_at")), ["topic", "partition"]
        )
        # records that reached the archive after their poll was processed count for this batch's first poll;
        # records readable before this batch (a backlog below a new partition's end) are read
        # at its discovery; the rest at the poll that made them readable
        read = interval_lookup(
            read, F.col("offset"), intervals, keys=["topic", "partition"], payload=["first_poll"], how="left"
        ).withColumn("batch_poll", F.greatest("discovered_at", "first_poll", ts_from_micros(first_poll))).drop("first_poll")
        with_payload, read = read, materialize(read.drop(*payload))
        if not payload:
            with_payload = read

        # 3-4. watermark at each poll of the batch, quarantine and lateness
        processed = read.where(has_event_time())
        carried = prev.where(F.col("discovered_at").isNotNull())
        wm = materialize(prog.watermark_series(descriptors, polls, processed, carried))
        judged = prog.judge(processed, wm)
        self._write(rec.rejected(read, keep=("batch_poll",)), self.layout.batch_output("quarantine", batch_id))
        self._write(
            judged.where("late").select(
                "topic", "partition", "offset", F.col("timestamp").alias("event_ts"), "batch_poll", "watermark"
            ),
            self.layout.batch_output("late", batch_id),
        )

        # 5. windows: add on-time counts, emit each closed window once, carry the rest
        counts = (
            judged.where(~F.col("late"))
            .groupBy("topic", "partition", window_start("timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
        windows = (
            pending_prev.unionByName(counts)
            .groupBy("topic", "partition", "window_start")
            .agg(F.sum("n_records").cast("long").alias("n_records"))
            .withColumn("window_end", plus_micros("window_start", MICROS_PER_SECOND))
        )
        windows = interval_lookup(
            windows,
            F.unix_micros("window_end") - 1,
            prog.closing_intervals(wm),
            payload=["closed_at"],
            how="left",
        )
        windows = materialize(windows)
        emitted = windows.where(F.col("closed_at").isNotNull()).select(
            group_key().alias("group_key"),
            "window_start",
            "window_end",
            "n_records",
            report_line(group_key(), "n_records").alias("line"),
            "closed_at",
        )
        self._write(emitted, self.layout.batch_output("windows", batch_id))
        emitted = self.spark.read.schema(emitted.schema).parquet(self.layout.batch_output("windows", batch_id))
        win.log_report(emitted, self.layout.batch_output("log", batch_id))
        self._write(
            windows.where(F.col("closed_at").isNull()).select(*PENDING_STATE.fieldNames()),
            self.layout.state("pending", batch_id),
        )

        # progress carried to the next batch
        per = read.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("offset").alias("_last"),
            F.max(F.when(has_event_time(), F.col("timestamp"))).alias("_max_ts"),
        )
        if self.outputs:
            reached = latest_micros(wm, "watermark_after")
            judged = prog.judge(with_payload, wm).withColumn("late", F.when(has_event_time(), F.col("late")))
            for output in self.outputs:
                output.write(JudgedBatch(batch_id, judged, reached, polls, new, emitted))

        last_poll = latest_micros(polls, "poll_ts")
        nxt = state.join(per, ["topic", "partition"], "left").select(
            "topic",
            "partition",
            "log_hi",
            "discovered_at",
            "start_offset",
            F.when(F.col("discovered_at").isNotNull(), F.greatest("read_to", "start_offset", F.col("_last") + 1)).alias(
                "read_to"
            ),
            (F.coalesce("n_read", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("n_read"),
            F.greatest("last_offset", "_last").alias("last_offset"),
            F.greatest("max_event_ts", "_max_ts").alias("max_event_ts"),
            ts_from_micros(last_poll).alias("last_poll"),
        )
        self._write(nxt, self.layout.state("partitions", batch_id))
        log.info("batch %d: %d polls processed up to %s", batch_id, n_polls, last_poll)

    def _carry(self, prev: DataFrame, pending: DataFrame, batch_id: int) -> None:
        """A batch with no new poll: state passes on unchanged."""
        self._write(prev, self.layout.state("partitions", batch_id))
        self._write(pending, self.layout.state("pending", batch_id))
        for output in self.outputs:
            output.skip(batch_id)


def start(
    spark: SparkSession,
    snapshots: DataFrame,
    job: DynamicIngest,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "5 seconds",
):
    """Start the stream of metadata snapshots through ``job``; one poll per ``interval``."""
    writer = snapshots.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def emitted_windows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The windows table written so far: each closed window once."""
    schema = T.StructType(
        [
            T.StructField("group_key", T.StringType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("n_records", T.LongType()),
            T.StructField("line", T.StringType()),
            T.StructField("closed_at", T.TimestampType()),
        ]
    )
    try:
        return spark.read.schema(schema).parquet(layout.output("windows"))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def replay(spark: SparkSession, root: str, layout: IngestLayout, outputs: Sequence[BatchOutput] = ()) -> None:
    """Run the ingestion stream over the archive of ``root`` to its end.

    The metadata snapshots are the stream; with ``availableNow`` the job takes what is
    there, in as many micro-batches as Spark makes of it, and stops.
    """
    tables = archive(spark, root)
    job = DynamicIngest(
        spark,
        layout,
        registry=lambda: archive(spark, root).registry(),
        records=ArchiveRangeReader(tables.raw_records),
        committed_offsets=tables.committed_offsets,
        outputs=outputs,
        complete_until=latest_micros(tables.partition_meta(), "poll_ts"),
    )
    snapshots = table_stream(spark, table_path(root, "partition_meta"))
    start(spark, snapshots, job, f"{layout.root}/checkpoint", available_now=True).awaitTermination()
    job.flush()


def dynamic_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The windows that the ingestion stream emits over the archive of ``root``."""
    layout = IngestLayout(run_dir(spark, "dynamic-topic-ingest"))
    replay(spark, root, layout)
    return emitted_windows(spark, layout).select("group_key", "window_start", "window_end", "n_records")


def run_ingest(
    spark: SparkSession,
    registry_table: str,
    snapshots: str,
    state_dir: str,
    bootstrap_servers: str | None = None,
    archive_dir: str | None = None,
    committed_offsets: str | None = None,
    group_id: str = DEFAULT_GROUP_ID,
    policy: str = LATEST,
    interval: str = "5 seconds",
):
    """Start the ingestion stream; returns the running query.

    ``registry_table`` is a catalog table name or a Parquet path, read afresh at every
    batch. ``snapshots`` is the folder receiving partition metadata snapshots.
    Records come from the broker at ``bootstrap_servers`` or, for a replay, from the
    archive folder ``archive_dir``. State, outputs and the stream checkpoint go under
    ``state_dir``, which must be shared by the cluster.
    """
    if (bootstrap_servers is None) == (archive_dir is None):
        raise ValueError("give exactly one of bootstrap_servers and archive_dir")

    def registry() -> DataFrame:
        if "/" in registry_table:
            return spark.read.parquet(registry_table).select("poll_ts", "topic_name")
        return spark.read.table(registry_table).select("poll_ts", "topic_name")

    if archive_dir is not None:
        records = ArchiveRangeReader(archive(spark, archive_dir).raw_records)
    else:
        records = BrokerRangeReader(spark, bootstrap_servers)
    commits = (lambda: spark.read.parquet(committed_offsets)) if committed_offsets else None
    job = DynamicIngest(
        spark, IngestLayout(f"{state_dir}/job"), registry, records, commits, group_id=group_id, policy=policy
    )
    return start(spark, table_stream(spark, snapshots), job, f"{state_dir}/checkpoint", interval=interval)
