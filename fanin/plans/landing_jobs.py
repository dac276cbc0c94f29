"""Landing decoded records in a table by topic and day.

A run lands what earlier runs haven't: the records of new log files, and those of all files for partitions
discovered since. What it read and discovered is noted beside the table once its rows are written. If a run
fails before that, the next one reads the same files again and leaves out the rows that already arrived. So
any split of the log into runs, and any retry, leaves the same rows.

``TypedLanding`` lands payloads as typed columns instead of text, in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin import schemas
from fanin.functions.columns import decode_utf8, has_event_time, utc_date
from fanin.functions.payloads import PayloadFormat, json_fields
from fanin.operators import records as rec
from fanin.operators.joins import materialize
from fanin.plans.context import Replay
from fanin.plans.oracle_views import REPLAY_CTES, with_ctes
from fanin.session import run_dir

# Landed rows without their texts, for which DuckDB has no replacing UTF-8 decoder.
LANDED_SQL = with_ctes(
    REPLAY_CTES,
    body="""
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date, "partition", "offset", "timestamp" AS event_ts,
       key IS NULL AS no_key, value IS NULL AS no_value
FROM counted
""",
)

# A payload fits if it is one JSON object in UTF-8 whose fields have the right types. DuckDB reads whole
# numbers beyond 64 bits as doubles.
TYPED_TOPIC_RECORDS_SQL = with_ctes(
    REPLAY_CTES,
    """texts AS (
  SELECT topic, "partition", "offset", "timestamp" AS event_ts, value IS NULL AS deleted, TRY(decode(value)) AS body
  FROM counted
  WHERE topic IN ('payments.events', 'billing.invoices', 'fraud.scores', 'ledger.entries', 'loyalty.points', 'tax.calculations')
),
objects AS (
  SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS body FROM texts
)""",
    body="""
SELECT topic, "partition", "offset", event_ts, body->>'payment_id' AS payment_id, CAST(body->>'amount' AS DOUBLE) AS amount,
       body->>'currency' AS currency, body->>'method' AS method, body->>'result' AS result, CAST(body->>'ts' AS BIGINT) AS ts
FROM objects
WHERE deleted OR (json_type(body) = 'OBJECT'
  AND coalesce(json_type(body, 'payment_id'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(body, 'currency'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(body, 'method'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(body, 'result'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(body, 'amount'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
  AND coalesce(json_type(body, 'ts'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL'))
""",
)

# The topics around payments share one payload, with these fields.
PAYMENT_TOPICS = ("payments.events", "billing.invoices", "fraud.scores", "ledger.entries", "loyalty.points", "tax.calculations")
PAYMENT_FIELDS = {"payment_id": "string", "amount": "double", "currency": "string", "method": "string", "result": "string", "ts": "bigint"}

LANDED = (
    "partition int, offset long, event_ts timestamp, key_text string, value_text string, "
    "headers array<struct<key: string, value: binary>>, topic string, event_date date"
)
QUARANTINED = "partition int, offset long, timestamp timestamp, timestampType int, reason string, key binary, value binary, topic string"
# Rows in a file of the table, about: a topic's day with more of them is written by several tasks.
FILE_ROWS = 1_000_000
# Spark writes a file's scheme with one slash in one place and three in another.
SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:/*"


class Landing:
    """The table in ``folder``, its quarantine, and the notes on what was landed. The folder must be shared by the cluster."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException:  # nothing was written yet
            return self.spark.createDataFrame([], schema)

    def landed(self) -> DataFrame:
        """One row per landed record."""
        columns = ["topic", "event_date", "partition", "offset", "event_ts", "key_text", "value_text", "headers"]
        return self._read("records", LANDED).select(columns)

    def quarantined(self) -> DataFrame:
        """Admitted records without a usable create time, with their original bytes."""
        return self._read("quarantine", QUARANTINED)

    def _wanted(self, descriptors: DataFrame) -> DataFrame:
        """The partitions to land."""
        return descriptors

    def run(self, replay: Replay) -> None:
        """Land what the log of ``replay`` holds and the table doesn't."""
        files = sorted({re.sub(SCHEME, "", f) for f in replay.tables.read("topic_records").inputFiles()})
        known = {r.file for r in self._read("files", "file string").collect()}
        ready = self._read("descriptors", "topic string, partition int")
        added = [f for f in files if f not in known]
        wanted = self._wanted(replay.descriptors)
        fresh = materialize(wanted.join(ready, schemas.TOPIC_PARTITION, "left_anti"))

        log = replay.tables.raw_records(with_headers=True)
        if "headers" not in log.columns:
            log = log.withColumn("headers", F.lit(None).cast(schemas.HEADERS_TYPE))
        is_new = F.regexp_replace("_metadata.file_path", SCHEME, "").isin(added)  # Spark then opens no other file
        from_new_files = log.where(is_new) if known else log
        rows = rec.admit(from_new_files, wanted)
        if known and not fresh.isEmpty():
            rows = rows.unionByName(rec.admit(log.where(~is_new), fresh))
        if added or not fresh.isEmpty():
            self._land(rows)
            self._reject(rows)
        fresh.select(*schemas.TOPIC_PARTITION).write.mode("append").parquet(f"{self.folder}/descriptors")
        self.spark.createDataFrame([(f,) for f in added], "file string").write.mode("append").parquet(f"{self.folder}/files")

    def _new(self, rows: DataFrame, name: str, schema: str, stretch: tuple[str, ...]) -> DataFrame:
        """Rows that the table ``name`` lacks. Of the table, only ids are read, and only in the folders that the rows touch."""
        there = self._read(name, schema)
        if there.isEmpty():
            return rows
        touched = [r[0] for r in rows.select(stretch[-1]).distinct().collect()]
        return rows.join(there.where(F.col(stretch[-1]).isin(touched)).select(*stretch, *schemas.RECORD_ID[1:]), [*stretch, *schemas.RECORD_ID[1:]], "left_anti")

    def _gathered(self, rows: DataFrame, new: DataFrame) -> DataFrame:
        """The rows ``new`` of ``rows``, each record once and those of a file together, in a single shuffle."""
        days = rows.groupBy("topic", "event_date").agg(F.ceil(F.count("*") / FILE_ROWS).alias("files"))
        spread = new.join(days, ["topic", "event_date"]).withColumn("file", F.pmod(F.xxhash64("partition", "offset"), F.col("files")))
        return spread.repartition("topic", "event_date", "file").dropDuplicates(["topic", "event_date", "file", "partition", "offset"])

    def _land(self, rows: DataFrame) -> None:
        rows = rows.where(has_event_time()).withColumn("event_date", utc_date("timestamp"))
        new = self._new(rows, "records", LANDED, ("topic", "event_date"))
        decoded = self._gathered(rows, new).select(
            "partition",
            "offset",
            F.col("timestamp").alias("event_ts"),
            decode_utf8("key").alias("key_text"),
            decode_utf8("value").alias("value_text"),
            "headers",
            "topic",
            "event_date",
        )
        decoded.write.partitionBy("topic", "event_date").mode("append").parquet(f"{self.folder}/records")

    def _reject(self, rows: DataFrame) -> None:
        rejects = rec.rejected(rows, keep=("key", "value"))
        new = rec.distinct_records(self._new(rejects, "quarantine", QUARANTINED, ("topic",)))
        new.write.partitionBy("topic").mode("append").parquet(f"{self.folder}/quarantine")


class TypedLanding(Landing):
    """Lands the payloads of ``topics`` as the columns of a payload format, and sets aside those that don't fit it.

    A deletion marker gives a row with null columns. Topics with another format take a folder of their own; a
    topic added to a folder later is landed from the start of its log.
    """

    def __init__(self, spark: SparkSession, folder: str, topics: Sequence[str], payload: PayloadFormat):
        super().__init__(spark, folder)
        self.topics = list(topics)
        self.payload = payload
        value = spark.createDataFrame([], "value binary").select(payload(F.col("value")).alias("payload"))
        fields = value.schema["payload"].dataType.simpleString()
        self.schema = f"partition int, offset long, event_ts timestamp, payload {fields}, value binary, fits boolean, topic string, event_date date"

    def landed(self) -> DataFrame:
        """One row per deletion marker and per record whose payload fits."""
        return self._read("typed", self.schema).where("fits").select("topic", "partition", "offset", "event_ts", "payload.*")

    def misfits(self) -> DataFrame:
        """Records whose payload doesn't fit, with its original bytes."""
        return self._read("typed", self.schema).where("NOT fits").select("topic", "partition", "offset", "event_ts", "value")

    def _wanted(self, descriptors: DataFrame) -> DataFrame:
        return descriptors.where(F.col("topic").isin(self.topics))

    def _land(self, rows: DataFrame) -> None:
        rows = rows.where(has_event_time()).withColumn("event_date", utc_date("timestamp"))
        new = self._new(rows, "typed", self.schema, ("topic", "event_date"))
        typed = self._gathered(rows, new).withColumn("payload", self.payload(F.col("value")))
        typed = typed.withColumn("fits", F.col("value").isNull() | F.col("payload").isNotNull())
        # Both kinds of rows are written at once, so that each payload is read once.
        typed = typed.select(
            "partition",
            "offset",
            F.col("timestamp").alias("event_ts"),
            "payload",
            F.when(~F.col("fits"), F.col("value")).alias("value"),
            "fits",
            "topic",
            "event_date",
        )
        typed.write.partitionBy("fits", "topic", "event_date").mode("append").parquet(f"{self.folder}/typed")


def land_topic_records(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The records of every discovered topic as decoded rows, late ones included.

    ``folder`` holds the table; by default each call starts a new one. Called again with the same
    folder after the log has grown, it adds only what is new.
    """
    landing = Landing(spark, folder or run_dir(spark, "landed-records"))
    landing.run(Replay(spark, root))
    return landing.landed()


def typed_topic_records(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    topics: Sequence[str] = PAYMENT_TOPICS,
    payload: PayloadFormat | None = None,
) -> DataFrame:
    """The records of ``topics`` with their payloads as typed columns, those around payments by default.

    ``folder`` is as in ``land_topic_records``. ``TypedLanding.misfits`` returns the payloads set aside.
    """
    landing = TypedLanding(spark, folder or run_dir(spark, "typed-records"), topics, payload or json_fields(PAYMENT_FIELDS))
    landing.run(Replay(spark, root))
    return landing.landed()
