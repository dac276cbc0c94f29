"""Schemas of the inputs the engine reads and of the tables it writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The record schema of Spark's Kafka source; an archived log uses the same columns,
# so a live topic and a replay go through the same operators.
RAW_RECORD_FIELDS: dict[str, T.DataType] = {
    "key": T.BinaryType(),
    "value": T.BinaryType(),
    "topic": T.StringType(),
    "partition": T.IntegerType(),
    "offset": T.LongType(),
    "timestamp": T.TimestampType(),
    "timestampType": T.IntegerType(),
}

# What counting and judging records needs: all but the payload.
STAMP_FIELDS = {n: t for n, t in RAW_RECORD_FIELDS.items() if n not in ("key", "value")}

HEADERS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
)

REGISTRY_FIELDS: dict[str, T.DataType] = {
    "poll_ts": T.TimestampType(),
    "topic_name": T.StringType(),
}

PARTITION_META_FIELDS: dict[str, T.DataType] = {
    "poll_ts": T.TimestampType(),
    "topic": T.StringType(),
    "partition": T.IntegerType(),
    "leader": T.IntegerType(),
    "end_offset": T.LongType(),
}

COMMITTED_OFFSET_FIELDS: dict[str, T.DataType] = {
    "group_id": T.StringType(),
    "topic": T.StringType(),
    "partition": T.IntegerType(),
    "committed_offset": T.LongType(),
    "commit_ts": T.TimestampType(),
}

TOPIC_CONFIG_FIELDS: dict[str, T.DataType] = {
    "topic": T.StringType(),
    "timestamp_type": T.StringType(),
}

# Record identity: a (topic, partition, offset) names one record; repeated rows are retries.
RECORD_ID = ["topic", "partition", "offset"]
TOPIC_PARTITION = ["topic", "partition"]


def struct_of(fields: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])
