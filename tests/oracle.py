"""Compare a Spark result with a DuckDB statement of the same rule.

Both sides are brought to plain Python values: timestamps as microseconds since the
epoch (UTC), dates as ISO strings, doubles rounded, and rows sorted, so that equal
multisets of rows compare equal.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "topic_records",
    "topic_registry",
    "partition_meta",
    "committed_offsets",
    "topic_config",
    "producer_transactions",
    "transaction_batches",
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    """Rows of ``df`` with top-level timestamps turned into epoch microseconds on the JVM side."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def duck_rows(root: str, sql: str, digits: int = 6) -> list[tuple]:
    rows = duck(root).execute(sql).fetchall()
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(df: DataFrame, root: str, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(root, sql, digits)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"spark {len(got)} rows vs duckdb {len(want)} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
