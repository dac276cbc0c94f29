"""Reading a folder's tables, held-out folds and bounded samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def fold(key: str, folds: int) -> Column:
    """A row's fold from 0 on, by the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def sample(rows: DataFrame, key: str, size: int, group: str | None = None) -> DataFrame:
    """About `size` rows, or as many of each group, chosen by a hash of their key; all rows if there are fewer.

    group: a column with few values, such as a language; its counts go through the driver.
    """
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    share = lambda n: int(min(1.0, size / max(n, 1)) * (1 << 30))
    if group is None:
        return rows.where(place < share(rows.count()))
    shares = [F.lit(x) for value, n in rows.groupBy(group).count().collect() for x in (value, share(n))]
    return rows.where(place < F.create_map(*shares)[F.col(group)]) if shares else rows


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that executors share, from `spark.checkpoint.dir`; without that setting, one under the warehouse."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def cut(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the checkpoint folder, so that later steps don't compute them again."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like `cut`, but kept as Parquet, which takes far less room for numbers that repeat."""
    place = f"{checkpoint_folder(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(place)
    return rows.sparkSession.read.parquet(place)


def with_results(rows: DataFrame, results: str, *used: str) -> tuple[list[str], StructType]:
    """The columns that an operator passes on, and the schema of these and its results.

    results: the new columns with their types. Columns that the operator has used up, and columns named like
    a result, don't pass. As elsewhere in Spark, upper and lower case name the same column.
    """
    new = StructType.fromDDL(results)
    gone = {name.lower() for name in (*used, *new.names)}
    kept = [f for f in rows.schema if f.name.lower() not in gone]
    return [f.name for f in kept], StructType(kept + new.fields)
