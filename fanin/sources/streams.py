"""Streaming readers of archive tables.

A table may be stored as a folder of Parquet files or as one file. The file stream
source watches folders, so a one-file table is read through its parent folder with
a file-name filter.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fanin import schemas
from fanin.sources.tables import require_columns, table_path


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder (listed, contents not read)."""
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0].path.rstrip("/").endswith(path.rstrip("/"))


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``readStream`` over a Parquet table, with the schema of its current files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def record_stream(spark: SparkSession, root: str) -> DataFrame:
    """The archived record log of ``root`` as a stream with the broker's record schema."""
    df = table_stream(spark, table_path(root, "topic_records"))
    require_columns(df, schemas.RAW_RECORD_FIELDS, "topic_records")
    return df.select(*schemas.RAW_RECORD_FIELDS)
