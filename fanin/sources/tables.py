"""Readers for the archive tables: the record log and the metadata snapshots.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Readers
check the columns the engine relies on and select only those, so that Parquet
scans read no other column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fanin import schemas


class SchemaError(ValueError):
    """An input table lacks a required column or has it with the wrong type."""


def require_columns(df: DataFrame, fields: dict, what: str) -> DataFrame:
    """Fail unless ``df`` has every column of ``fields`` with that type."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in fields if n not in present]
    if missing:
        raise SchemaError(f"{what}: missing column(s) {missing}; has {sorted(present)}")
    wrong = [
        f"{n} is {present[n].simpleString()}, expected {t.simpleString()}"
        for n, t in fields.items()
        if present[n] != t
    ]
    if wrong:
        raise SchemaError(f"{what}: " + "; ".join(wrong))
    return df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


@dataclass(frozen=True)
class ArchiveTables:
    """The tables of one archive folder, read lazily through ``spark.read``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def raw_records(self, with_headers: bool = False) -> DataFrame:
        """The record log with the broker's record schema, checked; repeats kept."""
        df = require_columns(self.read("topic_records"), schemas.RAW_RECORD_FIELDS, "topic_records")
        cols = list(schemas.RAW_RECORD_FIELDS)
        if with_headers and "headers" in df.columns:
            cols.append("headers")
        return df.select(*cols)

    def registry(self) -> DataFrame:
        """Registry snapshots: one row per registry row per poll (other columns ignored)."""
        df = require_columns(self.read("topic_registry"), schemas.REGISTRY_FIELDS, "topic_registry")
        return df.select("poll_ts", "topic_name")

    def partition_meta(self) -> DataFrame:
        df = require_columns(
            self.read("partition_meta"), schemas.PARTITION_META_FIELDS, "partition_meta"
        )
        return df.select(*schemas.PARTITION_META_FIELDS)

    def committed_offsets(self) -> DataFrame:
        df = require_columns(
            self.read("committed_offsets"), schemas.COMMITTED_OFFSET_FIELDS, "committed_offsets"
        )
        return df.select(*schemas.COMMITTED_OFFSET_FIELDS)

    def topic_config(self) -> DataFrame:
        df = require_columns(self.read("topic_config"), schemas.TOPIC_CONFIG_FIELDS, "topic_config")
        return df.select(*schemas.TOPIC_CONFIG_FIELDS)


def archive(spark: SparkSession, root: str) -> ArchiveTables:
    return ArchiveTables(spark, root)
