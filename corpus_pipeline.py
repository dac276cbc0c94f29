"""Turns a folder's raw documents into a deduplicated, balanced and tokenised training corpus.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the columns of the
`documents` table; the last one returns tokens. `run` writes what a stage returns before the next reads it.

A null text counts as an empty one: it is scored like any other, and is a copy of other texts without letters or
digits. The mix leaves texts without words out. An empty table stays empty at every stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm import exact_dedup, near_dedup, piece_tokens, quality, source_mix, tables


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the folder's labels, doesn't reject."""
    model = quality.train(docs, tables.read(spark, folder, "labels", "doc_id", "quality"))
    return quality.score(docs, model, keep_text=True).where("high_quality = 1").select(*docs.columns)


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents that stay in their group. Rows that agree in doc_id and text are one document; one of them stays."""
    return docs.join(groups.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return _kept(docs, exact_dedup.duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return _kept(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' words as often as the sources' target weights ask for; a document may come twice, or as the parts taken."""
    return source_mix.mixed(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to, under the model in the folder TOKENIZER_DIR."""
    return piece_tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the folder's documents. Intermediate tables go under the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{tables.checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
