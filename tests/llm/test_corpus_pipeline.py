"""The stages of the corpus pipeline, each on odd rows made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(30, 300)))
    rows = [(i, text(), "xx", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, rows[0][1], None, None, None), (101, None, None, None, None), (102, "", "xx", "s1", 0), (103, " \n", None, "s1", 0), (104, "one word " * 30_000, "xx", "s2", 0)]
    rows += [rows[5], rows[5], (105, rows[7][1] + " more", "xx", "s1", 0)]
    place = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{place}/labels.parquet")
    return place


def test_every_stage_takes_odd_rows_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result, nothing = stage(spark, docs, folder), stage(spark, docs.limit(0), folder)
        assert nothing.count() == 0 and nothing.columns == result.columns, name
        if name != "tokens":
            assert result.columns == docs.columns, name
        assert result.count() > 0, name


def test_duplicates_leave_one_row_each(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, folder).collect())
    assert ids == [*range(60), 103, 104, 105]  # of texts without visible characters, the longest stays
    near = sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect())
    assert near == [*range(60), 101, 104]


def test_all_stages_in_turn(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    rows = tokens.collect()
    assert rows and all(r.n_tokens == len(r.token_ids) and r.decoded for r in rows)
