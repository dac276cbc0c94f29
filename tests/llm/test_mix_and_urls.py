"""Output shards of the source mix, unbroken texts in it, column clashes, and url templates that learn from pages. All texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fanin.llm import piece_tokens, source_mix, url_filter
from fanin.llm.tables import with_results


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, " ".join(f"{i}w{k}" for k in range(40 + 97 * i % 900)), f"s{i % 3}") for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").cache()


def test_drawn_counts_decide_the_shards(spark, texts, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD", 40)
    monkeypatch.setattr(source_mix, "STRIDE", 50)
    monkeypatch.setattr(source_mix, "TASK", 100)
    sources = source_mix.targets(source_mix.sizes(texts)).cache()
    drawn, tasks = source_mix.draws(sources)
    counts = {(r["rank"], r["shard"]): r["count"] for r in drawn.collect()}
    slots = source_mix.slots(sources)
    held = {(r["rank"], r["shard"]): r["count"] for r in slots.groupBy("rank", "shard").count().collect()}
    assert held == counts and len({shard for _, shard in counts}) > 10 and len(set(counts.values())) > 5
    assert slots.select(F.spark_partition_id().alias("task")).distinct().count() > tasks / 2 > 2
    assert slots.count() == slots.distinct().count()  # no block twice in a round


def test_mixed_rows_have_no_seams(texts):
    whole = {r.doc_id: r.text for r in texts.collect()}
    mixed = source_mix.mixed(texts, shard="part")
    assert mixed.columns == ["doc_id", "text", "source", "part"]
    rows = mixed.collect()
    assert all(r.text in whole[r.doc_id] for r in rows) and any(r.text == whole[r.doc_id] for r in rows)
    taken = {r.doc_id: r.taken for r in source_mix.plan(texts).collect()}
    assert all(sum(len(r.text.split()) for r in rows if r.doc_id == i) == taken[i] for i in list(whole)[::20])


def test_templates_learn_from_their_pages(spark):
    prose = "<p>" + " ".join(f"word{k}" for k in range(60)) + "</p>"
    links = "<nav>menu</nav>" + "<a href='/x'>one more link</a> " * 40
    repeated = "<p>" + "buy now " * 300 + "</p><script>var words = 'a b c d e f g';</script>"
    pages = [(f"http://shop.org/tag/{k}", links) for k in range(20)] + [(f"http://shop.org/ad/{k}", repeated) for k in range(20)]
    pages += [(f"http://shop.org/news/{k}", prose if k else None) for k in range(20)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = url_filter.judge(table, labels=url_filter.content_labels(table)).collect()
    assert {r.page_id: r.verdict for r in found} == {i: "block" if i < 40 else "allow" for i in range(60)}


def test_long_chunks_are_not_kept():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL), "rb") as file:
        table = piece_tokens.ChunkTable(file.read(), size=20)
    for k in range(40):
        text = f"short {k} " + chr(0x4E00 + k) * 500 + " é\0"
        ids = table.pieces.encode(text)
        assert table.convert(text) == (" ".join(map(str, ids)), table.pieces.decode(ids))
        assert len(table.known) <= 20 and max(map(len, table.known)) <= piece_tokens.LONGEST


def test_results_replace_columns_of_their_name(spark):
    rows = spark.createDataFrame([(1, "t", "x", 2.5)], "doc_id long, text string, Score string, other double")
    kept, schema = with_results(rows, "score double, n long", "text")
    assert kept == ["doc_id", "other"] and schema.names == ["doc_id", "other", "score", "n"]
