"""Text-corpus operators on small tables made up for these tests, with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanin.llm import compression_lm, exact_dedup, language_id, near_dedup, personal_data, piece_tokens, quality, source_mix, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n long"
SYLLABLES = {"xx": ["ba", "do", "ki", "lu"], "yy": ["øst", "ñi", "été", "zum"]}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two invented languages; columns named like the operators' own results."""
    rng = random.Random(11)
    rows = [(i, sentence(rng, lang := rng.choice(["xx", "yy"]), rng.randint(5, 80)), lang, f"s{i % 3}", 0, "kept", i) for i in range(300)]
    base = sentence(rng, "xx", 200)
    near = base.replace(base.split()[50], "changed", 1)
    odd = [None, "", " \n\t", "123 !?", base, base.replace(" ", "\n"), base + " ", near, base, "word " * 30_000]
    return spark.createDataFrame(rows + [(1000 + i, text, None, None, None, None, None) for i, text in enumerate(odd)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_languages(docs, nothing):
    models = language_id.train(docs)
    found = by_id(language_id.identify(docs.select("doc_id", "text", "lang"), models))
    assert all(found[i].lang_pred == found[i].lang for i in range(300))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (1000, 1001, 1002, 1003))
    assert language_id.identify(nothing.select("doc_id", "text"), models).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(nothing)).collect()} == {"und"}


def test_character_model_sums_to_one():
    counts = language_id.pd.DataFrame({"lang": "xx", "gram": ["   a", "  ab", " aba", "abab", "baba", "abac"], "n": [3, 3, 2, 4, 3, 1]})
    model = language_id.fit(counts)
    p = [math.exp(-model.entropies([f"abab{c}"])[0][0, 0] * 5 + model.entropies(["abab"])[0][0, 0] * 4) for c in "abcq"]
    assert math.isclose(sum(p), 1, rel_tol=1e-4)  # the three known characters and one that stands for all new ones


def test_exact_duplicates(docs, nothing):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    found = by_id(exact_dedup.duplicates(docs))
    for text, members in groups.items():
        for _, doc_id in members:
            r = found[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (min(members)[1], len(members), doc_id == min(members)[1])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == len(rows) and exact_dedup.duplicates(nothing).count() == 0


def test_digest_index_grows_and_forgets():
    index, rng, kept = exact_dedup.DigestIndex(2), random.Random(3), {}
    for step in range(6_000):
        digest = hashlib.sha256(str(rng.randrange(2_000)).encode()).digest()
        if rng.random() < 0.4:
            index.remove(digest)
            kept.pop(digest, None)
        else:
            index.put(digest, (step,))
            kept[digest] = (step,)
    assert dict(index.items()) == kept and all(index.get(d) == v for d, v in kept.items())


def test_live_digests(docs):
    rows = exact_dedup.digests(docs)
    live = exact_dedup.update_live(None, rows)
    assert live.agg(F.sum("n")).first()[0] == docs.count()
    assert exact_dedup.update_live(live, rows.limit(0), rows).count() == 0


def test_near_duplicates(docs, nothing):
    found = by_id(near_dedup.near_duplicates(docs))
    assert {found[i].keep_id for i in (1004, 1005, 1006, 1007, 1008)} == {1004}
    assert {found[i].keep_id for i in (1000, 1001, 1002)} == {1000}
    texts = {r.doc_id: near_dedup.words(r.text) for r in docs.where("doc_id < 300").collect()}
    for a in texts:
        for b in texts:
            if a < b and near_dedup.near(texts[a], texts[b]):
                assert found[a].keep_id == found[b].keep_id
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_texts_that_share_a_passage_are_linked_only_if_near(spark, monkeypatch):
    """Made-up texts that share three quarters of their words, some of them with near copies."""
    rng = random.Random(5)
    passage = sentence(rng, "xx", 150)
    texts = [f"{passage} {sentence(rng, 'yy', 50)}" for _ in range(40)]
    texts += [t.rsplit(" ", 4)[0] for t in texts[:10]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (near_dedup.BLOCK, 7):
        monkeypatch.setattr(near_dedup, "BLOCK", size)
        assert {i: r.keep_id for i, r in by_id(near_dedup.near_duplicates(rows)).items()} == {i: i - 40 if i >= 40 else i for i in range(50)}


def test_near_copies_with_unlike_signatures_are_linked(spark):
    """Made-up texts, each with a copy that has a passage more; few of the copies' signatures are unlike."""
    rng, texts = random.Random(11), []
    fresh = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    for _ in range(1_000):
        first = fresh(200)
        texts += [" ".join(first), " ".join(first + fresh(48))]
    marks = near_dedup.signatures(*near_dedup.hashed(texts, 1)[0])
    agreeing = [sum((int(x) ^ int(y)) >> 4 * k & 15 == 0 for x, y in zip(marks[i], marks[i + 1]) for k in range(16)) for i in range(0, len(texts), 2)]
    unlike = [2 * i for i, n in enumerate(agreeing) if n < near_dedup.LEAST_AGREEING]
    assert unlike
    rows = spark.createDataFrame([(j, texts[j]) for i in unlike for j in (i, i + 1)], "doc_id long, text string")
    assert {i: r.keep_id for i, r in by_id(near_dedup.near_duplicates(rows)).items()} == {j: i for i in unlike for j in (i, i + 1)}


def test_hashes_in_common(monkeypatch):
    monkeypatch.setattr(near_dedup, "COLUMNS", 3)
    rng = np.random.default_rng(3)
    left, right = ([rng.choice(40, n, replace=False).astype(np.uint32) for n in (1, 9, 20)] for _ in range(2))
    assert near_dedup.in_common(left, right).tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


def test_alignment_matches_plain_dynamic_programming():
    rng = random.Random(9)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert near_dedup.matched(a, b, 12) == table[-1][-1]


def test_tokens_equal_the_library(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL)
    library = piece_tokens.SentencePieceProcessor(model_file=path)
    for r in piece_tokens.encode(docs.withColumn("copy", F.col("text")), path).collect():
        ids = library.encode(r.copy or "", add_eos=True)
        assert r.token_ids == ids and r.n_tokens == len(ids) and r.decoded == library.decode(ids)
    assert piece_tokens.encode(nothing, path).count() == 0


def test_personal_data(docs, nothing, spark):
    texts = [f"mail a.b{i}@example.com or +1 (23{i % 10}) 555-01{i % 90 + 10} at 10.0.{i}.7 in 2024" for i in range(60)]  # made-up contacts
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 5000)), "doc_id long, text string"))
    weights = personal_data.train(rows)
    found = by_id(personal_data.personal_spans(rows, weights))
    assert [s.kind for s in found[5000].exact_spans] == ["email", "phone", "ip"]
    assert all(set(map(tuple, r.exact_spans)) <= set(map(tuple, r.spans)) for r in found.values())
    assert found[1000].spans == [] and found[1003].exact_spans == []
    assert [s[2] for s in personal_data.find("call (234) 555-0123 now", weights)[1]] == ["phone"]
    assert personal_data.personal_spans(nothing, personal_data.train(nothing)).count() == 0


def test_source_mix(docs, nothing):
    rows = source_mix.plan(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (rows.taken <= 2 * rows["size"]).all() and len(rows) == docs.count()
    sources = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    level = [3, 1, 2, 3]
    left, open_ = 1.5 * sources["size"].sum(), list(range(4))
    want = [0.0] * 4
    while True:  # share by weight, stop at twice the source, share the excess again
        share = {k: left * level[k] / sum(level[j] for j in open_) for k in open_}
        full = [k for k in open_ if share[k] > 2 * sources["size"].iloc[k]]
        if not full:
            break
        for k in full:
            want[k] = 2.0 * sources["size"].iloc[k]
            left -= want[k]
            open_.remove(k)
    for k in open_:
        want[k] = share[k]
    assert np.allclose(sources.target, want) and (abs(sources.taken - sources.target) <= source_mix.BLOCK).all()
    assert source_mix.sizes(source_mix.mixed(docs)).agg(F.sum("size")).first()[0] == rows.taken.sum()
    assert source_mix.plan(nothing).count() == 0 and source_mix.mixed(nothing).count() == 0


def test_urls(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x#y", "http://a.example.net/fr/", "http://net", "http://b.example.com/de/1", "http://b.org/fr/x", "http://b.org/en/x", "https://h?://q/z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[3][2:] == ("net/", "block")
    assert found[4] == ("net", "", None, "allow") and found[5][2:] == ("example.com/de/", "block") and found[6][2:] == ("org/fr/", "allow")
    assert found[7][2] is None and found[8][:2] == ("h", "")
    labelled = spark.createDataFrame([(f"http://c.org/spam/{i}", 1) for i in range(20)], "url string, bad int")
    more = spark.createDataFrame([(1, "http://c.org/spam/99"), (2, "http://c.org/news/99")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge(more, labels=labelled).collect()} == {1: "block", 2: "allow"}
    assert url_filter.judge(pages.limit(0)).count() == 0


@pytest.mark.parametrize("branches", [10, 80])
def test_bad_urls_of_one_branch_leave_others_alone(spark, branches):
    urls = [f"http://example.com/de/{i}" for i in range(3)] + [f"http://example.com/{x}{y}/1" for x in "abcdefgh" for y in "klmnopqrst"][:branches]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id for r in url_filter.judge(pages).where("verdict = 'block'").collect()} == {0, 1, 2}


def test_quality(docs, nothing, spark):
    bad = F.col("doc_id") % 4 == 0
    marked = docs.where("doc_id < 300").withColumn("text", F.when(bad, F.concat(F.upper("text"), F.lit(" $$$ !!!"))).otherwise(F.col("text")))
    model = quality.train(marked.where("doc_id < 200"), marked.select("doc_id", (~bad).cast("int").alias("quality")))
    found = by_id(quality.score(marked, model).where("doc_id >= 200"))
    assert all(r.high_quality == (i % 4 != 0) for i, r in found.items())
    assert all(0 <= r.quality_score <= 1 for r in quality.score(docs, model).collect()) and quality.score(nothing, model).count() == 0
    assert {r.high_quality for r in quality.score(docs, quality.train(docs, marked.selectExpr("doc_id", "1 AS quality").limit(0))).collect()} == {1}


def test_language_model_scores(docs, nothing):
    training = F.col("doc_id") % 10 != 0
    texts = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None] for r in docs.collect()}
    counts = Counter(w for i, ws in texts.items() if i % 10 for w in ws)
    n, distinct = sum(counts.values()), len(counts)
    for i, r in by_id(compression_lm.score(docs, training)).items():
        wanted = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in texts[i])
        assert math.isclose(r.base_score, wanted, rel_tol=1e-9, abs_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(texts[i]), sum(counts[w] > 0 for w in texts[i]), n, i % 10 == 0)
        assert r.score <= 0
    assert compression_lm.score(nothing, training).count() == 0


def test_byte_model_sums_to_one(docs):
    texts = [r.text.lower().encode() for r in docs.where("text is not null").collect()]
    counts = Counter(int.from_bytes((b"\0" * 4 + t)[i : i + 5], "big") for t in texts for i in range(len(t)))
    contexts = [int.from_bytes(c, "big") for c in (b"bado", b"ba d", b"zzzz", b"\0\0\0b", b"d\xff\xffk")]
    asked = {c << 8 | b: 0 for c in contexts for b in range(256)}
    rows = docs.sparkSession.createDataFrame(list((asked | counts).items()), "bytes long, n long")
    found = {r.bytes: r.log_p for r in compression_lm.predictions(rows).collect()}
    for c in contexts:
        assert math.isclose(sum(10 ** found[c << 8 | b] for b in range(256)), 1, rel_tol=1e-6)


def test_rare_sequences_count_however_large_the_corpus(spark):
    """A made-up word keeps its contexts beside three million other bytes."""
    rows = spark.createDataFrame([(1, "a" * 3_000_000), (2, "qwxyz"), (10, "qwxyz")], "doc_id long, text string")
    found = by_id(compression_lm.score(rows, F.col("doc_id") < 10))
    assert math.isclose(found[10].score, math.log10(1 / 4) + 4 * math.log10(1 / 2), rel_tol=1e-9)
