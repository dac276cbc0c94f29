"""Fill-in-the-middle texts and token counts against plain versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fanin.llm import fill_in_middle, token_counts

PARTS = [*"ab e  \t\n▁  Äß漢😀 　\0<>/", "<s>", "</s>", "<P>", "<M", "the ", " of", "▁▁"]
SCHEMA = "doc_id long, text string, N long, form string, _draw0 string"


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)] + [None, "", " ", "▁", "a ", "漢字" * 3_000, "word " * 20_000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 7, "kept", "x") for i, t in enumerate(odd_texts(1_500))]
    return spark.createDataFrame([*rows, rows[3], (None, "no key", None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)


def expected(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return n, form, low, high - low, output


def test_texts_are_rearranged_and_restored(spark, texts):
    rows = fill_in_middle.fill_in_middle(texts)
    assert rows.columns == ["doc_id", "_draw0", "n", "form", "prefix_chars", "middle_chars", "output"]
    found, whole = rows.collect(), texts.collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    given = sorted((str(r.doc_id), expected(r.doc_id, r.text or "")) for r in whole)
    assert sorted((str(r.doc_id), tuple(r)[2:]) for r in found) == given
    assert sorted(r.text for r in fill_in_middle.restore(rows).collect()) == sorted(r.text or "" for r in whole)
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_texts_are_cut_in_stretches(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STRETCH", 7)
    text = "añ漢😀" * 50
    for low, high in ((0, 0), (3, 150), (7, 14), (200, 200)):
        parts = fill_in_middle.divided(pa.array([text], pa.large_string()), np.array([low]), np.array([high]))
        assert [p[0].as_py() for p in parts] == [text[:low], text[low:high], text[high:]]


def test_counts_equal_the_library(spark, texts, model):
    library = SentencePieceProcessor(model_file=model)
    found = token_counts.count_tokens(texts, model, limit=20)
    assert found.columns == ["doc_id", "N", "form", "_draw0", "n_bytes", "n_tokens", "over_limit"]
    want = sorted((len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 20) for r in texts.collect())
    assert sorted(tuple(r)[4:] for r in found.collect()) == want
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_few_counts_are_kept(model):
    with open(model, "rb") as file:
        counts = token_counts.PieceCounts(file.read(), kept=50)
    for text in odd_texts(300):
        assert token_counts.totals(pa.array([text]), counts)[0] == len(counts.pieces.encode(text or ""))
        assert len(counts.known) <= 50 and max(map(len, counts.known), default=0) <= token_counts.LONGEST
