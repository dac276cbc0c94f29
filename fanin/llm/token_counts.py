"""Token counts of texts, without their ids.

A text falls into pre-tokens, each a run of blanks and what follows it. No piece of the models meant here
reaches into the next pre-token, so a text has as many tokens as its pre-tokens have together. Each task
counts the pieces of a distinct pre-token once and joins the counts to how often each text holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from fanin.llm.arrays import text_blocks, utf8
from fanin.llm.tables import read, with_results

MARK, BLANK = "▁", ord(" ")
MODEL = "piece_bpe_32k.model"
#: Tokens above which a text is reported as too long.
LIMIT = 4_096
#: Pre-tokens whose counts a task keeps, and the longest of them in characters; together they bound its memory.
KEPT, LONGEST = 300_000, 48


class PieceCounts:
    """How many pieces a pre-token has."""

    def __init__(self, model: bytes, kept: int = KEPT) -> None:
        self.pieces = SentencePieceProcessor(model_proto=model)
        if any(MARK in self.pieces.id_to_piece(i).lstrip(MARK) for i in range(self.pieces.get_piece_size())):
            raise ValueError("the model has pieces that go on after a whitespace marker")
        self.kept = kept
        self.known: dict[str, int] = {}

    def of(self, pretokens: list[str]) -> np.ndarray:
        """pretokens: each once, with the blank that starts it."""
        new = [p for p in pretokens if p not in self.known]
        # The model itself puts a marker before a text; of a lone blank, only that is left.
        counts = {p: len(ids) or 1 for p, ids in zip(new, self.pieces.encode([p[1:] for p in new], num_threads=1), strict=True)}
        found = np.fromiter((counts[p] if p in counts else self.known[p] for p in pretokens), np.int64, len(pretokens))
        short = {p: n for p, n in counts.items() if len(p) <= LONGEST}
        if len(self.known) + len(short) > self.kept:
            self.known = {}
        if len(short) <= self.kept:
            self.known |= short
        return found


def pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of the texts, and the index of the text that each belongs to. Null and empty texts have none."""
    marked = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
    blank, nothing = pa.scalar(" ", marked.type), pa.scalar("", marked.type)
    marked = pc.if_else(pc.equal(marked, nothing), nothing, pc.binary_join_element_wise(blank, marked, nothing))
    data, starts = utf8(marked)
    blanks = data == BLANK
    first = blanks.copy()
    first[1:] &= ~blanks[:-1]
    first[starts[:-1][starts[:-1] < len(data)]] = True
    places = np.append(np.flatnonzero(first), len(data))
    parts = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return parts, np.searchsorted(starts, places[:-1], side="right") - 1


def totals(texts: pa.Array, counts: PieceCounts) -> np.ndarray:
    """The number of tokens of each text."""
    parts, owner = pretokens(texts)
    coded = parts.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    pieces = counts.of(distinct)
    held, often = np.unique(owner * len(distinct) + coded.indices.to_numpy(), return_counts=True)
    text, pretoken = np.divmod(held, max(1, len(distinct)))
    total = np.zeros(len(texts), np.int64)
    np.add.at(total, text, often * pieces[pretoken])
    return total


@lru_cache(2)
def _counts(path: str) -> PieceCounts:
    with open(path, "rb") as file:
        return PieceCounts(file.read())


def count_tokens(texts: DataFrame, model: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """The columns of `texts` but the text, with n_bytes (in UTF-8), n_tokens and over_limit.

    model: path of a SentencePiece model that the caller can read; Spark sends it to the executors. Tokens are
    those that its library gives for the whole text, without a begin or end. Null and empty texts have none.
    Repeated rows and other columns pass through, except columns named like a result; an empty table gives an
    empty result.
    """
    texts.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)
    kept, schema = with_results(texts, "n_bytes long, n_tokens long, over_limit boolean", text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(SparkFiles.get(name))
        for block in text_blocks(batches, text):
            n = totals(block[text], counts)
            size = pc.fill_null(pc.binary_length(block[text]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), size, pa.array(n), pa.array(n > limit)], schema.names)

    return texts.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens.

    model: by default the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return count_tokens(read(spark, folder, "documents", "doc_id", "text"), model)
