"""SentencePiece encoding and decoding with a table of distinct chunks.

In the models meant here, no piece holds a whitespace marker after another character. So a text falls
into chunks, each a marker (or several) and what follows up to the next one, that can be segmented on
their own. Each task segments a chunk once, keeps its ids in a table, and joins the ids of a text's
chunks back in their order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from fanin.llm.arrays import text_blocks
from fanin.llm.tables import read, with_results

MARK = "▁"
MODEL = "piece_bpe_32k.model"
#: Chunks that a task's table holds before it starts anew, and the longest of them in characters; together they
#: bound its memory. Longer chunks, such as whole texts without blanks, are segmented each time.
TABLE_SIZE, LONGEST = 400_000, 64
_RUNS = re.compile(" +[^ ]*")


class ChunkTable:
    """Ids and decoded text of each distinct chunk seen so far."""

    def __init__(self, model: bytes, size: int = TABLE_SIZE) -> None:
        self.pieces = SentencePieceProcessor(model_proto=model)
        ids = range(self.pieces.get_piece_size())
        if any(MARK in self.pieces.id_to_piece(i).lstrip(MARK) for i in ids):
            raise ValueError("the model has pieces that go on after a whitespace marker")
        special = lambda i: self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i)
        self.texts = [None if special(i) else self.pieces.id_to_piece(i).replace(MARK, " ") for i in ids]
        self.size = size
        self.known: dict[str, str] = {}
        #: Chunks that decode to something else than themselves.
        self.changed: dict[str, str] = {}

    def _learn(self, chunks: set[str]) -> tuple[dict[str, str], dict[str, str]]:
        """The ids of these chunks, and what they decode to if it is something else. Short ones go into the table.

        Chunks are written without their first marker, which the model puts there itself.
        """
        known = {c: self.known[c] for c in chunks if c in self.known}
        changed = {c: self.changed[c] for c in known if c in self.changed}
        new = [c for c in chunks if c not in known]
        for chunk, ids in zip(new, self.pieces.encode(new, num_threads=1), strict=True):
            ids = ids or [self.pieces.piece_to_id(MARK)]
            known[chunk] = " ".join(map(str, ids))
            texts = [self.texts[i] for i in ids]
            decoded = self.pieces.decode(ids) if None in texts else "".join(texts)[1:]
            if decoded != chunk:
                changed[chunk] = decoded
        for chunk in new:
            if len(chunk) <= LONGEST:
                if len(self.known) >= self.size:
                    self.known, self.changed = {}, {}
                self.known[chunk] = known[chunk]
                if chunk in changed:
                    self.changed[chunk] = changed[chunk]
        return known, changed

    def convert(self, text: str) -> tuple[str, str]:
        """The ids of a text, separated by spaces, and what they decode to."""
        if not text:
            return "", ""
        text = text.replace(MARK, " ")
        chunks = text.split(" ")
        if "" in chunks:  # several blanks in a row belong to one chunk, as do blanks at either end
            chunks = [run[1:] for run in _RUNS.findall(" " + text)]
        known, changed = self.known, self.changed
        try:
            ids = " ".join([known[c] for c in chunks])
        except KeyError:
            known, changed = self._learn(set(chunks))
            ids = " ".join([known[c] for c in chunks])
        return ids, " ".join([changed.get(c, c) for c in chunks]) if changed else text


@lru_cache(2)
def _table(path: str) -> ChunkTable:
    with open(path, "rb") as file:
        return ChunkTable(file.read())


def encode(texts: DataFrame, model: str, text: str = "text", digests: bool = False) -> DataFrame:
    """The columns of `texts` but the text, with n_tokens and the ids, an end id last, and the decoded text.

    model: path of a model file that the caller can read; Spark sends it to the executors. Ids and decoded
    text come as token_ids array<int> and decoded string or, with `digests`, as SHA-256 of the ids in decimal
    (one space between them) and of the decoded text. A null or empty text has the end id only.
    Repeated rows and other columns pass through, except columns named like a result.
    """
    spark = texts.sparkSession
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)
    outputs = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "n_tokens long, token_ids array<int>, decoded string"
    kept, schema = with_results(texts, outputs, text)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(SparkFiles.get(name))
        end = str(table.pieces.eos_id())
        for block in text_blocks(batches, text):
            rows = []
            for whole in block[text].to_pylist():
                ids, decoded = table.convert(whole or "")
                ids = f"{ids} {end}" if ids else end
                rows.append((ids.count(" ") + 1, sha(ids) if digests else np.fromstring(ids, np.int32, sep=" "), sha(decoded) if digests else decoded))
            new = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.string() if digests else pa.list_(pa.int32()), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), *new], schema.names)

    return texts.mapInArrow(convert, schema)


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    model: by default the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode(read(spark, folder, "documents", "doc_id", "text"), model, digests=True)
