"""Language-model scores of texts: word frequencies, and prediction by partial matching.

The byte model has every context up to four bytes long with the bytes that followed it. A byte is
predicted from the longest context known. If it never followed that context, an escape leads to the next
shorter one, where bytes that the longer context could have predicted are excluded.

Both models are tables that grow with the corpus. Texts are packed into lots; what a lot needs of the tables
comes to it by joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanin.llm.arrays import HashArray, Runs, scrambled, sums_by_text, text_blocks, utf8
from fanin.llm.tables import cut, fold, read

CONTEXT = 4
SMOOTHING = 0.1
#: Bytes of text that share one list of words and byte sequences, and that are handled at once.
LOT, WINDOW = 32 << 20, 1 << 18
_END = np.uint64(1)


# The byte model

def sequences(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """At each byte, it and the CONTEXT bytes before it as one number; before a text there are zero bytes.

    Comes in windows, so that a very long text needs no more memory.
    """
    data = _lower(data)
    for low in range(0, len(data), WINDOW):
        high = min(low + WINDOW, len(data))
        total = data[low:high].astype(np.uint64)
        near = starts[np.searchsorted(starts, low - CONTEXT) : np.searchsorted(starts, high)]
        for back in range(1, CONTEXT + 1):
            earlier = np.zeros(high - low, np.uint64)
            skip = max(0, back - low)
            earlier[skip:] = data[low + skip - back : high - back]
            early = (near[:, None] + np.arange(back)).ravel() - low
            earlier[early[(early >= 0) & (early < high - low)]] = 0
            total |= earlier << np.uint64(8 * back)
        yield total


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def predictions(counts: DataFrame) -> DataFrame:
    """bytes and log_p, the log10 probability of a sequence's last byte given those before it.

    counts: bytes and n, how often the corpus has the sequence; 0 for those that are only to be predicted.
    Works up from the shortest contexts. No context has more than 256 rows, so none makes a large task.
    """
    ends = lambda k: F.col("bytes").bitwiseAND(F.lit(2 ** (8 * k + 8) - 1))
    context = Window.partitionBy(F.shiftright("bytes", 8))
    seen, log = F.col("n") > 0, F.log10
    # For each sequence: log_p, and `left`, which is what log_p has after an escape from the sequence's own context.
    found = None
    for k in range(CONTEXT + 1):
        level = counts.groupBy(ends(k).alias("bytes")).agg(F.sum("n").alias("n"))
        if found is not None:
            shorter = found.select(F.col("bytes").alias("end"), *(F.col(c).alias(f"{c}_before") for c in ("n", "total", "kinds", "left", "log_p")))
            level = level.withColumn("end", ends(k - 1)).join(shorter, "end").drop("end")
            level = level.withColumn("excluded", F.coalesce(F.sum(F.when(seen, F.col("n_before"))).over(context), F.lit(0)))
        level = level.withColumns({"total": F.sum("n").over(context), "kinds": F.count_if(seen).over(context)})
        if found is None:
            left = shortest = -log(F.greatest(F.lit(1), 256 - F.col("kinds")))  # byte values that the corpus never had are equally likely
        else:
            rest_kinds = F.col("kinds_before") - F.col("kinds")
            base = log(F.col("total_before") - F.col("excluded") + rest_kinds)
            stays = F.when(F.col("n_before") > 0, log("n_before") - base).otherwise(log(rest_kinds) - base + F.col("left_before"))
            left, shortest = F.when(rest_kinds > 0, stays).otherwise(F.col("left_before")), F.col("log_p_before")
        base = log(F.col("total") + F.col("kinds"))
        log_p = F.when(F.col("total") == 0, shortest).when(seen, log("n") - base).otherwise(log("kinds") - base + F.col("left"))
        found = level.withColumn("left", left).withColumn("log_p", log_p).select("bytes", "n", "total", "kinds", "left", "log_p")
    return found.select("bytes", "log_p")


# Lots of texts


def _pack(numbers: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=5).compress(numbers.tobytes(), asbytes=True)


def _unpack(packed: bytes, kind: type, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


_LOTS = "lot long, ids array<long>, training array<boolean>, sizes array<long>, data binary, words binary, n_words binary, distinct_words int, bytes binary, n_bytes binary, distinct_bytes int"


def _tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text's followed by its end, and where each text starts."""
    hashes, first = Runs(data, starts).split()
    return np.insert(hashes, first[1:], _END), first + np.arange(len(first))


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their numbers."""
    keys, n = (np.concatenate(c) for c in zip(*found, strict=True))
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, n, len(distinct)).astype(np.int64)


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs texts into lots, with a list of their distinct words and one of their byte sequences, and how often training texts have each."""
    none = (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def lot(number: int, rows: list[tuple], found: list[tuple]) -> pa.RecordBatch:
        ids, training, sizes, data, lengths, tokens = (np.concatenate(c) for c in zip(*rows, strict=True))
        words, n_words = _merged([(tokens, np.repeat(training, lengths))])
        keys, n_keys = _merged([none, *found])
        row = (number, ids, training, sizes, _pack(data), _pack(words), _pack(n_words), len(words), _pack(np.diff(keys, prepend=np.uint64(0))), _pack(n_keys), len(keys))
        kinds = [pa.int32() if c.endswith(" int") else None for c in _LOTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], [c.split()[0] for c in _LOTS.split(", ")])

    number, held, waiting, rows, found = TaskContext.get().partitionId() << 32, 0, 0, [], []
    for block in text_blocks(batches, "text"):
        data, starts = utf8(block["text"])
        training = block["training"].to_numpy(zero_copy_only=False)
        tokens, first = _tokens(data, starts)
        rows.append((block["id"].to_numpy(), training, np.diff(starts), _lower(data), np.diff(first), tokens))
        learned, at = np.repeat(training, np.diff(starts)), 0
        for keys in sequences(data, starts):
            marked, n = np.unique(keys << np.uint64(1) | learned[at : at + len(keys)], return_counts=True)
            found.append((marked >> np.uint64(1), np.where(marked & np.uint64(1), n, 0)))
            at, waiting = at + len(keys), waiting + len(n)
            if waiting > 4_000_000:
                found = [_merged(found)]
                waiting = len(found[0][0])
        held += len(data)
        if held >= LOT:
            yield lot(number, rows, found)
            number, held, waiting, rows, found = number + 1, 0, 0, [], []
    if rows:
        yield lot(number, rows, found)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of lots' packed lists."""
    for batch in batches:
        for number, keys, n, distinct, gaps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            keys, n = _unpack(keys, np.uint64, distinct), _unpack(n, np.int64, distinct)
            keys = (np.cumsum(keys, dtype=np.uint64) if gaps else keys).view(np.int64)
            for i in range(0, distinct, 100_000):
                part = keys[i : i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), number)), pa.array(part), pa.array(n[i : i + 100_000])], ["lot", "key", "n"])


def _table(keys: np.ndarray, values: np.ndarray) -> tuple[HashArray, np.ndarray]:
    """Hashes to look up, and their values with 0 at the end for those not found."""
    order = np.argsort(keys)
    return HashArray(keys[order]), np.append(values[order], 0.0)


def _score_lot(lot: pa.Table, learned: pa.Table) -> pa.Table:
    """Per text of a lot: id, score, words, known words and the sum of log10(count + SMOOTHING)."""
    row = lot.to_pylist()[0]
    keys, values, of_word = learned["key"].to_numpy().view(np.uint64), learned["value"].to_numpy(), learned["of_word"].to_numpy()
    words, counts = _table(keys[of_word], values[of_word])
    known, log_p = _table(scrambled(keys[~of_word]), values[~of_word])
    ends = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
    data, parts, low = _unpack(row["data"], np.uint8, int(ends[-1])), [], 0
    while low < len(ends) - 1:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + WINDOW, side="right")) - 1)
        part, starts = data[ends[low] : ends[high]], ends[low : high + 1] - ends[low]
        tokens, first = _tokens(part, starts)
        n = counts[words.find(tokens)]
        scores = np.concatenate([np.zeros(0), *(log_p[known.find(scrambled(x))] for x in sequences(part, starts))])
        parts.append((sums_by_text(scores, starts), np.diff(first), sums_by_text(n > 0, first).astype(np.int64), sums_by_text(np.log10(n + SMOOTHING), first)))
        low = high
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    return pa.table([pa.array(row["ids"], pa.int64()), pa.array(row["training"], pa.bool_()), *map(pa.array, columns)], ["id", "training", "score", "n_tokens", "n_known", "logs"])


def score(texts: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows for which `training` holds. base_score is the log10 probability of the text's words
    and its end by their smoothed frequency, A-Z in lower case; score that of its bytes by the context model.
    Null counts as empty: one token, the end, and score 0. Repeated rows are scored alike, and an empty table
    gives an empty result.
    """
    rows = texts.select(F.col(key).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    lots = cut(rows.mapInArrow(_lots, _LOTS))
    listed = lambda kind, gaps: lots.select("lot", kind, f"n_{kind}", f"distinct_{kind}", F.lit(gaps)).mapInArrow(_listed, "lot long, key long, n long")
    words, runs = listed("words", False), listed("bytes", True)
    counts = cut(words.where("n > 0").groupBy("key").agg(F.sum("n").alias("count")))
    n, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    predicted = predictions(cut(runs.groupBy(F.col("key").alias("bytes")).agg(F.sum("n").alias("n"))))
    frequencies = words.join(counts, "key").select("lot", "key", F.col("count").cast("double").alias("value"), F.lit(True).alias("of_word"))
    learned = frequencies.unionByName(runs.join(predicted.withColumnRenamed("bytes", "key"), "key").select("lot", "key", F.col("log_p").alias("value"), F.lit(False).alias("of_word")))
    packed = lots.select("lot", "ids", "training", "sizes", "data")
    scored = packed.groupBy("lot").cogroup(learned.groupBy("lot")).applyInArrow(_score_lot, "id long, training boolean, score double, n_tokens long, n_known long, logs double")
    base = F.col("logs") - F.col("n_tokens") * math.log10(n + SMOOTHING * (distinct + 1))
    return scored.select(F.col("id").alias(key), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    return score(read(spark, folder, "documents", "doc_id", "text"), fold("doc_id", 10) != 0)
