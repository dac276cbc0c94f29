"""Text quality as a generalised additive model with pairwise interactions.

Boosting visits the features in turn, again and again, and fits a shallow tree on one feature each
time. The trees of a feature add up to one lookup table over its bins. A few pairs of features get
tables of their own. A text's score is the sum of the table entries of its bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.arrays import Runs, counts_by_text, distinct_by_text, text_blocks, utf8
from fanin.llm.tables import fold, read, sample, with_results

#: Labelled texts that the model learns from; of more, a sample by key hash.
SAMPLE_TEXTS = 20_000
THRESHOLD = 0.3
BINS, COARSE, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SMALLEST_LEAF = 150, 60, 0.1, 20
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'\"-()", b"!", b"$%&*#|<>{}[]\\^~=+_@/`", b" ", b"\n", bytes(range(128, 256)))
FEATURES = ("upper", "lower", "digits", "punctuation", "exclamation", "symbols", "blanks", "line_ends", "non_ascii", "words", "word_length", "distinct_words", "lines", "distinct_lines")


def features(block: pa.RecordBatch, text: str = "text") -> np.ndarray:
    """A row of FEATURES for each text: shares of byte classes, then sizes and repetition. Null counts as empty."""
    data, starts = utf8(block[text])
    sizes = np.diff(starts)
    length = np.maximum(sizes, 1)
    kinds = np.full(256, len(_CLASSES), np.uint8)
    for k, members in enumerate(_CLASSES):
        kinds[list(members)] = k
    columns = list((counts_by_text(kinds[data], starts, len(_CLASSES) + 1)[:, :-1] / length[:, None]).T)
    runs = Runs(data, starts)
    (words, first), (lines, first_line) = runs.split(), runs.split(b"\n")
    n_words, n_lines = np.diff(first), np.diff(first_line)
    columns += [np.log1p(n_words), (length - columns[6] * length) / np.maximum(n_words, 1), distinct_by_text(words, first) / np.maximum(n_words, 1)]
    columns += [np.log1p(n_lines), distinct_by_text(lines, first_line) / np.maximum(n_lines, 1)]
    return np.stack(columns, axis=1)


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at = self.bins(rows)
        total = self.base + self.tables[np.arange(len(self.edges)), at].sum(axis=1)
        for k, (a, b) in enumerate(self.pairs):
            total += self.pair_tables[k, at[:, a] * COARSE // BINS, at[:, b] * COARSE // BINS]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, curve: np.ndarray, n: np.ndarray, depth: int) -> np.ndarray:
    """Values over the bins of a tree that splits them `depth` times at most, each time where the loss falls most."""
    gains = np.full(len(n), -np.inf)
    if depth and len(n) > 1:
        g, h, m = np.cumsum(slope), np.cumsum(curve), np.cumsum(n)
        fits = (m[:-1] >= SMALLEST_LEAF) & (m[-1] - m[:-1] >= SMALLEST_LEAF)
        gains[:-1] = np.where(fits, g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1), -np.inf)
    if gains.max(initial=-np.inf) <= 1e-9:
        return np.full(len(n), slope.sum() / (curve.sum() + 1))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(slope[:cut], curve[:cut], n[:cut], depth - 1), _tree(slope[cut:], curve[cut:], n[cut:], depth - 1)])


def _surface(slope: np.ndarray, curve: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A tree over two features: one split of the first, then one of the second on either side."""
    best, value = -np.inf, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        sides = []
        for part in (slice(None, cut), slice(cut, None)):
            leaf = _tree(slope[part].sum(axis=0), curve[part].sum(axis=0), n[part].sum(axis=0), 1)
            sides.append(np.broadcast_to(leaf, slope[part].shape))
        leaves = np.concatenate(sides)
        gain = (leaves * slope - leaves**2 * curve / 2).sum()
        if gain > best:
            best, value = gain, leaves
    return value


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fits the tables to labels 0 and 1. With one label only, every score is near that label; with no rows it is 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, [np.zeros(0)] * len(FEATURES), np.zeros((len(FEATURES), BINS)), [], np.zeros((0, COARSE, COARSE)))
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in rows.T]
    model = AdditiveModel(float(np.log(positive / (1 - positive))), edges, np.zeros((len(edges), BINS)), [], np.zeros((0, COARSE, COARSE)))
    at = model.bins(rows)
    total = np.full(len(labels), model.base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    counts = [np.bincount(column, minlength=BINS) for column in at.T]
    for _ in range(ROUNDS):
        for k, column in enumerate(at.T):
            slope, curve = gradients()
            step = RATE * _tree(np.bincount(column, slope, BINS), np.bincount(column, curve, BINS), counts[k], 2)
            model.tables[k] += step
            total += step[column]

    coarse = at * COARSE // BINS
    sums = lambda a, b, w=None: np.bincount(coarse[:, a] * COARSE + coarse[:, b], w, COARSE**2).reshape(COARSE, COARSE)
    slope, curve = gradients()
    gains = {}
    for a in range(len(edges)):
        for b in range(a + 1, len(edges)):
            g, h, n = sums(a, b, slope), sums(a, b, curve), sums(a, b)
            leaves = _surface(g, h, n)
            gains[a, b] = (leaves * g - leaves**2 * h / 2).sum()
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), COARSE, COARSE))
    for _ in range(PAIR_ROUNDS):
        for k, (a, b) in enumerate(model.pairs):
            slope, curve = gradients()
            step = RATE * _surface(sums(a, b, slope), sums(a, b, curve), sums(a, b))
            model.pair_tables[k] += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def train(texts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", size: int = SAMPLE_TEXTS) -> AdditiveModel:
    """A model from `texts` (key, text) and `labels` (key, label of 0 or 1, others ignored).

    Learns from about `size` labelled texts at most, chosen by a hash of the key.
    """
    labels = sample(labels.select(key, label).where(F.col(label).isin(0, 1)), key, size)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block[key], pa.array(list(features(block)))], [key, "features"])

    chosen = texts.select(key, "text").join(F.broadcast(labels.select(key)), key, "left_semi")  # at most about `size` keys
    measured = chosen.mapInArrow(measure, f"{key} {dict(texts.dtypes)[key]}, features array<double>")
    rows = measured.join(labels, key).orderBy(key).select("features", label).toPandas()
    return fit(np.array(rows.features.to_list(), float), rows[label].to_numpy(float))


def score(texts: DataFrame, model: AdditiveModel, text: str = "text", threshold: float = THRESHOLD, keep_text: bool = False) -> DataFrame:
    """The columns of `texts` with quality_score (0 to 1) and high_quality (1 from the threshold on, else 0).

    The text itself is kept on demand. Null and empty texts are scored like any other, as texts without
    words. Repeated rows and other columns pass through, except columns named like a result.
    """
    kept, schema = with_results(texts, "quality_score double, high_quality int", *([] if keep_text else [text]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            scores = model.scores(features(block, text))
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], schema.names)

    return texts.mapInArrow(rate, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them; held_out marks the rest."""
    documents = read(spark, folder, "documents", "doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = train(documents.where(~held_out), read(spark, folder, "labels", "doc_id", "quality").where(~held_out))
    scored = score(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumnsRenamed({"quality_score": "score", "high_quality": "predicted"})
