"""Language identification with character language models.

For each language, an interpolated Kneser-Ney model of characters is estimated from labelled texts.
All models share sorted hash arrays: an n-gram's place there gives its log probability in every
language at once. A text gets the language with the lowest cross-entropy per character. It is
accepted if that cross-entropy is no higher than what the language's own texts show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.arrays import HashArray, scrambled, sums_by_text, text_blocks
from fanin.llm.tables import fold, read, sample, with_results

ORDER = 4
#: Texts of each language that its model and the calibration learn from.
SAMPLE_TEXTS = 1_000
PIECE = 1 << 20
UNKNOWN = "und"
_SPACE = 32


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, each run of other characters as one space, and where each text starts.

    Each text starts with a space, so none is without symbols.
    """
    lowered = [" " + t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts[:-1]] = True
    places = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, codes, _SPACE)[keep], places[starts]


def grams(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For n from 1 to ORDER, a hash of the n symbols that end at each place; before a text there are only spaces."""
    total = codes.astype(np.uint64)
    hashes = [scrambled(total)]
    for back in range(1, ORDER):
        earlier = np.full(len(codes), _SPACE, np.uint64)
        earlier[back:] = codes[:-back]
        early = (starts[:-1, None] + np.arange(back)).ravel()
        earlier[early[early < len(codes)]] = _SPACE
        total = total * np.uint64(0x100000001B3) + earlier
        hashes.append(scrambled(total))
    return hashes


@dataclass
class Models:
    """All languages' models. Level n holds the n-grams seen in any language, in the order of their hashes."""

    languages: list[str]
    levels: list[HashArray]
    log_p: list[np.ndarray]
    #: Log weight that a context leaves to the next shorter one; 0 where the language never had the context.
    log_rest: list[np.ndarray]
    #: Log probability, in each language, of a character that no language's texts had.
    log_new: np.ndarray
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol (texts by languages), and the number of letters and gaps in each text."""
        codes, starts = symbols(texts)
        hashes = grams(codes, starts)
        scores = np.zeros((len(codes), len(self.languages)), np.float32)
        first = np.zeros(len(codes), bool)
        first[starts[:-1]] = True
        rest = np.flatnonzero(~first)
        for n in range(ORDER, 0, -1):
            at = self.levels[n - 1].find(hashes[n - 1][rest])
            seen = at >= 0
            scores[rest[seen]] += self.log_p[n - 1][at[seen]]
            rest = rest[~seen]
            if n > 1 and rest.size:
                context = self.levels[n - 2].find(hashes[n - 2][rest - 1])
                known = context >= 0
                scores[rest[known]] += self.log_rest[n - 2][context[known]]
        scores[rest] += self.log_new
        sizes = np.diff(starts) - 1
        return -sums_by_text(scores, starts) / np.maximum(sizes, 1)[:, None], sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each language in a block of texts, written as text, with their number."""
    for block in text_blocks(batches, "text"):
        langs = np.array(block["lang"].to_pylist())
        texts = np.array(block["text"].to_pylist(), object)
        for lang in np.unique(langs):
            codes, starts = symbols(list(texts[langs == lang]))
            _, where, n = np.unique(grams(codes, starts)[-1], return_index=True, return_counts=True)
            owner = starts[np.searchsorted(starts, where, side="right") - 1]
            places = where[:, None] - np.arange(ORDER - 1, -1, -1)
            window = np.where(places >= owner[:, None], codes[np.maximum(places, 0)], _SPACE).astype(np.uint32)
            written = np.ascontiguousarray(window).view(f"<U{ORDER}").ravel()
            yield pa.RecordBatch.from_pydict({"lang": [str(lang)] * len(n), "gram": written.tolist(), "n": n})


def _hash(written: np.ndarray) -> np.ndarray:
    """The hash that `grams` gives to n-grams of one length."""
    codes = np.array([[ord(c) for c in g] for g in written], np.uint64)
    total = codes[:, -1]
    for k in range(codes.shape[1] - 2, -1, -1):
        total = total * np.uint64(0x100000001B3) + codes[:, k]
    return scrambled(total)


def fit(counts: pd.DataFrame) -> Models:
    """Kneser-Ney models from the columns lang, gram (ORDER characters) and n."""
    languages = sorted(counts.lang.unique())
    tables = [counts.assign(lang=counts.lang.map(languages.index))]
    for _ in range(ORDER - 1):  # shorter n-grams count the different characters seen before them
        longer = tables[0]
        tables.insert(0, longer.assign(gram=longer.gram.str[1:]).groupby(["lang", "gram"]).size().rename("n").reset_index())
    alphabet = tables[0].gram.nunique() + 1
    levels, log_p, log_rest, shorter = [], [], [], None
    log_new = np.zeros(len(languages))
    for n, table in enumerate(tables, 1):
        written = np.unique(table.gram.to_numpy(str))
        place = pd.Series(np.arange(len(written)), written)
        ones, twos = ((table.n == k).groupby(table.lang).sum().reindex(range(len(languages))).to_numpy() for k in (1, 2))
        discount = np.where(ones > 0, ones / np.maximum(ones + 2 * twos, 1), 0.5).clip(0.1, 0.9)
        table = table.assign(context=table.gram.str[:-1], cut=discount[table.lang])
        sums = table.groupby(["lang", "context"]).agg(total=("n", "sum"), kinds=("n", "size"), cut=("cut", "first")).reset_index()
        rest = pd.Series((sums.cut * sums.kinds / sums.total).to_numpy(), pd.MultiIndex.from_frame(sums[["lang", "context"]]))
        p = np.empty((len(written), len(languages)))
        tails, heads = [g[1:] for g in written], [g[:-1] for g in written]
        for k in range(len(languages)):
            left = rest.xs(k)
            lower = 1 / alphabet if shorter is None else shorter[k].reindex(tails).to_numpy()
            p[:, k] = left.reindex(heads).fillna(1.0).to_numpy() * lower
            if n == 1:
                log_new[k] = np.log(left[""] / alphabet)
            else:
                weights = np.ones(len(before))
                here = before.reindex(left.index)
                weights[here[here.notna()].astype(int)] = left[here.notna().to_numpy()]
                log_rest[-1][:, k] = np.log(weights[order])
        own = table.merge(sums[["lang", "context", "total"]], on=["lang", "context"])
        p[place[own.gram].to_numpy(), own.lang] += ((own.n - own.cut) / own.total).to_numpy()
        shorter = [pd.Series(p[:, k], written) for k in range(len(languages))]
        hashes = _hash(written)
        order, before = np.argsort(hashes), place
        levels.append(HashArray(hashes[order]))
        log_p.append(np.log(p[order]).astype(np.float32))
        log_rest.append(np.zeros((len(written), len(languages)), np.float32))
    return Models(languages, levels, log_p, log_rest, log_new)


def train(labelled: DataFrame, key: str = "doc_id", size: int = SAMPLE_TEXTS) -> Models:
    """Models from the columns `key`, text and lang; rows without a language or text are left out.

    Learns from a sample of about `size` texts of each language. One in five of them sets the sharpness of
    the scores and, for each language, the highest cross-entropy at which a text is still accepted.
    Without any labelled text there are no languages to choose from.
    """
    chosen = sample(labelled.where("lang is not null and text is not null"), key, size, "lang").select("text", "lang", (fold(key, 5) == 0).alias("apart"))
    counts = chosen.where("not apart").select("text", "lang").mapInArrow(_count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return Models([], [], [], [], np.zeros(0))
    models = fit(counts)
    apart = chosen.where("apart").select("text", "lang").toPandas()
    apart = apart[apart.lang.isin(models.languages)]
    models.limits = np.full(len(models.languages), np.inf)
    if len(apart):
        entropy, _ = models.entropies(list(apart.text))
        truth = apart.lang.map(models.languages.index).to_numpy()
        losses = {s: -np.log(_shares(entropy, s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in (1, 2, 4, 8, 16, 32)}
        models.sharpness = min(losses, key=losses.get)
        for k in range(len(models.languages)):
            if (truth == k).sum() >= 20:
                models.limits[k] = np.quantile(entropy[truth == k, k], 0.99) * 1.05
    return models


def _shares(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    weight = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def identify(texts: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """All columns but the text, with lang_pred, score (0 to 1), cross_entropy and accepted.

    A null text and one without letters get `und`, score 0 and accepted false, as do all texts if the models
    know no language. Ties go to the language that comes first by name. Repeated rows and other columns pass
    through, except columns named like a result.
    """
    kept, schema = with_results(texts, "lang_pred string, score double, cross_entropy double, accepted boolean", text)
    if not models.languages:
        return texts.select(kept).selectExpr("*", f"'{UNKNOWN}' AS lang_pred", "0D AS score", "0D AS cross_entropy", "false AS accepted")
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in text_blocks(batches, text):
            whole = [t or "" for t in block[text].to_pylist()]
            pieces = [(row, t[i : i + PIECE]) for row, t in enumerate(whole) for i in range(0, max(1, len(t)), PIECE)]
            rows = np.array([row for row, _ in pieces])
            entropy, sizes = known.entropies([piece for _, piece in pieces])
            weights = np.bincount(rows, sizes, len(whole))
            entropy = np.stack([np.bincount(rows, column * sizes, len(whole)) for column in entropy.T], axis=1) / np.maximum(weights, 1)[:, None]
            best, some = entropy.argmin(axis=1), weights > 0
            lowest = entropy[np.arange(len(whole)), best]
            names = np.where(some, np.array(known.languages, object)[best], UNKNOWN)
            new = [pa.array(names, pa.string()), pa.array(np.where(some, _shares(entropy, known.sharpness).max(axis=1), 0.0)), pa.array(lowest), pa.array(some & (lowest <= known.limits[best]))]
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), *new], schema.names)

    return texts.mapInArrow(label, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the rest."""
    documents = read(spark, folder, "documents", "doc_id", "text", "lang")
    models = train(documents.where(fold("doc_id", 4) != 2))
    marked = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return identify(marked, models)
