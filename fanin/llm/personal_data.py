"""Personal data in texts: exact patterns, and a semi-Markov conditional random field beside them.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers. The
field learns from what they find. It scores whole candidate spans by features such as their digits,
separators and checksums, so it also recognises spans that the patterns are too strict for, such as
phone numbers without a country code. It chooses boundaries and kinds together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.arrays import text_blocks
from fanin.llm.tables import read, sample, with_results

KINDS = ("email", "ip", "card", "phone")
#: Texts that the field learns from, and stretches of text cut out of them.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 20_000, 50_000
#: Candidate spans that are scored at a time.
BLOCK = 4_096
#: Longest span in atoms, by how much a found span must beat leaving it out, and characters taken on each side of a digit.
LONGEST, MARGIN, REACH = 16, 3.0, 64
EPOCHS, STEP, DECAY = 4, 0.2, 1e-4
Span = tuple[int, int, str]

_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL, _EMAIL_HERE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL), re.compile(_LOCAL)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR, _ATOM, _NOT_DIGIT = re.compile("[0-9]+|@"), re.compile(r"[A-Za-z0-9]+|\s|."), re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether the number is at most 255, however many zeros it starts with."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[re.Match]:
    """Like a search for the whole pattern again and again, but no run of characters is read twice."""
    end = 0
    while found := (end and _EMAIL_HERE.match(text, end)) or _EMAIL.search(text, end):
        yield found
        end = found.end()


def exact_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then by kind. Matches that fail their check are dropped."""
    spans = [(*m.span(), "email") for m in _emails(text)] if "@" in text else []
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @, from blank to blank; those that touch are one."""
    start = end = -1
    for anchor in _ANCHOR.finditer(text):
        if anchor.end() <= end:
            continue
        low = max(text.rfind(" ", max(0, anchor.start() - REACH), anchor.start()) + 1, anchor.start() - REACH, 0)
        high = text.find(" ", anchor.end(), anchor.end() + REACH)
        high = high if high >= 0 else min(len(text), anchor.end() + REACH)
        if low <= end + 1 and start >= 0:
            end = high
            continue
        if start >= 0:
            yield start, end
        start, end = low, high
    if start >= 0:
        yield start, end


def _features(span: str, before: str, after: str) -> list[bool]:
    digits = _NOT_DIGIT.sub("", span)
    n = len(digits)
    name, at, domain = span.partition("@")
    parts = span.split(".")
    letters = any(c.isalpha() for c in span)
    return [
        True, bool(at), bool(name and at and "." in domain.strip(".") and "@" not in domain), " " in span, letters, letters and not at,
        n < 7, 7 <= n < 10, 10 <= n <= 13, 14 <= n <= 19, n > 19, 14 <= n <= 19 and luhn(digits), 14 <= n <= 19 and not luhn(digits),
        len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and _is_byte(p) for p in parts), span.count(".") == 3, span[0] == "+", "+" in span[1:], "(" in span and ")" in span, "-" in span,
        any(c not in "+() .-@_%" and not c.isalnum() for c in span), not (span[0].isalnum() or span[0] in "+("), not span[-1].isalnum(), before in tuple("+.-@(_%"), after in tuple("-@_%"),
    ]


def candidates(text: str) -> Iterator[tuple[list[tuple[int, int, int, int]], np.ndarray]]:
    """The spans that a window allows and their features, in blocks of bounded size.

    A span is given by its first atom, the atom after its last, and its start and end in the text. They come by last atom.
    """
    recent: deque[tuple[int, int]] = deque(maxlen=LONGEST)
    anchor, places, rows = -1, [], []
    for j, atom in enumerate(_ATOM.finditer(text)):
        if _ANCHOR.search(atom[0]):
            anchor = j
        if atom[0].isspace():
            recent.append((j, -1))  # no span starts or ends with a blank
            continue
        recent.append((j, atom.start()))
        end = atom.end()
        for i, start in recent:
            if i <= anchor and start >= 0:
                places.append((i, j + 1, start, end))
                rows.append(_features(text[start:end], text[start - 1 : start], text[end : end + 1]))
        if len(rows) >= BLOCK:
            yield places, np.array(rows, float)
            places, rows = [], []
    if rows:
        yield places, np.array(rows, float)


def best(text: str, weights: np.ndarray) -> list[Span]:
    """The spans of the highest-scoring way to divide a window.

    Only the last LONGEST atoms' best divisions are kept, each as its last span and the division before that.
    """
    states: deque[tuple[float, tuple | None]] = deque([(0.0, None)], maxlen=LONGEST + 1)
    done = 0
    for places, features in candidates(text):
        scores = features @ weights - MARGIN
        kinds, highest = scores.argmax(axis=1), scores.max(axis=1)
        for k in np.flatnonzero(highest > 0):
            i, j, start, end = places[k]
            for _ in range(j - done):
                states.append(states[-1])
            done = j
            total, before = states[i - j - 1]
            if total + highest[k] > states[-1][0]:
                states[-1] = (total + highest[k], (before, (start, end, KINDS[kinds[k]])))
    spans, division = [], states[-1][1]
    while division:
        division, span = division
        spans.append(span)
    return spans[::-1]


class Example:
    """A short window with its true spans."""

    def __init__(self, text: str, truth: Iterable[Span]) -> None:
        blocks = list(candidates(text))
        self.places = [place for places, _ in blocks for place in places]
        self.features = np.concatenate([features for _, features in blocks]) if blocks else np.zeros((0, 0))
        self.n = max((j for _, j, _, _ in self.places), default=0)
        truth = set(truth)
        self.wanted = np.array([[(start, end, kind) in truth for kind in KINDS] for _, _, start, end in self.places], float)

    def slope(self, weights: np.ndarray) -> np.ndarray:
        """The gradient of the log-likelihood of the true division."""
        scores = self.features @ weights
        either = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(self.n + 1, -np.inf), np.full(self.n + 1, -np.inf)
        ahead[0] = behind[-1] = 0
        done = 0
        for k, (i, j, _, _) in enumerate(self.places):
            while done < j:
                done += 1
                ahead[done] = np.logaddexp(ahead[done], ahead[done - 1])
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + either[k])
        done = self.n
        for k in sorted(range(len(self.places)), key=lambda k: -self.places[k][0]):
            i, j = self.places[k][:2]
            while done > i:
                done -= 1
                behind[done] = np.logaddexp(behind[done], behind[done + 1])
            behind[i] = np.logaddexp(behind[i], behind[j] + either[k])
        outer = np.array([ahead[i] + behind[j] for i, j, _, _ in self.places]) - ahead[-1]
        return self.features.T @ (self.wanted - np.exp(np.minimum(scores + outer[:, None], 0)))


def _examples(text: str) -> list[tuple[str, list[Span]]]:
    """A window and its true spans; with an international phone number, also the same without the country code."""
    spans = exact_spans(text)
    phones = [s for s in spans if s[2] == "phone"]
    examples = [(text, spans)]
    if len(phones) == 1 == len(spans) and " " in text[phones[0][0] : phones[0][1]]:
        start, end, _ = phones[0]
        cut = text.index(" ", start) + 1
        examples.append((text[:start] + text[cut:], [(start, end - cut + start, "phone")]))
    return examples


def fit(texts: list[str]) -> np.ndarray:
    """Feature weights for each kind, learned from windows of text."""
    examples = [Example(*example) for whole in texts for example in _examples(whole)]
    examples = [e for e in examples if e.places]
    weights = np.zeros((len(_features("0", "", "")), len(KINDS)))
    weights[0] = -2.0
    squares = np.full_like(weights, 1e-2)
    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            slope = examples[k].slope(weights) - DECAY * weights
            squares += slope**2
            weights += STEP * slope / np.sqrt(squares)
    return weights


def train(texts: DataFrame, key: str = "doc_id", size: int = SAMPLE_TEXTS) -> np.ndarray:
    """Weights learned from about `size` texts of the columns key and text, and at most SAMPLE_WINDOWS stretches of them."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = [t[a:b] for t in block["text"].to_pylist() if t for a, b in windows(t) if b - a <= 4 * REACH]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])

    found = sample(texts, key, size).select("text").mapInArrow(cut_out, "text string").distinct()
    return fit(sorted(r.text for r in found.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_WINDOWS).collect()))


def find(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The exact spans, and those with what the field adds where there are none."""
    exact = exact_spans(text)
    starts, ends = [s for s, _, _ in exact], [0, *accumulate((e for _, e, _ in exact), max)]
    added = []
    for low, high in windows(text):
        for start, end, kind in best(text[low:high], weights):
            if ends[bisect_left(starts, end + low)] <= start + low:  # no exact span reaches into it
                added.append((start + low, end + low, kind))
    return exact, sorted(exact + added, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_spans(texts: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """The columns of `texts` but the text, with exact_spans and spans: kind, start and end (exclusive) in code points.

    Null and empty texts have none. Repeated rows and other columns pass through, except columns named like a result.
    """
    span = "array<struct<kind: string, start: long, end: long>>"
    kept, schema = with_results(texts, f"exact_spans {span}, spans {span}", text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            found = [find(t or "", weights) for t in block[text].to_pylist()]
            new = [pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in spans] for spans in column], kind) for column in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), *new], schema.names)

    return texts.mapInArrow(search, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many exact spans of each kind it has, a digest of them, and all spans as text."""
    documents = read(spark, folder, "documents", "doc_id", "text")
    found = personal_spans(documents, train(documents))
    written = lambda spans: f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"cast(size(filter(exact_spans, s -> s.kind = '{kind}')) AS long) AS n_{kind}" for kind in KINDS]
    return found.selectExpr("doc_id", *counts, f"sha2({written('exact_spans')}, 256) AS base_sha256", f"{written('spans')} AS spans")
