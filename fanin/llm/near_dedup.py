"""Near duplicates by order MinHash and banded alignment.

Words are compared in lower case without punctuation. For each of several hash functions, a text's
sketch holds the few shingles of five words, or the few word pairs, with the smallest hashes, in the order of
the text. One that repeats counts with its occurrence number, so order and repetition both matter. Texts that
share a sketch are candidates. An alignment then decides: two texts are near duplicates if it matches 0.9 of
the longer one's words, as after scattered edits, or 0.8 of all their shingles, as after an inserted passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.arrays import scrambled, text_blocks
from fanin.llm.graph import components
from fanin.llm.tables import cut, read

#: Words in a shingle, sketches of shingles and of word pairs, and minima in a sketch. Two texts that just have 0.8 of
#: their shingles in common share a sketch of these in 0.999 of cases; two that just have 0.9 of their words in common,
#: with changes scattered over the text, share few shingles but one of the pairs' sketches in 0.98.
SHINGLE, SKETCHES, PAIR_SKETCHES, MINIMA = 5, 10, 10, 3
SAME_SHINGLES, SAME_WORDS = 0.8, 0.9
#: Hash functions whose minima over a text's words, four bits each, form its signature. Texts that just count as
#: near duplicates agree in 104 on average. Candidates that agree in fewer than LEAST_AGREEING are aligned only
#: if an exact count finds enough in common.
SIGNATURE, LEAST_AGREEING = 128, 94
#: Texts and bytes of hashes in a block when texts under one leader are compared, and hashes compared at a time.
BLOCK, BLOCK_BYTES, COLUMNS = 4_096, 1 << 25, 4_096
_WORDS = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


@lru_cache(1)
def _seeds() -> np.ndarray:
    return np.random.default_rng(7_919).integers(1, 2**63, SIGNATURE, dtype=np.uint64)


def _numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """New hashes that tell a text's equal ones apart by their occurrence number."""
    order = np.lexsort((hashes, owner))  # stable, so equal ones keep their order in the text
    same = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])])
    places = np.arange(len(order))
    numbered = np.empty_like(hashes)
    numbered[order] = scrambled(hashes[order] + (places - np.maximum.accumulate(np.where(same, 0, places))).astype(np.uint64))
    return numbered


def hashed(texts: list[str | None], *lengths: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, hashes of all texts' runs of that many words, and where each text starts.

    A text of fewer words has one run of them all.
    """
    lists = [words(t) or [""] for t in texts]
    ids: dict[str, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for ws in lists for w in ws), np.int64)
    raw = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in ids], np.uint64)[codes]
    sizes = np.array([len(ws) for ws in lists])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(raw)) - starts[owner]
    left = sizes[owner] - place
    found = []
    for length in lengths:
        total = np.zeros(len(raw), np.uint64)
        for k in range(length):
            ahead = np.zeros(len(raw), np.uint64)
            ahead[: max(0, len(raw) - k)] = raw[k:]
            total = scrambled(total + np.where(left > k, ahead, np.uint64(k + 1)))
        kept = (left >= length) | (place == 0)
        found.append((_numbered(total[kept], owner[kept]), np.searchsorted(owner[kept], np.arange(len(texts) + 1))))
    return found


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's signature as SIGNATURE / 16 numbers of 64 bits."""
    marks = np.zeros((len(starts) - 1, SIGNATURE // 16), np.uint64)
    for k, seed in enumerate(_seeds()):
        least = np.minimum.reduceat(scrambled(hashes ^ seed), starts[:-1])
        marks[:, k // 16] |= (least & np.uint64(15)) << np.uint64(k % 16 * 4)
    return marks


def sketches(hashes: np.ndarray, starts: np.ndarray, numbers: range) -> np.ndarray:
    """The sketches of these numbers for each text."""
    first = starts[:-1]
    owner = np.repeat(np.arange(len(first)), np.diff(starts))
    found = np.empty((len(first), len(numbers)), np.uint64)
    highest = np.uint64(2**64 - 1)
    for column, k in enumerate(numbers):
        ranks = scrambled(hashes ^ _seeds()[k])
        places = np.full((len(first), MINIMA), len(hashes))
        for m in range(MINIMA):
            at = np.flatnonzero(ranks == np.minimum.reduceat(ranks, first)[owner])
            at = at[ranks[at] != highest]
            places[owner[at], m] = at
            ranks[at] = highest
        places.sort(axis=1)
        chosen = np.append(hashes, np.uint64(0))[places]
        total = np.full(len(first), k + 1, np.uint64)
        for m in range(MINIMA):
            total = scrambled(total + chosen[:, m])
        found[:, column] = total
    return found


def matched(a: list, b: list, band: int) -> int:
    """The most entries that an alignment of both lists can match, none of them moving by more than `band` places."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    # Longest common subsequence, a row at a time as the bits of a number; the window keeps to the band.
    places: dict = {}
    for i, entry in enumerate(a):
        places[entry] = places.get(entry, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, window = full, (1 << 2 * band + 1) - 1
    for j, entry in enumerate(b):
        if match := places.get(entry, 0) & (window << j >> band):
            step = row & match
            row = (row + step | row - step) & full
    return start + end + len(a) - row.bit_count()


def near(a: list[str], b: list[str]) -> bool:
    """Whether two texts, as lists of words, are near duplicates."""
    longer = max(len(a), len(b))
    band = int(longer * (1 - SAME_SHINGLES)) + SHINGLE
    if longer - min(len(a), len(b)) > band:
        return False
    same = matched(a, b, band)
    if same >= SAME_WORDS * longer:
        return True
    if same < SAME_SHINGLES * longer - SHINGLE:
        return False
    a, b = ([tuple(w[i : i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))] for w in (a, b))
    same = matched(a, b, band)
    return same >= SAME_SHINGLES * (len(a) + len(b) - same)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        texts = block["text"].to_pylist()
        by_word, by_pair, by_shingle = hashed(texts, 1, 2, SHINGLE)
        found = np.hstack([sketches(*by_shingle, range(SKETCHES)), sketches(*by_pair, range(SKETCHES, SKETCHES + PAIR_SKETCHES))])
        marks = signatures(*by_word)
        same = [xxhash.xxh3_128_digest(" ".join(words(t)).encode()) for t in texts]
        columns = [block["id"], pa.array(same), pa.array(list(found.view(np.int64))), pa.array(list(marks.view(np.int64)))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "same", "sketches", "marks"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both texts, those that are similar."""
    last: tuple[int | None, list[str]] = (None, [])
    for block in batches:
        found = []
        for a, b, text_a, text_b in zip(*(block[c].to_pylist() for c in ("a", "b", "text_a", "text_b")), strict=True):
            if a != last[0]:
                last = (a, words(text_a))
            found.append(near(last[1], words(text_b)))
        yield pa.RecordBatch.from_arrays([block["a"], block["b"]], ["a", "b"]).filter(pa.array(found, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough. Texts in no pair are shuffled once, the others once more at most."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.join(ids, "id", "left_semi")
    with_b = pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words and shingles as hashes of 32 bits."""
    for block in text_blocks(batches, "text"):
        by_word, by_shingle = hashed(block["text"].to_pylist(), 1, SHINGLE)
        packed = lambda hashes, starts: pa.array([x.tobytes() for x in np.split((hashes >> np.uint64(32)).astype(np.uint32), starts[1:-1])], pa.binary())
        yield pa.RecordBatch.from_arrays([block["id"], packed(*by_word), packed(*by_shingle)], ["id", "words", "shingles"])


def in_common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each array on the left has in common with each on the right."""
    total = np.zeros((len(left), len(right)), np.float32)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(both), COLUMNS):
        part = both[start : start + COLUMNS]
        sides = []
        for arrays in (left, right):
            side = np.zeros((len(arrays), len(part)), np.float32)
            for row, hashes in zip(side, arrays, strict=True):
                at = np.searchsorted(part, hashes)
                at[at == len(part)] = 0
                row[at[part[at] == hashes]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def _overlap(block: pa.Table) -> pa.Table:
    """Pairs of a text that is apart from the leader and another one, of different groups, with enough in common to be near duplicates."""
    asks = block["asks"].to_numpy()
    ids, own, apart = (block[c].to_numpy() for c in ("id", "own", "apart"))
    a, b = np.flatnonzero(asks), np.flatnonzero(~asks | block["alone"].to_numpy())
    wanted = (own[a][:, None] != own[b]) & (~apart[b] | (ids[a][:, None] < ids[b]))
    if wanted.any():
        words, shingles = ([np.frombuffer(x, np.uint32) for x in block[c].to_pylist()] for c in ("words", "shingles"))
        sizes = lambda arrays, rows: np.array([len(arrays[r]) for r in rows], np.float32)
        lost = np.float32(0.999)  # two of a text's hashes may be equal by chance
        same_words = in_common([words[r] for r in a], [words[r] for r in b])
        enough = same_words >= lost * SAME_WORDS * np.maximum(sizes(words, a)[:, None], sizes(words, b))
        same = in_common([shingles[r] for r in a], [shingles[r] for r in b])
        enough |= same >= lost * SAME_SHINGLES * (sizes(shingles, a)[:, None] + sizes(shingles, b) - same)
        wanted &= enough
    x, y = np.nonzero(wanted)
    x, y = ids[a[x]], ids[b[y]]
    return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})


def _overlapping(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) under one leader that may link two groups.

    placed: leader, id, own (the id's group so far) and apart (whether that isn't the leader's group).
    Texts under a leader are compared in blocks, each pair of blocks in one task, and only pairs that have enough
    words or shingles in common become rows. So a passage that very many texts share doesn't yield all their pairs.
    """
    members = placed.join(placed.where("apart").select("leader").distinct(), "leader", "left_semi")
    needed = texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    counted = cut(needed.mapInArrow(_count, "id long, words binary, shingles binary"))
    members = members.join(counted.select("id", (F.length("words") + F.length("shingles")).alias("bytes")), "id")
    blocks = lambda rows: F.ceil(F.greatest(F.count_if(rows) / BLOCK, F.sum(F.when(rows, F.col("bytes"))) / BLOCK_BYTES)).cast("int")
    sizes = members.groupBy("leader").agg(blocks(F.col("apart")).alias("asking"), blocks(F.lit(True)).alias("asked"))
    members = members.join(sizes, "leader").withColumn("alone", F.expr("asking = 1 AND asked = 1"))  # then one copy of a text will do
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    kept = ("leader", "id", "own", "apart", "alone")
    asking = members.where("apart").select(*kept, F.lit(True).alias("asks"), block("asking").alias("i"), every("asked").alias("j"))
    asked = members.where("NOT (apart AND alone)").select(*kept, F.lit(False).alias("asks"), every("asking").alias("i"), block("asked").alias("j"))
    return asking.unionByName(asked).join(counted, "id").groupBy("leader", "i", "j").applyInArrow(_overlap, "a long, b long").distinct()


def _agreeing(a: str, b: str) -> Column:
    """How many of the minima in two signatures are equal."""
    total = F.lit(SIGNATURE)
    for k in range(SIGNATURE // 16):
        odd = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        odd = odd.bitwiseOR(F.shiftrightunsigned(odd, 1))
        odd = odd.bitwiseOR(F.shiftrightunsigned(odd, 2))
        total = total - F.bit_count(odd.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its key, keep_id, group_size and kept.

    A group is what near duplicates connect; its smallest key stays. Null, empty and wordless texts form one
    group. Texts under five words are near duplicates only if their words are equal. A repeated key is one member of its group
    and as many rows of the result. An empty table gives an empty result.

    Each text is first aligned with the smallest key among those that share a sketch with it, if their signatures
    are alike. What this leaves apart is then compared with everything else under the same smallest key, and
    aligned where enough words or shingles are in common. So no link depends on a chosen representative, while
    a large group of copies costs one alignment per copy.
    """
    texts = texts.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = cut(texts.mapInArrow(_sketch, "id long, same binary, sketches array<long>, marks array<long>"))
    distinct = cut(sketched.groupBy("same").agg(F.min(F.struct("id", "sketches", "marks")).alias("first")).select("same", "first.*"))
    members = sketched.select("id", "same").join(distinct.select("same", F.col("id").alias("first")), "same").select("id", "first")

    entries = distinct.select("id", F.explode("sketches").alias("sketch"))
    leaders = entries.groupBy("sketch").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = cut(entries.join(leaders, "sketch"))
    first_pairs = shared.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    signed = lambda name: distinct.select(F.col("id").alias(name), F.col("marks").alias(f"marks_{name}"))
    fitting = _agreeing("marks_a", "marks_b") >= LEAST_AGREEING
    aligned = cut(first_pairs.join(signed("b"), "b").join(signed("a"), "a").where(fitting).select("a", "b"))
    links = cut(_verified(aligned, texts))

    found = components(links)
    group = lambda name, alias: found.select(F.col("id").alias(name), F.col("component").alias(alias))
    placed = shared.select("leader", "id").distinct().join(group("id", "own"), "id", "left").join(group("leader", "leading"), "leader", "left")
    placed = placed.select("leader", "id", F.coalesce("own", "id").alias("own"), F.coalesce("leading", "leader").alias("leading"))
    placed = cut(placed.withColumn("apart", F.expr("own != leading")).drop("leading"))
    rest_pairs = cut(_overlapping(placed, texts)).join(aligned, ["a", "b"], "left_anti")
    found = components(links.unionByName(cut(_verified(rest_pairs, texts))))

    grouped = members.join(found.select(F.col("id").alias("first"), "component"), "first", "left").select("id", F.coalesce("component", "first").alias("keep_id"))
    sizes = grouped.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "keep_id").select(F.col("id").alias(key), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one of each group that stays."""
    return near_duplicates(read(spark, folder, "documents", "doc_id", "text"))
