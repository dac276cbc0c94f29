"""Exact duplicates through an index of live digests behind a cuckoo filter.

The filter tells in two bucket reads that a digest is new. Only when it says "maybe" is the stored
content of that bucket compared, so results are exact. Digests can be inserted and deleted. A filter
that overflows is rebuilt at twice the size from the stored keys.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.tables import read

SLOTS, MAX_MOVES, FIRST_BUCKETS = 4, 200, 1 << 10
#: Characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"


class DigestIndex:
    """Digests with a value each."""

    def __init__(self, buckets: int = FIRST_BUCKETS) -> None:
        self.buckets = buckets
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.content: list[dict[bytes, tuple]] = [{} for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's tag and its two buckets; either bucket follows from the other and the tag."""
        tag = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") % self.buckets
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 % self.buckets)

    def _slot(self, bucket: int, tag: int) -> int:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.tags[slot] == tag:
                return slot
        return -1

    def get(self, digest: bytes) -> tuple | None:
        tag, first, second = self._places(digest)
        if self._slot(first, tag) < 0 and self._slot(second, tag) < 0:
            return None
        return self.content[first].get(digest)

    def put(self, digest: bytes, value: tuple) -> None:
        """Stores or replaces the digest's value."""
        tag, first, second = self._places(digest)
        new = digest not in self.content[first]
        self.content[first][digest] = value
        if new and not self._insert(tag, first, second):
            self._grow()

    def remove(self, digest: bytes) -> None:
        tag, first, second = self._places(digest)
        if self.content[first].pop(digest, None) is not None:
            slot = self._slot(first, tag)
            self.tags[slot if slot >= 0 else self._slot(second, tag)] = 0

    def _insert(self, tag: int, first: int, second: int) -> bool:
        for bucket in (first, second):
            if (slot := self._slot(bucket, 0)) >= 0:
                self.tags[slot] = tag
                return True
        bucket = second
        for move in range(MAX_MOVES):  # each tag pushed out goes to its other bucket
            slot = bucket * SLOTS + move % SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            bucket = self._other(bucket, tag)
            if (slot := self._slot(bucket, 0)) >= 0:
                self.tags[slot] = tag
                return True
        return False

    def _grow(self) -> None:
        stored = list(self.items())
        buckets = self.buckets
        while True:
            buckets *= 2
            self.__init__(buckets)
            for digest, value in stored:
                tag, first, second = self._places(digest)
                self.content[first][digest] = value
                if not self._insert(tag, first, second):
                    break
            else:
                return

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        for bucket in self.content:
            yield from bucket.items()


_GROUPS = pa.schema([("digest", pa.binary()), ("n", pa.int64()), ("size", pa.int64()), ("keep_id", pa.int64())])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest: its number of rows, and the longest one with the smallest id. Digests with no rows left go."""
    index = DigestIndex()
    for batch in batches:
        for digest, n, size, keep_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            known = index.get(digest)
            if known:
                n += known[0]
                size, keep_id = max((known[1], -known[2]), (size, -keep_id))
                keep_id = -keep_id
            if n:
                index.put(digest, (n, size, keep_id))
            else:
                index.remove(digest)
    rows = [(digest, *value) for digest, value in index.items()]
    for i in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i : i + 10_000], strict=True), _GROUPS, strict=True)], schema=_GROUPS)


def _gathered(rows: DataFrame) -> DataFrame:
    """`_gather` within each input partition, then over all rows of a digest, so a frequent digest is a row per partition."""
    schema = "digest binary, n long, size long, keep_id long"
    return rows.mapInArrow(_gather, schema).repartition("digest").mapInArrow(_gather, schema)


def digests(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, SHA-256 of the text without blanks, and the text's length in code points. Null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return texts.select(F.col(key).alias("key"), F.unhex(F.sha2(F.translate(whole, BLANKS, ""), 256)).alias("digest"), F.length(whole).cast("long").alias("size"))


def update_live(live: DataFrame | None, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """The number of live rows per digest, after adding and removing the rows of `digests` tables.

    live: an earlier result of this function, or None. Digests without live rows are left out.
    Removing a row that was never added is the caller's error and leaves a negative number.
    """
    changes = added.selectExpr("digest", "1L AS n", "0L AS size", "0L AS keep_id")
    if removed is not None:
        changes = changes.unionByName(removed.selectExpr("digest", "-1L AS n", "0L AS size", "0L AS keep_id"))
    if live is not None:
        changes = changes.unionByName(live.selectExpr("digest", "n", "0L AS size", "0L AS keep_id"))
    return _gathered(changes).select("digest", "n")


def duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its key, keep_id, group_size, kept and text_sha256.

    Rows are equal if their texts are, blanks aside. The longest one stays; of several, the smallest key.
    Null counts as empty, so null, empty and blank texts form one group. A key that occurs twice is
    two rows of its group, both with the same keep_id. An empty table gives an empty result.
    """
    rows = digests(texts, key, text)
    groups = _gathered(rows.selectExpr("digest", "1L AS n", "size", "key AS keep_id")).where("n > 1").drop("size")
    own = F.coalesce("keep_id", "key")
    joined = rows.join(groups, "digest", "left")
    return joined.select(F.col("key").alias(key), own.alias("keep_id"), F.coalesce("n", F.lit(1).cast("long")).alias("group_size"), (own == F.col("key")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return duplicates(read(spark, folder, "documents", "doc_id", "text"))
