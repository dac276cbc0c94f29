"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, and the middle is moved to the end behind marks,
so that a model learns to write what fits between two parts. Arrow's compute functions do this for a batch at
a time: texts become lists of characters, the flattened characters know their text and their place in it, and
those of each part are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.arrays import text_blocks, utf8
from fanin.llm.tables import read, with_results

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"
#: Percentages of texts that stay as they are, and of the others that start with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: Characters of a text that are taken apart at a time.
STRETCH = 1 << 20
NOTHING = pa.scalar("", pa.large_string())


def characters(texts: pa.Array) -> pa.Array:
    """Each text as the list of its characters (code points)."""
    data, starts = utf8(texts)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    units = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(first, len(data))), pa.py_buffer(data))
    return pa.LargeListArray.from_arrays(np.searchsorted(first, starts), units)


def divided(texts: pa.Array, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Prefixes, middles and suffixes of texts without nulls that are cut after `low` and after `high` characters."""
    if len(texts) == 1 and pc.binary_length(texts)[0].as_py() > 4 * STRETCH:
        whole = texts[0].as_py()
        stretches = [divided(pa.array([whole[s : s + STRETCH]]), low - s, high - s) for s in range(0, len(whole), STRETCH)]
        return [pa.array(["".join(part[0].as_py() for part in parts)], pa.large_string()) for parts in zip(*stretches, strict=True)]
    lists = characters(texts)
    units, owner, starts = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy(), lists.offsets.to_numpy()
    place = np.arange(len(units)) - starts[owner]
    role = (place >= low[owner]).astype(np.int8) + (place >= high[owner])
    parts = []
    for part in range(3):
        chosen = role == part
        ends = np.append(0, np.cumsum(np.bincount(owner[chosen], minlength=len(texts))))
        parts.append(pc.binary_join(pa.LargeListArray.from_arrays(ends, units.filter(pa.array(chosen))), NOTHING))
    return parts


def rearranged(texts: pa.Array, draws: list[np.ndarray], plain: int, suffix_first: int) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text, from four random numbers each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = pc.utf8_length(texts).to_numpy().astype(np.int64)
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    as_is = (n == 0) | pc.match_substring_regex(texts, _ANY_MARK).to_numpy(zero_copy_only=False) | (draws[2] % 100 >= 100 - plain)
    prefix, middle, suffix = divided(texts, *cuts)
    join = lambda *parts: pc.binary_join_element_wise(*(p if isinstance(p, pa.Array) else pa.scalar(p, pa.large_string()) for p in parts), NOTHING)
    kind = np.where(as_is, 0, np.where(draws[3] % 100 < suffix_first, 1, 2))
    output = pc.choose(pa.array(kind), texts, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    form = pa.array(["plain", "spm", "psm"]).take(pa.array(kind))
    return [pa.array(n), form, pa.array(cuts[0], mask=as_is), pa.array(cuts[1] - cuts[0], mask=as_is), output.cast(pa.string())]


def fill_in_middle(texts: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "1", plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """The columns of `texts` but the text, with n (its characters), form, prefix_chars, middle_chars and output.

    form: `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain`, an unchanged text. Empty texts and those
    that hold one of the marks are always plain; a null text is empty. The cuts depend on seed and key only, so
    equal rows and repeated runs give equal results. Other columns pass through, except columns named like a
    result; an empty table gives an empty result.
    """
    numbers = [f"_draw{k}" for k in range(4)]
    kept, schema = with_results(texts, "n long, form string, prefix_chars long, middle_chars long, output string", text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = texts.select(F.struct(*kept).alias("kept"), F.col(text).alias("text"), *(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(c) for k, c in enumerate(numbers)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            new = rearranged(block["text"], [block[c].to_numpy() for c in numbers], plain, suffix_first)
            yield pa.RecordBatch.from_arrays([*block["kept"].flatten(), *new], schema.names)

    return drawn.mapInArrow(work, schema)


def original(output: pa.Array, form: pa.Array) -> pa.Array:
    """The texts that outputs were made from."""
    moved = pc.not_equal(form, "plain")
    parts = pc.split_pattern_regex(output.filter(moved), _ANY_MARK)
    first, second, middle = (pc.list_element(parts, k) for k in (1, 2, 3))
    psm = pc.equal(form.filter(moved), "psm")
    return pc.replace_with_mask(output, moved, pc.binary_join_element_wise(pc.if_else(psm, first, second), middle, pc.if_else(psm, second, first), ""))


def restore(rows: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `fill_in_middle` with the text instead of the output. A column already named like the text is replaced."""
    kept, schema = with_results(rows, f"`{text}` string", "output")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "output"):
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), original(block["output"], block["form"])], schema.names)

    return rows.mapInArrow(work, schema)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the result and of the text restored from it."""
    rows = fill_in_middle(read(spark, folder, "documents", "doc_id", "text"))
    restored = restore(rows.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
