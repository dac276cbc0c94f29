"""Mixing sources to target weights, in blocks of equal length.

The words of each source's texts, laid end to end, are cut into blocks. A source's target sets how many
slots of the mix it fills. These slots are drawn into the output shards, which gives every shard a
multinomial count for each source, with fixed totals. The counts say which of the source's slots a shard
holds, and a pseudorandom permutation of the source's blocks says which block a slot takes, so no block is
taken again before all others were. Blocks meet the texts by their index.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanin.llm.tables import cut, read

WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2
#: Words in a block, blocks in an output shard on average, slots drawn from one row, slots in a task, rows in a running sum.
BLOCK, SHARD, STRIDE, TASK, RUN = 128, 65_536, 50_000, 200_000, 2_000
ROUNDS = 12
_WORD = r"[^\x20\x09-\x0D]+"


def sizes(texts: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """id, source and number of words; null texts have none."""
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")
    return texts.select(F.col(key).alias("id"), F.col(source).alias("source"), words.alias("size"))


def targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """rank, source, source_size and target of each source; a row per source, so one task can order them.

    Sources by name, null last, take the weights in turn. The targets add up to `share` of all words. None is
    above `most` times its source; what that leaves over goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    ranked = totals.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # If all sources before this one are at their limits, the others share the rest at this level.
    filling = everything.orderBy(F.col("limit") / F.col("weight"), "rank")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = limited.withColumn("level", rest / F.sum("weight").over(after))
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return level.select("rank", "source", "source_size", target.alias("target"))


def _permuted(index: Column, source: Column, n: Column) -> Column:
    """Another number below n for each index below n. In each round, pairs of numbers swap places or not, by a hash."""

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit("pair"), r, source), n) - x, n)
        return F.when(F.xxhash64(F.lit("swap"), r, source, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def laid_out(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each row with its source's rank, size and target, and the place of its first word in the source."""
    rows = sized.join(sources, sized.source.eqNullSafe(sources.source)).drop(sources.source)
    runs = max(1, sized.count() // RUN)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(runs)))
    ahead = Window.partitionBy("rank").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("rank", "run").agg(F.sum("size").alias("words")).select("rank", "run", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("rank", "run").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, ["rank", "run"]).withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))).drop("run")


def draws(sources: DataFrame) -> tuple[DataFrame, int]:
    """How many slots each output shard gets of each source, by chance: rank, blocks (of the source), shard and count; and the number of tasks that all slots take."""
    blocks = F.ceil(F.col("source_size") / BLOCK)
    filled = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    counted = sources.where("source_size > 0").select("rank", blocks.alias("blocks"), filled.alias("slots")).where("slots > 0")
    total = counted.agg(F.sum("slots")).first()[0] or 0
    shards, tasks = math.ceil(total / SHARD), 1 + total // TASK
    strides = counted.withColumn("stride", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(STRIDE).cast("long"))))
    drawn = strides.repartition(tasks, "rank", "stride").withColumn("slot", F.explode(F.sequence("stride", F.least(F.col("stride") + STRIDE, "slots") - 1)))
    shard = F.pmod(F.xxhash64(F.lit("shard"), "rank", "slot"), F.lit(max(1, shards)))
    return drawn.groupBy("rank", "blocks", shard.alias("shard")).count(), tasks


def slots(sources: DataFrame) -> DataFrame:
    """The mix: rank, block, round (how often the source was used up before) and shard of every slot.

    A shard takes as many of a source's slots as were drawn for it, from where the shard before it ended.
    """
    drawn, tasks = draws(sources)
    before = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0).cast("long")))
    numbered = placed.repartition(tasks, "rank", "shard").withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)))
    block = _permuted(F.col("slot") % F.col("blocks"), F.col("rank"), F.col("blocks"))
    return numbered.select("rank", block.alias("block"), F.floor(F.col("slot") / F.col("blocks")).alias("round"), "shard")


def pieces(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """What the mix takes of each row: id, round, shard, first word (from 0) and number of words."""
    end = F.col("start") + F.col("size")
    cuts = placed.where("size > 0").select("rank", "id", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))).alias("block"))
    joined = cuts.join(slots(sources).hint("merge"), ["rank", "block"])  # grows with the texts, so it is never broadcast
    first = F.greatest(F.col("block") * BLOCK, "start")
    return joined.select("id", "round", "shard", (first - F.col("start")).alias("first"), (F.least((F.col("block") + 1) * BLOCK, end) - first).alias("words"))


def plan(texts: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """For every row: its key, size, source_size, target and taken, the words that the mix takes of it.

    Null and empty texts have size and taken 0; a null source is a source. No row is taken more than twice over.
    The same table gives the same mix each time. Keys should be unique: rows that share one each show what is
    taken of them all. An empty table gives an empty result.
    """
    sized = cut(sizes(texts, key, text, source))
    sources = cut(targets(sized))
    placed = laid_out(sized, sources)
    taken = pieces(placed, sources).groupBy("id").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "id", "left").select(F.col("id").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed(texts: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", shard: str | None = None) -> DataFrame:
    """The mix as rows like those of `texts`. Each unbroken run of words that is taken of a text is a row of its own.

    So a text that is taken whole is one row, unchanged, and no row joins words that weren't neighbours. Words keep
    the blanks before them. Texts of which nothing is taken, or without words, are left out. Rows that share a key
    take part as one.
    shard: name for a further column with the output shard (that of the run's first block), to write the mix by.
    """
    sized = cut(sizes(texts, key, text, source))
    sources = cut(targets(sized))
    in_order = Window.partitionBy("id", "round").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("first") - F.coalesce(F.sum("words").over(in_order), F.lit(0))  # grows wherever words are left out
    runs = pieces(laid_out(sized, sources), sources).withColumn("gap", gap).groupBy("id", "round", "gap")
    runs = runs.agg(F.min("first").alias("first"), F.sum("words").alias("words"), F.min_by("shard", "first").alias("shard"))
    runs = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("round", "first", "words", "shard"))).alias("_runs"))
    runs = runs.join(sized.select("id", F.col("size").alias("_size")).distinct(), "id").withColumnRenamed("id", "_id")
    chosen = texts.join(runs, texts[key] == runs["_id"])
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0))
    some = lambda w, r: F.array_join(F.slice(w, (r["first"] + 1).cast("int"), r["words"].cast("int")), "")
    taken = lambda w: F.transform("_runs", lambda r: F.struct(F.when(r["words"] == F.col("_size"), F.col(text)).otherwise(some(w, r)).alias("text"), r["shard"].alias("shard")))
    # The words are bound to a variable, so that a text is split once for all its runs.
    rows = chosen.withColumn("_taken", F.explode(F.flatten(F.transform(F.array(words), taken))))
    return rows.select(*(F.col("_taken.text").alias(c) if c == text else c for c in texts.columns), *([F.col("_taken.shard").alias(shard)] if shard else []))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes in which the sources weigh 3, 1 and 2 in turn."""
    return plan(read(spark, folder, "documents", "doc_id", "text", "source"))
