"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanin.llm.tables import cut


#: Links in a partition. Few links then need few tasks, and no shuffle if they fit into one.
PARTITION = 100_000


def _links(rows: DataFrame, *pairs: str) -> DataFrame:
    """The links (u, v) that each row holds, each pair of columns as one. Unlike a union, this leaves the rows where they are."""
    return rows.select(F.explode(F.expr(f"array({', '.join(f'struct({pair})' for pair in pairs)})")).alias("link")).select("link.*")


def _with_nearest(links: DataFrame, parts: int) -> DataFrame:
    """Each link (u, v) with m, the smallest v of its u.

    Links in one partition stay there. Among more, a join lets Spark split the links of a u that has very many.
    """
    if parts == 1:
        return links.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that links reach) of every id in the links (a, b).

    Each pass ties larger neighbours, then smaller ones, to the smallest id nearby, until only stars remain.
    Passes grow with the logarithm of the longest chain. Ids without a link are left out.
    """
    edges, before = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")), None
    parts = 1 + edges.count() // PARTITION
    while True:
        both = _with_nearest(_links(edges.coalesce(parts), "u, v", "v AS u, u AS v"), parts)
        larger = both.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        edges = cut(_links(_with_nearest(larger, parts), "v AS u, m AS v", "u, m AS v").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before, parts = now, 1 + now[0] // PARTITION
    return _links(edges, "u AS id, v AS component", "v AS id, v AS component").distinct()
