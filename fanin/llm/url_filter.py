"""URL filtering by rules and by a tree of path templates.

Rules decide first. For the other urls, each host's paths form a tree. Segments that vary become
wildcards, and branches whose labelled urls fare alike are merged, however many a host has. Labels of one
branch say nothing about its unlabelled neighbours. A template is rejected if enough of its labelled urls
are bad; with few labels, its purity stays near a neutral prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanin.llm.tables import cut, read

#: Host and path rules with their verdicts. A rule also holds for subdomains and for all paths that start with its own.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Segments that a template tells apart; what follows them is one wildcard.
DEPTH = 4
#: Share of bad urls that an unlabelled template is taken to have, the labels that this counts for, and the share that rejects.
PRIOR, PRIOR_LABELS, REJECTED = 0.2, 5.0, 0.5
#: Words that a good page has at least, and how many different ones in relation to the square root of all.
LEAST_WORDS, LEAST_DISTINCT = 20, 3.0
#: Standard errors within which two branches' shares of bad urls count as alike.
ALIKE = 2.0
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VARIABLE = r"[0-9]|^.{40,}$"


def parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column; both empty if it is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), pattern, k), F.lit(""))
    return F.translate(part(1), _LETTERS, _LETTERS.lower()), part(2)


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit(f".{domain}"))) & F.startswith(F.col(path), F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def templates(paths: DataFrame) -> DataFrame:
    """host, path, template and purity (smoothed share of bad urls) from host, path, n, labelled and bad.

    Works down the tree one segment at a time, on one row per host and path.
    """
    at = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = paths.withColumn("segments", at).withColumn("template", F.lit(""))
    for depth in range(DEPTH):
        segment = F.coalesce(F.get("segments", F.lit(depth)), F.lit(""))
        rows = rows.withColumn("segment", F.when(segment.rlike(_VARIABLE), "*").otherwise(segment))
        branches = rows.groupBy("host", "template", "segment").agg(F.nullif(F.sum("labelled"), F.lit(0)).alias("l"), F.sum("bad").alias("b"))
        levels = branches.groupBy("host", "template").agg(F.sum("l").alias("all_l"), F.sum("b").alias("all_b"))
        share = F.col("all_b") / F.col("all_l")
        error = F.sqrt(share * (1 - share) / F.col("l") + 1 / (4 * F.col("l") * F.col("l")))
        alike = (F.col("l") >= PRIOR_LABELS) & (F.abs(F.col("b") / F.col("l") - share) <= ALIKE * error) & (F.col("l") < F.col("all_l"))
        merged = F.when(alike & (F.col("segment") != ""), "+").otherwise(F.col("segment"))
        named = branches.join(levels, ["host", "template"]).select("host", "template", "segment", merged.alias("merged"))
        rows = rows.join(named, ["host", "template", "segment"])
        longer = F.when(F.size("segments") > depth, F.concat("template", F.lit("/"), "merged")).otherwise(F.col("template"))
        rows = cut(rows.withColumn("template", longer).drop("merged", "segment"))  # each level builds on the last twice
    rows = rows.withColumn("template", F.when(F.size("segments") > DEPTH, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
    purity = (F.sum("bad") + PRIOR * PRIOR_LABELS) / (F.sum("labelled") + PRIOR_LABELS)
    judged = rows.groupBy("host", "template").agg(purity.alias("purity"))
    return rows.join(judged, ["host", "template"]).select("host", "path", "template", "purity")


def judge(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str]] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """For every row: its key, host, path, rule, verdict (allow or block), template and purity.

    labels: further urls with `bad` (0 or 1) that the templates learn from, besides those that a rule decides.
    Urls that are null or have no `://` have an empty host and path and are judged like any other. Repeated
    rows are judged alike, and an empty table gives an empty result.
    """
    host, path = parts(url)
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule("host", "path", rules)
    rows = rows.withColumns({"rule": rule, "ruled": verdict})
    known = rows.select("host", "path", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0).alias("bad"))
    if labels is not None:
        known = known.unionByName(labels.select(*(c.alias(n) for c, n in zip(parts("url"), ("host", "path"), strict=True)), F.col("bad").cast("int")))
    paths = known.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    found = templates(cut(paths))
    learned = F.when(F.col("purity") >= REJECTED, "block").otherwise("allow")
    return rows.join(found, ["host", "path"], "left").select(key, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity")


def content_labels(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """url and bad of every page: 1 if its text outside links is short or mostly repeats itself, else 0."""
    hidden = r"(?is)<(script|style|nav|a)\b[^>]*>.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    words = F.filter(F.split(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " "), r"\s+"), lambda w: w != "")
    counted = pages.select(F.col(url).alias("url"), F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("words"))
    poor = (F.col("words.n") < LEAST_WORDS) | (F.col("words.distinct") < LEAST_DISTINCT * F.sqrt("words.n"))
    return counted.select("url", poor.cast("int").alias("bad"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its url. Url templates learn from what their pages hold."""
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    return judge(pages, labels=content_labels(pages))
