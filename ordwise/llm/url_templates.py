"""URL filter by path-template trees and smoothed label purity.

Each host's paths form a tree of segments. Level by level, variable segments
(those with a digit, or children of a node that hardly ever repeat) become the
wildcard ``*``, and sibling branches whose share of blocked labels does not
differ significantly are merged into it too; a branch without labels cannot be
shown to be similar and stays. What is left is a path template such as
``/en/*``. A template is rejected when its labelled purity is high enough, smoothed
so that few labels can't decide and none leave it allowed.

Labels may come with the urls; ``judge_urls`` takes those that host and path
rules decide. Nodes are counted with partial aggregates, so a host with a
third of all urls costs one small row per branch and task.

Urls that are NULL or lack ``://`` have an empty host and path and match no
rule. Repeated urls count as often as they occur. Extra columns are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.tables import load

# (host, path prefix, verdict): a rule fits its host and every subdomain
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, NULL where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, prefix, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(rule_host + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def path_templates(urls: DataFrame, depth: int = 3, *, repeats: float = 2.0, min_children: int = 10,
                   min_labels: int = 5, z: float = 1.96) -> DataFrame:
    """Add ``template`` to ``urls`` (host, path, bad: 1, 0 or NULL where unlabelled).

    A node's children are variable if it has ``min_children`` of them and each
    occurs fewer than ``repeats`` times on average. Branches merge if both they
    and their labelled siblings have ``min_labels`` labels and a two-proportion
    test stays under ``z``. Segments past ``depth`` share one last wildcard.
    """
    t = urls.withColumn("_segments", F.split(F.regexp_replace("path", "^/", ""), "/")) \
        .withColumn("template", F.lit(""))
    for level in range(1, depth + 1):
        segment = F.try_element_at("_segments", F.lit(level))
        t = t.withColumn("_segment", F.when(segment.rlike("[0-9]"), F.lit("*")).otherwise(segment))
        branches = t.filter(F.col("_segment").isNotNull()).groupBy("host", "template", "_segment").agg(
            F.count(F.lit(1)).alias("_n"), F.count("bad").alias("_labels"),
            F.coalesce(F.sum("bad"), F.lit(0)).alias("_bad"))
        own = F.col("_segment") != "*"
        nodes = branches.groupBy("host", "template").agg(
            F.sum(F.when(own, F.col("_n"))).alias("_all_n"), F.count(F.when(own, 1)).alias("_children"),
            F.sum(F.when(own, F.col("_labels"))).alias("_all_labels"),
            F.sum(F.when(own, F.col("_bad"))).alias("_all_bad"))
        rest, rest_bad = F.col("_all_labels") - F.col("_labels"), F.col("_all_bad") - F.col("_bad")
        pooled = F.col("_all_bad") / F.nullif(F.col("_all_labels"), F.lit(0))
        gap = F.abs(F.try_divide(F.col("_bad"), F.col("_labels")) - F.try_divide(rest_bad, rest))
        spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("_labels")) + F.try_divide(F.lit(1), rest)))
        similar = (F.col("_labels") >= min_labels) & (rest >= min_labels) & (gap <= z * spread)
        variable = (F.col("_children") >= min_children) & (F.col("_all_n") < repeats * F.col("_children"))
        wild = branches.join(nodes, ["host", "template"]).filter(own & (variable | similar)) \
            .select("host", "template", "_segment", F.lit(True).alias("_wild"))
        step = F.when(F.col("_segment").isNull(), F.lit("")).when(F.col("_wild"), F.lit("/*")).otherwise(
            F.concat(F.lit("/"), F.col("_segment")))
        t = session.materialize(
            t.join(wild, ["host", "template", "_segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("_wild", "_segment"), "templates")
    deeper = F.when(F.size("_segments") > depth, F.lit("/**")).otherwise(F.lit(""))
    return t.withColumn("template", F.concat("template", deeper)).drop("_segments")


def template_purity(templated: DataFrame) -> DataFrame:
    """Labels and purity per (host, template): the blocked share with one more label of either kind."""
    return (
        templated.groupBy("host", "template")
        .agg(F.count("bad").alias("template_labels"), F.coalesce(F.sum("bad"), F.lit(0)).alias("_bad"))
        .withColumn("purity", (F.col("_bad") + 1) / (F.col("template_labels") + 2))
        .drop("_bad")
    )


def judge_urls(pages: DataFrame, rules=RULES, reject_at: float = 0.9) -> DataFrame:
    """Verdict per url: its longest rule's, else by its template's purity."""
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    urls = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("rule", rule).withColumn("_decided", verdict)
        .withColumn("bad", (F.col("_decided") == "block").cast("int"))
    )
    templated = path_templates(urls)
    learned = F.when(F.col("purity") >= reject_at, F.lit("block")).otherwise(F.lit("allow"))
    return templated.join(template_purity(templated), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_decided", learned).alias("verdict"),
        "template", "template_labels", "purity")


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every stored page's url."""
    return judge_urls(load(spark, tables_dir, "pages").select("page_id", "url"))
