"""URL filtering by fixed rules and a tree of path templates, in DataFrame functions only.

Rules decide the urls that they fit. Those verdicts also label the tree that
decides the rest. Per host, paths form a tree of segments:

* A segment that holds a digit, or that fewer than ``least_urls`` urls of its node
  share, is variable and becomes a wildcard.
* Siblings whose share of blocked urls does not differ from the rest of their node
  by more than chance are merged into the wildcard as well.
* Each template's share of blocked urls is smoothed towards its parent's. Urls in
  templates with at least half of their urls blocked are blocked.

A node is split further as long as it has both blocked and other urls, and enough of
them for a branch of its own; deeper segments cannot tell the rest apart.

Urls without a label count as not blocked, so a few blocked urls never reject a
large template.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import cut_lineage

# Verdict, host and path prefix. A rule fits its host and all hosts below it.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without a ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits, or null."""
    found = None
    for verdict, own, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]))):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(prefix)
        named = F.struct(F.lit(verdict).alias("verdict"), F.lit(own + prefix).alias("rule"))
        found = F.when(fits, named) if found is None else found.when(fits, named)
    return found if found is not None else F.lit(None).cast("struct<verdict:string,rule:string>")


def _split(nodes: DataFrame, k: int, least_urls: int, smoothing: float, z: float) -> DataFrame:
    """Move every row of ``nodes`` to the branch of its segment ``k``, with the branch's purity."""
    nodes = nodes.withColumn("_s", F.coalesce(F.get("_segments", k), F.lit("")))
    own = nodes.groupBy("host", "template", "_s").agg(F.sum("n").alias("own_n"), F.sum("b").alias("own_b"))
    all_ = nodes.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    rest_n, rest_b = F.col("all_n") - F.col("own_n"), F.col("all_b") - F.col("own_b")
    pooled = F.col("all_b") / F.col("all_n")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("own_n") + 1 / F.greatest(rest_n, F.lit(1))))
    apart = (rest_n > 0) & (F.abs(F.col("own_b") / F.col("own_n") - rest_b / F.greatest(rest_n, F.lit(1))) > z * error)
    literal = (F.col("_s") == "") | ((F.col("own_n") >= least_urls) & apart)
    step = own.join(all_, ["host", "template"]).select(
        "host", "template", "_s", F.when(literal, F.col("_s")).otherwise("*").alias("_as")
    )
    nodes = nodes.join(step, ["host", "template", "_s"])
    # A path that ends here stays apart from those that go on.
    nodes = nodes.withColumn("template", F.concat("template", F.lit("/"), "_as")).drop("_s", "_as")
    purer = nodes.groupBy("host", "template").agg(_purity(F.max("purity"), smoothing).alias("purity"))
    return nodes.drop("purity").join(purer, ["host", "template"])


def _purity(outer: Column, smoothing: float) -> Column:
    """Aggregate: the share of blocked urls, smoothed towards ``outer``."""
    return (F.sum("b") + smoothing * outer) / (F.sum("n") + smoothing)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]] = RULES,
    least_urls: int = 5,
    smoothing: float = 4.0,
    z: float = 1.96,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template)`` for every page.

    ``verdict`` is ``allow`` or ``block``; ``rule`` is null where the tree decided.
    ``template`` is the url's place in the tree: the segments that were told apart, each with
    a ``/`` before it, and a last ``/`` if the path ends there. A null url or one without
    ``://`` has an empty host and path. Repeated rows stay; only ``page_id`` and ``url`` are read.
    """
    host, path = split_url(F.col("url").cast("string"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    parsed = parsed.withColumn("_segments", F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)))
    blocked = F.coalesce(F.col("_fit.verdict") == "block", F.lit(False)).cast("bigint")
    # One row per host and shape of path, however many urls share it.
    nodes = cut_lineage(
        parsed.groupBy("host", "_segments").agg(F.count(F.lit(1)).alias("n"), F.sum(blocked).alias("b")), "url-shapes"
    )
    total = nodes.agg((F.sum("b") / F.sum("n")).alias("share")).first()["share"] or 0.0
    hosts = nodes.groupBy("host").agg(_purity(F.lit(total), smoothing).alias("purity"))
    nodes = cut_lineage(nodes.join(hosts, "host").withColumn("template", F.lit("")), "url-hosts")
    learnt, k = [], 0
    while True:
        n, b = F.sum("n"), F.sum("b")
        mixed = (b > 0) & (b < n) & (n > least_urls) & (F.max(F.size("_segments")) > k)
        divisible = nodes.groupBy("host", "template").agg(mixed.alias("_mixed")).where("_mixed").drop("_mixed")
        learnt.append(nodes.join(divisible, ["host", "template"], "left_anti"))
        nodes = nodes.join(divisible, ["host", "template"], "left_semi")
        if nodes.isEmpty():
            break
        nodes = cut_lineage(_split(nodes, k, least_urls, smoothing, z), "url-templates")
        k += 1
    learnt = reduce(DataFrame.unionByName, learnt)
    learnt = learnt.select("host", "_segments", "template", (F.col("purity") >= 0.5).alias("_rejected"))
    out = parsed.join(learnt, ["host", "_segments"], "left")
    method = F.when(F.col("_rejected"), "block").otherwise("allow")
    return out.select(
        "page_id", "host", "path", F.col("_fit.rule").alias("rule"), F.coalesce("_fit.verdict", method).alias("verdict"), "template"
    )
