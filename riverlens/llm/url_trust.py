"""Judge page addresses by rules, and hosts without a rule by trust that spreads over links.

Trust starts at hosts with allowed pages and follows links: what a trusted host
links to earns trust. Distrust starts at hosts with blocked pages and follows
links backwards: a host that links to blocked ones earns distrust. Both are
personalised PageRanks over the same host graph, computed together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverlens.llm.documents import ascii_lower
from riverlens.session import materialize

#: An absolute or scheme-relative link target in HTML, up to the end of its host.
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
#: Rank steps between two checkpoints, after which the growth of the ranks is measured.
STEPS_PER_PLAN = 5
#: Links per task of a rank step; small graphs would otherwise spend each step on empty partitions.
LINKS_PER_TASK = 200_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none does.

    A rule is a verdict and ``host/path``; it fits the host and its subdomains
    where the page's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for what, address in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        name, _, start = address.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(address)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target, n. ``pages`` has host and html.

    A host and the domain above it, down to two labels, count as linked both ways once.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), 1))
    linked = pages.select(F.col("host").alias("source"), target.alias("target")).withColumn("target", ascii_lower(F.col("target")))
    linked = linked.filter("target != source and source != ''")
    linked = linked.groupBy("source", "target").agg(F.count("*").alias("n"))
    hosts = pages.select("host").filter("host != ''").distinct().union(linked.select("target")).distinct()
    labels = F.split("host", r"\.")
    above = F.explode(F.sequence(F.lit(1), F.size(labels) - 2))
    domains = hosts.filter(F.size(labels) > 2).select(labels.alias("labels"), above.alias("skip"))
    names = ("array_join(slice(labels, skip, size(labels)), '.') source", "array_join(slice(labels, skip + 1, size(labels)), '.') target")
    domains = domains.selectExpr(*names).distinct()
    both = domains.union(domains.select("target", "source")).withColumn("n", F.lit(1).cast("long"))
    return linked.union(both).groupBy("source", "target").agg(F.sum("n").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """Trust and distrust per host, once ``STEPS_PER_PLAN`` steps add no more than ``tolerance`` of all rank.

    ``seeds`` has host, trusted and blocked: how many of its pages are allowed and blocked by rule.
    """
    ways = links.selectExpr("'trust' kind", "source", "target", "n").union(links.selectExpr("'distrust'", "target", "source", "n"))
    out = ways.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    ways = materialize(ways.join(out, ["kind", "source"]).selectExpr("kind", "source host", "target", "n / total share"))
    tasks = 1 + ways.count() // LINKS_PER_TASK
    ways = ways.coalesce(tasks)
    start = seeds.selectExpr("host", "stack(2, 'trust', trusted, 'distrust', blocked) as (kind, n)").filter("n > 0")
    # One page weighs the same on either side, so the two ranks can be compared.
    start = materialize(start.selectExpr("kind", "host", f"{1 - damping}D * n rank").coalesce(tasks))
    rank, before, total = start, 0.0, start.agg(F.sum("rank")).first()[0] or 0.0
    while total - before > tolerance * total:  # each step only adds rank, so the sums show the change
        for _ in range(STEPS_PER_PLAN):
            moved = ways.join(rank, ["kind", "host"]).selectExpr("kind", "target host", f"{damping}D * share * rank rank")
            rank = moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank")).coalesce(tasks)
        rank = materialize(rank)
        before, total = total, rank.agg(F.sum("rank")).first()[0]
    scores = [F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return rank.groupBy("host").agg(*scores)


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 0.5, tolerance: float = 0.001, damping: float = 0.85) -> DataFrame:
    """All page rows with host, path, rule, trust, distrust and verdict (allow or block).

    The longest rule that fits decides. Elsewhere a host is blocked if distrust
    makes up more than ``threshold`` of its trust and distrust together; a host
    that neither reaches, an empty host included, is allowed. Columns of
    these names in ``pages`` are replaced; null html has no links.
    """
    pages = pages.drop("host", "path", "rule", "rule_verdict", "trust", "distrust", "verdict")
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "rule_verdict": verdict})
    seeds = judged.filter("rule_verdict is not null and host != ''").groupBy("host").agg(
        F.count_if(F.col("rule_verdict") == "allow").alias("trusted"), F.count_if(F.col("rule_verdict") == "block").alias("blocked")
    )
    ranks = spread(host_links(judged.select("host", "html")), seeds, tolerance, damping)
    blocked = F.coalesce(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")), F.lit(False))
    return judged.join(ranks, "host", "left").select(
        *[judged[c] for c in pages.columns],
        "host",
        "path",
        "rule",
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        F.coalesce("rule_verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
    )
