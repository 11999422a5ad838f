"""Filtering web pages by url: rules first, then trust that spreads over the host graph.

Hosts with pages that a rule allows are trusted, those with pages that a rule blocks are
distrusted. Trust follows links, by personalised PageRank; distrust goes against them, as
linking to bad hosts is a bad sign. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import keep, read_table

ALLOW, BLOCK = "allow", "block"
#: A host with the start of a path; rules also hold for the host's subdomains.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
LINKS = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: str) -> tuple[Column, Column]:
    """Host and path; both empty for a null url or one without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part("://([^/?#]*)"), CAPITALS, CAPITALS.lower()), part("://[^/?#]*([^?#]*)")


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, _, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        found = F.when(fits, rule).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``a, b, weight``: links from host a to host b, from ``host, html``.

    A host and the domain above it also vouch for each other once, down to two labels.
    """
    links = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINKS), F.lit(1))).alias("b"))
    links = links.select("a", F.translate("b", CAPITALS, CAPITALS.lower()).alias("b")).groupBy("a", "b").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").distinct().selectExpr("split(host, '[.]') as labels").where("size(labels) > 2")
    hosts = hosts.selectExpr("labels", "explode(sequence(0, size(labels) - 3)) as up")
    parts = hosts.selectExpr(
        "array_join(slice(labels, up + 1, size(labels)), '.') as a", "array_join(slice(labels, up + 2, size(labels)), '.') as b").distinct()
    family = parts.union(parts.select("b", "a")).withColumn("weight", F.lit(1))
    return links.unionByName(family).where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def spread(spark: SparkSession, edges: DataFrame, seeds: DataFrame, tolerance: float = 0.01, damping: float = 0.85) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` (``host, trust, distrust``, each adding up to 1).

    In every step a host passes on its trust along its edges and its distrust against them,
    in proportion to their weights, and the seeds get their share back. This goes on until
    four more steps reach no new host and change no host's trust or distrust by more than
    the share ``tolerance``.
    """
    out = edges.groupBy("a").agg(F.sum("weight").alias("all_out"))
    into = edges.groupBy("b").agg(F.sum("weight").alias("all_in"))
    shares = edges.join(out, "a").join(into, "b")
    moves = shares.selectExpr("a as from", "b as to", "weight / all_out as trust_share", "0D as distrust_share").union(
        shares.selectExpr("b", "a", "0D", "weight / all_in")).groupBy("from", "to").agg(
        F.sum("trust_share").alias("trust_share"), F.sum("distrust_share").alias("distrust_share"))
    moves = keep(spark, moves, "host-edges")
    start = seeds.selectExpr("host", f"trust * {1 - damping} as trust", f"distrust * {1 - damping} as distrust")
    now = start = keep(spark, start, "host-seeds")
    moving = True
    while moving:
        before = now.selectExpr("host", "trust as old_trust", "distrust as old_distrust")
        for _ in range(4):
            passed = now.join(moves, now.host == moves["from"]).selectExpr(
                "to as host", f"trust * trust_share * {damping} as trust", f"distrust * distrust_share * {damping} as distrust")
            now = passed.union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        now = keep(spark, now, "host-trust")
        change = lambda kind: f"abs({kind} - coalesce(old_{kind}, 0)) > {tolerance} * {kind}"
        moving = not now.join(before, "host", "left").where(f"{change('trust')} or {change('distrust')}").isEmpty()
    return now


def judge_pages(spark: SparkSession, pages: DataFrame, rules: dict[str, str], threshold: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages`` (``page_id, url, html``).

    Where no rule fits, a host is blocked if its distrust is over ``threshold`` times its
    trust; hosts that neither reaches are allowed.
    """
    host, path = split_url("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("rule", matching_rule(rules))
    decided = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = judged.withColumn("decided", decided)
    counts = judged.groupBy("host").agg(F.count_if(F.col("decided") == ALLOW).alias("trust"), F.count_if(F.col("decided") == BLOCK).alias("distrust"))
    trusted, distrusted = counts.agg(F.sum("trust"), F.sum("distrust")).first()
    seeds = counts.selectExpr("host", f"trust / {max(1, trusted or 0)}D as trust", f"distrust / {max(1, distrusted or 0)}D as distrust")
    found = spread(spark, host_edges(judged.select("host", "html")), seeds.where("trust + distrust > 0"))
    rows = judged.drop("html").join(found, "host", "left")
    verdict = F.coalesce("decided", F.when(F.col("distrust") > threshold * F.col("trust"), BLOCK).otherwise(ALLOW))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by the default rules and the trust in its host."""
    return judge_pages(spark, read_table(spark, root, "pages"), RULES)
