"""Connected components of a large link table, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import keep


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``), where the component is its smallest id.

    Alternates two steps until nothing changes: every id's larger neighbours, then its
    smaller ones, are linked to the smallest id in its neighbourhood instead. This ends
    with a star around each component's smallest id, after a number of steps that grows
    with the logarithm of the ids. Links with a null or to itself say nothing.
    """
    def stars(links: DataFrame, larger: bool) -> DataFrame:
        # a > b in every link; the first step looks at neighbours on both sides
        sides = links.union(links.select("b", "a")) if larger else links
        least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = sides.join(least, "a")
        moved = joined.where("b > a" if larger else "b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (moved if larger else moved.union(least)).where("a > b").distinct()

    def summary(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = keep(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, summary(links)
    while now != before:
        links = keep(spark, stars(stars(links, True), False), "links")
        before, now = now, summary(links)
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
