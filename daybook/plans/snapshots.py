"""Full-dump tables: each day's complete dump becomes the image.

A dump in which a key occurs twice is refused and the previous image stays. Each day's
accepted dump is compared with the previous day's image, keys are labelled inserted,
updated, unchanged or deleted, and replaced or missing rows close at the day's end.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.plans.installation import Installation

TABLE = "branch"


def day_end(day) -> F.Column:
    """The cut-off instant of a full-dump day: its last microsecond."""
    d = F.col(day) if isinstance(day, str) else day
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(23), F.lit(59),
                                F.lit("59.999999").cast("decimal(8,6)"))


class Dumps:
    """Accepted dumps, refused days and daily images of one full-dump table."""

    def __init__(self, inst: Installation, table: str = TABLE):
        self.inst, self.table = inst, table
        self.keys = inst.keys(table)
        self.cols = inst.columns(table)
        self.values = [c for c in self.cols if c not in self.keys]
        self.rows = inst.accepted(table).select("business_day", *self.cols)

    def duplicates(self) -> DataFrame:
        g = self.rows.groupBy("business_day", *self.keys).agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(F.struct(*[F.col(c) for c in self.values])).alias("distinct_rows"))
        return g.where(F.col("occurrences") > 1)

    def days(self) -> DataFrame:
        """``business_day, accepted`` for every day from the first to the last dump."""
        landed = self.inst.lines(self.table).select("business_day").distinct()
        refused = self.duplicates().select("business_day").distinct().withColumn("refused", F.lit(True))
        span = landed.agg(F.min("business_day").alias("lo"), F.max("business_day").alias("hi"))
        cal = span.select(F.explode(F.sequence("lo", "hi")).alias("business_day"))
        has = self.rows.select("business_day").distinct().withColumn("has_rows", F.lit(True))
        d = cal.join(refused, "business_day", "left").join(has, "business_day", "left")
        ok = F.coalesce(F.col("has_rows"), F.lit(False)) & ~F.coalesce(F.col("refused"), F.lit(False))
        return d.select("business_day", ok.alias("accepted"), F.coalesce("refused", F.lit(False)).alias("refused"))

    def source_days(self) -> DataFrame:
        """For every day, the accepted dump day its image comes from (null before any)."""
        d = self.days()
        w = Window.orderBy("business_day").rowsBetween(Window.unboundedPreceding, 0)
        return d.select("business_day", "accepted", "refused",
                        F.max(F.when(F.col("accepted"), F.col("business_day"))).over(w).alias("src_day"))

    def images(self) -> DataFrame:
        """Image per day with ``valid_from``: ``ods, <columns>, valid_from``."""
        src = self.source_days().where(F.col("src_day").isNotNull())
        img = (self.rows.withColumnRenamed("business_day", "src_day")
               .join(F.broadcast(src.select(F.col("business_day").alias("ods"), "src_day")), "src_day")
               .drop("src_day"))
        w = Window.partitionBy(*self.keys).orderBy("ods")
        vals = F.struct(*[F.col(c) for c in self.values])
        new_run = (F.lag("ods").over(w).isNull() | (F.lag("ods").over(w) != F.date_sub("ods", 1))
                   | ~F.lag(vals).over(w).eqNullSafe(vals))
        img = img.withColumn("_new", new_run.cast("int"))
        img = img.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        w2 = Window.partitionBy(*self.keys, "_run")
        return img.select("ods", *self.cols, day_end(F.min("ods").over(w2)).alias("valid_from"))

    def changes(self) -> DataFrame:
        """Every accepted day's dump against the previous day's image, key by key."""
        days = self.days().where("accepted").select("business_day")
        new = self.rows.join(F.broadcast(days), "business_day")
        prev = (self.images().withColumn("business_day", F.date_add("ods", 1)).drop("ods")
                .join(F.broadcast(days), "business_day"))
        n = new.select("business_day", *self.keys, F.struct(*[F.col(c) for c in self.values]).alias("new"))
        p = prev.select("business_day", *self.keys, F.struct(*[F.col(c) for c in self.values]).alias("old"),
                        "valid_from")
        j = n.join(p, ["business_day", *self.keys], "full_outer")
        change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
                  .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
        return j.withColumn("change", change)

    def closed(self) -> DataFrame:
        """Rows that a dump replaced or no longer holds, closed at the end of its day (``nds``)."""
        gone = self.changes().where(F.col("change").isin("updated", "deleted"))
        return gone.select(F.col("business_day").alias("nds"), *self.keys, *[F.col(f"old.{v}").alias(v) for v in self.values],
                           "valid_from", day_end("business_day").alias("valid_to"), F.col("change").alias("close_reason"))


def branch_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Each day's branch image: the day's dump, or the previous image when refused."""
    return Dumps(Installation(spark, root)).images()


def branch_change_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every branch key of each accepted dump labelled against the previous image."""
    d = Dumps(Installation(spark, root))
    return d.changes().select("business_day", *d.keys, "change")


def branch_closed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Branch versions closed by each day's dump, at the day's end."""
    return Dumps(Installation(spark, root)).closed()


def branch_churn_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Branch insertions, updates and deletions per region and day."""
    d = Dumps(Installation(spark, root))
    c = d.changes().where(F.col("change") != "unchanged")
    region = F.when(F.col("change") == "deleted", F.col("old.region_code")).otherwise(F.col("new.region_code"))
    return (c.groupBy("business_day", region.alias("region_code"), "change")
            .agg(F.count("*").alias("branches")))


def duplicate_keys_in_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Branch codes occurring more than once in a day's accepted dump."""
    d = Dumps(Installation(spark, root))
    return d.duplicates().select("business_day", *d.keys, "occurrences", "distinct_rows")
