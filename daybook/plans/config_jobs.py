"""Jobs over configuration, run requests and the end-of-day marker table.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the input tables,
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources import config as CFG
from daybook.sources.tables import Inputs
from daybook.plans.installation import Installation


def table_dictionary(spark: SparkSession, root: str, conf_day=None) -> DataFrame:
    """One row per table defined on a configuration day (the latest by default), with
    its settings, key list and delete position."""
    props = Inputs(spark, root).table_props
    d = CFG.table_dictionary_by_day(props)
    if conf_day is None:
        last = d.agg(F.max("conf_day").alias("conf_day"))
        d = d.join(F.broadcast(last), "conf_day")
    else:
        d = d.where(F.col("conf_day") == F.lit(conf_day).cast("date"))
    return d.drop("conf_day", "keycols_raw")


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per configuration day, table and declared column."""
    return CFG.column_catalog(Inputs(spark, root).table_props)


def schema_versions(spark: SparkSession, root: str) -> DataFrame:
    """Schema version of every table on every configuration day."""
    return CFG.schema_versions(Inputs(spark, root).table_props)


def config_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Properties added, removed or changed from one configuration day to the next."""
    return CFG.config_changes(Inputs(spark, root).table_props)


def run_request_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each run request's business day, run type, table selection and status."""
    runs = Installation(spark, root).runs
    return runs.select("run_id", "feed", "business_day", "run_type", "tables", "is_rerun", "status")


def business_day_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Business day text of each request's submit time, by its feed's own pattern."""
    runs = Installation(spark, root).runs
    return runs.select("run_id", "submit_time", F.col("business_day_text").alias("business_day"))


def business_time_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Business timestamp of each request's business day."""
    return Installation(spark, root).runs.select("run_id", "business_time")


def rerun_table_selection(spark: SparkSession, root: str) -> DataFrame:
    """The tables each request keeps: its rerun list matched exactly, or all tables."""
    runs = Installation(spark, root).runs
    return runs.select("run_id", F.explode("tables").alias("table_name"))


def eod_marker_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated, non-contiguous and inverted end-of-day markers.

    Covers every table of a ``table_level_eod`` feed over the feed's business days
    (the run requests' days, first to last).
    """
    inst = Installation(spark, root)
    feeds = [f for f, c in inst.feeds.items() if (c.get("eod_marker_strategy") or "").lower() == "table_level_eod"]
    tables = [t for t in inst.tables() if inst.spec(t).feed in feeds]
    m = inst.inputs.eod_markers.where(F.col("feed").isin(feeds) & F.col("table_name").isin(tables))
    days = (inst.runs.where(F.col("feed").isin(feeds) & F.col("business_day").isNotNull())
            .agg(F.min("business_day").alias("lo"), F.max("business_day").alias("hi")))
    names = F.array(*[F.lit(t) for t in tables]) if tables else F.array().cast("array<string>")
    cal = (days.select(F.explode(F.sequence("lo", "hi")).alias("business_day"))
           .select(F.explode(names).alias("table_name"), "business_day"))
    per_day = m.groupBy("table_name", "business_day").agg(
        F.count("*").alias("n"), F.min("previous_cutoff").alias("prev"), F.max("cutoff").alias("cut"),
        F.max(F.when(F.col("cutoff") <= F.col("previous_cutoff"), 1).otherwise(0)).alias("inv"))
    c = cal.join(per_day, ["table_name", "business_day"], "left")
    w = Window.partitionBy("table_name").orderBy("business_day")
    prev_cut = F.when(F.lag("business_day").over(w) == F.date_sub("business_day", 1), F.lag("cut").over(w))
    c = c.withColumn("prev_day_cut", prev_cut)
    issues = F.array(
        F.when(F.col("n").isNull(), F.lit("missing")),
        F.when(F.col("n") > 1, F.lit("repeated")),
        F.when(F.col("n").isNotNull() & F.col("prev_day_cut").isNotNull()
               & (F.col("prev") != F.col("prev_day_cut")), F.lit("gap")),
        F.when(F.col("inv") == 1, F.lit("inverted")),
    )
    return (c.select("table_name", "business_day", F.explode(F.array_compact(issues)).alias("issue")))
