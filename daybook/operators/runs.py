"""Run requests: business day, business time, run type and table selection.

A request names a feed, a submit time in the feed's ``timestampcolformat``, a run type
and an optional comma list of tables to rerun. Requests and configuration are small
and do not grow with the landed data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import business_day_text, business_time
from daybook.sources.config import feed_settings, table_dictionary_by_day

RUN_TYPES = ("FULLDUMP", "INCREMENTAL")


def feed_formats(props: DataFrame, prefix: str = "feed") -> dict[str, dict]:
    """Latest settings per feed (one small row per feed) as plain values."""
    f = feed_settings(props, prefix)
    cols = [c for c in f.columns if c not in ("feed", "conf_day")]
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("conf_day"))).alias(c) for c in cols]
    rows = f.groupBy("feed").agg(*latest).collect()
    return {r["feed"]: r.asDict() for r in rows}


def submit_day(feed: Column, submit_time: Column, formats: dict[str, dict]) -> Column:
    """Business day text of a submit time, parsed with its feed's pattern."""
    out = None
    for name, conf in formats.items():
        fmt = conf.get("timestampcolformat") or "yyyy-MM-dd HH:mm:ss"
        v = business_day_text(submit_time, fmt)
        out = F.when(feed == name, v) if out is None else out.when(feed == name, v)
    return out if out is not None else F.lit(None).cast("string")


def normalized_run_type(text: Column) -> Column:
    t = F.upper(F.trim(F.coalesce(text, F.lit(""))))
    return F.when(t == "", "INCREMENTAL").when(t.isin(*RUN_TYPES), t)


def rerun_names(text: Column) -> Column:
    """Names of a rerun list: split on commas, trimmed, empty items dropped."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ",", -1), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def resolve_runs(run_requests: DataFrame, props: DataFrame, prefix: str = "feed") -> DataFrame:
    """Resolve requests: ``run_id, feed, requested_at, eod_marker, submit_time,
    business_day_text, business_day, business_time, run_type, requested_names,
    feed_tables, tables, is_rerun, status``.

    The feed's tables come from the configuration of the business day, or the latest
    configuration when the day is unknown or unconfigured.
    """
    formats = feed_formats(props, prefix)
    r = run_requests.select(
        "run_id", "feed", "requested_at", "eod_marker", "submit_time", "run_type", "rerun_tables",
        submit_day(F.col("feed"), F.col("submit_time"), formats).alias("business_day_text"))
    r = r.select("*", F.to_date("business_day_text").alias("business_day"),
                 business_time(F.col("business_day_text")).alias("business_time"),
                 normalized_run_type(F.col("run_type")).alias("resolved_run_type"),
                 rerun_names(F.col("rerun_tables")).alias("requested_names"))
    d = table_dictionary_by_day(props, prefix).select("conf_day", "table_name", "feed")
    days = d.select("conf_day").distinct()
    days = days.withColumn("first_conf", F.min("conf_day").over(Window.partitionBy()))
    target = F.coalesce(F.col("business_day"), F.lit("9999-12-31").cast("date"))
    cands = r.join(F.broadcast(days), (F.col("conf_day") <= target) | (F.col("conf_day") == F.col("first_conf")))
    pick = cands.groupBy("run_id").agg(
        F.coalesce(F.max(F.when(F.col("conf_day") <= target, F.col("conf_day"))),
                   F.min("conf_day")).alias("cfg_day"))
    tables = (d.groupBy(F.col("conf_day").alias("cfg_day"), "feed")
              .agg(F.sort_array(F.collect_list("table_name")).alias("feed_tables")))
    r = r.join(pick, "run_id").join(F.broadcast(tables), ["cfg_day", "feed"], "left")
    all_t = F.coalesce(F.col("feed_tables"), F.array().cast("array<string>"))
    names = F.col("requested_names")
    chosen = F.when(F.size(names) == 0, all_t).otherwise(
        F.sort_array(F.filter(all_t, lambda t: F.array_contains(names, t))))
    unknown = F.exists(names, lambda n: ~F.array_contains(all_t, n))
    status = (F.when(F.col("business_day").isNull(), "bad_date")
              .when(F.col("resolved_run_type").isNull(), "bad_run_type")
              .when(unknown, "unknown_table").otherwise("ok"))
    return r.select("run_id", "feed", "requested_at", "eod_marker", "submit_time", "business_day_text",
                    "business_day", "business_time", F.col("resolved_run_type").alias("run_type"),
                    "requested_names", all_t.alias("feed_tables"), chosen.alias("tables"),
                    (F.size(names) > 0).alias("is_rerun"), status.alias("status"))


def normal_runs(resolved: DataFrame) -> DataFrame:
    """Requests that run a whole business day: no rerun list and status ``ok``."""
    return resolved.where(~F.col("is_rerun") & (F.col("status") == "ok"))


def first_normal_run(resolved: DataFrame) -> DataFrame:
    """The earliest requested normal run per feed and business day."""
    n = normal_runs(resolved)
    pick = F.min_by(F.struct("run_id", "eod_marker", "run_type"), F.struct("requested_at", "run_id"))
    return (n.groupBy("feed", "business_day").agg(pick.alias("r"))
            .select("feed", "business_day", "r.run_id", "r.eod_marker", "r.run_type"))
