"""Loading plain delimited extracts as each table's type and run type say.

A full dump replaces the table's content, an incremental extract adds to it. Tables of
type ``DELTA`` have a key and hold one row for each; those of type ``TXN`` keep all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.plans.installation import Installation

DAY, LANDED = "business_day", ["landed_at", "file_path", "line_no"]


def held_rows(rows: DataFrame, table_type: str, run_type: str, keys: list[str]) -> DataFrame:
    """Rows that the table takes in, with ``held_until``: the day that drops them, or null.

    A full dump that repeats a key is refused, and the earlier content stays. If an
    incremental extract repeats a key, the row that landed last counts.
    """
    if run_type == "FULLDUMP":
        days = rows.select(DAY).distinct()
        if table_type == "DELTA":
            repeats = rows.groupBy(DAY, *keys).count().where("count > 1").select(DAY).distinct()
            days = days.join(repeats, DAY, "left_anti")
        following = days.select(DAY, F.lead(DAY).over(Window.orderBy(DAY)).alias("held_until"))
        return rows.join(F.broadcast(following), DAY)
    if table_type == "TXN":
        return rows.withColumn("held_until", F.lit(None).cast("date"))
    values = F.struct(*[c for c in rows.columns if c not in [DAY, *keys]])
    latest = rows.groupBy(*keys, DAY).agg(F.max_by(values, F.struct(*LANDED)).alias("row"))
    until = F.lead(DAY).over(Window.partitionBy(*keys).orderBy(DAY))
    return latest.select(DAY, *keys, "row.*", until.alias("held_until"))


def held_counts(inst: Installation, column: str) -> DataFrame:
    """How many rows with each value of ``column`` every delimited table holds at each day's end."""
    tables = inst.tables("delimited")
    days = reduce(DataFrame.union, [inst.lines(t).select(DAY) for t in tables])
    days = days.agg(F.sequence(F.min(DAY), F.max(DAY)).alias("days")).select(F.explode("days").alias("day"))
    parts = []
    for t in tables:
        spec = inst.spec(t)
        table_type = (spec.source_type or "").strip().upper()
        run_type = (spec.run_type or "").strip().upper() or "INCREMENTAL"
        rows = inst.accepted(t).select(DAY, *LANDED, *inst.columns(t))
        counts = (held_rows(rows, table_type, run_type, inst.keys(t))
                  .groupBy(DAY, "held_until", column).agg(F.count("*").alias("rows")))
        inside = (F.col("day") >= F.col(DAY)) & (F.col("held_until").isNull() | (F.col("day") < F.col("held_until")))
        parts.append(counts.join(F.broadcast(days), inside).groupBy("day", column).agg(F.sum("rows").alias("row_count"))
                     .select(F.lit(table_type).alias("table_type"), F.lit(run_type).alias("run_type"),
                             F.col("day").alias(DAY), column, "row_count"))
    return reduce(DataFrame.unionByName, parts)
