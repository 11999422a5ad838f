"""Landed extract lines.

``cdc_lines`` and ``batch_lines`` hold one row per line of a landed file:
``file_path, line_no, landed_at, line``. Paths look like
``in/<feed>/<table>/<business day>/<SOURCE>_<yyyyMMdd>_<extract id>[_resend|_2].<ext>``.
A file landed twice under one path repeats identical ``(file_path, line_no)`` rows;
those count once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATH_RE = r"(?:^|/)in/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"


def path_feed(path: Column) -> Column:
    return F.regexp_extract(path, PATH_RE, 1)


def path_table(path: Column) -> Column:
    return F.regexp_extract(path, PATH_RE, 2)


def path_day(path: Column) -> Column:
    return F.regexp_extract(path, PATH_RE, 3).try_cast("date")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def extract_id(path: Column) -> Column:
    """The number after the last ``_`` of the file name, before the extension and any
    ``_resend`` or ``_2`` suffix."""
    stem = F.regexp_replace(file_name(path), r"\.[^.]*$", "")
    stem = F.regexp_replace(stem, r"_(resend|2)$", "")
    digits = F.regexp_extract(stem, r"_([0-9]+)$", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def source_name(path: Column) -> Column:
    """The file name's part before ``_<yyyyMMdd>_``."""
    return F.nullif(F.regexp_extract(file_name(path), r"^(.*?)_[0-9]{8}_", 1), F.lit(""))


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(line)


def where_marked(rows: DataFrame, marks: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the rows that agree with one of ``marks`` in all its columns, and leave the others as they are.

    ``marks`` are few, such as the files or landing times that hold copies, and are broadcast.
    So only their rows are shuffled to drop copies, not the text of every line.
    """
    named = F.broadcast(marks.select(*[F.col(c).alias(f"_marked_{c}") for c in marks.columns]))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_marked_{c}")) for c in marks.columns])
    return rows.join(named, same, "left_anti").unionByName(change(rows.join(named, same, "left_semi")))


def landed(lines: DataFrame, feed: str | None = None, table: str | None = None, distinct: bool = False) -> DataFrame:
    """Distinct landed lines, optionally of one feed or table, with path parts.

    With ``distinct``, ``lines`` are known to hold no copies.

    Adds ``feed, table_name, business_day, body`` (the line without one trailing
    carriage return). The prefix filter on ``file_path`` reaches the Parquet scan.
    """
    df = lines
    if feed and table:
        df = df.where(F.col("file_path").startswith(f"in/{feed}/{table}/"))
    elif feed:
        df = df.where(F.col("file_path").startswith(f"in/{feed}/"))
    # Rows equal in (file_path, line_no) are whole copies. Numbers differ sooner than paths,
    # so they come first where rows are sorted.
    place = ["line_no", "file_path"]
    df = df.select("file_path", "line_no", "landed_at", "line")
    if not distinct:
        repeated = df.groupBy(*place).count().where("count > 1").select("file_path").distinct()
        df = where_marked(df, repeated, lambda rows: rows.dropDuplicates(place))
    return df.select(
        "file_path", "line_no", "landed_at", "line",
        path_feed(F.col("file_path")).alias("feed"),
        path_table(F.col("file_path")).alias("table_name"),
        path_day(F.col("file_path")).alias("business_day"),
        strip_cr(F.col("line")).alias("body"),
    )
