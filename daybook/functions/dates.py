"""Business day and business time rules.

* The business day of a submit time is the text parsed with the feed's pattern and
  printed as ``yyyy-MM-dd``. There is no weekend or holiday logic. Input that does not
  match the whole pattern, or is no calendar date, gives null; strict mode fails the
  run instead.
* The business time of a day text is read as ``yyyy-MM-dd HH:mm:ss``, else as
  ``yyyy-MM-dd`` at midnight; anything else gives null, or fails in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.typing import parse_date, parse_timestamp


def _has_time(fmt: str) -> bool:
    return any(ch in fmt for ch in "HmsS")


def business_day_text(text: Column, fmt: str, strict: bool = False) -> Column:
    """``yyyy-MM-dd`` text of ``text`` parsed with ``fmt`` (null when it does not parse)."""
    if _has_time(fmt):
        value, _ = parse_timestamp(text, fmt)
        day = F.to_date(value)
    else:
        day, _ = parse_date(text, fmt)
    out = F.date_format(day, "yyyy-MM-dd")
    if strict:
        out = F.when(out.isNotNull() | text.isNull(), out).otherwise(
            F.raise_error(F.concat(F.lit("submit time does not match pattern: "), text)))
    return out


def assign_business_day(df, col: str, fmt: str, strict: bool = False, alias: str = "business_day"):
    """Add the business day text of column ``col``."""
    return df.withColumn(alias, business_day_text(F.col(col), fmt, strict))


def business_time(text: Column, strict: bool = False) -> Column:
    """Timestamp of a business day text: full timestamp, or a date at midnight."""
    full, _ = parse_timestamp(text, "yyyy-MM-dd HH:mm:ss")
    day, _ = parse_date(text, "yyyy-MM-dd")
    out = F.coalesce(full, day.cast("timestamp_ntz"))
    if strict:
        out = F.when(out.isNotNull(), out).otherwise(
            F.raise_error(F.concat(F.lit("not a business time: "), F.coalesce(text, F.lit("null")))))
    return out


def normalize_business_time(df, col: str, strict: bool = False, alias: str = "business_time"):
    """Add the business time of column ``col``."""
    return df.withColumn(alias, business_time(F.col(col), strict))
