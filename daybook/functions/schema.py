"""Column-list rules of the table configuration, as Spark expressions.

A table's ``col_schema`` lists columns separated by ``^`` (trailing separators add no
column); each column is tokens separated by one space::

    name type [WIDTH n] [NOT NULL] [COMMENT word]

* ``WIDTH`` counts only as the third token; its value stays text.
* A column is not nullable only when ``NOT`` directly follows the type, or follows the
  width when there is one. Keywords are case-sensitive, so ``not null`` does not count.
* The comment is the last token when the second-to-last is ``COMMENT``; a comment of
  several words therefore gives none.

Keys are ``keycols`` split on commas and trimmed; a blank list gives no keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_items(col_schema: Column) -> Column:
    """Array of column definitions, trailing empty items dropped."""
    trimmed = F.regexp_replace(col_schema, r"\^+$", "")
    return F.when((col_schema.isNull()) | (F.trim(col_schema) == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, r"\^", -1))


def column_names(col_schema: Column) -> Column:
    """Array of declared column names in order."""
    return F.transform(column_items(col_schema), lambda item: F.split(item, " ", -1)[0])


def key_list(keycols: Column) -> Column:
    """``keycols`` split on commas, trimmed; blank or null gives an empty array."""
    items = F.transform(F.split(F.coalesce(keycols, F.lit("")), ",", -1), lambda k: F.trim(k))
    return F.filter(items, lambda k: k != "")


def column_struct(item: Column) -> Column:
    """Parse one column definition into name, type, width, nullable and comment."""
    tok = F.split(item, " ", -1)
    n = F.size(tok)
    t3 = F.get(tok, 2)
    has_width = t3 == F.lit("WIDTH")
    width = F.when(has_width, F.get(tok, 3))
    not_after_type = F.coalesce(t3 == F.lit("NOT"), F.lit(False))
    not_after_width = F.coalesce(has_width & (F.get(tok, 4) == F.lit("NOT")), F.lit(False))
    second_last = F.when(n >= 2, F.get(tok, n - 2))
    comment = F.when(F.coalesce(second_last == F.lit("COMMENT"), F.lit(False)) & (n >= 3), F.get(tok, n - 1))
    return F.struct(
        F.get(tok, 0).alias("column_name"),
        F.get(tok, 1).alias("data_type"),
        width.alias("width"),
        (~(not_after_type | not_after_width)).alias("nullable"),
        comment.alias("comment"),
    )


def delete_position(col_schema: Column, delete_field: Column, delete_index: Column) -> Column:
    """1-based position of the delete column.

    A non-empty delete field gives its position among the declared names (0 when it is
    not declared); otherwise the configured index plus one, or -1 when the index is
    missing or not an integer.
    """
    names = column_names(col_schema)
    by_field = F.coalesce(F.array_position(names, delete_field).cast("int"), F.lit(0))
    by_index = F.when(delete_index.rlike(r"^[+-]?[0-9]{1,9}$"), delete_index.cast("int") + 1).otherwise(-1)
    return F.when(delete_field.isNotNull() & (delete_field != ""), by_field).otherwise(by_index)
