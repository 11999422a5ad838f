"""Typed readers for landed lines (delimited, fixed-width, change data capture
and record-typed files).

Each reader turns the distinct landed lines of one table into *checked* rows: the
declared columns typed, the unified operation code, and ``reasons``, the sorted list
of failed checks (empty for accepted lines). The column list comes from the table's
configuration on each file's business day, so a table whose layout changes over time
is read version by version and the versions are unioned by name; columns missing in
older versions are null.

Fields are separated by a pipe unless the feed sets ``field.separator``. If it sets
``field.quote``, a field may stand in quotes: separators within it are text, and a
doubled quote stands for one.

Output columns: ``table_name, business_day, file_path, line_no, landed_at, raw_line,
reasons, accepted, op, event_ts`` followed by the declared columns.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.typing import failed_checks, typed_value
from daybook.sources.config import TableSpec, day_ranges


def _empty() -> Column:
    return F.array().cast("array<string>")


def _op_columns(fields: dict[str, Column], spec: TableSpec) -> tuple[Column, list[Column]]:
    """Unified operation ``I``/``B``/``A``/``D`` and the code check.

    The delete marker outranks the operation code. Without an operation column every
    row that is not a delete is an insert.
    """
    is_delete = F.lit(False)
    if spec.delete_field and spec.delete_field in fields and spec.delete_value is not None:
        is_delete = F.coalesce(fields[spec.delete_field] == F.lit(spec.delete_value), F.lit(False))
    if not spec.op_column or spec.op_column not in fields:
        return F.when(is_delete, "D").otherwise("I"), []
    code = fields[spec.op_column]
    mapping = [(spec.insert_value, "I"), (spec.before_value, "B"), (spec.after_value, "A")]
    accepted = [v for v, _ in mapping if v is not None]
    if spec.delete_field == spec.op_column and spec.delete_value is not None:
        accepted.append(spec.delete_value)
    op = F.when(is_delete, F.lit("D"))
    for v, u in mapping:
        if v is not None:
            op = op.when(code == F.lit(v), F.lit(u))
    check = F.when(code.isNotNull() & ~code.isin(*accepted), F.lit(f"{spec.op_column}:code"))
    return op, [check]


def _finish(df: DataFrame, spec: TableSpec, fault: Column, raw_fields: list[Column], with_ops: bool) -> DataFrame:
    """Type and check the fields of lines without a ``fault``, step by step, so that no field is read twice.

    ``fault`` is why a line can't be cut into fields, or null.
    """
    n = range(len(spec.columns))
    raw, value = [F.col(f"_raw{i}") for i in n], [F.col(f"_value{i}") for i in n]
    place = ["business_day", "file_path", "line_no", "landed_at", "line", "_fault"]
    df = df.select(*place[:-1], fault.alias("_fault"), *[f.alias(f"_raw{i}") for i, f in enumerate(raw_fields)])
    whole = F.col("_fault").isNull()
    typed = [F.when(whole, typed_value(r, c.decl, date_fmt=spec.date_fmt, ts_fmt=spec.ts_fmt)) for r, c in zip(raw, spec.columns)]
    df = df.select(*place, *raw, *[v.alias(f"_value{i}") for i, v in enumerate(typed)])
    failures = [f for r, v, c in zip(raw, value, spec.columns)
                for f in failed_checks(r, v, c.name, c.decl, required=(not c.nullable) or c.is_key or c.name in spec.key_cols)]
    op = F.lit(None).cast("string")
    if with_ops:
        op, code_check = _op_columns(dict(zip(spec.names, raw)), spec)
        failures = failures + code_check
    # Items of a column list are separated by ^, so no label holds one.
    failed = F.when(whole, F.concat_ws("^", *failures)).otherwise(F.col("_fault"))
    df = df.select(*place, *value, op.alias("_op"), failed.alias("_failed"))
    accepted = F.col("_failed") == ""
    named = dict(zip(spec.names, value))
    ts = named.get(spec.ts_col, F.lit(None).cast("timestamp_ntz"))
    return df.select(
        F.lit(spec.table_name).alias("table_name"), "business_day", "file_path", "line_no", "landed_at",
        F.col("line").alias("raw_line"), F.when(accepted, _empty()).otherwise(F.sort_array(F.split("_failed", r"\^"))).alias("reasons"),
        accepted.alias("accepted"), F.when(accepted, F.col("_op")).alias("_op"), ts.alias("event_ts"),
        *[v.alias(c) for v, c in zip(value, spec.names)])


def field_count(body: Column, sep: str, quote: str | None) -> Column:
    """How many fields a delimited line has; separators within quotes don't count."""
    if quote:
        q = re.escape(quote)
        body = F.regexp_replace(body, f"{q}[^{q}]*{q}", "")
    return F.size(F.split(body, re.escape(sep), -1))


def _delimited(df: DataFrame, spec: TableSpec, with_ops: bool, fault: Column | None = None) -> DataFrame:
    n = len(spec.columns)
    if spec.quote:
        names = [f"f{i}" for i in range(n)]
        options = {"sep": spec.separator, "quote": spec.quote, "escape": spec.quote, "columnNameOfCorruptRecord": "wrong",
                   "maxCharsPerColumn": "-1", "maxColumns": str(max(n + 1, 20480))}
        d = df.withColumn("_f", F.from_csv("body", ", ".join(f"{c} string" for c in [*names, "wrong"]), options))
        ok = (field_count(F.col("body"), spec.separator, spec.quote) == n) & F.col("_f.wrong").isNull()
        raw = [F.nullif(F.col(f"_f.{c}"), F.lit("")) for c in names]
    else:
        d = df.withColumn("_f", F.split("body", re.escape(spec.separator), -1))
        ok = F.size("_f") == n
        raw = [F.nullif(F.get(F.col("_f"), i), F.lit("")) for i in range(n)]
    count = F.when(~ok, "field_count")
    return _finish(d, spec, count if fault is None else F.coalesce(fault, count), raw, with_ops)


def _fixed(df: DataFrame, spec: TableSpec) -> DataFrame:
    widths = [c.width or 0 for c in spec.columns]
    total = sum(widths)
    ok = F.char_length("body") == total
    raw, start = [], 1
    for w in widths:
        piece = F.trim(F.substring("body", start, w))
        raw.append(F.nullif(piece, F.lit("")))
        start += w
    return _finish(df, spec, F.when(~ok, "line_length"), raw, with_ops=False)


def _by_version(landed_df: DataFrame, specs: list[TableSpec], build) -> DataFrame:
    parts = []
    for spec, lo, hi in day_ranges(specs):
        # Paths begin with feed, table and day, so a range of paths also limits the scan.
        folder = f"in/{spec.feed}/{spec.table_name}/"
        d = landed_df
        if lo is not None:
            d = d.where((F.col("business_day") >= F.lit(lo)) & (F.col("file_path") >= f"{folder}{lo}"))
        if hi is not None:
            d = d.where((F.col("business_day") < F.lit(hi)) & (F.col("file_path") < f"{folder}{hi}"))
        parts.append(build(d, spec))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_cdc(landed_df: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Change-data-capture lines of one table as checked rows."""
    return _by_version(landed_df, specs, lambda d, s: _delimited(d, s, with_ops=True))


def read_delimited(landed_df: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Delimited lines without record types as checked rows."""
    return _by_version(landed_df, specs, lambda d, s: _delimited(d, s, with_ops=False))


def by_day(specs: list[TableSpec], value, build=F.lit) -> Column:
    """``build(value(spec))`` for the settings in force on each row's ``business_day``."""
    out = build(value(specs[-1]))
    if len({value(s) for s in specs}) > 1:
        for spec, _, end in reversed(day_ranges(specs)[:-1]):
            out = F.when(F.col("business_day") < F.lit(end), build(value(spec))).otherwise(out)
    return out


def separator(specs: list[TableSpec]) -> Column:
    """The separator of each line's fields."""
    return by_day(specs, lambda s: s.separator)


def record_type(body: Column, sep: Column) -> Column:
    """First field of a record-typed line, never quoted: ``H`` header, ``D`` detail, ``T`` trailer."""
    return F.split_part(body, sep, F.lit(1))


def after_type(sep: str) -> Column:
    """A detail line without its record type."""
    return F.expr(f"substring(body, {2 + len(sep)})")


def read_record_typed(landed_df: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Detail lines of record-typed files as checked rows.

    Header and trailer lines are control lines and are left out; lines of any other
    record type are rejected with ``record_type``.
    """
    tagged = landed_df.withColumn("_rt", record_type(F.col("body"), separator(specs))).where(~F.col("_rt").isin("H", "T"))
    other = F.when(F.col("_rt") != "D", "record_type")
    return _by_version(tagged, specs, lambda d, s: _delimited(d.withColumn("body", after_type(s.separator)), s, with_ops=False, fault=other))


def read_fixed_width(landed_df: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Fixed-width lines cut at the declared widths as checked rows."""
    return _by_version(landed_df, specs, _fixed)
