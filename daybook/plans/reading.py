"""Reading and data-quality jobs over the landed lines.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the input tables.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.typing import parse_date
from daybook.operators.runs import first_normal_run
from daybook.plans.installation import SEQ, Installation
from daybook.sources.config import day_ranges, load_specs
from daybook.sources.lines import strip_cr
from daybook.sources.readers import after_type, by_day, field_count, record_type, separator


# -- typed logs -------------------------------------------------------------------

def change_log(inst: Installation, table: str) -> DataFrame:
    """Accepted change rows of a keyed log with the unified operation code."""
    s = inst.spec(table)
    rest = [c for c in inst.columns(table) if c not in (SEQ, s.op_column, s.ts_col)]
    return inst.accepted(table).select("business_day", "file_path", "line_no", SEQ, F.col("_op").alias("op"), s.ts_col, *rest)


def account_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Account change files as a typed change log, keeping lines that pass every check."""
    return change_log(Installation(spark, root), "account")


def party_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Party change files typed under each day's schema version, codes unified."""
    return change_log(Installation(spark, root), "party")


def posting_record_parse(spark: SparkSession, root: str) -> DataFrame:
    """Detail lines of the record-typed payment files, typed as postings."""
    inst = Installation(spark, root)
    return inst.accepted("posting").select("business_day", "file_path", "line_no", *inst.columns("posting"))


def branch_fixed_width_parse(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width branch dumps cut at the declared widths into typed rows."""
    inst = Installation(spark, root)
    return inst.accepted("branch").select("business_day", "file_path", "line_no", *inst.columns("branch"))


def trailer_counts(inst: Installation, table: str) -> DataFrame:
    """Header date, detail count and trailer count per record-typed file."""
    s = inst.spec(table)
    lines = inst.lines(table)
    sep = separator(inst.specs[table])
    rt = record_type(F.col("body"), sep)
    second = F.split_part(F.col("body"), sep, F.lit(2))
    hdate, _ = parse_date(second, s.date_fmt)
    tcount = F.when(second.rlike(r"^[0-9]+\z"), second.try_cast("bigint"))
    agg = lines.groupBy("file_path").agg(
        F.max(F.when(rt == "H", hdate)).alias("header_date"),
        F.count_if(F.startswith("body", F.concat(F.lit("D"), sep))).alias("detail_lines"),
        F.max(F.when(rt == "T", tcount)).alias("trailer_count"),
        F.max((rt == "T").cast("int")).alias("has_trailer"))
    status = (F.when(F.col("trailer_count").isNull(), "NO_TRAILER")
              .when(F.col("trailer_count") == F.col("detail_lines"), "OK").otherwise("MISMATCH"))
    return agg.withColumn("status", status)


def trailer_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Each payment file's header date, detail count and trailer count, with a status."""
    t = trailer_counts(Installation(spark, root), "posting")
    return t.select("file_path", "header_date", "detail_lines", "trailer_count", "status")


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line of every table, with its raw text and all reasons."""
    return Installation(spark, root).rejects()


# -- layout and duplicates -------------------------------------------------------------

def schema_drift_files(spark: SparkSession, root: str) -> DataFrame:
    """Files where at least half the lines do not have the day's declared field count."""
    inst = Installation(spark, root)
    parts = []
    for t in inst.tables():
        k = inst.kind(t)
        if k == "fixed":
            continue
        d = inst.data_lines(t)
        specs = inst.specs[t]
        if k == "record":
            d = d.withColumn("body", by_day(specs, lambda s: s.separator, after_type))
        n = by_day(specs, lambda s: (s.separator, s.quote), lambda v: field_count(F.col("body"), *v))
        parts.append(d.select("file_path", F.lit(t).alias("table_name"), "business_day",
                              by_day(specs, lambda s: len(s.columns)).alias("expected"), n.alias("n")))
    rows = reduce(DataFrame.unionByName, parts)
    per_n = rows.groupBy("file_path", "table_name", "business_day", "expected", "n").agg(F.count("*").alias("c"))
    f = per_n.groupBy("file_path", "table_name", "business_day", "expected").agg(
        F.min_by("n", F.struct(-F.col("c"), F.col("n"))).alias("common_count"),
        F.sum(F.when(F.col("n") != F.col("expected"), F.col("c")).otherwise(0)).alias("bad_lines"),
        F.sum("c").alias("lines"))
    return (f.where(F.col("bad_lines") * 2 >= F.col("lines"))
            .select("file_path", "table_name", "business_day", F.col("expected").cast("int"),
                    F.col("common_count").cast("int"), F.col("bad_lines").cast("bigint"),
                    F.col("lines").cast("bigint")))


def _keyed_logs(inst: Installation) -> list[str]:
    return [t for t in inst.tables("cdc") if inst.spec(t).key_cols]


def operation_classification(spark: SparkSession, root: str) -> DataFrame:
    """Accepted change rows and distinct changes per table, day and unified operation."""
    inst = Installation(spark, root)
    parts = [inst.accepted(t).select("table_name", "business_day", F.col("_op").alias("op"), SEQ) for t in _keyed_logs(inst)]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("table_name", "business_day", "op").agg(
        F.count("*").alias("rows"), F.count_distinct(SEQ).alias("changes"))


def delete_flag_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Accepted deletes and whether the operation code or a delete flag made them."""
    inst = Installation(spark, root)
    parts = []
    for t in _keyed_logs(inst):
        code, source = F.lit(None).cast("string"), F.lit(None).cast("string")
        for s, since, _ in day_ranges(inst.specs[t]):  # the settings of the file's day count
            own_code = F.col(s.op_column) if s.op_column else F.lit(None).cast("string")
            own_source = F.lit("code" if s.delete_field == s.op_column else "flag")
            later = F.lit(True) if since is None else F.col("business_day") >= F.lit(since)
            code, source = F.when(later, own_code).otherwise(code), F.when(later, own_source).otherwise(source)
        parts.append(inst.accepted(t).where(F.col("_op") == "D").select(
            "table_name", "file_path", "line_no", F.col(inst.key(t)).cast("bigint").alias("key_value"),
            code.alias("raw_code"), source.alias("source")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_change_records(spark: SparkSession, root: str) -> DataFrame:
    """Change sequence numbers delivered in more than one line, and whether copies agree."""
    inst = Installation(spark, root)
    parts = []
    for t in _keyed_logs(inst):
        cols = inst.columns(t)
        body = F.struct(*[F.col(c) for c in cols])
        g = inst.accepted(t).groupBy("table_name", SEQ).agg(
            F.count("*").alias("copies"), F.count_distinct("file_path").alias("files"),
            F.min(body).alias("lo"), F.max(body).alias("hi"))
        parts.append(g.where(F.col("copies") > 1).select(
            "table_name", SEQ, "copies", "files", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))
    return reduce(DataFrame.unionByName, parts)


def _all_lines(inst: Installation) -> DataFrame:
    a = inst.inputs.cdc_lines.unionByName(inst.inputs.batch_lines)
    return a.select("file_path", "line_no", "landed_at", "line").distinct()


def duplicate_file_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose content repeats an earlier landed file.

    Files are grouped by a content fingerprint (line count and two position-tagged hash
    sums, one aggregate per file); every candidate is then confirmed line by line
    against its original, so a hash collision cannot report a false duplicate.
    """
    inst = Installation(spark, root)
    lines = _all_lines(inst)
    h1 = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(20,0)")
    files = lines.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"),
        F.min("landed_at").alias("landed_at"))
    w = Window.partitionBy("lines", "h1", "h2")
    orig = F.min(F.struct("landed_at", "file_path")).over(w)
    cand = files.withColumn("orig", orig.getField("file_path")).where(F.col("orig") != F.col("file_path"))
    pairs = cand.select("file_path", F.col("orig").alias("original_path"), "lines")
    dup_lines = lines.join(pairs.select("file_path", "original_path"), "file_path").select(
        "file_path", "original_path", "line_no", F.col("line").alias("l1"))
    orig_lines = lines.select(F.col("file_path").alias("original_path"), "line_no", F.col("line").alias("l2"))
    check = (dup_lines.join(orig_lines, ["original_path", "line_no"], "left")
             .groupBy("file_path").agg(F.count_if(~F.col("l1").eqNullSafe(F.col("l2"))).alias("bad")))
    return pairs.join(check.where("bad = 0").select("file_path"), "file_path").select(
        "file_path", "original_path", F.col("lines").cast("bigint"))


# -- reject reports --------------------------------------------------------------------

def file_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: data lines, rejected lines, reject rate and most common reason."""
    inst = Installation(spark, root)
    lines = reduce(DataFrame.unionByName, [
        inst.lines(t).select("file_path", F.lit(t).alias("table_name"), "business_day", inst.is_data_line(t).alias("data"))
        for t in inst.tables()])
    files = lines.groupBy("file_path", "table_name", "business_day").agg(F.count_if("data").alias("lines"))
    rej = inst.rejects()
    rcount = rej.groupBy("file_path").agg(F.count("*").alias("rejected"))
    reasons = (rej.select("file_path", F.explode("reasons").alias("reason"))
               .groupBy("file_path", "reason").agg(F.count("*").alias("c"))
               .groupBy("file_path").agg(F.min_by("reason", F.struct(-F.col("c"), F.col("reason"))).alias("top_reason")))
    allf = files.join(rcount, "file_path", "full_outer").join(reasons, "file_path", "left")
    return allf.select(
        "file_path", "table_name", "business_day",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.when(F.coalesce("lines", F.lit(0)) > 0,
               F.coalesce("rejected", F.lit(0)) / F.col("lines")).cast("double").alias("reject_rate"),
        "top_reason")


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per table, day and reason, with the first example line."""
    rej = Installation(spark, root).rejects()
    e = rej.select("table_name", "business_day", "file_path", "line_no",
                   F.explode(F.array_distinct("reasons")).alias("reason"))
    return (e.groupBy("table_name", "business_day", "reason")
            .agg(F.count("*").alias("lines"), F.min(F.struct("file_path", "line_no")).alias("ex"))
            .select("table_name", "business_day", "reason", "lines",
                    F.col("ex.file_path").alias("example_file"), F.col("ex.line_no").alias("example_line_no")))


def sample_rejects_for_review(spark: SparkSession, root: str, per_group: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``per_group`` rejected lines per table and reason, drawn by a seeded hash
    so that no file or position is favoured. The row-number filter becomes a group
    limit that Spark applies before the shuffle, so a common reason never gathers all
    its lines in one task."""
    rej = Installation(spark, root).rejects()
    e = rej.select("table_name", F.explode(F.array_distinct("reasons")).alias("reason"),
                   "file_path", "line_no", "raw_line")
    w = Window.partitionBy("table_name", "reason").orderBy(
        F.xxhash64(F.lit(seed), "file_path", "line_no"), "file_path", "line_no")
    return (e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_group)
            .select("table_name", "reason", "file_path", "line_no", "raw_line"))


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Verified-layer audit values of every accepted row: source file, load time and the
    run that loads its day (the earliest normal run with status ok)."""
    inst = Installation(spark, root)
    runs = first_normal_run(inst.runs).select("feed", "business_day", "run_id")
    parts = [inst.accepted(t).select("table_name", F.lit(inst.spec(t).feed).alias("feed"), "business_day",
                                     "file_path", "line_no", "landed_at") for t in inst.tables()]
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.join(F.broadcast(runs), ["feed", "business_day"], "left")
            .select("table_name", "file_path", "line_no", F.col("file_path").alias("src_file"),
                    F.col("landed_at").cast("timestamp_ntz").alias("load_ts"), "run_id"))


def reject_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines that another configuration day's settings accept, with the nearest such day.

    Days with equal settings are checked together, so the rejects are read once per
    distinct set of settings.
    """
    inst = Installation(spark, root)
    by_day = load_specs(inst.inputs.table_props, inst.prefix, borrow=False)
    place = ["table_name", "business_day", "file_path", "line_no"]
    parts = []
    for t in inst.tables():
        lines = inst.checked(t).where(~F.col("accepted")).select(
            "business_day", "file_path", "line_no", "landed_at", F.col("raw_line").alias("line"),
            strip_cr(F.col("raw_line")).alias("body"))
        alike: dict[tuple, list] = {}
        for spec in by_day[t]:
            alike.setdefault(spec.signature(), []).append(spec)
        for specs in alike.values():
            others = F.filter(F.array(*[F.lit(d) for s in specs for d in s.days]), lambda d: d != F.col("business_day"))
            near = F.transform(others, lambda d: F.struct(F.abs(F.date_diff(d, "business_day")).alias("apart"), d.alias("day")))
            spec = replace(specs[0], days=())
            parts.append(inst.read(t, lines, [spec]).where("accepted").select(*place, "raw_line", F.array_min(near).alias("near")))
    found = reduce(DataFrame.unionByName, parts).where(F.col("near").isNotNull())
    return (found.groupBy(*place).agg(F.min("near").alias("near"), F.first("raw_line").alias("raw_line"))
            .select(*place, F.col("near.day").alias("settings_day"), "raw_line"))
