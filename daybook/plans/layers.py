"""Jobs that write layers and read them back.

Every job writes below a fresh run folder inside the session's shared folder
(``spark.checkpoint.dir``) and returns what the written layer holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.audit import add_audit_columns, standard_bindings
from daybook.operators.runs import first_normal_run, normal_runs
from daybook.plans import history, snapshots, transactions
from daybook.plans.installation import Installation
from daybook.session import run_dir
from daybook.sinks import layers as L
from daybook.sources.config import day_ranges


def schema_names(inst: Installation, table: str) -> dict[str, str]:
    f = inst.feeds.get(inst.spec(table).feed, {})
    feed = inst.spec(table).feed
    return {"verified": f.get("storage_schema") or f"{feed}_verified",
            "open": f.get("open_schema") or f"{feed}_open",
            "nonopen": f.get("nonopen_schema") or f"{feed}_nonopen"}


def dump_history(inst: Installation, table: str) -> DataFrame:
    """Every version of every row of a full-dump table, each with the time it held.

    Writes the table's open and non-open layers by day, and the repeated keys of refused
    dumps to the ops schema. The history is what these layers hold: all closed versions, and
    the last day's image as the open ones.
    """
    dumps, names, base = snapshots.Dumps(inst, table), schema_names(inst, table), run_dir(inst.spark, "dumps")
    opened, closed = (L.layer_path(base, names[layer], table) for layer in ("open", "nonopen"))
    L.write_days(dumps.images(), opened, "ods")
    L.write_days(dumps.closed(), closed, "nds")
    ops = inst.feeds.get(inst.spec(table).feed, {}).get("ops_schema") or f"{inst.spec(table).feed}_ops"
    dumps.duplicates().write.parquet(L.layer_path(base, ops, f"{table}_refused_dumps"))
    images, ended = inst.spark.read.schema(dumps.images().schema).parquet(opened), inst.spark.read.schema(dumps.closed().schema).parquet(closed)
    last = images.join(F.broadcast(images.agg(F.max("ods").alias("ods"))), "ods")
    still = last.withColumns({"valid_to": F.lit(None).cast("timestamp_ntz"), "close_reason": F.lit(None).cast("string")})
    columns = [*dumps.cols, "valid_from", "valid_to", "close_reason"]
    return ended.select(columns).union(still.select(columns))


def write_verified(inst: Installation, table: str, base: str) -> str:
    """Write a table's accepted, typed rows into its verified layer, one ``vds`` partition
    per business day. Each schema version's days are written with that version's
    columns, plus the feed's verified-layer audit columns."""
    root = L.layer_path(base, schema_names(inst, table)["verified"], table)
    audit = inst.feeds.get(inst.spec(table).feed, {}).get("vtypes_auditcolschema")
    acc = inst.accepted(table)
    for spec, lo, hi in day_ranges(inst.specs[table]):
        d = acc
        if lo is not None:
            d = d.where(F.col("business_day") >= F.lit(lo))
        if hi is not None:
            d = d.where(F.col("business_day") < F.lit(hi))
        rows = d.select("file_path", "line_no", "landed_at", "business_day", *spec.names)
        rows = add_audit_columns(rows, audit, standard_bindings())
        rows = rows.drop("landed_at").withColumnRenamed("business_day", "vds")
        L.write_days(rows, root, "vds")
    return root


def verified_layer_write(spark: SparkSession, root: str) -> DataFrame:
    """Write every table's verified layer and count what each ``vds`` partition holds."""
    inst = Installation(spark, root)
    base = run_dir(spark, "verified")
    parts = []
    for t in inst.tables():
        path = write_verified(inst, t, base)
        parts.append(L.read_layer(spark, path, merge_schema=True)
                     .groupBy(F.lit(t).alias("table_name"), "vds").agg(F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def party_verified_across_versions(spark: SparkSession, root: str) -> DataFrame:
    """The whole party verified layer read across its schema versions as one table."""
    inst = Installation(spark, root)
    path = write_verified(inst, "party", run_dir(spark, "verified"))
    v = L.read_layer(spark, path, merge_schema=True)
    return v.select("vds", "file_path", "line_no", *inst.columns("party"))


def open_layer_rows(inst: Installation, table: str) -> tuple[DataFrame, str]:
    """Rows of a table's open layer and their partition column."""
    if inst.is_keyed_log(table):
        return history.open_image(inst, table), "ods"
    if inst.kind(table) == "fixed":
        return snapshots.Dumps(inst, table).images(), "ods"
    return transactions.applied_transactions(inst, table), "ods"


def closed_layer_rows(inst: Installation, table: str) -> DataFrame | None:
    if inst.is_keyed_log(table):
        return history.closed_versions(inst, table)
    if inst.kind(table) == "fixed":
        return snapshots.Dumps(inst, table).closed()
    return None


def write_open(inst: Installation, table: str, base: str) -> str:
    """Write a table's open layer, one ``ods`` partition per day."""
    rows, part = open_layer_rows(inst, table)
    path = L.layer_path(base, schema_names(inst, table)["open"], table)
    L.write_days(rows, path, part)
    return path


def write_non_open(inst: Installation, table: str, base: str) -> str | None:
    """Write a table's closed versions, one ``nds`` partition per day."""
    rows = closed_layer_rows(inst, table)
    if rows is None:
        return None
    path = L.layer_path(base, schema_names(inst, table)["nonopen"], table)
    L.write_days(rows, path, "nds")
    return path


def layer_read_as_of(spark: SparkSession, root: str, table: str = "account", day=None) -> DataFrame:
    """A table's open layer as it stood on a business day: the latest partition on or
    before the day (exactly that day for one-day transaction partitions)."""
    inst = Installation(spark, root)
    path = write_open(inst, table, run_dir(spark, "open"))
    d = day if day is not None else inst.last_day(table)
    only = inst.kind(table) in ("record", "delimited")
    df = L.read_as_of(spark, path, "ods", d, only_that_day=only)
    rows, _ = open_layer_rows(inst, table)
    cols = [c for c in rows.columns if c != "ods"]
    if df is None:
        return rows.limit(0).select(F.col("ods").alias("source_ods"), *cols)
    return df.select(F.col("ods").alias("source_ods"), *cols)


def avro_layer_export(spark: SparkSession, root: str) -> DataFrame:
    """The account open layer stored as Avro partitioned by ``ods`` and read back."""
    inst = Installation(spark, root)
    img = history.open_image(inst, "account")
    path = run_dir(spark, "avro") + "/account"
    L.write_avro(img, path, "ods")
    back = L.read_avro(spark, path)
    return back.select(*[F.col(c).cast(img.schema[c].dataType) if c == "ods" else F.col(c) for c in img.columns])


def register_layers(inst: Installation, base: str, tables: list[str] | None = None) -> list[tuple[str, str, str]]:
    """Write and register the verified, open and non-open layers of every table."""
    from daybook.sources.config import column_catalog
    cat = column_catalog(inst.inputs.table_props)
    last = cat.agg(F.max("conf_day")).first()[0]
    comments = {}
    for r in cat.where(F.col("conf_day") == F.lit(last)).where(F.col("comment").isNotNull()).collect():
        comments.setdefault(r["table_name"], {})[r["column_name"]] = r["comment"]
    out = []
    for t in tables or inst.tables():
        names = schema_names(inst, t)
        paths = [("verified", write_verified(inst, t, base), "vds"),
                 ("open", write_open(inst, t, base), "ods"),
                 ("nonopen", write_non_open(inst, t, base), "nds")]
        for layer, path, part in paths:
            if path is None:
                continue
            schema = L.read_layer(inst.spark, path, merge_schema=True).schema
            data = [f for f in schema.fields if f.name != part]
            from pyspark.sql.types import StructType
            full = StructType(data + [schema[part]])
            name = L.register_table(inst.spark, names[layer], t, path, part, full, comments.get(t),
                                    db_location=f"{base}/_catalog/{names[layer]}.db")
            out.append((name, part, path))
    return out


def layer_registration(spark: SparkSession, root: str) -> DataFrame:
    """Every written layer registered as a partitioned SQL table, with the partitions
    and rows that SQL sees."""
    inst = Installation(spark, root)
    regs = register_layers(inst, run_dir(spark, "layers"))
    rows = []
    for name, part, _ in regs:
        n_parts = spark.sql(f"SHOW PARTITIONS {name}").count()
        n_rows = spark.table(name).count()
        rows.append((name, part, n_parts, n_rows))
    return spark.createDataFrame(rows, "table_name string, partition_column string, partitions bigint, rows bigint")


def posting_idempotent_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load every normal payments day, then load again each day requested twice; the
    layer holds each day once."""
    inst = Installation(spark, root)
    table = "posting"
    path = write_open(inst, table, run_dir(spark, "open"))
    runs = normal_runs(inst.runs).where(F.col("feed") == inst.spec(table).feed)
    first = first_normal_run(inst.runs).select("run_id")
    repeats = [r["business_day"] for r in runs.join(first, "run_id", "left_anti").select("business_day").collect()]
    rows, _ = open_layer_rows(inst, table)
    for d in repeats:
        L.write_partition(rows.where(F.col("ods") == F.lit(d)).drop("ods"), path, "ods", d)
    layer = L.read_layer(spark, path)
    return layer.groupBy("ods").agg(F.count("*").alias("rows"),
                                    F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
