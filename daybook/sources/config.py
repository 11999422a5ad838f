"""Configuration snapshots: feed parameters, the table dictionary and the column catalog.

``table_props`` holds one row per property of one XML configuration file and day.
Feed files ``conf/<feed>/params.xml`` carry ``<prefix>.config.<setting>``; table files
``conf/<feed>/tables/*.xml`` carry ``<prefix>.table.<table>.<suffix>``. Within one
directory, the file whose path sorts last wins a repeated property.

The configuration is metadata: it does not grow with the landed data, one row per
table and configuration day. :func:`load_specs` therefore brings the resolved table
settings to the driver, where they become column expressions for the line readers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import schema as S
from daybook.functions.typing import DeclaredType

# Table setting suffixes, as named in the table configuration files.
TABLE_SUFFIXES = ["keycols", "sourcetype", "query", "deletevalue", "deleteindex", "deletefield",
                  "operationaltypecol", "insertvalue", "beforevalue", "aftervalue", "runtype",
                  "reconfilerename"]

# Feed settings that jobs read, as named in the feed parameter files.
FEED_SETTINGS = ["country", "source", "sourcing.type", "batch.recordtype", "datecolformat",
                 "timestampcol", "timestampcolformat", "eod.marker.strategy", "eod.table.name",
                 "recon.tablename", "recon.tablename.colname", "recon.tablecount.colname",
                 "recon.source.query", "recon.output.tablename", "open.schema", "nonopen.schema",
                 "storage.schema", "ops.schema", "vtypes.auditcolschema", "open.auditcolschema",
                 "system.auditcolschema", "hdfs.data.parent.dir", "commonmeta.schema",
                 "open.partition.name", "nonopen.partition.name", "storage.partition.name",
                 "field.separator", "field.quote"]

_FEED_OF_PATH = r"(?:^|/)conf/([^/]+)/"


def _esc(prefix: str) -> str:
    return prefix.replace(".", r"\.")


def resolved_props(props: DataFrame) -> DataFrame:
    """One value per day, directory and property: the last file by path wins."""
    d = props.withColumn("conf_dir", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1))
    return (d.groupBy("conf_day", "conf_dir", "prop_name")
            .agg(F.max(F.struct("file_path", "prop_value")).alias("w"))
            .select("conf_day", "conf_dir", "prop_name", F.col("w.file_path").alias("file_path"),
                    F.col("w.prop_value").alias("prop_value")))


def feed_settings(props: DataFrame, prefix: str = "feed") -> DataFrame:
    """Wide feed settings per configuration day: ``conf_day, feed, <setting>...``.

    Setting names become columns with dots replaced by underscores.
    """
    p = resolved_props(props)
    cfg = (p.where(F.col("prop_name").startswith(f"{prefix}.config."))
           .select("conf_day", F.regexp_extract("file_path", _FEED_OF_PATH, 1).alias("feed"),
                   F.expr(f"substring(prop_name, {len(prefix) + 9})").alias("setting"), "prop_value"))
    wide = cfg.groupBy("conf_day", "feed").pivot("setting", FEED_SETTINGS).agg(F.first("prop_value"))
    for s in FEED_SETTINGS:
        wide = wide.withColumnRenamed(s, s.replace(".", "_"))
    return wide


def table_dictionary_by_day(props: DataFrame, prefix: str = "feed") -> DataFrame:
    """The table dictionary for every configuration day (``conf_day`` plus the columns of
    :func:`table_dictionary`)."""
    p = resolved_props(props).where(F.col("prop_name").startswith(f"{prefix}.table."))
    e = _esc(prefix)
    schema_name = F.regexp_extract("prop_name", rf"^{e}\.table\.(.+?)\.?col_schema$", 1)
    defs = (p.where(schema_name != "")
            .groupBy("conf_day", schema_name.alias("table_name"))
            .agg(F.max_by(F.struct("file_path", "prop_value"), F.col("file_path")).alias("w"))
            .select("conf_day", "table_name",
                    F.regexp_extract("w.file_path", _FEED_OF_PATH, 1).alias("feed"),
                    F.col("w.prop_value").alias("col_schema")))
    suffix_re = rf"^{e}\.table\.(.+)\.({'|'.join(TABLE_SUFFIXES)})$"
    settings = (p.select("conf_day", F.regexp_extract("prop_name", suffix_re, 1).alias("table_name"),
                         F.regexp_extract("prop_name", suffix_re, 2).alias("suffix"),
                         "file_path", "prop_value")
                .where(F.col("suffix") != "")
                .groupBy("conf_day", "table_name")
                .pivot("suffix", TABLE_SUFFIXES)
                .agg(F.max_by("prop_value", "file_path")))
    d = defs.join(settings, ["conf_day", "table_name"], "left")
    return d.select(
        "conf_day", "table_name", "feed", "col_schema",
        S.key_list(F.col("keycols")).alias("key_cols"), F.col("keycols").alias("keycols_raw"),
        F.col("sourcetype").alias("source_type"),
        F.col("runtype").alias("run_type"),
        F.col("operationaltypecol").alias("op_column"),
        F.col("insertvalue").alias("insert_value"),
        F.col("beforevalue").alias("before_value"),
        F.col("aftervalue").alias("after_value"),
        F.col("deletefield").alias("delete_field"),
        F.col("deletevalue").alias("delete_value"),
        S.delete_position(F.col("col_schema"), F.col("deletefield"), F.col("deleteindex"))
        .alias("delete_position"),
        F.col("query").alias("recon_query"),
        F.col("reconfilerename").alias("recon_file_name"),
    )


def table_dictionary(props: DataFrame, conf_day, prefix: str = "feed") -> DataFrame:
    """One row per table defined on ``conf_day``, with its settings, key list and delete
    position."""
    return (table_dictionary_by_day(props, prefix)
            .where(F.col("conf_day") == F.lit(conf_day).cast("date")).drop("conf_day", "keycols_raw"))


def column_catalog(props: DataFrame, prefix: str = "feed") -> DataFrame:
    """One row per configuration day, table and declared column."""
    d = table_dictionary_by_day(props, prefix)
    feeds = feed_settings(props, prefix).select("conf_day", "feed", "source", "country")
    cols = d.select("conf_day", "table_name", "feed", "key_cols",
                    F.posexplode(S.column_items(F.col("col_schema"))).alias("pos", "item"))
    c = cols.select("conf_day", "table_name", "feed", (F.col("pos") + 1).cast("int").alias("position"),
                    S.column_struct(F.col("item")).alias("c"), "key_cols")
    c = c.select("conf_day", "table_name", "feed", "position", "c.*",
                 F.array_contains("key_cols", F.col("c.column_name")).alias("is_key"))
    return (c.join(F.broadcast(feeds), ["conf_day", "feed"], "left")
            .select("conf_day", "table_name", "position", "column_name", "data_type", "width",
                    "nullable", "comment", "is_key", "source", "country"))


def schema_versions(props: DataFrame, prefix: str = "feed") -> DataFrame:
    """Number each table's column lists over the configuration days.

    The version grows by one on each day whose ordered column list differs from the
    previous day's, so returning to an earlier list is a new version.
    """
    cat = column_catalog(props, prefix)
    lists = (cat.groupBy("table_name", "conf_day")
             .agg(F.sort_array(F.collect_list(F.struct("position", "column_name", "data_type", "width",
                                                        "nullable", "comment"))).alias("cols")))
    tables = table_dictionary_by_day(props, prefix).select("table_name", "conf_day")
    empty = F.array().cast(lists.schema["cols"].dataType)
    lists = (tables.join(lists, ["table_name", "conf_day"], "left")
             .withColumn("cols", F.coalesce(F.col("cols"), empty)))
    w = Window.partitionBy("table_name").orderBy("conf_day")
    changed = F.when(F.lag("cols").over(w).isNull(), 1) \
        .when(~F.lag("cols").over(w).eqNullSafe(F.col("cols")), 1).otherwise(0)
    return (lists.withColumn("chg", changed)
            .select("table_name", "conf_day",
                    F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
                    F.size("cols").cast("int").alias("column_count")))


def config_changes(props: DataFrame) -> DataFrame:
    """Properties added, removed or changed from one configuration day to the next.

    A property that a file's snapshot repeats counts once, with its largest value.
    """
    props = props.groupBy("conf_day", "file_path", "prop_name").agg(F.max("prop_value").alias("prop_value"))
    days = props.select("conf_day").distinct()
    prev = days.withColumn("prev_day", F.lag("conf_day").over(Window.orderBy("conf_day")))
    cur = props.select("conf_day", "file_path", "prop_name", F.col("prop_value").alias("new_value"))
    old = (props.select(F.col("conf_day").alias("prev_day"), "file_path", "prop_name",
                        F.col("prop_value").alias("old_value"))
           .join(F.broadcast(prev.where(F.col("prev_day").isNotNull())), "prev_day")
           .select("conf_day", "file_path", "prop_name", "old_value"))
    cur = cur.join(F.broadcast(prev.where(F.col("prev_day").isNotNull()).select("conf_day")), "conf_day")
    j = (cur.withColumn("in_new", F.lit(True))
         .join(old.withColumn("in_old", F.lit(True)), ["conf_day", "file_path", "prop_name"], "full_outer")
         .fillna(False, ["in_new", "in_old"]))
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("conf_day", "file_path", "prop_name", "change", "old_value", "new_value"))


# ---------------------------------------------------------------------------
# Driver-side table specifications (bounded by tables x configuration days)
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class ColumnSpec:
    name: str
    decl: DeclaredType
    nullable: bool
    width: int | None
    is_key: bool
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's settings as in force over a range of business days."""

    table_name: str
    feed: str
    columns: tuple[ColumnSpec, ...]
    key_cols: tuple[str, ...]
    op_column: str | None
    insert_value: str | None
    before_value: str | None
    after_value: str | None
    delete_field: str | None
    delete_value: str | None
    source_type: str | None
    run_type: str | None
    recon_file_name: str | None
    recon_query: str | None
    sourcing_type: str | None
    date_fmt: str
    ts_fmt: str
    ts_col: str | None
    eod_strategy: str | None
    days: tuple[date, ...] = field(default=())
    separator: str = "|"
    quote: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def signature(self):
        return (self.columns, self.key_cols, self.op_column, self.insert_value, self.before_value,
                self.after_value, self.delete_field, self.delete_value, self.date_fmt, self.ts_fmt,
                self.ts_col, self.eod_strategy, self.sourcing_type, self.separator, self.quote,
                self.source_type, self.run_type)


def _spec_rows(props: DataFrame, prefix: str) -> list:
    d = table_dictionary_by_day(props, prefix)
    f = feed_settings(props, prefix)
    parsed = F.transform(S.column_items(F.col("col_schema")), lambda item: S.column_struct(item))
    cols = F.transform(parsed, lambda c: F.struct(
        c["column_name"].alias("column_name"), c["data_type"].alias("data_type"), c["width"].alias("width"),
        c["nullable"].alias("nullable"), F.array_contains("key_cols", c["column_name"]).alias("is_key"),
        c["comment"].alias("comment")))
    return (d.withColumn("cols", cols).join(f, ["conf_day", "feed"], "left")
            .orderBy("table_name", "conf_day").collect())


# Settings a reader needs; a day where one is missing borrows it from the nearest
# configuration day of the same table (earlier first), so a configuration glitch does
# not reject every line of the day.
READ_SETTINGS = ("col_schema", "cols", "keycols_raw", "op_column", "insert_value", "before_value", "after_value",
                 "delete_field", "delete_position", "delete_value", "datecolformat", "timestampcolformat", "timestampcol",
                 "eod_marker_strategy", "sourcing_type", "source_type", "field_separator", "field_quote")


def _filled(rows: list) -> list[dict]:
    by_table: dict[str, list[dict]] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r.asDict(recursive=False))
    out = []
    for table, lst in by_table.items():
        for i, r in enumerate(lst):
            for k in READ_SETTINGS:
                if r.get(k) is None or (k == "cols" and not r.get(k)):
                    near = [lst[j] for j in list(range(i - 1, -1, -1)) + list(range(i + 1, len(lst)))]
                    for o in near:
                        if o.get(k) is not None and not (k == "cols" and not o.get(k)):
                            r[k] = o[k]
                            break
            if r.get("keycols_raw") is not None:
                r["key_cols"] = [x.strip() for x in r["keycols_raw"].split(",") if x.strip()]
            out.append(r)
    return out


def _delete_column(r: dict, columns: tuple[ColumnSpec, ...]) -> str | None:
    """The delete field, or else the column at the configured position."""
    at = r["delete_position"] or 0
    return r["delete_field"] or (columns[at - 1].name if 0 < at <= len(columns) else None)


def load_specs(props: DataFrame, prefix: str = "feed", borrow: bool = True) -> dict[str, list[TableSpec]]:
    """Table specifications per table, one per run of days with identical settings.

    Without ``borrow``, a day that lacks a setting does without it.

    The configuration does not grow with the data (one row per table and day), so this
    small result is collected once and turned into typed column expressions.
    """
    out: dict[str, list[TableSpec]] = {}
    rows = _spec_rows(props, prefix)
    for r in _filled(rows) if borrow else [r.asDict(recursive=False) for r in rows]:
        columns = tuple(
            ColumnSpec(c["column_name"], DeclaredType.parse(c["data_type"]), bool(c["nullable"]),
                       int(c["width"]) if c["width"] and c["width"].isdigit() else None,
                       bool(c["is_key"]), c["comment"])
            for c in (r["cols"] or []))
        spec = TableSpec(
            table_name=r["table_name"], feed=r["feed"], columns=columns,
            key_cols=tuple(r["key_cols"] or []), op_column=r["op_column"] or None,
            insert_value=r["insert_value"], before_value=r["before_value"], after_value=r["after_value"],
            delete_field=_delete_column(r, columns), delete_value=r["delete_value"],
            source_type=r["source_type"], run_type=r["run_type"], recon_file_name=r["recon_file_name"],
            recon_query=r["recon_query"], sourcing_type=r["sourcing_type"],
            date_fmt=r["datecolformat"] or "yyyy-MM-dd",
            ts_fmt=r["timestampcolformat"] or "yyyy-MM-dd HH:mm:ss",
            ts_col=r["timestampcol"] or None, eod_strategy=r["eod_marker_strategy"],
            days=(r["conf_day"],), separator=r["field_separator"] or "|", quote=r["field_quote"] or None)
        lst = out.setdefault(spec.table_name, [])
        if lst and lst[-1].signature() == spec.signature():
            prev = lst[-1]
            lst[-1] = TableSpec(**{**prev.__dict__, "days": prev.days + spec.days})
        else:
            lst.append(spec)
    return out


def day_ranges(specs: list[TableSpec]) -> list[tuple[TableSpec, date | None, date | None]]:
    """Assign every business day to one specification.

    A spec covers ``[start, next spec's start)``; the first also covers earlier days and
    the last all later ones, so files outside the configured days use the nearest
    earlier configuration (or the first one).
    """
    out = []
    for i, s in enumerate(specs):
        lo = None if i == 0 else s.days[0]
        hi = specs[i + 1].days[0] if i + 1 < len(specs) else None
        out.append((s, lo, hi))
    return out
