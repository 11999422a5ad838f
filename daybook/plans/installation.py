"""One installation's inputs and the derived DataFrames every job builds on.

:class:`Installation` reads the configuration once (it is small metadata), and then
derives lazily, per table: checked lines, accepted rows, rejects, cut-off labels,
applied change events, daily open images and closed versions. Nothing is executed
until a job writes or returns a result; the methods only build plans.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import cutoff as C
from daybook.operators import replay as R
from daybook.operators.ordered import seq_width
from daybook.operators.runs import feed_formats, first_normal_run, resolve_runs
from daybook.functions.typing import parse_timestamp
from daybook.sources.config import TableSpec, load_specs
from daybook.sources.lines import landed
from daybook.sources.readers import read_cdc, read_delimited, read_fixed_width, read_record_typed, record_type, separator
from daybook.sources.tables import Inputs
from daybook.session import prepare, run_dir

SEQ = "change_seq"
#: Columns that only matter until a line is accepted.
LINE_CHECKS = ("raw_line", "reasons", "accepted")

_CONFIG_CACHE: dict = {}


def _stamp(spark: SparkSession, path: str) -> int:
    """Modification time of a file or folder (0 when it cannot be read)."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return int(fs.getFileStatus(p).getModificationTime())
    except Exception:
        return 0


def _norm(x: str | None) -> str:
    return (x or "").strip().upper()


class Installation:
    """Inputs below ``root`` plus the table specifications of its configuration.

    Tables in ``given`` are used in place of those below ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "feed", materialize: bool = True,
                 given: dict[str, DataFrame] | None = None):
        prepare(spark)
        self.spark = spark
        self.inputs = Inputs(spark, root, given or {})
        self.prefix = prefix
        self.materialize = materialize
        self._memo: dict = {}
        self._cdc: DataFrame | None = None
        self._batch: DataFrame | None = None
        self._scratch: str | None = None
        self._distinct = False

    def persist(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result once as Parquet in a run-unique folder of the
        shared folder and read it back.

        Later plans start from a columnar scan (with pruning and pushdown) instead of
        repeating the parsing and shuffles; the lineage is cut there, so a lost
        executor recomputes from the written files, not from the raw lines.
        """
        if not self.materialize:
            return df
        if self._scratch is None:
            self._scratch = run_dir(self.spark, "work")
        path = f"{self._scratch}/{label}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def with_lines(self, cdc: DataFrame | None = None, batch: DataFrame | None = None, distinct: bool = False) -> "Installation":
        """The same configuration over other landed lines (for example one streaming
        micro-batch, or everything a stream has seen so far). ``distinct`` lines hold no copies."""
        other = Installation.__new__(Installation)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k != "_memo"})
        other._memo = {k: v for k, v in self._memo.items() if k[0] in ("markers", "days", "last")}
        other._cdc, other._batch = cdc, batch
        other._scratch = None
        other._distinct = distinct
        return other

    # -- configuration -----------------------------------------------------------
    @cached_property
    def _config(self) -> tuple[dict, dict]:
        """Table specifications and feed settings, read once per configuration file
        version in this Python process."""
        props = self.inputs.table_props
        if "table_props" in self.inputs.given:
            return load_specs(props, self.prefix), feed_formats(props, self.prefix)
        key = (self.inputs.root.rstrip("/"), self.prefix, _stamp(self.spark, f"{self.inputs.root}/table_props.parquet"))
        if key not in _CONFIG_CACHE:
            _CONFIG_CACHE[key] = (load_specs(props, self.prefix), feed_formats(props, self.prefix))
        return _CONFIG_CACHE[key]

    @cached_property
    def specs(self) -> dict[str, list[TableSpec]]:
        return self._config[0]

    @cached_property
    def feeds(self) -> dict[str, dict]:
        return self._config[1]

    def spec(self, table: str) -> TableSpec:
        return self.specs[table][-1]

    def tables(self, kind: str | None = None) -> list[str]:
        return sorted(t for t in self.specs if kind is None or self.kind(t) == kind)

    def kind(self, table: str) -> str:
        """``cdc``, ``record`` (record-typed delimited), ``delimited`` or ``fixed``."""
        s = self.spec(table)
        st = _norm(s.sourcing_type) or "CDC"
        if st == "BATCH_FIXEDWIDTH":
            return "fixed"
        if st == "BATCH_DELIMITED":
            rec = _norm(self.feeds.get(s.feed, {}).get("batch_recordtype"))
            return "record" if rec == "Y" else "delimited"
        return "cdc"

    def is_keyed_log(self, table: str) -> bool:
        return self.kind(table) == "cdc" and bool(self.spec(table).key_cols)

    def columns(self, table: str) -> list[str]:
        """Declared columns over all versions, in first-seen order."""
        out: list[str] = []
        for s in self.specs[table]:
            out += [c for c in s.names if c not in out]
        return out

    def key(self, table: str) -> str:
        """The key column of a table whose key is one column."""
        (name,) = self.keys(table)
        return name

    def keys(self, table: str) -> list[str]:
        return list(self.spec(table).key_cols)

    def key_value(self, table: str) -> Column:
        """The key as one value: its column, or a struct of its columns."""
        keys = self.keys(table)
        return F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)

    def key_columns(self, table: str) -> list[Column]:
        """The key's columns, taken out of the value ``key``."""
        keys = self.keys(table)
        return [F.col("key").alias(keys[0])] if len(keys) == 1 else [F.col(f"key.{k}").alias(k) for k in keys]

    def other_columns(self, table: str) -> list[str]:
        """Columns an image carries beside the key."""
        return [v for v in self.value_columns(table) if v not in self.keys(table)]

    def value_columns(self, table: str) -> list[str]:
        """Columns an image carries: declared columns without the sequence, operation,
        delete flag and change time."""
        s = self.spec(table)
        drop = {SEQ, s.op_column, s.delete_field, s.ts_col}
        return [c for c in self.columns(table) if c not in drop]

    def _m(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -- lines ---------------------------------------------------------------------
    def lines(self, table: str) -> DataFrame:
        """Distinct landed lines of a table with path parts."""
        s = self.spec(table)
        if self.kind(table) == "cdc":
            src = self._cdc if self._cdc is not None else self.inputs.cdc_lines
        else:
            src = self._batch if self._batch is not None else self.inputs.batch_lines
        return landed(src, s.feed, table, self._distinct)

    def checked(self, table: str) -> DataFrame:
        """All lines of a table, checked and typed. Only rejected ones keep their text (``raw_line``)."""
        def build():
            return self.persist(self._read_all(table), f"checked_{table}")
        return self._m(("checked", table), build)

    def _read_all(self, table: str) -> DataFrame:
        rows = self.read(table, self.lines(table), self.specs[table])
        return rows.withColumn("raw_line", F.when(~F.col("accepted"), F.col("raw_line")))

    def outcomes(self, table: str) -> DataFrame:
        """All lines of a table with their checks; without typed columns, unless :meth:`checked` has stored these."""
        names = ["table_name", "business_day", "file_path", "line_no", *LINE_CHECKS]
        if ("checked", table) in self._memo:
            return self.checked(table).select(names)
        return self._m(("outcomes", table), lambda: self.persist(self._read_all(table).select(names), f"outcomes_{table}"))

    def read(self, table: str, lines: DataFrame, specs: list[TableSpec]) -> DataFrame:
        """Check lines with the table's own reader, by the given settings."""
        reader = {"cdc": read_cdc, "record": read_record_typed, "fixed": read_fixed_width,
                  "delimited": read_delimited}[self.kind(table)]
        return reader(lines, specs)

    def accepted(self, table: str) -> DataFrame:
        return self.checked(table).where("accepted")

    def rejects(self, tables: list[str] | None = None) -> DataFrame:
        """Rejected lines of the given tables (all by default) with their reasons."""
        parts = [self.outcomes(t).where(~F.col("accepted"))
                 .select("table_name", "business_day", "file_path", "line_no", "raw_line", "reasons")
                 for t in (tables or self.tables())]
        return reduce(DataFrame.unionByName, parts)

    def data_lines(self, table: str) -> DataFrame:
        """Landed lines that carry rows: detail lines for record-typed files."""
        return self.lines(table).where(self.is_data_line(table))

    def is_data_line(self, table: str) -> Column:
        return record_type(F.col("body"), separator(self.specs[table])) == "D" if self.kind(table) == "record" else F.lit(True)

    # -- runs and cut-offs ------------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        return resolve_runs(self.inputs.run_requests, self.inputs.table_props, self.prefix)

    def strategy(self, table: str) -> str:
        s = self.spec(table)
        return (s.eod_strategy or self.feeds.get(s.feed, {}).get("eod_marker_strategy") or "global_eod").lower()

    def markers(self, table: str) -> DataFrame:
        """``table_name, business_day, previous_cutoff, cutoff`` for one table."""
        def build():
            s = self.spec(table)
            if self.strategy(table) == "table_level_eod":
                m = C.markers_from_table(self.inputs.eod_markers, s.feed)
                return m.where(F.col("table_name") == table)
            runs = first_normal_run(self.runs).where(F.col("feed") == s.feed)
            cut, _ = parse_timestamp(F.col("eod_marker"), "yyyy-MM-dd HH:mm:ss")
            day_cut = runs.select("business_day", cut.alias("cutoff")).where(F.col("cutoff").isNotNull())
            return C.markers_from_runs(day_cut, [table])
        return self._m(("markers", table), build)

    def window(self, table: str, day) -> tuple | None:
        """The cut-off window ``(previous_cutoff, cutoff)`` of one day, or None without a marker.

        The markers, one small row per day, are collected once."""
        rows = self._m(("windows", table), lambda: {
            r["business_day"]: (r["previous_cutoff"], r["cutoff"]) for r in self.markers(table).collect()})
        return rows.get(day)

    def day_table(self, table: str) -> DataFrame:
        return self._m(("days", table), lambda: C.day_table(self.markers(table), self.last_run_day(table)))

    def last_run_day(self, table: str):
        """The last business day with a normal run, which may lie after the last marker."""
        runs = first_normal_run(self.runs).where(F.col("feed") == self.spec(table).feed)
        return self._m(("last_run", table), lambda: runs.agg(F.max("business_day")).first()[0])

    def calendar_days(self, table: str) -> DataFrame:
        return C.calendar(self.markers(table))

    def partition_days(self, table: str) -> DataFrame:
        """Days whose run can publish the table: days with a marker."""
        return self.markers(table).select("business_day").distinct()

    def last_day(self, table: str):
        return self._m(("last", table),
                       lambda: self.markers(table).agg(F.max("business_day")).first()[0])

    def labelled(self, table: str) -> DataFrame:
        """Accepted rows with ``label, label_day, carried_in``."""
        return self._m(("lab", table), lambda: C.label_rows(self.accepted(table), self.day_table(table)))

    # -- keyed change logs ----------------------------------------------------------------
    def distinct_changes(self, table: str) -> DataFrame:
        """Accepted rows distinct by ``change_seq`` (earliest landed copy)."""
        return self._m(("dc", table), lambda: R.distinct_changes(self.accepted(table).drop(*LINE_CHECKS)))

    def pairs(self, table: str) -> DataFrame:
        return self._m(("pairs", table), lambda: self.persist(
            R.before_after_pairs(self.distinct_changes(table), self.key_value(table), seq_width(self.accepted(table), SEQ)),
            f"pairs_{table}"))

    def applied(self, table: str) -> DataFrame:
        """Rows applied by a day's run (labelled current), distinct by ``change_seq``."""
        return self._m(("applied", table), lambda: self.persist(R.distinct_changes(
            self.labelled(table).where(F.col("label") == "current").drop(*LINE_CHECKS)), f"applied_{table}"))

    def rekeys(self, table: str) -> DataFrame:
        """Applied key changes: pairs whose keys differ and whose ``B`` is applied."""
        def build():
            p = self.pairs(table).where(F.col("key_changed"))
            b = self.applied(table).select(F.col(SEQ).alias("before_seq"), "label_day")
            return self.persist(p.join(b, "before_seq"), f"rekeys_{table}")
        return self._m(("rekeys", table), build)

    def events(self, table: str) -> DataFrame:
        return self._m(("events", table), lambda: R.events(
            self.applied(table), self.key_value(table), self.other_columns(table), self.rekeys(table)))

    def succession(self, table: str) -> DataFrame:
        """Every event with the next one of its key, from which images and closed versions follow."""
        return self._m(("succession", table), lambda: self.persist(R.succession(self.events(table)), f"succession_{table}"))

    def images(self, table: str) -> DataFrame:
        """Open image per partition day: ``ods, <key>, values, valid_from, version_seq``."""
        def build():
            vals = self.other_columns(table)
            img = R.daily_images(self.succession(table), vals, self.partition_days(table), self.last_day(table))
            return img.select("ods", *self.key_columns(table), *vals, "valid_from", "version_seq")
        return self._m(("images", table), build)

    def closed(self, table: str) -> DataFrame:
        """Closed versions: ``nds, <key>, values, valid_from, valid_to, close_reason,
        change_seq, version_seq``."""
        def build():
            vals = self.other_columns(table)
            return R.closed_versions(self.succession(table), vals).select(
                "nds", *self.key_columns(table), *vals, "valid_from", "valid_to", "close_reason", SEQ, "version_seq")
        return self._m(("closed", table), build)

    def image_values(self, table: str) -> list[str]:
        return self.keys(table) + self.other_columns(table)
