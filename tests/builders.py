"""Builders for small, made-up installations written to a scratch folder.

All rows here are invented for the tests: configuration properties, markers, run
requests and landed lines of a pretend bank feed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "table_props": "conf_day date, file_path string, prop_name string, prop_value string",
    "run_requests": ("run_id bigint, feed string, requested_at timestamp_ntz, eod_marker string, "
                     "submit_time string, param_path string, run_type string, rerun_tables string"),
    "eod_markers": "feed string, table_name string, business_day date, previous_cutoff timestamp_ntz, cutoff timestamp_ntz",
    "cdc_lines": "file_path string, line_no bigint, landed_at timestamp_ntz, line string",
    "batch_lines": "file_path string, line_no bigint, landed_at timestamp_ntz, line string",
    "control_totals": "business_day date, src_name string, extract_id bigint, record_count bigint",
}


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def write_installation(spark: SparkSession, folder: str, **tables) -> str:
    """Write the given tables (lists of tuples) as ``<folder>/<name>.parquet``; missing
    tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def feed_props(day: str, feed: str, **settings) -> list[tuple]:
    path = f"conf/{feed}/params.xml"
    base = {"source": feed, "country": "BE", "sourcing.type": "CDC", "datecolformat": "yyyy-MM-dd",
            "timestampcol": "change_ts", "timestampcolformat": "yyyy-MM-dd HH:mm:ss",
            "eod.marker.strategy": "table_level_eod", "open.schema": f"{feed}_open",
            "nonopen.schema": f"{feed}_nonopen", "storage.schema": f"{feed}_verified"}
    base.update(settings)
    return [(d(day), path, f"feed.config.{k}", v) for k, v in base.items()]


def table_props(day: str, feed: str, table: str, file: str | None = None, **settings) -> list[tuple]:
    path = f"conf/{feed}/tables/{file or table}.xml"
    return [(d(day), path, f"feed.table.{table}.{k}", v) for k, v in settings.items()]


# A small account table in the layout of the golden two-day run: key id, one
# operation column with codes I, B, A and D, and a cut-off at 22:00 every day.
ACCOUNT_SCHEMA = ("change_seq BIGINT NOT NULL^op CHAR(1) NOT NULL^change_ts TIMESTAMP NOT NULL^"
                  "id INT NOT NULL^name VARCHAR(8)^balance DECIMAL(9,2)")


def golden(spark: SparkSession, folder: str, extra_lines: list[tuple] | None = None) -> str:
    """The golden two-day account run (made-up rows), plus optional extra landed lines."""
    props = []
    for day in ("2024-01-01", "2024-01-02"):
        props += feed_props(day, "bank")
        props += table_props(day, "bank", "account", col_schema=ACCOUNT_SCHEMA, keycols="id",
                             sourcetype="delta", operationaltypecol="op", insertvalue="I", beforevalue="B",
                             aftervalue="A", deletefield="op", deletevalue="D", reconfilerename="ACCT")
    markers = [("bank", "account", d("2024-01-01"), ts("2023-12-31 22:00:00"), ts("2024-01-01 22:00:00")),
               ("bank", "account", d("2024-01-02"), ts("2024-01-01 22:00:00"), ts("2024-01-02 22:00:00"))]
    day1 = ["1|I|2024-01-01 09:00:00|1|ann|10.00",
            "2|I|2024-01-01 09:00:00|2|bob|20.00",
            "3|I|2024-01-01 22:00:00|3|cy|30.00",
            "4|I|2024-01-01 22:00:01|4|dee|"]
    day2 = ["5|B|2024-01-02 10:00:00|1|ann|10.00",
            "6|A|2024-01-02 10:00:00|1|ann|15.00",
            "7|D|2024-01-02 11:00:00|2|bob|20.00",
            "8|B|2024-01-02 12:00:00|3|cy|30.00",
            "9|A|2024-01-02 12:00:00|5|cy|30.00",
            "10|D|2024-01-02 13:00:00|9|zed|0.00",
            "11|I|2024-01-02 14:00:00|6|eve|abc",
            "12|I|2024-01-02 15:00:00||fay|1.00",
            "13|I|2024-01-02 23:00:00|7|gus|70.00"]
    lines = []
    for day, rows, landed in (("2024-01-01", day1, "2024-01-01 23:30:00"), ("2024-01-02", day2, "2024-01-02 23:30:00")):
        path = f"in/bank/account/{day}/ACCT_{day.replace('-', '')}_000{1 if day.endswith('1') else 2}.cdc"
        lines += [(path, i + 1, ts(landed), r) for i, r in enumerate(rows)]
    lines += extra_lines or []
    controls = [(d("2024-01-01"), "ACCT", 1, 4), (d("2024-01-02"), "ACCT", 2, 8)]
    return write_installation(spark, folder, table_props=props, eod_markers=markers, cdc_lines=lines,
                              control_totals=controls)
