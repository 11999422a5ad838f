"""Column-list, key, delete-position, date and typing rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.functions import schema as S
from daybook.functions.dates import business_day_text, business_time
from daybook.functions.typing import DeclaredType, parse_timestamp, pattern_regex, standard_text, typed_field


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("item,expected", [
    ("id INT", ("id", "INT", None, True, None)),
    ("id INT NOT NULL", ("id", "INT", None, False, None)),
    ("id INT WIDTH 6", ("id", "INT", "6", True, None)),
    ("id INT WIDTH 6 NOT NULL COMMENT key", ("id", "INT", "6", False, "key")),
    ("id INT NOT NULL WIDTH 6", ("id", "INT", None, False, None)),
    ("id INT not null", ("id", "INT", None, True, None)),
    ("status VARCHAR(10) COMMENT account lifecycle state", ("status", "VARCHAR(10)", None, True, None)),
    ("channel VARCHAR(10) NOT NULL WIDTH 10", ("channel", "VARCHAR(10)", None, False, None)),
])
def test_column_definition(spark, item, expected):
    r = one(spark, S.column_struct(F.col("x")), item)
    assert (r["column_name"], r["data_type"], r["width"], r["nullable"], r["comment"]) == expected


@pytest.mark.parametrize("text,names", [("", []), ("a INT^b DATE^", ["a", "b"]), ("a INT^b DATE^^", ["a", "b"]),
                                        (None, [])])
def test_column_list(spark, text, names):
    assert one(spark, S.column_names(F.col("x")), text) == names


@pytest.mark.parametrize("text,keys", [("a, b", ["a", "b"]), ("", []), (" acct_id ", ["acct_id"]), (None, [])])
def test_keys(spark, text, keys):
    assert one(spark, S.key_list(F.col("x")), text) == keys


@pytest.mark.parametrize("field,index,pos", [("b", "2", 2), ("x", None, 0), ("", "2", 3), (None, "2", 3),
                                              (None, None, -1), ("", "x", -1)])
def test_delete_position(spark, field, index, pos):
    df = spark.createDataFrame([("a INT^b INT^c INT", field, index)], "s string, f string, i string")
    assert df.select(S.delete_position(F.col("s"), F.col("f"), F.col("i"))).first()[0] == pos


@pytest.mark.parametrize("text,fmt,day", [
    ("06/01/2024 23:59", "dd/MM/yyyy HH:mm", "2024-01-06"),
    ("2024-02-30", "yyyy-MM-dd", None),
    ("2024-03-01 23:35:00.000000", "yyyy-MM-dd HH:mm:ss.SSSSSS", "2024-03-01"),
    ("2024-03-01 23:35:00.0", "yyyy-MM-dd HH:mm:ss.SSSSSS", None),
    ("20240301 235500", "yyyyMMdd HHmmss", "2024-03-01"),
    ("2024-03-04", "yyyyMMdd HHmmss", None),
    ("2024-3-1", "yyyy-MM-dd", None),
])
def test_business_day(spark, text, fmt, day):
    assert one(spark, business_day_text(F.col("x"), fmt), text) == day


def test_business_day_strict_raises(spark):
    with pytest.raises(Exception):
        one(spark, business_day_text(F.col("x"), "yyyy-MM-dd", strict=True), "2024-02-30")


@pytest.mark.parametrize("text,value", [
    ("2024-01-05 10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("05/01/2024", None),
    (None, None),
])
def test_business_time(spark, text, value):
    assert one(spark, business_time(F.col("x")), text) == value


def test_business_time_strict_raises(spark):
    with pytest.raises(Exception):
        one(spark, business_time(F.col("x"), strict=True), "05/01/2024")


def test_pattern_regex():
    assert pattern_regex("yyyy-MM-dd HH:mm:ss.SSSSSS") == r"^[0-9]{4}\-[0-9]{2}\-[0-9]{2}\ [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
    with pytest.raises(ValueError):
        pattern_regex("YYYY-MM-dd")


def typed(spark, decl, text, required=False):
    raw = F.nullif(F.col("x"), F.lit(""))
    v, fails = typed_field(raw, "c", DeclaredType.parse(decl), required=required, date_fmt="yyyy-MM-dd",
                           ts_fmt="yyyy-MM-dd HH:mm:ss.SSSSSS")
    r = spark.createDataFrame([(text,)], "x string").select(
        v.alias("v"), F.array_compact(F.array(*fails)).alias("f")).first()
    return r["v"], r["f"]


@pytest.mark.parametrize("decl,text,value,fails", [
    ("BIGINT", "4100000000498", 4100000000498, []),
    ("BIGINT", " 12", None, ["c:type"]),
    ("BIGINT", "+12", None, ["c:type"]),
    ("BIGINT", "99999999999999999999", None, ["c:type"]),
    ("BIGINT", "", None, []),
    ("DECIMAL(18,2)", "19353.33", Decimal("19353.33"), []),
    ("DECIMAL(18,2)", "-6.5", Decimal("-6.50"), []),
    ("DECIMAL(18,2)", "1,250.00", None, ["c:type"]),
    ("DECIMAL(18,2)", "NaN", None, ["c:type"]),
    ("DECIMAL(18,2)", "abc", None, ["c:type"]),
    ("DECIMAL(18,2)", "1.005", None, ["c:type"]),
    ("DECIMAL(5,2)", "1234.5", None, ["c:type"]),
    ("DATE", "2014-07-23", dt.date(2014, 7, 23), []),
    ("DATE", "2024-02-30", None, ["c:type"]),
    ("DATE", "23/07/2014", None, ["c:type"]),
    ("TIMESTAMP", "2024-03-01 04:50:11.293891", dt.datetime(2024, 3, 1, 4, 50, 11, 293891), []),
    ("TIMESTAMP", "2024-03-01 04:50:11", None, ["c:type"]),
    ("CHAR(3)", "eur", "eur", []),
    ("CHAR(3)", "EURO", "EURO", ["c:length"]),
    ("VARCHAR(12)", "SAV   ", "SAV   ", []),
    ("VARCHAR(3)", "Zürich", "Zürich", ["c:length"]),
    ("STRING", "anything | at all", "anything | at all", []),
])
def test_typing(spark, decl, text, value, fails):
    v, f = typed(spark, decl, text)
    assert v == value and f == fails


def test_required_null(spark):
    assert typed(spark, "BIGINT", "", required=True) == (None, ["c:null"])


@pytest.mark.parametrize("text,value", [("12", 12), ("12\r", None), ("12\n", None), ("0" * 30 + "7", 7), ("-5", -5), ("9" * 30, None)])
def test_whole_numbers(spark, text, value):
    typed, _ = typed_field(F.col("x"), "n", DeclaredType("BIGINT"), required=False, date_fmt="yyyy-MM-dd", ts_fmt="yyyy-MM-dd")
    assert one(spark, typed, text) == value


def test_only_one_carriage_return_is_dropped(spark):
    from daybook.sources.lines import strip_cr
    assert [one(spark, strip_cr(F.col("x")), t) for t in ("a\r", "a\r\r", "a\r\n")] == ["a", "a\r", "a\r\n"]


def test_times_in_fixed_layouts_need_no_pattern_parser(spark):
    """Casting rearranged text gives what a parser with the pattern gives, and null for what is no time."""
    texts = {"dd/MM/yyyy HH:mm:ss": ["29/02/2024 01:02:03", "29/02/2023 01:02:03", "01/01/2024 24:00:00"],
             "yyyyMMdd HHmm": ["20240229 2355", "20240229 2360", "2024-02-29"]}
    got = []
    for fmt, values in texts.items():
        assert standard_text(F.col("x"), fmt) is not None
        rows = spark.createDataFrame([(v,) for v in values], "x string").select(parse_timestamp(F.col("x"), fmt)[0].cast("string"))
        got.append([r[0] for r in rows.collect()])
    assert got == [["2024-02-29 01:02:03", None, None], ["2024-02-29 23:55:00", None, None]]
    assert standard_text(F.col("x"), "d/M/yyyy") is None
