"""Separators and quoted fields as a feed sets them."""

from __future__ import annotations

import pytest

from daybook.plans import reading
from daybook.plans.installation import Installation
from tests.builders import d, feed_props, table_props, ts, write_installation

SCHEMA = "id INT NOT NULL^name VARCHAR(12)^amount DECIMAL(9,2)"
DAY = "2024-01-01"


def shop(spark, folder, lines: dict[str, list[str]], settings: dict[str, dict]) -> Installation:
    """Made-up plain delimited files of one table, with feed settings by day."""
    props = [p for day, own in settings.items()
             for p in feed_props(day, "shop", **{"sourcing.type": "BATCH_DELIMITED", "batch.recordtype": "N"} | own)
             + table_props(day, "shop", "sale", col_schema=SCHEMA, keycols="id", sourcetype="delta")]
    rows = [(f"in/shop/sale/{day}/SALE_{day.replace('-', '')}_1.txt", i, ts(f"{day} 23:00:00"), line)
            for day, texts in lines.items() for i, line in enumerate(texts, 1)]
    return Installation(spark, write_installation(spark, folder, table_props=props, batch_lines=rows))


def read(inst):
    return [(r.id, r.name, None if r.amount is None else float(r.amount), r.reasons) for r in inst.checked("sale").orderBy("business_day", "line_no").collect()]


def test_quoted_fields_hold_separators_and_quotes(spark, scratch):
    lines = ['1;"a;b";2.50', '2;"say ""hi""";1.00', '"3";plain;', '4;"";1.00', "5;a;b;1.00", '6;"open;1.00', "7;only", '8;"a"";b";x', "", "9;a|b;1.00\r"]
    got = read(shop(spark, f"{scratch}/in", {DAY: lines}, {DAY: {"field.separator": ";", "field.quote": '"'}}))
    wrong = (None, None, None, ["field_count"])
    assert got == [(1, "a;b", 2.5, []), (2, 'say "hi"', 1.0, []), (3, "plain", None, []), (4, None, 1.0, []), wrong, wrong, wrong,
                   (8, 'a";b', None, ["amount:type"]), wrong, (9, "a|b", 1.0, [])]


@pytest.mark.parametrize("sep", [";", "||", ".", "\t"])
def test_without_quotes_they_are_text(spark, scratch, sep):
    lines = [sep.join(('1', '"a"', "2")), sep.join(('2', '"a', 'b"', "2"))]
    assert read(shop(spark, f"{scratch}/in", {DAY: lines}, {DAY: {"field.separator": sep}})) == [
        (1, '"a"', 2.0, []), (None, None, None, ["field_count"])]


def test_separator_changes_from_one_day_to_the_next(spark, scratch):
    later = "2024-01-02"
    inst = shop(spark, f"{scratch}/in", {DAY: ["1|a|1"], later: ["2;b|c;2"]}, {DAY: {"field.separator": "|"}, later: {"field.separator": ";"}})
    assert read(inst) == [(1, "a", 1.0, []), (2, "b|c", 2.0, [])]


def test_record_types_end_at_the_separator(spark, scratch):
    lines = [f"H;{DAY}", 'D;1;"a;b";2.00', "D;2;x;y;2.00", "D;3;x;y;2.00", "T;3", "X;1"]
    inst = shop(spark, f"{scratch}/in", {DAY: lines}, {DAY: {"field.separator": ";", "field.quote": '"', "batch.recordtype": "Y"}})
    assert [(r[0], r[1], r[3]) for r in read(inst)] == [(1, "a;b", []), (None, None, ["field_count"]), (None, None, ["field_count"]), (None, None, ["record_type"])]
    (file,) = reading.trailer_counts(inst, "sale").collect()
    assert (file.header_date, file.detail_lines, file.trailer_count, file.status) == (d(DAY), 3, 3, "OK")
    (drift,) = reading.schema_drift_files(spark, inst.inputs.root).collect()
    assert (drift.expected, drift.common_count, drift.bad_lines, drift.lines) == (3, 4, 2, 3)


def test_only_rejected_lines_keep_their_text(spark, scratch):
    inst = shop(spark, f"{scratch}/in", {DAY: ["1|a|1.00", "2|b|x"]}, {DAY: {}})
    assert {r.id: r.raw_line for r in inst.checked("sale").collect()} == {1: None, 2: "2|b|x"}


def test_long_functions_are_split_unless_the_configuration_says_otherwise(spark, scratch):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    shop(spark, f"{scratch}/in", {DAY: []}, {DAY: {}})
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
