"""Copies of lines and changes are dropped without moving the rows that have none."""

from datetime import datetime

from daybook.operators.replay import distinct_changes
from daybook.sources.lines import landed

PATH = "in/bank/account/2024-01-0{}/A_2024010{}_1.cdc"
LINES = "file_path string, line_no bigint, landed_at timestamp_ntz, line string"
CHANGES = "table_name string, change_seq bigint, landed_at timestamp_ntz, file_path string, line_no bigint"


def final_plan(df) -> str:
    """The plan as it ran, after Spark adapted it to the sizes it met."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def line(day: int, number: int) -> tuple:
    return PATH.format(day, day), number, datetime(2024, 1, day), f"{day}|{number}"


def change(seq: int | None, day: int | None, path: str, number: int) -> tuple:
    return "account", seq, None if day is None else datetime(2024, 1, day), path, number


def test_lines_without_copies_are_not_shuffled(spark):
    lines = spark.createDataFrame([line(d, n) for d in (1, 2) for n in (1, 2, 3)], LINES)
    read = landed(lines, "bank", "account")
    assert "Exchange" not in final_plan(read)
    assert read.count() == 6


def test_only_files_with_copies_lose_lines(spark):
    lines = spark.createDataFrame([line(1, 1), line(1, 2), line(2, 1), line(2, 1), line(2, 2)], LINES)
    read = landed(lines, "bank", "account").orderBy("file_path", "line_no").collect()
    assert [r.body for r in read] == ["1|1", "1|2", "2|1", "2|2"]


def test_changes_without_copies_are_not_sorted(spark):
    rows = spark.createDataFrame([change(s, 1 + s % 3, "a", s) for s in range(9)], CHANGES)
    kept = distinct_changes(rows)
    assert "Window" not in final_plan(kept)
    assert kept.count() == 9 and kept.columns == rows.columns


def test_the_earliest_copy_of_a_change_is_kept(spark):
    rows = spark.createDataFrame([
        change(1, 1, "a", 1), change(1, 2, "b", 1), change(1, 3, "c", 1), change(2, 2, "b", 2),
        change(3, 4, "e", 2), change(3, 4, "d", 1), change(4, 5, "f", 1), change(5, None, "g", 1), change(5, 6, "h", 1)], CHANGES)
    kept = distinct_changes(rows).orderBy("change_seq").collect()
    assert [(r.change_seq, r.file_path) for r in kept] == [(1, "a"), (2, "b"), (3, "d"), (4, "f"), (5, "g")]
