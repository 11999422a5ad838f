"""Keys of several columns, deletes by position, as-of lookups, load rules and recovered rejects."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daybook.operators.ordered import with_latest
from daybook.plans import history, layers, loads, reading, snapshots
from daybook.plans.installation import Installation
from tests.builders import d, feed_props, table_props, ts, write_installation

SCHEMA = ("change_seq BIGINT NOT NULL^op CHAR(1) NOT NULL^change_ts TIMESTAMP NOT NULL^"
          "grp INT NOT NULL^id INT NOT NULL^balance DECIMAL(9,2)")
MARKERS = [("bank", "account", d("2024-01-01"), ts("2023-12-31 22:00:00"), ts("2024-01-01 22:00:00")),
           ("bank", "account", d("2024-01-02"), ts("2024-01-01 22:00:00"), ts("2024-01-02 22:00:00"))]


def account_log(spark, folder, lines: dict[str, list[str]], schemas: dict[str, str]) -> str:
    """A made-up account log whose key spans two columns; deletes are given by position only."""
    props = []
    for day, schema in schemas.items():
        props += feed_props(day, "bank")
        props += table_props(day, "bank", "account", col_schema=schema, keycols="grp, id", sourcetype="delta",
                             operationaltypecol="op", insertvalue="I", beforevalue="B", aftervalue="A",
                             deleteindex="1", deletevalue="D")
    rows = [(f"in/bank/account/{day}/ACCT_{day.replace('-', '')}_1.cdc", i, ts(f"{day} 23:00:00"), line)
            for day, texts in lines.items() for i, line in enumerate(texts, 1)]
    return write_installation(spark, folder, table_props=props, eod_markers=MARKERS, cdc_lines=rows)


def test_keys_of_two_columns_and_deletes_by_position(spark, scratch):
    root = account_log(spark, f"{scratch}/in", {
        "2024-01-01": ["1|I|2024-01-01 09:00:00|1|1|10.00", "2|I|2024-01-01 09:00:00|1|2|20.00",
                       "3|I|2024-01-01 09:00:00|2|1|30.00"],
        "2024-01-02": ["4|D|2024-01-02 09:00:00|1|2|20.00", "5|B|2024-01-02 10:00:00|2|1|30.00",
                       "6|A|2024-01-02 10:00:00|2|2|30.00"]}, {"2024-01-01": SCHEMA, "2024-01-02": SCHEMA})
    inst = Installation(spark, root)
    image = [(str(r.ods), r.grp, r.id) for r in history.open_image(inst, "account").orderBy("ods", "grp", "id").collect()]
    assert image == [("2024-01-01", 1, 1), ("2024-01-01", 1, 2), ("2024-01-01", 2, 1), ("2024-01-02", 1, 1), ("2024-01-02", 2, 2)]
    closed = {(r.grp, r.id, r.close_reason) for r in history.closed_versions(inst, "account").collect()}
    assert closed == {(1, 2, "deleted"), (2, 1, "rekeyed")}


def test_rejects_that_another_days_settings_accept(spark, scratch):
    root = account_log(spark, f"{scratch}/in", {"2024-01-02": ["1|I|2024-01-02 09:00:00|1|1|10.00", "2|I|never|1|1|10.00"]},
                       {"2024-01-01": SCHEMA, "2024-01-02": SCHEMA + "^note VARCHAR(9)", "2024-01-03": SCHEMA})
    (row,) = reading.reject_recovery(spark, root).collect()
    assert (row.line_no, row.settings_day, row.raw_line) == (1, d("2024-01-01"), "1|I|2024-01-02 09:00:00|1|1|10.00")


def test_full_dumps_with_keys_of_two_columns(spark, scratch):
    """Made-up dumps: the second day changes one row and drops another; the third repeats a key and is refused."""
    schema = "grp CHAR(1) WIDTH 1 NOT NULL^code CHAR(2) WIDTH 2 NOT NULL^name VARCHAR(3) WIDTH 3"
    dumps = {"2024-01-01": ["A01one", "A02two", "B01six"], "2024-01-02": ["A01one", "B01ten"],
             "2024-01-03": ["A01one", "A01uno", "B01ten"]}
    props = [p for day in dumps for p in feed_props(day, "ref", **{"sourcing.type": "BATCH_FIXEDWIDTH"})
             + table_props(day, "ref", "site", col_schema=schema, keycols="grp,code", sourcetype="delta", runtype="FULLDUMP")]
    lines = [(f"in/ref/site/{day}/SITE_{day.replace('-', '')}_1.dat", i, ts(f"{day} 23:00:00"), line)
             for day, rows in dumps.items() for i, line in enumerate(rows, 1)]
    inst = Installation(spark, write_installation(spark, f"{scratch}/in", table_props=props, batch_lines=lines))
    site = snapshots.Dumps(inst, "site")
    assert [(r.grp, r.code, r.occurrences, r.distinct_rows) for r in site.duplicates().collect()] == [("A", "01", 2, 2)]
    image = {(r.ods.day, r.grp, r.code, r.name, r.valid_from.day) for r in site.images().collect()}
    assert image == {(1, "A", "01", "one", 1), (1, "A", "02", "two", 1), (1, "B", "01", "six", 1),
                     (2, "A", "01", "one", 1), (2, "B", "01", "ten", 2), (3, "A", "01", "one", 1), (3, "B", "01", "ten", 2)}
    closed = {(r.nds.day, r.grp, r.code, r.name, r.close_reason) for r in site.closed().collect()}
    assert closed == {(2, "A", "02", "two", "deleted"), (2, "B", "01", "six", "updated")}
    versions = {(r.grp, r.code, r.name, r.valid_from.day, r.valid_to and r.valid_to.day, r.close_reason) for r in layers.dump_history(inst, "site").collect()}
    assert versions == {("A", "01", "one", 1, None, None), ("A", "02", "two", 1, 2, "deleted"), ("B", "01", "six", 1, 2, "updated"),
                        ("B", "01", "ten", 2, None, None)}


def test_a_long_version_overlaps_all_that_begin_within_it(spark):
    pick = random.Random(3)
    at = lambda n: ts("2024-01-01 00:00:00") + timedelta(seconds=n)
    spans = [(0, 1, 0, 500), (0, 2, 10, 20), (0, 3, 30, 40), (0, 4, 500, None), (0, 5, 600, 600)]
    spans += [(k, 10 + n, a, pick.choice([None, a, a + pick.randrange(90)])) for n in range(60)
              for k, a in [(pick.randrange(1, 9), pick.randrange(2000))]]
    df = spark.createDataFrame([(k, s, at(a), None if b is None else at(b)) for k, s, a, b in spans],
                               "key int, version_seq int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    holds = [(k, a, s, float("inf") if b is None else b) for k, s, a, b in spans if b is None or a < b]
    want = {s for k, a, s, _ in holds if any(j == k and (c, r) < (a, s) and a < end for j, c, r, end in holds)}
    assert {2, 3} <= want
    assert sorted(r.version_seq for r in history.overlapping_versions(df).collect()) == sorted(want)


@pytest.mark.parametrize("inclusive", [True, False])
def test_latest_mark_matches_brute_force(spark, inclusive):
    pick = random.Random(5)
    rows = [(i, pick.choice([1, 1, 1, 2, 3, None]), pick.randrange(60)) for i in range(200)]
    marks = [(k, t, f"{k}-{t}") for k in (1, 2) for t in pick.sample(range(60), 15)]
    got = with_latest(spark.createDataFrame(rows, "n int, k int, t int"), spark.createDataFrame(marks, "k int, t int, name string"),
                      ["k"], ["t"], [F.floor(F.col("t") / 7)], inclusive)
    before = lambda t, at: t <= at if inclusive else t < at
    want = {n: max(((t, name) for g, t, name in marks if g == k and before(t, at)), default=(0, None))[1] for n, k, at in rows}
    assert {r.n: r.latest and r.latest.name for r in got.collect()} == want


@pytest.mark.parametrize("table_type, run_type, want", [
    ("DELTA", "FULLDUMP", {("a", 1, 3), ("b", 1, 3), ("b", 3, None)}),
    ("DELTA", "INCREMENTAL", {("a", 1, 2), ("b", 1, 3), ("a", 2, None), ("b", 3, None)}),
    ("TXN", "FULLDUMP", {("a", 1, 2), ("b", 1, 2), ("a", 2, 3), ("b", 3, None)}),
    ("TXN", "INCREMENTAL", {("a", 1, None), ("b", 1, None), ("a", 2, None), ("b", 3, None)}),
])
def test_type_and_run_type_decide_how_long_rows_stay(spark, table_type, run_type, want):
    """The second day repeats a key, so as a full dump with a key it is refused."""
    rows = [(d(f"2024-01-0{day}"), ts(f"2024-01-0{day} 23:00:00"), "file", n, code)
            for n, (day, code) in enumerate([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (3, "b")])]
    df = spark.createDataFrame(rows, "business_day date, landed_at timestamp_ntz, file_path string, line_no int, code string")
    got = loads.held_rows(df, table_type, run_type, ["code"] if table_type == "DELTA" else []).collect()
    assert {(r.code, r.business_day.day, r.held_until and r.held_until.day) for r in got} == want


def test_missed_changes_match_a_replay(spark, small):
    inst = Installation(spark, small)
    got = {r.change_seq: (r.issue, r.image_balance) for r in history.missed_balance_changes(spark, small).collect()}
    held, want = {}, {}
    events = [(r.label_day, r.change_ts, r.change_seq, 1, r.key, r._op, r.balance) for r in inst.events("account").collect()]
    before = [(r.label_day, r.change_ts, r.change_seq, 0, r.acct_id, "B", r.balance)
              for r in inst.applied("account").where("_op = 'B'").collect()]
    for *_, seq, _, key, op, balance in sorted(events + before, key=lambda e: e[:4]):
        if op in "IA":
            held[key] = balance
        elif op in "DR":
            held.pop(key, None)
        elif key not in held:
            want[seq] = ("absent", None)
        elif held[key] != balance:
            want[seq] = ("differs", held[key])
    assert got == want and want
