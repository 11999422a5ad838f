"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from daybook.operators import cutoff as C
from daybook.operators.ordered import in_buckets, with_successor
from daybook.operators.replay import last_versions, succession
from tests.builders import d, ts


def brute_label(markers: dict, days: list, start, t):
    """Walk the days one by one, as the daily job does."""
    i = days.index(start)
    while True:
        day = days[i]
        m = markers.get(day)
        if m is None:
            return "no_marker", day
        prev, cut = m
        if t is None:
            return "late", start
        if prev is not None and t <= prev and not (prev < t <= cut):
            return "late", day
        if (prev is None or prev < t) and t <= cut:
            return "current", day
        if i == len(days) - 1:
            return "deferred", day
        i += 1


def test_cutoff_labels_match_day_by_day_walk(spark):
    days = [d(f"2024-03-0{i}") for i in range(1, 8)]
    markers = {}
    for i, day in enumerate(days):
        if day == d("2024-03-04"):
            continue
        prev = ts(f"2024-03-0{i} 22:00:00") if i else ts("2024-02-29 22:00:00")
        cut = ts(f"2024-03-0{i + 1} 22:00:00")
        if day == d("2024-03-06"):
            cut = ts("2024-03-06 23:00:00")
        if day == d("2024-03-07"):
            prev = ts("2024-03-06 23:30:00")
        markers[day] = (prev, cut)
    rng = random.Random(7)
    rows = []
    for n in range(600):
        start = rng.choice(days)
        base = dt.datetime.combine(start, dt.time()) + dt.timedelta(hours=rng.uniform(-30, 60))
        t = None if n % 97 == 0 else base.replace(microsecond=0)
        rows.append((n, "t", start, t))
    rows.append((1000, "t", days[0], ts("2024-03-01 22:00:00")))
    mdf = spark.createDataFrame([("t", k, p, c) for k, (p, c) in markers.items()],
                                "table_name string, business_day date, previous_cutoff timestamp_ntz, cutoff timestamp_ntz")
    rdf = spark.createDataFrame(rows, "id int, table_name string, business_day date, event_ts timestamp_ntz")
    got = {r["id"]: (r["label"], r["label_day"]) for r in C.label_rows(rdf, C.day_table(mdf)).collect()}
    for i, _, start, t in rows:
        assert got[i] == brute_label(markers, days, start, t), (i, start, t)


MARKERS = "table_name string, business_day date, previous_cutoff timestamp_ntz, cutoff timestamp_ntz"


def test_cutoffs_in_any_order_match_day_by_day_walk(spark):
    """Cut-offs may lie days before or after their day, be missing, or come before the previous one."""
    rng = random.Random(11)
    markers, rows, walks = [], [], {}
    for n in range(25):
        days = [d("2024-03-01") + dt.timedelta(days=i) for i in range(rng.randint(1, 12))]
        at = [dt.datetime.combine(x, dt.time()) + dt.timedelta(hours=rng.randint(-40, 90)) for x in days]
        windows = {x: (rng.choice([None, t - dt.timedelta(hours=rng.randint(-9, 30))]), t)
                   for x, t in zip(days, at) if x in (days[0], days[-1]) or rng.random() < 0.85}
        if n == 0:
            windows[days[0]] = (None, dt.datetime(9999, 12, 31))
        markers += [(f"t{n}", x, *w) for x, w in windows.items()]
        for _ in range(80):
            start, t = rng.choice(days), dt.datetime(2024, 2, 27) + dt.timedelta(hours=rng.randint(0, 500))
            walks[len(rows)] = brute_label(windows, days, start, t)
            rows.append((len(rows), f"t{n}", start, t))
    got = C.label_rows(spark.createDataFrame(rows, "id int, table_name string, business_day date, event_ts timestamp_ntz"),
                       C.day_table(spark.createDataFrame(markers, MARKERS))).collect()
    assert {r["id"]: (r["label"], r["label_day"]) for r in got} == walks
    assert len(got) == len(rows)


def test_day_table_has_one_row_a_day_over_ten_years(spark):
    days = [d("2015-01-01") + dt.timedelta(days=i) for i in range(3650)]
    ends = [dt.datetime.combine(x, dt.time(22)) for x in days]
    table = C.day_table(spark.createDataFrame(
        [("t", x, e - dt.timedelta(days=1), e) for x, e in zip(days, ends) if x.weekday() < 5 or x == days[-1]], MARKERS))
    size = table.selectExpr("count(*)", "sum(size(steps))").first()
    assert size[0] == len(days) and size[1] <= 2 * len(days)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=120, unique_by=lambda x: x[1]))
def test_successor_matches_sort(spark, pairs):
    """The bucketed successor equals a plain sort, with key 0 as a hot key."""
    rows = [(k, s, f"v{s}") for k, s in pairs] + [(0, 1000 + i, f"h{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "k int, s int, v string")
    out = with_successor(df, ["k"], ["s"], [F.floor(F.col("s") / 7)], ["v"]).collect()
    got = {(r["k"], r["s"]): (r["next_s"], r["next_v"]) for r in out}
    for k in {r[0] for r in rows}:
        seq = sorted(r for r in rows if r[0] == k)
        for a, b in zip(seq, seq[1:] + [None]):
            assert got[(k, a[1])] == ((b[1], b[2]) if b else (None, None))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=120, unique_by=lambda x: x[1]))
def test_only_large_groups_are_cut(spark, pairs):
    """Groups above and below the limit get the same successors as a plain sort."""
    rows = [(k, s) for k, s in pairs] + [(0, 1000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "k int, s int")
    cut, names = in_buckets(df, ["k"], [F.floor(F.col("s") / 7)], few=20)
    size = {k: sum(r[0] == k for r in rows) for k, _ in rows}
    assert all((r[names[0]] is not None) == (size[r["k"]] > 20) for r in cut.collect())
    got = {(r["k"], r["s"]): r["next_s"] for r in with_successor(df, ["k"], ["s"], [F.floor(F.col("s") / 7)], [], few=20).collect()}
    for k in size:
        seq = sorted(s for key, s in rows if key == k)
        assert [got[k, s] for s in seq] == seq[1:] + [None]


def test_last_versions_leave_out_what_later_events_removed_or_replaced(spark):
    rows = [(1, d("2024-01-01"), ts("2024-01-01 10:00:00"), 0, "I", "old"), (1, d("2024-01-02"), ts("2024-01-01 09:00:00"), 5, "A", "new"),
            (2, d("2024-01-01"), ts("2024-01-01 10:00:00"), 0, "I", "gone"), (2, d("2024-01-02"), ts("2024-01-02 10:00:00"), 6, "D", None),
            (3, d("2024-01-01"), ts("2024-01-01 10:00:00"), 0, "I", "kept")]
    events = spark.createDataFrame(rows, "key int, label_day date, change_ts timestamp_ntz, change_seq bigint, _op string, v string")
    assert {(r.key, r.v) for r in last_versions(succession(events), ["v"]).collect()} == {(1, "new"), (3, "kept")}
