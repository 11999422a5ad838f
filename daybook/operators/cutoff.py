"""End-of-day cut-offs, feed-wide or per table.

A business day ``d`` covers ``previous_cutoff(d) < ts <= cutoff(d)``. A row first meets
the marker of its file's business day: it is ``current`` inside the window, ``late`` at
or before the previous cut-off and ``deferred`` after the cut-off. A deferred row is
carried to the next business day and labelled again there, repeatedly, until the last
day of the calendar, after which it stays ``deferred``. A day without a marker labels
its own rows and the rows carried into it ``no_marker`` and carries nothing further.

Instead of iterating day by day over the data, the markers are turned into a *day
table* with one row per table and calendar day. A row of the data looks up its business
day there, which settles all rows but the carried ones; those look up the date of their
time, which lists the steps that lead to the day where they stop. The day table grows
with the days, not with the landed data, so it is broadcast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABELS = ("current", "late", "deferred", "no_marker")
ONE_DAY = timedelta(days=1)
NO_WINDOW = (None, None)
DAY_TABLE = """table_name string, day date, previous_cutoff timestamp_ntz, cutoff timestamp_ntz,
    stop_day date, stop_label string, first_day date, last_day date,
    steps array<struct<first_start: date, last_start: date, after: timestamp_ntz, until: timestamp_ntz,
                       day: date, late_until: timestamp_ntz>>"""


def markers_from_table(eod_markers: DataFrame, feed: str | None = None) -> DataFrame:
    """Per-table markers from the end-of-day marker table; repeated rows count once."""
    m = eod_markers
    if feed is not None:
        m = m.where(F.col("feed") == feed)
    return (m.dropDuplicates(["feed", "table_name", "business_day"])
            .select("table_name", "business_day",
                    F.col("previous_cutoff").cast("timestamp_ntz").alias("previous_cutoff"),
                    F.col("cutoff").cast("timestamp_ntz").alias("cutoff")))


def markers_from_runs(day_cutoffs: DataFrame, tables: list[str]) -> DataFrame:
    """Feed-wide markers from one cut-off per business day (``business_day, cutoff``).

    The window of a day starts at the previous day's cut-off; the first day is
    unbounded below.
    """
    w = Window.orderBy("business_day")
    m = day_cutoffs.select("business_day", "cutoff",
                           F.lag("cutoff").over(w).alias("previous_cutoff"))
    names = F.array(*[F.lit(t) for t in tables]) if tables else F.array().cast("array<string>")
    return m.select(F.explode(names).alias("table_name"), "business_day", "previous_cutoff", "cutoff")


def calendar(markers: DataFrame, last_day=None) -> DataFrame:
    """Every day from a table's first to last marker day (or ``last_day``)."""
    hi = F.max("business_day") if last_day is None else F.greatest(F.max("business_day"),
                                                                     F.lit(last_day).cast("date"))
    return (markers.groupBy("table_name")
            .agg(F.min("business_day").alias("lo"), hi.alias("hi"))
            .select("table_name", F.explode(F.sequence("lo", "hi")).alias("business_day")))


def _steps(marked: list) -> list:
    """The days at which carried rows stop: ``(first_start, last_start, after, until, day, late_until)``.

    ``marked`` holds ``(day, previous_cutoff, cutoff)`` in order. A row that starts from
    ``first_start`` to ``last_start`` with ``after < ts <= until`` stops at ``day``. Every day
    closes at most one step: it is the latest highest cut-off that such rows pass on their way.
    """
    out, open_days = [], []
    for day, previous, cutoff in marked:
        reach = cutoff if previous is None else max(previous, cutoff)
        while open_days and open_days[-1][1] <= reach:
            passed, after = open_days.pop()
            first = open_days[-1][0] + ONE_DAY if open_days else marked[0][0]
            if after < reach:
                out.append((first, passed, after, reach, day, previous))
        open_days.append((day, reach))
    return out


def day_table(markers: DataFrame, last_day=None) -> DataFrame:
    """One row per table and day from its first to its last marker (or ``last_day``).

    Holds the day's window, the day at which rows carried from it stop at the latest
    (``stop_day``: the next one without a marker, else the last), and in ``steps`` where
    carried rows with a time on that date stop before. The markers, one small row per
    table and day, are collected for this.
    """
    tables: dict[str, dict] = {}
    for r in markers.select("table_name", "business_day", "previous_cutoff", "cutoff").collect():
        tables.setdefault(r[0], {})[r[1]] = (r[2], r[3])
    out = []
    for table, windows in tables.items():
        first, last = min(windows), max(windows)
        last = max(last, last_day or last)
        days = [first + ONE_DAY * i for i in range((last - first).days + 1)]
        steps: dict = {d: [] for d in days}
        for step in _steps([(d, *windows[d]) for d in days if windows.get(d, NO_WINDOW)[1] is not None]):
            day, end = (min(max(t.date(), first), last) for t in step[2:4])
            while day <= end:
                steps[day].append(step)
                day += ONE_DAY
        stop, stop_label = last, "deferred"
        for day in reversed(days):
            previous, cutoff = windows.get(day, NO_WINDOW)
            if cutoff is None:
                stop, stop_label = day, "no_marker"
            out.append((table, day, previous, cutoff, stop, stop_label, first, last, steps[day]))
    return markers.sparkSession.createDataFrame(out, DAY_TABLE)


def label_rows(rows: DataFrame, days: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Add ``label, label_day, carried_in`` to rows with ``table_name, business_day``.

    Rows without a time are ``late`` on their own day (``no_marker`` when that day has
    no marker). Rows of a day outside the day table stay on their own day too, as
    ``no_marker``, or ``late`` without a time.
    """
    ts, start = F.col(ts_col), F.col("business_day")
    own = F.broadcast(days.select(F.struct("*").alias("_own"), F.col("table_name").alias("_t"), F.col("day").alias("_d")))
    steps = F.broadcast(days.select(F.col("table_name").alias("_st"), F.col("day").alias("_sd"),
                                    F.explode("steps").alias("_step")))
    first = (F.when(F.col("_own").isNull(), F.when(ts.isNull(), "late").otherwise("no_marker"))
             .when(F.col("_own.cutoff").isNull(), "no_marker")
             .when(ts.isNull() | (ts <= F.col("_own.previous_cutoff")), "late")
             .when(ts <= F.col("_own.cutoff"), "current"))
    date = F.least(F.greatest(F.to_date(ts), F.col("_own.first_day")), F.col("_own.last_day"))
    met = (rows.join(own, (F.col("table_name") == F.col("_t")) & (start == F.col("_d")), "left")
           .withColumn("_first", first).withColumn("_date", F.when(F.col("_first").isNull(), date)))
    on_way = ((F.col("table_name") == F.col("_st")) & (F.col("_date") == F.col("_sd"))
              & start.between(F.col("_step.first_start"), F.col("_step.last_start"))
              & (ts > F.col("_step.after")) & (ts <= F.col("_step.until")))
    stops = F.col("_step.day") <= F.col("_own.stop_day")
    label = F.coalesce("_first", F.when(stops & (ts <= F.col("_step.late_until")), "late").when(stops, "current"),
                       F.col("_own.stop_label"))
    day = (F.when(F.col("_first").isNotNull(), start).when(stops, F.col("_step.day"))
           .otherwise(F.col("_own.stop_day")))
    return (met.join(steps, on_way, "left")
            .select(*[F.col(c) for c in rows.columns], label.alias("label"), day.alias("label_day"))
            .withColumn("carried_in", F.col("label_day") != start))


def first_meeting(rows: DataFrame, markers: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Rows with the marker of their own business day and their first label there; rows without a time are late."""
    m = F.broadcast(markers.withColumnRenamed("table_name", "_t").withColumnRenamed("business_day", "_d"))
    j = rows.join(m, (F.col("table_name") == F.col("_t")) & (F.col("business_day") == F.col("_d")), "inner")
    ts = F.col(ts_col)
    first = (F.when(ts.isNull(), "late")
             .when(F.col("previous_cutoff").isNotNull() & (ts <= F.col("previous_cutoff")), "late")
             .when(ts <= F.col("cutoff"), "current").otherwise("deferred"))
    return j.drop("_t", "_d").withColumn("first_label", first)
