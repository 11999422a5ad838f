"""Replaying keyed change logs into daily open images and closed versions.

Applied rows of a day (labelled ``current``) are applied to the previous day's image in
``(change_ts, change_seq)`` order: ``I`` and ``A`` set the key's values, ``D`` removes
the key (no effect when absent), ``B`` changes nothing, except that a ``B`` followed by
the ``A`` with the next higher ``change_seq`` of a *different* key removes the ``B``'s
key (a key change).

The state of a key at the end of a day is decided by its last event up to that day, so
the daily chain needs no iteration:

* *events*: set (``I``/``A``), delete (``D``) and rekey (``R``, at the ``B``'s place);
* each event's successor within its key (:func:`succession`), which
  :func:`daybook.operators.ordered.with_successor` finds without sorting a hot key in
  one task;
* an event whose successor falls on a later day is the last of its day; a set event
  holds the key open until then;
* a set event with a successor is a version that the successor closed.

So images and closed versions both come from one pass over the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.ordered import with_successor
from daybook.sources.lines import where_marked

ORDER = ["label_day", "change_ts", "change_seq"]


def distinct_changes(rows: DataFrame, table_col: str = "table_name") -> DataFrame:
    """One row per table and ``change_seq``: the copy from the earliest landed file, ties
    to the smaller path, then the smaller line number.

    Copies come from files that were sent or landed again. Only rows that landed from the
    first to the last copy of some change are compared; all others stay where they are.
    """
    w = Window.partitionBy("change_seq", table_col).orderBy("landed_at", "file_path", "line_no")
    first = lambda d: d.withColumn("_earlier", F.lag(F.lit(True)).over(w)).where("_earlier is null").drop("_earlier")
    at = F.coalesce("landed_at", F.lit("1970-01-01").cast(rows.schema["landed_at"].dataType))
    timed = rows.withColumn("_landed", at)
    spans = (timed.groupBy("change_seq", table_col).agg(F.count("*").alias("_n"), F.min("_landed").alias("_from"), F.max("_landed").alias("_to"))
             .where("_n > 1").groupBy("_from").agg(F.max("_to").alias("_to")))
    times = timed.select("_landed").distinct().join(F.broadcast(spans), F.col("_landed").between(F.col("_from"), F.col("_to")), "left_semi")
    return where_marked(timed, times, first).drop("_landed")


def before_after_pairs(changes: DataFrame, key: Column, width: int) -> DataFrame:
    """Pair every ``B`` with the next row of its table by ``change_seq`` when that row is
    an ``A``. ``changes`` are distinct by ``(table_name, change_seq)``; a key of several
    columns is a struct. ``width`` is their :func:`~daybook.operators.ordered.seq_width`.

    Returns ``table_name, before_seq, after_seq, before_key, after_key, change_ts,
    key_changed``.
    """
    d = changes.select("table_name", "change_seq", "_op", key.alias("_key"), "change_ts")
    s = with_successor(d, ["table_name"], ["change_seq"],
                       [F.floor(F.col("change_seq") / F.lit(width))], ["_op", "_key"], few=0)
    paired = F.col("next__op") == "A"
    return (s.where(F.col("_op") == "B")
            .select("table_name", F.col("change_seq").alias("before_seq"),
                    F.when(paired, F.col("next_change_seq")).alias("after_seq"),
                    F.col("_key").alias("before_key"),
                    F.when(paired, F.col("next__key")).alias("after_key"),
                    "change_ts",
                    F.when(paired, F.col("_key") != F.col("next__key")).alias("key_changed")))


def events(applied: DataFrame, key: Column, values: list[str], rekeys: DataFrame | None) -> DataFrame:
    """Events of applied rows: ``key, label_day, change_ts, change_seq, op, values``.

    ``applied`` holds rows labelled current with ``label_day``; ``rekeys`` holds applied
    key changes (``before_seq, before_key, label_day, change_ts``) that remove the old key.
    """
    ev = applied.where(F.col("_op").isin("I", "A", "D")).select(
        key.alias("key"), "label_day", "change_ts", "change_seq", "_op", *values)
    if rekeys is not None:
        rk = rekeys.select(F.col("before_key").alias("key"), "label_day", "change_ts",
                           F.col("before_seq").alias("change_seq"), F.lit("R").alias("_op"),
                           *[F.lit(None).alias(v) for v in values])
        ev = ev.unionByName(rk, allowMissingColumns=False)
    return ev


def succession(ev: DataFrame) -> DataFrame:
    """Events with ``next_label_day, next_change_ts, next_change_seq, next__op`` of the key's next event."""
    buckets = [F.col("label_day"), F.date_trunc("minute", F.col("change_ts"))]
    return with_successor(ev, ["key"], ORDER, buckets, ["_op"])


def _day_states(chain: DataFrame) -> DataFrame:
    """The last event of each key and day, out of a :func:`succession`."""
    last = F.col("next_label_day").isNull() | (F.col("next_label_day") > F.col("label_day"))
    return chain.where(last).withColumnsRenamed({"change_ts": "valid_from", "change_seq": "version_seq"})


def daily_images(chain: DataFrame, values: list[str], days: DataFrame, last_day) -> DataFrame:
    """Open image at the end of every partition day, out of a :func:`succession`.

    ``days`` lists the days that get a partition (``ods``); it is bounded by the
    calendar and broadcast. Returns ``ods, key, values, valid_from, version_seq``.
    """
    until = F.coalesce(F.date_sub("next_label_day", 1), F.lit(last_day).cast("date"))
    opened = _day_states(chain).withColumn("until", until).where(F.col("_op").isin("I", "A") & (F.col("until") >= F.col("label_day")))
    img = opened.select(F.explode(F.sequence("label_day", "until")).alias("ods"), "key", *values,
                        "valid_from", "version_seq")
    return img.join(F.broadcast(days.select(F.col("business_day").alias("ods"))), "ods")


def image_events(image: DataFrame, key: Column, values: list[str], day) -> DataFrame:
    """An open image as events of its day, for :func:`succession`."""
    return image.select(key.alias("key"), F.lit(day).cast("date").alias("label_day"), F.col("valid_from").alias("change_ts"),
                        F.lit(0).cast("bigint").alias("change_seq"), F.lit("I").alias("_op"), *values)


def last_versions(chain: DataFrame, values: list[str]) -> DataFrame:
    """The image that all events leave, out of a :func:`succession`: ``key, values, valid_from``."""
    return (chain.where(F.col("next__op").isNull() & F.col("_op").isin("I", "A"))
            .select("key", *values, F.col("change_ts").alias("valid_from")))


def day_transitions(chain: DataFrame, values: list[str]) -> DataFrame:
    """Per key and event day, the state before the day and at its end, out of a :func:`succession`.

    Returns ``key, label_day, before_*`` and ``after_*`` (op, valid_from, values);
    a key is open when its op is ``I`` or ``A``.
    """
    st = _day_states(chain)
    w = Window.partitionBy("key").orderBy("label_day")
    cols = ["_op", "valid_from", "version_seq", *values]
    return st.select("key", "label_day",
                     *[F.lag(c).over(w).alias(f"before_{c}") for c in cols],
                     F.lag("label_day").over(w).alias("before_day"),
                     *[F.col(c).alias(f"after_{c}") for c in cols])


def closed_versions(chain: DataFrame, values: list[str]) -> DataFrame:
    """Every version ended by a later applied event of its key, out of a :func:`succession`.

    Returns ``nds, key, values, valid_from, valid_to, close_reason, change_seq,
    version_seq``.
    """
    reason = (F.when(F.col("next__op").isin("I", "A"), "updated").when(F.col("next__op") == "D", "deleted")
              .when(F.col("next__op") == "R", "rekeyed"))
    return (chain.where(F.col("_op").isin("I", "A") & F.col("next__op").isNotNull())
            .select(F.col("next_label_day").alias("nds"), "key", *values,
                    F.col("change_ts").alias("valid_from"), F.col("next_change_ts").alias("valid_to"),
                    reason.alias("close_reason"), F.col("next_change_seq").alias("change_seq"),
                    F.col("change_seq").alias("version_seq")))


def image_at(ev: DataFrame, values: list[str], day) -> DataFrame:
    """Image after applying every event with ``label_day <= day`` in one pass, in
    ``(change_ts, change_seq)`` order."""
    e = ev.where(F.col("label_day") <= F.lit(day).cast("date"))
    last = F.max(F.struct("change_ts", "change_seq", "_op", *values))
    s = e.groupBy("key").agg(last.alias("s"))
    return (s.where(F.col("s._op").isin("I", "A"))
            .select("key", *[F.col(f"s.{v}").alias(v) for v in values],
                    F.col("s.change_ts").alias("valid_from")))


def latest_per_key(rows: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """The row with the greatest ``(change_ts, change_seq)`` per group, as a partial
    aggregation rather than a sort of every group."""
    last = F.max(F.struct("change_ts", "change_seq", *values))
    return rows.groupBy(*group).agg(last.alias("s")).select(
        *group, F.col("s.change_seq").alias("change_seq"), F.col("s.change_ts").alias("change_ts"),
        *[F.col(f"s.{v}").alias(v) for v in values])
