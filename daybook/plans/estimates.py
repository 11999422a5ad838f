"""Estimates, models and backfills over the change logs.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the input tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators import replay as R
from daybook.operators.cutoff import first_meeting
from daybook.plans.installation import SEQ, Installation
from daybook.plans.recon import landed_counts, control_counts


def _logs(inst: Installation) -> list[str]:
    return [t for t in inst.tables("cdc") if inst.spec(t).key_cols]


def approx_changed_keys_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct keys touched by each day's applied changes, estimated with HyperLogLog++
    (relative standard deviation ``rsd``); sketches merge map-side, so a hot key costs
    nothing extra."""
    inst = Installation(spark, root)
    parts = []
    for t in _logs(inst):
        a = inst.labelled(t).where((F.col("label") == "current") & (F.col("_op") != "B"))
        parts.append(a.groupBy(F.lit(t).alias("table_name"), F.col("label_day").alias("business_day"))
                     .agg(F.approx_count_distinct(inst.key_value(t), rsd).cast("bigint").alias("keys_estimate")))
    return reduce(DataFrame.unionByName, parts)


def _delays(inst: Installation) -> DataFrame:
    parts = []
    for t in inst.tables():
        if inst.kind(t) == "fixed":
            continue
        a = inst.accepted(t).where(F.col("event_ts").isNotNull())
        d = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("landed_at").cast("timestamp_ntz")) / 1e6
        parts.append(a.select(F.lit(t).alias("table_name"), d.alias("delay_seconds")))
    return reduce(DataFrame.unionByName, parts)


def approx_lateness_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of commit-to-landing delay per table, from a
    mergeable quantile summary (rank error at most ``1/accuracy`` of the rows)."""
    d = _delays(Installation(spark, root))
    q = d.groupBy("table_name").agg(
        F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy).alias("q"), F.count("*").alias("rows"))
    return q.select("table_name", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99"), "rows")


def approx_heavy_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of a table's accepted change lines.

    Counts per key are a partial aggregation (combined map-side, so the hot key is not
    a hot task), and the shares are exact.
    """
    inst = Installation(spark, root)
    keys = {t: inst.key(t) for t in _logs(inst)}
    for t in inst.tables():
        if inst.kind(t) in ("record", "delimited") and "acct_id" in inst.columns(t):
            keys[t] = "acct_id"
    parts = []
    for t, k in keys.items():
        a = inst.accepted(t)
        c = a.groupBy(F.col(k).cast("bigint").alias("key_value")).agg(F.count("*").alias("n"))
        total = a.agg(F.count("*").alias("total")).withColumn("_t", F.lit(t))
        parts.append(c.withColumn("_t", F.lit(t)).join(F.broadcast(total), "_t")
                     .select(F.col("_t").alias("table_name"), "key_value",
                             (F.col("n") / F.col("total")).cast("double").alias("share_estimate")))
    return reduce(DataFrame.unionByName, parts).where(F.col("share_estimate") >= share)


def volume_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn each table's normal daily landed volume and flag deviating days."""
    return volume_anomalies(Installation(spark, root))


def volume_anomalies(inst: Installation, threshold: float = 3.5) -> DataFrame:
    """Every table's daily landed lines against its normal volume.

    The model per table is the median and the median absolute deviation of its daily
    landed lines; a day is flagged when its robust z-score ``0.6745 * (x - median) /
    MAD`` exceeds ``threshold`` in size, or when landed lines differ from the control
    total. Every day between the first and the last of all tables counts, so a day on which
    nothing landed stands out too. Returns ``table_name, business_day, landed, expected, median_landed, mad,
    robust_z, control_gap, is_anomaly``.
    """
    lc = landed_counts(inst).withColumnRenamed("actual", "landed")
    ct = control_counts(inst).select("table_name", "business_day", "expected")
    seen = lc.select("table_name", "business_day").union(ct.select("table_name", "business_day")).distinct()
    span = seen.agg(F.min("business_day").alias("lo"), F.max("business_day").alias("hi")).first()
    days = seen.select("table_name").distinct().select(
        "table_name", F.explode(F.sequence(F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date"))).alias("business_day"))
    d = days.join(lc, ["table_name", "business_day"], "left").fillna(0, "landed").join(ct, ["table_name", "business_day"], "left")
    med = d.groupBy("table_name").agg(F.percentile("landed", 0.5).alias("median_landed"))
    d = d.join(med, "table_name")
    mad = (d.groupBy("table_name").agg(F.percentile(F.abs(F.col("landed") - F.col("median_landed")), 0.5).alias("mad")))
    d = d.join(mad, "table_name")
    z = F.when(F.col("mad") > 0, 0.6745 * (F.col("landed") - F.col("median_landed")) / F.col("mad")).otherwise(
        F.when(F.col("landed") == F.col("median_landed"), 0.0))
    gap = F.col("landed") - F.col("expected")
    return d.select("table_name", "business_day", F.col("landed").cast("bigint"), F.col("expected").cast("bigint"),
                    F.col("median_landed").cast("double"), F.col("mad").cast("double"), z.cast("double").alias("robust_z"),
                    gap.cast("bigint").alias("control_gap"),
                    (F.coalesce(F.abs(z) > threshold, F.lit(True)) | F.coalesce(gap != 0, F.lit(False))).alias("is_anomaly"))


def deferral_forecast(changes: DataFrame, holdout_days: int, weight: float = 2.0) -> DataFrame:
    """Learn which changes miss their day's cut-off and test it on the last ``holdout_days`` days.

    ``changes`` has ``table_name, business_day, file_path, landed_at, event_ts, deferred``. Changes are
    alike if they share the table, the kind of file (its name up to the date), the half hour of the
    change and the hours until the file landed, 24 standing for a day or more. The share of deferred
    ones among these is drawn towards that of the whole half hour, which counts as ``weight`` changes.

    The last column tells how many changes the hour of change alone would have predicted rightly.
    If there are no more than ``holdout_days`` days, all of them are for learning. Changes without a
    time are left out, as they never wait for another day.
    """
    minutes = F.hour("event_ts") * 60 + F.minute("event_ts")
    waited = F.timestamp_diff("HOUR", F.col("event_ts"), F.col("landed_at").cast("timestamp_ntz"))
    alike = ["table_name", "file_kind", "half_hour", "hours_to_landing"]
    days = changes.select("business_day").distinct().orderBy(F.desc("business_day")).limit(holdout_days + 1).collect()
    learn = F.col("business_day") <= F.lit(days[-1][0]) if len(days) > holdout_days else F.lit(True)
    count = lambda rows: F.coalesce(F.sum(F.when(rows, 1)), F.lit(0))
    groups = (changes.where("event_ts is not null").select(
        "table_name", F.regexp_extract("file_path", r"([^/]*?)(_\d{8}[^/]*)?$", 1).alias("file_kind"),
        F.floor(minutes / 30).cast("int").alias("half_hour"),
        F.greatest(F.lit(0), F.least(F.lit(24), waited)).cast("int").alias("hours_to_landing"),
        learn.alias("learn"), F.col("deferred").cast("boolean").alias("deferred"))
        .groupBy(alike).agg(count(F.col("learn")).alias("train_rows"),
                            count(F.col("learn") & F.col("deferred")).alias("train_deferred"),
                            count(~F.col("learn")).alias("holdout_rows"),
                            count(~F.col("learn") & F.col("deferred")).alias("holdout_deferred")))

    def share(*by):
        w = Window.partitionBy("table_name", *by)
        return (F.sum("train_deferred").over(w) + 1) / (F.sum("train_rows").over(w) + 2)

    rate = (F.col("train_deferred") + weight * F.col("half_hour_rate")) / (F.col("train_rows") + weight)
    right = lambda deferred: F.when(deferred, F.col("holdout_deferred")).otherwise(F.col("holdout_rows") - F.col("holdout_deferred"))
    return (groups.withColumns({"half_hour_rate": share("half_hour"), "hour_rate": share(F.floor(F.col("half_hour") / 2))})
            .withColumn("deferral_rate", rate)
            .select("table_name", "file_kind", F.format_string("%02d:%02d", F.floor(F.col("half_hour") / 2), F.col("half_hour") % 2 * 30)
                    .alias("changed_from"), "hours_to_landing", "train_rows", "deferral_rate",
                    (F.col("deferral_rate") > 0.5).alias("predicted_deferred"), "holdout_rows",
                    right(F.col("deferral_rate") > 0.5).alias("holdout_right"), right(F.col("hour_rate") > 0.5).alias("right_by_hour")))


def late_arrival_forecast(spark: SparkSession, root: str, holdout_days: int = 3) -> DataFrame:
    """Predict which changes arrive after their day's cut-off, to plan extract times.

    Learned from every table's change log, where a change that was sent twice counts once, as
    ``deferral_forecast`` describes.
    """
    inst = Installation(spark, root)
    changes = [first_meeting(inst.distinct_changes(t).select("table_name", "business_day", "event_ts", "landed_at", "file_path"),
                             inst.markers(t)).withColumn("deferred", F.col("first_label") == "deferred") for t in _logs(inst)]
    return deferral_forecast(reduce(DataFrame.unionByName, changes), holdout_days)


def with_late_rows(inst: Installation, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows a table applies once late rows count on their home day, and the late ones among them.

    The home day is the day whose window ``(previous_cutoff, cutoff]`` holds the row's time;
    the first window also takes everything before it. Rows without a time, or from a day
    that has no marker, have no home day and stay aside.
    """
    markers = inst.markers(table)
    first = markers.agg(F.min("business_day")).first()[0]
    windows = markers.select(F.col("business_day").alias("home_day"), "cutoff",
                             F.when(F.col("business_day") > F.lit(first), F.col("previous_cutoff")).alias("after"))
    inside = (F.col("after").isNull() | (F.col("event_ts") > F.col("after"))) & (F.col("event_ts") <= F.col("cutoff"))
    rows = inst.labelled(table)
    late = (rows.where("label = 'late'").join(F.broadcast(windows), inside)
            .withColumns({"label_day": F.col("home_day"), "label": F.lit("current")}).select(rows.columns))
    return R.distinct_changes(rows.where("label = 'current'").unionByName(late)), late


def touched_keys(inst: Installation, table: str, late: DataFrame) -> DataFrame:
    """Every key whose history may change once the ``late`` rows count.

    Those are their own keys, the old keys of changes that begin with one of them, and the
    keys of applied copies whose place a late copy may take.
    """
    key, seqs = inst.key_value(table).alias("key"), late.select(SEQ).distinct()
    old = inst.pairs(table).where("key_changed").select(F.col("before_seq").alias(SEQ), F.col("before_key").alias("key"))
    copies = inst.applied(table).select(SEQ, key)
    return late.select(key).union(old.unionByName(copies).join(seqs, SEQ, "left_semi").select("key")).distinct()


def backfilled_images(inst: Installation, table: str, applied: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Daily open images (``ods, key, values``) from ``applied`` rows, key changes among them included.

    With ``keys``, only theirs.
    """
    before = applied.select(F.col("change_seq").alias("before_seq"), "label_day")
    rekeys = inst.pairs(table).where("key_changed").join(before, "before_seq")
    values = inst.other_columns(table)
    events = R.events(applied, inst.key_value(table), values, rekeys)
    if keys is not None:
        events = events.join(keys, "key", "left_semi")
    return R.daily_images(R.succession(events), values, inst.partition_days(table), inst.last_day(table))


def late_row_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Apply rows set aside as late to the day they belong to, as a rerun of that day
    does, and report how the open images change from that day on.

    The rerun replays every later day as well, so the backfilled history equals the
    original one with the late rows applied on their home days. Returns ``table_name, ods,
    key_value, change, late_rows`` for every key whose open row differs (``added``,
    ``removed`` or ``changed``) between the original and the backfilled image;
    ``late_rows`` counts the table's late rows at home on that day. Only keys that a late
    row touches are compared; the others keep their history.
    """
    inst = Installation(spark, root)
    parts = []
    for table in _logs(inst):
        applied, late = with_late_rows(inst, table)
        values = F.struct(*inst.other_columns(table))
        applied = inst.persist(applied, f"backfilled_{table}")
        keys = inst.persist(touched_keys(inst, table, late), f"touched_{table}")
        old = inst.images(table).select("ods", inst.key_value(table).alias("key"), values.alias("o")).join(keys, "key", "left_semi")
        new = backfilled_images(inst, table, applied, keys).select("ods", "key", values.alias("n"))
        change = (F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed")
                  .when(~F.col("o").eqNullSafe(F.col("n")), "changed"))
        per_day = late.groupBy(F.col("label_day").alias("ods")).agg(F.count("*").alias("late_rows"))
        parts.append(old.join(new, ["ods", "key"], "full_outer").withColumn("change", change).where("change is not null")
                     .join(per_day, "ods", "left")
                     .select(F.lit(table).alias("table_name"), "ods", F.col("key").cast("bigint").alias("key_value"), "change",
                             F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")))
    return reduce(DataFrame.unionByName, parts)
