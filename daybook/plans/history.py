"""Cut-off labelling, daily images and version history of the keyed change logs.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the input tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators import replay as R
from daybook.operators.ordered import with_earlier_max, with_latest
from daybook.plans.installation import SEQ, Installation
from daybook.plans.transactions import applied_transactions
from daybook.session import run_dir, shared_dir
from daybook.sinks import layers as L


def _logs(inst: Installation) -> list[str]:
    return [t for t in inst.tables("cdc") if inst.spec(t).key_cols]


# -- cut-off labels ---------------------------------------------------------------

def cutoff_labels_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Label every accepted change of a per-table cut-off feed current, late, deferred
    or no_marker, carrying deferred rows into later days."""
    inst = Installation(spark, root)
    ts = [t for t in _logs(inst) if inst.strategy(t) == "table_level_eod"]
    parts = [inst.labelled(t).select("table_name", "file_path", "line_no", "business_day", "label_day",
                                     "carried_in", "label") for t in ts]
    return reduce(DataFrame.unionByName, parts)


def cutoff_labels_global(spark: SparkSession, root: str) -> DataFrame:
    """Label every accepted posting against the feed-wide cut-offs of the payments runs."""
    inst = Installation(spark, root)
    return inst.labelled("posting").select("file_path", "line_no", "business_day", "label_day",
                                           "carried_in", "label")


# -- change log steps ----------------------------------------------------------------

def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Last accepted non-before change of each account key in each day's files."""
    inst = Installation(spark, root)
    vals = ["_op"] + [v for v in inst.value_columns("account")]
    d = inst.distinct_changes("account").where(F.col("_op") != "B")
    out = R.latest_per_key(d, ["business_day", "acct_id"], [v for v in vals if v != "acct_id"])
    return out.select("business_day", SEQ, F.col("_op").alias("op"), "change_ts", "acct_id",
                      *[v for v in inst.value_columns("account") if v != "acct_id"])


def before_after_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each before image paired with its after image, and whether the key changed."""
    inst = Installation(spark, root)
    return reduce(DataFrame.unionByName, [inst.pairs(t) for t in _logs(inst)])


def rekeyed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Applied account number changes with old and new number and the day applied."""
    inst = Installation(spark, root)
    return inst.rekeys("account").select("before_seq", F.col("before_key").alias("old_acct_id"),
                                         F.col("after_key").alias("new_acct_id"), "change_ts",
                                         F.col("label_day").alias("applied_day"))


def rekey_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Follow chains of account number changes to each original number's final number.

    From every number on the old side of a change, follow the earliest later change of
    the current number, in applied ``(change_ts, before_seq)`` order, until none is left.
    A change back to an earlier number is followed too; as every step is later than the
    one before, chains end. Each step is one join of the open chains
    with the (small) change table; lineage is cut with a checkpoint every step.
    """
    inst = Installation(spark, root)
    shared_dir(spark)
    e = rekeyed_accounts(spark, root).select(F.col("old_acct_id").alias("cur"), F.col("new_acct_id").alias("nxt"),
                                             F.struct("change_ts", "before_seq").alias("at"))
    e = e.checkpoint()
    s = (e.select(F.col("cur").alias("start")).distinct()
         .select("start", F.col("start").alias("cur"), F.lit(None).cast(e.schema["at"].dataType).alias("at"),
                 F.lit(0).alias("hops"), F.lit(True).alias("open")))
    while True:
        live = s.where("open")
        step = (live.alias("s").join(e.alias("e"), F.col("s.cur") == F.col("e.cur"))
                .where(F.col("s.at").isNull() | (F.col("e.at") > F.col("s.at")))
                .groupBy("s.start").agg(F.min(F.struct(F.col("e.at").alias("at"), F.col("e.nxt").alias("nxt")))
                                        .alias("m")))
        nxt = s.join(step, "start", "left")
        moves = F.col("open") & F.col("m").isNotNull()
        s = nxt.select(
            "start",
            F.when(moves, F.col("m.nxt")).otherwise(F.col("cur")).alias("cur"),
            F.when(moves, F.col("m.at")).otherwise(F.col("at")).alias("at"),
            (F.col("hops") + F.when(moves, 1).otherwise(0)).alias("hops"),
            moves.alias("open")).checkpoint()
        if s.where("open").isEmpty():
            break
    return s.select(F.col("start").alias("start_acct_id"), F.col("cur").alias("final_acct_id"),
                    F.col("hops").cast("int"))


# -- images and versions ---------------------------------------------------------------

def open_image(inst: Installation, table: str) -> DataFrame:
    return inst.images(table).select("ods", *inst.image_values(table), "valid_from")


def closed_versions(inst: Installation, table: str) -> DataFrame:
    return inst.closed(table).select("nds", *inst.image_values(table), "valid_from", "valid_to",
                                     "close_reason", SEQ)


def account_open_image(spark: SparkSession, root: str) -> DataFrame:
    """Account open image at the end of every business day."""
    return open_image(Installation(spark, root), "account")


def account_closed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every account version ended on each business day, with interval and reason."""
    return closed_versions(Installation(spark, root), "account")


def party_open_image(spark: SparkSession, root: str) -> DataFrame:
    """Party open image at the end of every business day that has a marker."""
    return open_image(Installation(spark, root), "party")


def party_closed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every party version ended on each business day, with interval and reason."""
    return closed_versions(Installation(spark, root), "party")


def scd2_history(inst: Installation, table: str) -> DataFrame:
    """Closed versions plus the versions still open at the end of the last day."""
    vals = inst.image_values(table)
    closed = inst.closed(table).select(F.col("version_seq"), *vals, "valid_from", "valid_to", "close_reason")
    img = inst.images(table)
    last = img.agg(F.max("ods").alias("ods"))
    still = (img.join(F.broadcast(last), "ods")
             .select("version_seq", *vals, "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                     F.lit(None).cast("string").alias("close_reason")))
    return closed.unionByName(still)


def account_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Every account version over all days, open or closed."""
    return scd2_history(Installation(spark, root), "account")


def posting_account_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every applied posting with the account version that was valid when it was posted.

    A posting takes the account's last version that began by then, if that hasn't ended.
    """
    inst = Installation(spark, root)
    p = applied_transactions(inst, "posting").select("file_path", "line_no", "ods", "posting_id", "acct_id", "posted_at",
                                                     "amount", "currency")
    values = ["branch_code", "product", "currency", "status", "balance"]
    h = (scd2_history(inst, "account").where("valid_to is null or valid_from < valid_to")
         .select("acct_id", F.col("valid_from").alias("posted_at"), "version_seq", "valid_to", *values))
    s = with_latest(p, h, ["acct_id"], ["posted_at"], [F.date_trunc("hour", "posted_at")], inclusive=True)
    valid = F.col("latest.valid_to").isNull() | (F.col("posted_at") < F.col("latest.valid_to"))
    return s.select(*p.columns, *[F.when(valid, F.col(f"latest.{v}")).alias(v if v == "version_seq" else f"account_{v}")
                                  for v in ["version_seq", *values]])


def missed_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Before images whose balance isn't the one held: a change in between was late, rejected or lost."""
    inst = Installation(spark, root)
    order = ["label_day", "change_ts", SEQ]
    before = inst.applied("account").where("_op = 'B'").select("acct_id", *order, "balance")
    events = inst.events("account").select(F.col("key").alias("acct_id"), *order, "_op", F.col("balance").alias("held"),
                                           F.col("change_ts").alias("since"))
    s = with_latest(before, events, ["acct_id"], order, [F.col("label_day"), F.date_trunc("minute", "change_ts")],
                    inclusive=False)
    held = F.coalesce(F.col("latest._op").isin("I", "A"), F.lit(False))
    issue = F.when(~held, "absent").when(~F.col("balance").eqNullSafe(F.col("latest.held")), "differs")
    return (s.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(SEQ, "acct_id", F.col("label_day").alias("applied_day"), "change_ts", "issue",
                    F.col("balance").alias("before_balance"), F.when(held, F.col("latest.held")).alias("image_balance"),
                    F.when(held, F.col("latest.since")).alias("held_since")))


def rebuild_from(inst: Installation, table: str, day: str) -> DataFrame:
    """Rebuild a table's open and closed partitions from ``day`` on, once its late marker is there.

    The day's changes, and those carried into it, reach all later days. Earlier partitions
    aren't written. Returns the open image of the rebuilt days.
    """
    base = run_dir(inst.spark, "rebuild")
    L.write_days(closed_versions(inst, table).where(F.col("nds") >= F.lit(day).cast("date")), f"{base}/closed", "nds")
    image = open_image(inst, table)
    L.write_days(image.where(F.col("ods") >= F.lit(day).cast("date")), f"{base}/open", "ods")
    return L.read_layer(inst.spark, f"{base}/open").select(image.columns)


def account_point_in_time(spark: SparkSession, root: str, instants: list | None = None) -> DataFrame:
    """What each account held at the given instants (by default, every day's cut-off).

    The instants form a small, explicitly bounded list that is broadcast; each version
    meets only the instants inside its validity interval.
    """
    inst = Installation(spark, root)
    h = scd2_history(inst, "account")
    if instants is None:
        at = inst.markers("account").select(F.col("cutoff").alias("as_of")).distinct()
    else:
        if len(instants) > 100_000:
            raise ValueError("too many instants for one point-in-time query")
        at = spark.createDataFrame([(x,) for x in instants], "as_of timestamp_ntz")
    cond = (F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to")))
    return (h.join(F.broadcast(at), cond)
            .select("as_of", *inst.image_values("account"), "valid_from"))


def rebuild_image_from_log(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Account image at the end of ``day`` (the last day by default), rebuilt in one pass
    over the whole change log."""
    inst = Installation(spark, root)
    d = day if day is not None else inst.last_day("account")
    vals = [v for v in inst.value_columns("account") if v != "acct_id"]
    img = R.image_at(inst.events("account"), vals, d)
    return img.select(F.col("key").alias("acct_id"), *vals, "valid_from")


def _value_change(vals: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [~F.col(f"before_{v}").eqNullSafe(F.col(f"after_{v}")) for v in vals])


def transitions(inst: Installation, table: str) -> DataFrame:
    """Per key and partition day with events: the state before and after the day."""
    vals = inst.other_columns(table)
    t = R.day_transitions(inst.succession(table), vals)
    days = inst.partition_days(table).select(F.col("business_day").alias("label_day"))
    t = t.join(F.broadcast(days), "label_day")
    was = F.coalesce(F.col("before__op").isin("I", "A"), F.lit(False))
    now = F.coalesce(F.col("after__op").isin("I", "A"), F.lit(False))
    return t.withColumn("was_open", was).withColumn("is_open", now)


def image_day_diff(spark: SparkSession, root: str) -> DataFrame:
    """How the account open image changed, key by key, from one day to the next."""
    inst = Installation(spark, root)
    vals = [v for v in inst.value_columns("account") if v != "acct_id"]
    t = transitions(inst, "account")
    first = inst.partition_days("account").agg(F.min("business_day").alias("first"))
    t = t.join(F.broadcast(first), F.col("label_day") > F.col("first"))
    change = (F.when(~F.col("was_open") & F.col("is_open"), "added")
              .when(F.col("was_open") & ~F.col("is_open"), "removed")
              .when(F.col("was_open") & F.col("is_open") & _value_change(vals), "changed"))
    return (t.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.col("label_day").alias("ods"), F.col("key").alias("acct_id"), "change",
                    F.when(F.col("was_open"), F.col("before_balance")).alias("old_balance"),
                    F.when(F.col("is_open"), F.col("after_balance")).alias("new_balance")))


def daily_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keys inserted, updated, deleted and rekeyed, and versions closed, per table and day."""
    inst = Installation(spark, root)
    parts = []
    for t in _logs(inst):
        tr = transitions(inst, t)
        counts = tr.groupBy(F.col("label_day").alias("business_day")).agg(
            F.count_if(~F.col("was_open") & F.col("is_open")).alias("inserted"),
            F.count_if(F.col("was_open") & F.col("is_open")
                       & ~F.col("before_valid_from").eqNullSafe(F.col("after_valid_from"))).alias("updated"),
            F.count_if(F.col("was_open") & ~F.col("is_open")).alias("deleted"))
        rk = (inst.rekeys(t).groupBy(F.col("label_day").alias("business_day")).agg(F.count("*").alias("rekeyed"))
              if t == "account" else None)
        closed = inst.closed(t).groupBy(F.col("nds").alias("business_day")).agg(F.count("*").alias("versions_closed"))
        d = inst.partition_days(t).join(counts, "business_day", "left").join(closed, "business_day", "left")
        d = d.join(rk, "business_day", "left") if rk is not None else d.withColumn("rekeyed", F.lit(0))
        parts.append(d.select(F.lit(t).alias("table_name"), "business_day",
                              *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("inserted", "updated", "deleted", "rekeyed", "versions_closed")]))
    return reduce(DataFrame.unionByName, parts)


def top_changed_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` account keys with the most applied changes each business day.

    Counting is a partial aggregation; the rank filter becomes a per-day group limit
    applied before the shuffle, so each day's ranking sees at most ``k`` rows per task.
    """
    inst = Installation(spark, root)
    a = inst.applied("account").where(F.col("_op") != "B")
    c = a.groupBy(F.col("label_day").alias("business_day"), "acct_id").agg(F.count("*").alias("changes"))
    w = Window.partitionBy("business_day").orderBy(F.desc("changes"), "acct_id")
    return (c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("business_day", F.col("rank").cast("int"), "acct_id", "changes"))


def open_balance_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Open account balances per branch and currency at each day's end."""
    img = Installation(spark, root).images("account")
    return img.groupBy("ods", "branch_code", "currency").agg(
        F.count("*").alias("accounts"), F.sum("balance").cast("decimal(28,2)").alias("balance"))


def accounts_with_unknown_party(spark: SparkSession, root: str) -> DataFrame:
    """Open accounts whose party is missing from the same day's party image."""
    inst = Installation(spark, root)
    days = inst.partition_days("party").select(F.col("business_day").alias("ods"))
    acc = inst.images("account").where(F.col("party_id").isNotNull()).join(F.broadcast(days), "ods")
    par = inst.images("party").select("ods", "party_id")
    return acc.join(par, ["ods", "party_id"], "left_anti").select("ods", "acct_id", "party_id")


def overlapping_versions(versions: DataFrame) -> DataFrame:
    """Versions (``key, version_seq, valid_from, valid_to``) that begin before an earlier one of their key has ended.

    An open version has no ``valid_to``. Versions that ended at the instant they began hold at
    no time, so they overlap nothing.
    """
    end = F.coalesce("valid_to", F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz"))
    held = versions.withColumn("_end", end).where("valid_from < _end")
    return (with_earlier_max(held, ["key"], ["valid_from", "version_seq"], [F.date_trunc("minute", "valid_from")], "_end", "_held_until")
            .where("valid_from < _held_until").select(versions.columns))


def history_integrity_check(spark: SparkSession, root: str, balance: DataFrame | None = None) -> DataFrame:
    """Violations of the history's laws; correct processing returns no rows.

    Checks duplicate open keys per day, overlapping version intervals per key, versions
    both open and closed on one day, and unbalanced daily row counts.
    """
    inst = Installation(spark, root)
    out = []
    for t in _logs(inst):
        key = inst.key(t)
        img = inst.images(t)
        dup = (img.groupBy("ods", key).count().where("count > 1")
               .select(F.lit(t).alias("table_name"), F.col("ods").alias("business_day"),
                       F.lit("duplicate_open_key").alias("check"), F.col(key).cast("bigint").alias("key_value")))
        h = scd2_history(inst, t).select(F.col(key).alias("key"), "version_seq", "valid_from", "valid_to")
        ov = overlapping_versions(h).select(F.lit(t).alias("table_name"), F.to_date("valid_from").alias("business_day"),
                                            F.lit("overlap").alias("check"), F.col("key").cast("bigint").alias("key_value"))
        both = (img.select("ods", "version_seq", key)
                .join(inst.closed(t).select(F.col("nds").alias("ods"), "version_seq"), ["ods", "version_seq"])
                .select(F.lit(t).alias("table_name"), F.col("ods").alias("business_day"),
                        F.lit("open_and_closed").alias("check"), F.col(key).cast("bigint").alias("key_value")))
        out += [dup, ov, both]
    if balance is None:
        from daybook.plans.recon import row_count_balance
        balance = row_count_balance(spark, root)
    lhs = F.col("landed") + F.col("carried_in")
    rhs = F.col("rejected") + F.col("late") + F.col("deferred") + F.col("applied") + F.col("unprocessed")
    out.append(balance.where(lhs != rhs).select("table_name", "business_day", F.lit("unbalanced").alias("check"),
                                                F.lit(None).cast("bigint").alias("key_value")))
    return reduce(DataFrame.unionByName, out)
