"""Laws and tolerances of the jobs over the smallest input tables."""

from __future__ import annotations

import pandas as pd
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.plans import estimates, history, layers, reading
from daybook.plans.installation import Installation


@pytest.fixture(scope="module")
def root(small):
    return small


def test_history_has_no_violations(spark, root):
    assert history.history_integrity_check(spark, root).count() == 0


def test_rebuild_equals_daily_image(spark, root):
    img = history.account_open_image(spark, root)
    for day in ("2024-03-04", "2024-03-10"):
        one_pass = history.rebuild_image_from_log(spark, root, day)
        chain = img.where(F.col("ods") == F.lit(day).cast("date")).drop("ods")
        assert sorted(one_pass.collect()) == sorted(chain.collect())


def test_open_keys_unique(spark, root):
    img = history.account_open_image(spark, root)
    assert img.groupBy("ods", "acct_id").count().where("count > 1").count() == 0


def test_changed_keys_estimate_within_five_percent(spark, root):
    inst = Installation(spark, root)
    exact = (inst.labelled("account").where((F.col("label") == "current") & (F.col("_op") != "B"))
             .groupBy(F.col("label_day").alias("business_day")).agg(F.count_distinct("acct_id").alias("n")))
    est = estimates.approx_changed_keys_per_day(spark, root).where(F.col("table_name") == "account")
    j = est.join(exact, "business_day").toPandas()
    assert len(j) > 0
    assert ((j["keys_estimate"] - j["n"]).abs() <= 0.05 * j["n"]).all()


def test_lateness_quantiles_rank_within_one_percent(spark, root):
    inst = Installation(spark, root)
    q = estimates.approx_lateness_quantiles(spark, root).toPandas().set_index("table_name")
    d = estimates._delays(inst).toPandas()
    for t, g in d.groupby("table_name"):
        vals = g["delay_seconds"].sort_values().to_numpy()
        n = len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = (vals <= q.loc[t, col] + 1e-9).sum()
            assert abs(rank - p * n) <= 0.01 * n + 1
        assert q.loc[t, "rows"] == n


def test_heavy_keys_complete_and_precise(spark, root):
    got = estimates.approx_heavy_keys(spark, root).toPandas()
    lines = reading.account_change_log(spark, root).toPandas()
    share = lines["acct_id"].value_counts() / len(lines)
    must = set(share[share >= 0.01].index)
    mine = set(got[got["table_name"] == "account"]["key_value"])
    assert must <= mine
    assert all(share[k] >= 0.005 for k in mine)


def test_sample_rejects_are_real_and_bounded(spark, root):
    s = reading.sample_rejects_for_review(spark, root).toPandas()
    rej = reading.reject_quarantine(spark, root).toPandas()
    ex = rej.explode("reasons")
    sizes = ex.groupby(["table_name", "reasons"]).size()
    got = s.groupby(["table_name", "reason"]).size()
    for (t, r), n in sizes.items():
        assert got[(t, r)] == min(20, n)
    keys = set(zip(ex["table_name"], ex["reasons"], ex["file_path"], ex["line_no"]))
    assert all(k in keys for k in zip(s["table_name"], s["reason"], s["file_path"], s["line_no"]))


def test_duplicate_file_deliveries_brute_force(spark, root):
    got = {(r["file_path"], r["original_path"], r["lines"])
           for r in reading.duplicate_file_deliveries(spark, root).collect()}
    inst = Installation(spark, root)
    lines = (inst.inputs.cdc_lines.unionByName(inst.inputs.batch_lines)
             .dropDuplicates(["file_path", "line_no"]).toPandas())
    files = {}
    for path, g in lines.groupby("file_path"):
        g = g.sort_values("line_no")
        files[path] = (tuple(zip(g["line_no"], g["line"])), g["landed_at"].min())
    want = set()
    for path, (content, _) in files.items():
        same = sorted((v[1], p) for p, v in files.items() if v[0] == content)
        if same[0][1] != path:
            want.add((path, same[0][1], len(content)))
    assert got == want


def test_layer_read_as_of_skips_missing_partition(spark, root):
    df = layers.layer_read_as_of(spark, root, "party", "2024-03-06")
    assert {str(r["source_ods"]) for r in df.select("source_ods").distinct().collect()} == {"2024-03-05"}


def test_avro_export_equals_image(spark, root):
    a = layers.avro_layer_export(spark, root)
    b = history.account_open_image(spark, root)
    assert a.columns == b.columns
    assert sorted(a.collect()) == sorted(b.collect())


def test_verified_layer_counts_accepted_rows(spark, root):
    v = {(r["table_name"], r["vds"]): r["row_count"] for r in layers.verified_layer_write(spark, root).collect()}
    inst = Installation(spark, root)
    for t in inst.tables():
        want = {(t, r["business_day"]): r["count"] for r in inst.accepted(t).groupBy("business_day").count().collect()}
        assert {k: n for k, n in v.items() if k[0] == t} == want


def test_party_verified_layer_unions_versions(spark, root):
    v = layers.party_verified_across_versions(spark, root)
    assert "risk_band" in v.columns
    by_day = {str(r["vds"]): r["n"] for r in v.groupBy("vds").agg(F.count("risk_band").alias("n")).collect()}
    assert by_day.get("2024-03-02", 0) == 0


def test_rekey_chains_follow_ever_later_changes(spark, root):
    changes = sorted((r["change_ts"], r["before_seq"], r["old_acct_id"], r["new_acct_id"]) for r in history.rekeyed_accounts(spark, root).collect())
    want = {}
    for start in {c[2] for c in changes}:
        now, hops = start, 0
        for _, _, old, new in changes:  # in order, so each step is later than the one before
            if old == now:
                now, hops = new, hops + 1
        want[start] = (now, hops)
    assert {r["start_acct_id"]: (r["final_acct_id"], r["hops"]) for r in history.rekey_chain_resolution(spark, root).collect()} == want
