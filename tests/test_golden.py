"""The golden two-day run over a small made-up account table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.plans import history, reading
from daybook.plans.installation import Installation
from tests.builders import golden, ts


@pytest.fixture(scope="module")
def inst(spark, tmp_path_factory):
    folder = golden(spark, str(tmp_path_factory.mktemp("golden")))
    return Installation(spark, folder)


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_rejects(inst):
    r = {(x["line_no"], tuple(x["reasons"])) for x in inst.rejects().collect()}
    assert r == {(7, ("balance:type",)), (8, ("id:null",))}


def test_labels(inst):
    lab = {(x["change_seq"], x["label"], x["label_day"]) for x in inst.labelled("account").collect()}
    assert (4, "current", D2) in lab and (3, "current", D1) in lab and (13, "deferred", D2) in lab


def test_open_images(inst):
    img = history.open_image(inst, "account").collect()
    got = {(r["ods"], r["id"], r["balance"]) for r in img}
    assert got == {(D1, 1, Decimal("10.00")), (D1, 2, Decimal("20.00")), (D1, 3, Decimal("30.00")),
                   (D2, 1, Decimal("15.00")), (D2, 4, None), (D2, 5, Decimal("30.00"))}


def test_closed_versions(inst):
    c = history.closed_versions(inst, "account").collect()
    got = {(r["nds"], r["id"], r["balance"], str(r["valid_from"]), str(r["valid_to"]), r["close_reason"]) for r in c}
    assert got == {
        (D2, 1, Decimal("10.00"), "2024-01-01 09:00:00", "2024-01-02 10:00:00", "updated"),
        (D2, 2, Decimal("20.00"), "2024-01-01 09:00:00", "2024-01-02 11:00:00", "deleted"),
        (D2, 3, Decimal("30.00"), "2024-01-01 22:00:00", "2024-01-02 12:00:00", "rekeyed"),
    }


def test_rebuild_equals_daily_chain(inst):
    from daybook.operators import replay as R
    vals = ["name", "balance"]
    for day in (D1, D2):
        one_pass = R.image_at(inst.events("account"), vals, day).select("key", *vals, "valid_from")
        chain = inst.images("account").where(F.col("ods") == day).select(F.col("id").alias("key"), *vals, "valid_from")
        assert sorted(one_pass.collect()) == sorted(chain.collect())


def test_schema_drift_flags_a_file_in_an_old_layout(spark, tmp_path):
    # Made-up resent file whose sender still drops the last column.
    old = "in/bank/account/2024-01-02/ACCT_20240102_0003.cdc"
    extra = [(old, i + 1, ts("2024-01-02 23:40:00"), f"{20 + i}|I|2024-01-02 08:00:00|{30 + i}|old") for i in range(3)]
    extra.append((old, 4, ts("2024-01-02 23:40:00"), "23|I|2024-01-02 08:00:00|33|new|1.00"))
    folder = golden(spark, str(tmp_path / "drift"), extra_lines=extra)
    rows = reading.schema_drift_files(spark, folder).collect()
    assert [(r["file_path"], r["expected"], r["common_count"], r["bad_lines"], r["lines"]) for r in rows] == \
        [(old, 6, 5, 3, 4)]
