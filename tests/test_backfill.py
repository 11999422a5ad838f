"""Late rows on their home day, and days on which nothing landed."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from daybook.plans import estimates
from daybook.plans.installation import Installation


@pytest.mark.parametrize("table", ["account", "party"])
def test_backfilled_image_equals_a_plain_replay(spark, small, table):
    inst = Installation(spark, small)
    key, values = inst.key(table), inst.other_columns(table)
    applied, late = estimates.with_late_rows(inst, table)
    assert late.where("event_ts is not null").count() > 0
    log = sorted(inst.distinct_changes(table).collect(), key=lambda r: r.change_seq)
    rekeyed = {b.change_seq for b, a in pairwise(log) if (b["_op"], a["_op"]) == ("B", "A") and a[key] != b[key]}
    image = {}
    for r in sorted(applied.collect(), key=lambda r: (r.label_day, r.change_ts, r.change_seq)):
        if r["_op"] in "IA":
            image[r[key]] = tuple(r[v] for v in values)
        elif r["_op"] == "D" or r.change_seq in rekeyed:
            image.pop(r[key], None)
    last = estimates.backfilled_images(inst, table, applied).where(F.col("ods") == F.lit(inst.last_day(table)))
    assert {r.key: tuple(r[v] for v in values) for r in last.collect()} == image


def test_a_day_without_lines_is_an_anomaly(spark, small):
    lines = spark.read.parquet(f"{small}/cdc_lines.parquet").where("file_path not like '%/account/2024-03-05/%'")
    inst = Installation(spark, small, given={"cdc_lines": lines})
    found = estimates.volume_anomalies(inst).where("table_name = 'account' and business_day = date'2024-03-05'").collect()
    assert [(r.landed, r.is_anomaly) for r in found] == [(0, True)]
