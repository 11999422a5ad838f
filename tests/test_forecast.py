"""The forecast of changes that miss their day's cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daybook.plans.estimates import deferral_forecast, late_arrival_forecast

CHANGES = "table_name string, business_day date, file_path string, landed_at timestamp, event_ts timestamp_ntz, deferred boolean"


def change(day: int, at: dt.datetime | None, deferred: bool):
    landed = dt.datetime(2024, 3, day, 23, 50, tzinfo=dt.timezone.utc)
    return "t", dt.date(2024, 3, day), f"in/t/ACCT_202403{day:02d}_1.cdc", landed, at, deferred


def test_forecast_tells_todays_evening_changes_from_yesterdays(spark):
    """Made-up days with a cut-off at 23:00: each file also brings changes of the evening before."""
    rows = []
    for day in range(2, 8):
        tonight = dt.datetime(2024, 3, day, 23, 10)
        rows += [change(day, tonight, True)] * 3 + [change(day, tonight - dt.timedelta(days=1), False)] * 4
        rows += [change(day, None, False)]
    got = {(r["changed_from"], r["hours_to_landing"]): r for r in
           deferral_forecast(spark.createDataFrame(rows, CHANGES), 2).collect()}
    assert got.keys() == {("23:00", 0), ("23:00", 24)}
    near, far = got["23:00", 0], got["23:00", 24]
    half_hour = (12 + 1) / (28 + 2)
    assert near["file_kind"] == "ACCT" and near["train_rows"] == 12 and far["train_rows"] == 16
    assert abs(near["deferral_rate"] - (12 + 2 * half_hour) / 14) < 1e-12
    assert (near["predicted_deferred"], far["predicted_deferred"]) == (True, False)
    assert (near["holdout_rows"], near["holdout_right"], near["right_by_hour"]) == (6, 6, 0)
    assert (far["holdout_rows"], far["holdout_right"], far["right_by_hour"]) == (8, 8, 8)


def test_forecast_with_few_or_no_days(spark):
    one = deferral_forecast(spark.createDataFrame([change(2, dt.datetime(2024, 3, 2, 9), False)], CHANGES), 3).collect()
    assert [(r["train_rows"], r["holdout_rows"]) for r in one] == [(1, 0)]
    assert deferral_forecast(spark.createDataFrame([], CHANGES), 3).count() == 0


def test_forecast_beats_the_hour_of_change_on_later_days(spark, medium):
    sums = late_arrival_forecast(spark, medium).agg(*[F.sum(c) for c in ("holdout_rows", "holdout_right", "right_by_hour")]).first()
    assert sums[0] > 1000
    assert sums[1] > sums[2] > 0.9 * sums[0]
