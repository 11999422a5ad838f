"""Registered layers and the queries that configuration runs over them."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.plans import history, layers


def test_sql_sees_every_partition_and_row_of_the_layers(spark, small):
    got = {r["table_name"]: r for r in layers.layer_registration(spark, small).collect()}
    image = history.account_open_image(spark, small)
    closed = history.account_closed_versions(spark, small)
    for name, column, rows in (("corebank_open.account", "ods", image), ("corebank_nonopen.account", "nds", closed)):
        want = rows.agg(F.count_distinct(column), F.count("*")).first()
        assert tuple(got[name])[1:] == (column, *want)
