"""Layer writes, reads, publication, registration and Avro storage."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from daybook.sinks import layers as L

SCHEMA = "k int, v string, ods date"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_write_days_replaces_only_written_and_listed_days(spark, scratch):
    root = f"{scratch}/t"
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    L.write_days(rows(spark, [(1, "a", d1), (2, "b", d2), (3, "c", d3)]), root, "ods")
    written = L.write_days(rows(spark, [(9, "z", d1)]), root, "ods", days=[d1, d2])
    assert written == ["2024-03-01"]
    got = sorted((r["k"], str(r["ods"])) for r in spark.read.parquet(root).collect())
    assert got == [(3, "2024-03-03"), (9, "2024-03-01")]


def test_read_as_of_takes_latest_partition_not_after_day(spark, scratch):
    root = f"{scratch}/t"
    L.write_days(rows(spark, [(1, "a", dt.date(2024, 3, 1)), (2, "b", dt.date(2024, 3, 2)),
                              (5, "e", dt.date(2024, 3, 5))]), root, "ods")
    assert [r["k"] for r in L.read_as_of(spark, root, "ods", "2024-03-04").collect()] == [2]
    assert L.read_as_of(spark, root, "ods", "2024-02-28") is None
    assert L.read_as_of(spark, root, "ods", "2024-03-04", only_that_day=True) is None


def test_publish_staged_withholds_on_failed_check(spark, scratch):
    root, staging = f"{scratch}/t", f"{scratch}/staging"
    day = dt.date(2024, 3, 1)
    ok, n = L.publish_staged(spark, spark.createDataFrame([(1, "old")], "k int, v string"), root, "ods", day, staging)
    assert ok and n == 1
    ok, n = L.publish_staged(spark, spark.createDataFrame([(2, "new"), (3, "new")], "k int, v string"), root, "ods",
                             day, staging, check=lambda n: n > 5)
    assert not ok and n == 2
    assert [r["v"] for r in spark.read.parquet(root).collect()] == ["old"]
    ok, _ = L.publish_staged(spark, spark.createDataFrame([(2, "new")], "k int, v string"), root, "ods", day, staging)
    assert ok and [r["v"] for r in spark.read.parquet(root).collect()] == ["new"]
    assert L.partition_values(spark, staging, "x") == []


def test_avro_round_trip_keeps_types(spark, scratch):
    data = [(Decimal("12345.67"), dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 4, 50, 11, 293891), "Zürich 東京", dt.date(2024, 3, 2))]
    df = spark.createDataFrame(data, "b decimal(18,2), d date, t timestamp_ntz, s string, ods date")
    L.write_avro(df, f"{scratch}/a", "ods")
    back = L.read_avro(spark, f"{scratch}/a")
    back = back.select("b", "d", "t", "s", F.col("ods").cast("date"))
    assert back.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert back.collect() == df.collect()


def test_register_table_discovers_partitions_and_comments(spark, scratch):
    root = f"{scratch}/t"
    L.write_days(rows(spark, [(1, "a", dt.date(2024, 3, 1)), (2, "b", dt.date(2024, 3, 2))]), root, "ods")
    schema = spark.read.parquet(root).schema
    name = L.register_table(spark, "test_open", "t", root, "ods", schema, {"k": "the key"},
                            db_location=f"{scratch}/catalog")
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    assert spark.table(name).count() == 2
    comments = {c.name: c.description for c in spark.catalog.listColumns("t", "test_open")}
    assert comments["k"] == "the key"


def test_registering_again_switches_partitions_without_dropping_the_table(spark, scratch):
    one, two, three = (dt.date(2024, 3, n) for n in (1, 2, 3))
    L.write_days(rows(spark, [(1, "a", one), (2, "b", two)]), f"{scratch}/old", "ods")
    schema = spark.read.parquet(f"{scratch}/old").schema
    register = lambda root, schema, **more: L.register_table(spark, "again_open", "t", root, "ods", schema,
                                                             db_location=f"{scratch}/catalog", **more)
    name = register(f"{scratch}/old", schema)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('owner_note' = 'kept')")
    wider = rows(spark, [(5, "e", two), (6, "f", three)]).selectExpr("k", "v", "k * 2L AS w", "ods")
    L.write_days(wider, f"{scratch}/new", "ods")
    register(f"{scratch}/new", wider.schema, comments={"k": "the customer's key", "w": "twice"})
    assert sorted(map(tuple, spark.sql(f"SELECT k, v, w, ods FROM {name}").collect())) == [(5, "e", 10, two), (6, "f", 12, three)]
    assert "kept" in str(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    assert {c.name: c.description for c in spark.catalog.listColumns(name)}["k"] == "the customer's key"
    assert spark.read.parquet(f"{scratch}/old").count() == 2
    with pytest.raises(ValueError, match="other types in v"):
        register(f"{scratch}/new", wider.withColumn("v", F.lit(1)).schema)
