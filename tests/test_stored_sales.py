"""Streams and refreshes that share the stored sales tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from goldleaf.sources.warehouse import Warehouse

AS_OF = dt.date(2026, 1, 1)


def test_catalog_readers_always_find_the_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace_table(spark.range(3), "bronze", "switched")
    statements, run = [], spark.sql
    try:
        spark.sql = lambda text, *a, **k: statements.append(text) or run(text, *a, **k)
        wh.replace_table(spark.range(5), "bronze", "switched")
    finally:
        del spark.sql
    assert not any("DROP" in s or "CREATE TABLE" in s for s in statements)
    assert spark.table("bronze.switched").count() == 5
    wh.append(spark.range(2), "bronze", "switched", "a", spark.createDataFrame([("f",)], "file string"))
    wh.append(spark.range(2), "bronze", "switched", "a", spark.createDataFrame([("f",)], "file string"))
    assert spark.table("bronze.switched").count() == 7
    wh.replace_table(spark.range(1).withColumn("more", F.lit("x")), "bronze", "switched")
    assert spark.table("bronze.switched").columns == ["id", "more"]
