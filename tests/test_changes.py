"""Updating the warehouse from the differences between two extracts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.plans.changes import apply_extracts, changed_keys
from goldleaf.plans.refresh import refresh_warehouse
from goldleaf.sources.warehouse import Warehouse

AS_OF = dt.date(2026, 1, 1)
FIRST, SECOND = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)


def test_changed_keys(spark):
    schema = "k long, a string, b int"
    earlier = [(1, "x", 1), (1, "x", 1), (2, None, 2), (3, "x", None), (4, "x", 4), (5, "x", 5), (None, "x", 0)]
    later = [(1, "x", 1), (2, None, 2), (3, "x ", None), (4, "x", 4), (4, "y", 4), (6, "x", 6), (None, "y", 0)]
    found = changed_keys(spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema), "k")
    assert sorted(map(tuple, found.collect())) == [(3, "updated"), (4, "updated"), (5, "deleted"), (6, "inserted")]


def test_update_equals_a_full_rebuild(spark, sf001, scratch):
    tables = jobs.sources(spark, sf001)
    customers, products = tables["crm_cust_info"], tables["crm_prd_info"]
    later = {"crm_cust_info": customers.where("cst_id IS NULL OR cst_id % 10 != 2")
             .withColumn("cst_lastname", F.when(F.col("cst_id") % 10 == 3, "Moved").otherwise(F.col("cst_lastname"))),
             "crm_prd_info": products.where("prd_id % 10 != 2")}
    earlier = {"crm_cust_info": customers.where("cst_id IS NULL OR cst_id % 10 != 1"), "crm_prd_info": products}
    updated, rebuilt = Warehouse(spark, f"{scratch}/a", register=False), Warehouse(spark, f"{scratch}/b", register=False)
    refresh_warehouse(updated, tables | earlier, as_of=AS_OF, loaded_at=FIRST, created_at=FIRST)
    changes = apply_extracts(updated, later, SECOND)
    refresh_warehouse(rebuilt, tables | later, as_of=AS_OF)

    rows = lambda wh, layer, name: Counter(
        tuple(r) for r in wh.read(layer, name).drop("dwh_load_date", "dwh_create_date").collect())
    for layer, names in {"bronze": later, "silver": tables, "gold": ("dim_customers", "dim_products", "fact_sales")}.items():
        for name in names:
            assert rows(updated, layer, name) == rows(rebuilt, layer, name), (layer, name)

    customers_changed = {int(r.business_key): r.change for r in changes.where("source_table = 'crm_cust_info'").collect()}
    assert {k % 10: v for k, v in customers_changed.items()} == {1: "inserted", 2: "deleted", 3: "updated"}
    for r in updated.read("silver", "crm_cust_info").collect():
        assert r.dwh_create_date == (SECOND if r.cst_id in customers_changed else FIRST)
    assert apply_extracts(updated, later).count() == 0
