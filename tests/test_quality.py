"""Each check fires on dirty rows and stays empty on clean rows."""

import datetime as dt

from goldleaf.operators import quality as Q
from goldleaf.plans import checks

D = dt.date
SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt long, sls_ship_dt long, "
         "sls_due_dt long, sls_sales long, sls_quantity long, sls_price long")


def test_primary_and_unique_key_checks(spark):
    dirty = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    clean = spark.createDataFrame([(1,), (2,)], "k long")
    assert {r.k for r in Q.check_primary_key(dirty, "k").collect()} == {1, None}
    assert Q.check_primary_key(clean, "k").count() == 0
    assert {r.k for r in Q.check_unique_key(dirty, "k").collect()} == {1}
    single_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert Q.check_unique_key(single_null, "k").count() == 0


def test_whitespace_check_ignores_tabs_and_nulls(spark):
    df = spark.createDataFrame([(" a",), ("b ",), ("\tc",), (None,), ("d",), ("e　",)], "v string")
    got = sorted(r.value for r in Q.check_whitespace({"t": (df, ["v"])}).collect())
    assert got == [" a", "b ", "e　"]


def test_date_and_measure_checks(spark):
    rows = [("SO1", "P", 1, 20200105, 20200101, 20200110, 20, 2, 10),   # ships before it is ordered
            ("SO2", "P", 1, 0, 20200101, 20200110, 25, 2, 10),          # zero date (not misordered), wrong amount
            ("SO3", "P", 1, 20200101, 20200102, 20200110, 20, 2, 10),   # clean
            ("SO4", "P", 1, 32154, None, None, None, 2, 10),            # junk date, missing amount
            ("SO5", "P", 1, None, 20200102, 20200103, 20, 2, None)]     # no date, missing price
    sales = spark.createDataFrame(rows, SALES)
    assert {r.sls_ord_num for r in checks.misordered_sales_dates(sales).collect()} == {"SO1"}
    assert sorted((r.sls_order_dt for r in checks.invalid_order_dates(sales).collect()),
                  key=lambda v: (v is None, v)) == [32154, None]
    assert {r.sls_ord_num for r in checks.missing_order_dates(sales).collect()} == {"SO2", "SO4", "SO5"}
    triples = {(r.old_sales, r.sls_quantity, r.old_price): (r.sls_sales_derived, r.sls_price_derived)
               for r in checks.inconsistent_sales_measures(sales).collect()}
    assert triples == {(25, 2, 10): (20, 10.0), (None, 2, 10): (20, 10.0), (20, 2, None): (20, 10.0)}
    clean = sales.where("sls_ord_num = 'SO3'")
    for check in (checks.misordered_sales_dates, checks.invalid_order_dates, checks.missing_order_dates,
                  checks.inconsistent_sales_measures):
        assert check(clean).count() == 0


def test_birth_dates_and_product_checks(spark):
    demo = spark.createDataFrame([("A", D(1900, 1, 1)), ("B", D(1924, 1, 1)), ("C", D(2026, 1, 1)),
                                  ("D", D(2026, 1, 2)), ("E", D(2026, 1, 2)), ("F", None)], "cid string, bdate date")
    got = sorted(r.bdate for r in checks.out_of_range_birth_dates(demo, D(2026, 1, 1)).collect())
    assert got == [D(1900, 1, 1), D(2026, 1, 2)]
    products = spark.createDataFrame(
        [(1, "AC-HE-X", 5, D(2020, 1, 1), D(2019, 1, 1)), (2, "ZZ-ZZ-Y", -1, D(2020, 1, 1), D(2020, 1, 1)),
         (3, "AC-HE-Z", None, D(2020, 1, 1), None)],
        "prd_id long, prd_key string, prd_cost long, prd_start_dt date, prd_end_dt date")
    assert {r.prd_id for r in checks.invalid_product_costs(products).collect()} == {2, 3}
    assert {r.prd_id for r in checks.inverted_product_intervals(products).collect()} == {1}
    cats = spark.createDataFrame([("AC_HE",)], "id string")
    assert {r.prd_id for r in checks.uncategorized_products(products, cats).collect()} == {2}
    with_null = spark.createDataFrame([("AC_HE",), (None,)], "id string")
    assert checks.uncategorized_products(products, with_null).count() == 0


def test_erp_checks_conform_ids(spark):
    demo = spark.createDataFrame([("NASCU1",), ("CU1",), ("nasCU2",), ("CU3",)], "cid string")
    locs = spark.createDataFrame([("CU-1",), ("CU1",), ("C-U-9",)], "cid string")
    dup = {(r.source_table, r.cid): r.row_count for r in checks.duplicate_erp_customer_ids(demo, locs).collect()}
    assert dup == {("erp_cust_az12", "CU1"): 2, ("erp_loc_a101", "CU1"): 2}
    customers = spark.createDataFrame([("CU1",), ("CU3",)], "cst_key string")
    unmatched = {(r.source_table, r.raw_cid) for r in checks.unmatched_erp_customers(demo, locs, customers).collect()}
    assert unmatched == {("erp_cust_az12", "nasCU2"), ("erp_loc_a101", "C-U-9")}
    with_null = spark.createDataFrame([("CU1",), (None,)], "cst_key string")
    assert checks.unmatched_erp_customers(demo, locs, with_null).count() == 0


def test_star_integrity_and_grain(spark):
    fact = spark.createDataFrame([("SO1", 1, 1), ("SO1", 1, 1), ("SO2", None, 1), ("SO3", 2, 9), ("SO4", 2, None)],
                                 "order_number string, product_key long, customer_key long")
    customers = spark.createDataFrame([(1,)], "customer_key long")
    products = spark.createDataFrame([(1,), (2,)], "product_key long")
    bad = sorted(r.order_number for r in checks.star_integrity_violations(fact, customers, products).collect())
    assert bad == ["SO2", "SO3", "SO4"]
    grain = [(r.order_number, r.product_key, r.row_count) for r in checks.fact_grain_violations(fact).collect()]
    assert grain == [("SO1", 1, 2)]
