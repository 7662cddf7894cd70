"""The quality reports of bronze and silver, and single checks, over literal rows with one fault of each kind."""

import datetime as dt

import pytest

from goldleaf.plans import checks
from goldleaf.plans.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS, SOURCE_SCHEMAS

D = dt.date
AS_OF = D(2026, 1, 1)

BRONZE = {
    "crm_cust_info": [
        (1, "CU1", "Ann", "Lee", "S", "F", D(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "M", "F", D(2021, 1, 1)),            # duplicate_customer_ids
        (2, "CU2", " Bo", "Ray", "S", "M", D(2020, 1, 1)),            # untrimmed_values
    ],
    "crm_prd_info": [
        (10, "AA-BB-P1", "One", 5, "M", D(2019, 1, 1), None),
        (10, "AA-BB-P2", "Two", 6, "M", D(2019, 1, 1), None),         # duplicate_product_ids
        (11, "AA-BB-P3", "Three", -1, "M", D(2019, 1, 1), None),      # invalid_product_costs
        (12, "AA-BB-P4", "Four", 7, "M", D(2019, 1, 1), D(2018, 1, 1)),  # inverted_product_intervals
        (13, "ZZ-ZZ-P5", "Five", 8, "M", D(2019, 1, 1), None),        # uncategorized_products
    ],
    "crm_sales_details": [
        ("SO1", "P1", 1, 20200115, 20200120, 20200125, 100, 2, 50),
        ("SO2", "P9", 1, 20200115, 20200120, 20200125, 100, 2, 50),   # unknown_product_sales
        ("SO3", "P1", 7, 20200115, 20200120, 20200125, 100, 2, 50),   # unknown_customer_sales
        ("SO4", "P1", 1, 0, 20200120, 20200125, 100, 2, 50),          # invalid_order_dates
        ("SO5", "P1", 1, 20200122, 20200120, 20200125, 100, 2, 50),   # misordered_sales_dates
        ("SO6", "P1", 1, 20200115, 20200120, 20200125, 99, 2, 50),    # inconsistent_sales_measures
    ],
    "erp_cust_az12": [
        ("CU1", D(1990, 1, 1), "F"), ("NASCU1", D(1990, 1, 1), "F"),  # duplicate_erp_customer_ids
        ("CU2", D(2999, 1, 1), "M"),                                  # out_of_range_birth_dates
        ("CU8", D(1990, 1, 1), "M"),                                  # unmatched_erp_customers
    ],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2", "USA")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}


def day(number):
    return dt.datetime.strptime(str(number), "%Y%m%d").date() if number else None


#: The same faults in silver's columns and types; a missing date takes the place of the invalid one.
SILVER = BRONZE | {
    "crm_prd_info": [(i, key[:5].replace("-", "_"), key[6:], *rest) for i, key, *rest in BRONZE["crm_prd_info"]],
    "crm_sales_details": [(*row[:3], *map(day, row[3:6]), *row[6:]) for row in BRONZE["crm_sales_details"]],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", True)],
}


@pytest.fixture
def silver(spark):
    return {name: spark.createDataFrame(rows, SILVER_SCHEMAS[name]) for name, rows in SILVER.items()}


@pytest.fixture
def bronze(spark):
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in BRONZE.items()}


def test_each_bronze_check_counts_its_fault(bronze, silver):
    found = checks.bronze_report(bronze, silver, AS_OF).collect()
    assert [tuple(r) for r in found] == [("bronze", name, 1) for name in checks.BRONZE_CHECKS]


def test_each_silver_check_counts_its_fault(silver):
    found = checks.silver_report(silver, AS_OF).collect()
    assert [tuple(r) for r in found] == [("silver", name, 1) for name in checks.SILVER_CHECKS]


def test_single_checks_list_the_offending_rows(spark, bronze, silver):
    unknown = checks.unknown_product_sales(bronze["crm_sales_details"], silver["crm_prd_info"]).collect()
    assert [tuple(r) for r in unknown] == [BRONZE["crm_sales_details"][1]]
    assert [r[0] for r in checks.normalized_country_preview(bronze["erp_loc_a101"]).collect()] == ["Germany", "United States"]
    customer = lambda key: (key, key, *[None] * 8)
    product = lambda key: (key, key, *[None] * 9)
    found = checks.duplicate_surrogate_keys(
        spark.createDataFrame([customer(1), customer(2), customer(2)], GOLD_SCHEMAS["dim_customers"]),
        spark.createDataFrame([product(1), product(1), product(1), product(3)], GOLD_SCHEMAS["dim_products"])).collect()
    assert sorted(map(tuple, found)) == [("dim_customers", 2, 2), ("dim_products", 1, 3)]


def test_previews_and_profile(bronze):
    keys = {r.prd_id: (r.cat_id, r.prd_key) for r in checks.product_key_split_preview(bronze["crm_prd_info"]).collect()}
    assert keys[13] == ("ZZ_ZZ", "P5") and keys[12] == ("AA_BB", "P4")
    ends = checks.product_end_date_preview(bronze["crm_prd_info"], ["AA-BB-P4"]).collect()
    assert [(r.prd_id, r.prd_end_dt, r.prd_end_dt_derived) for r in ends] == [(12, D(2018, 1, 1), None)]
    profile = {tuple(r) for r in checks.domain_profile(bronze).collect()}
    assert ("erp_cust_az12", "gen", "F") in {row[:3] for row in profile}
