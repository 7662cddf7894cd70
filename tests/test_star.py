"""The star schema and its reports on a small made-up shop, row by row."""

import datetime as dt
from collections import Counter

import pytest
import star_rows
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.plans import gold, reports

D = dt.date


@pytest.fixture
def shop(spark, scratch):
    return star_rows.write(spark, f"{scratch}/extracts")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customer_dimension(spark, shop):
    assert rows(jobs.dim_customers(spark, shop)) == [
        (1, 1, "CU1", "Anna", "Lee", "Germany", "Married", "Female", D(1990, 5, 1), D(2021, 1, 1)),
        (2, 2, "CU2", "Bo", "Ray", "United States", "n/a", "Male", None, D(2020, 1, 1)),
        (3, 2, "CU2", "Bo", "Ray", "United States", "n/a", "Male", None, D(2020, 1, 1)),
        (4, 3, "CU3", "Cy", "Fox", None, "Married", "n/a", None, None)]


def test_product_dimension(spark, shop):
    assert rows(jobs.dim_products(spark, shop)) == [
        (1, 12, "P2", "Two", "AA_CC", "Parts", "Bolt", False, 0, "Road", D(2018, 1, 1)),
        (2, 11, "P1", "New", "AA_BB", "Bikes", "Road", True, 6, "Mountain", D(2020, 1, 1)),
        (3, 13, "P2", "Too", "XX_YY", None, None, None, 7, "n/a", D(2021, 1, 1))]


def test_fact(spark, shop):
    found = jobs.fact_sales(spark, shop).select("order_number", "product_key", "customer_key", "order_date", "sales_amount")
    assert Counter(rows(found)) == Counter([
        ("SO1", 2, 1, D(2020, 1, 15), 100), ("SO1", 1, 1, D(2020, 1, 15), 7), ("SO1", 3, 1, D(2020, 1, 15), 7),
        ("SO2", 2, 2, D(2020, 2, 10), 30), ("SO2", 2, 3, D(2020, 2, 10), 30), ("SO3", 2, None, None, 5),
        ("SO4", None, 4, D(2020, 2, 12), 4), ("SO5", 2, None, D(2020, 2, 13), 9)])


def test_reports(spark, shop):
    assert rows(jobs.sales_by_country(spark, shop)) == [("Germany", 114), ("United States", 60), (None, 4)]
    assert rows(jobs.revenue_by_category(spark, shop)) == [("Bikes", 174), ("Parts", 7), (None, 7)]
    assert rows(jobs.monthly_sales_trend(spark, shop)) == [(D(2020, 1, 1), 114), (D(2020, 2, 1), 73), (None, 5)]
    assert [r[1:] for r in rows(jobs.quality_report_gold(spark, shop))] == [
        ("customer_key_unique", 0), ("product_key_unique", 0), ("fact_dimension_integrity", 3)]


def test_analyses(spark, shop):
    assert Counter(rows(jobs.margin_at_historical_cost(spark, shop))) == Counter([
        ("Bikes", 3, 139, 36, 103), ("Parts", 1, 7, 0, 7)])
    assert Counter(rows(jobs.customer_cohort_retention(spark, shop))) == Counter([
        (D(2020, 1, 1), 0, 1, 1, 114), (D(2020, 2, 1), 0, 2, 2, 64)])
    assert rows(jobs.products_bought_together(spark, shop)) == [("P1", "P2", 1, 4, 1, 1.25)]
    assert rows(jobs.shipping_performance_by_month(spark, shop)) == [
        (D(2020, 1, 1), 2, 1, 5.0), (D(2020, 2, 1), 3, 0, 4 / 3)]
    history = jobs.customer_dimension_history(spark, shop).where("customer_id = 1").select("first_name", "valid_from", "valid_to")
    assert Counter(rows(history)) == Counter([("Ann", D(2020, 1, 1), D(2020, 12, 31)), ("Anna", D(2021, 1, 1), None)])


def test_late_arrivals(spark, scratch):
    arrivals = [("S", "P", 20200101, D(2020, 1, 5)), ("S", "P", 20200110, D(2020, 1, 12)), ("S", "P", 20200102, D(2020, 2, 20)),
                ("S", "P", 20200103, D(2020, 1, 12)), ("S", "P", 20200230, D(2020, 3, 5)), ("S", "P", 20200120, None)]
    schema = "sls_ord_num string, sls_prd_key string, sls_order_dt long, arr_dt date"
    spark.createDataFrame(arrivals, schema).write.parquet(f"{scratch}/crm_sales_arrivals.parquet")
    assert Counter(rows(jobs.late_arriving_sales(spark, scratch))) == Counter([
        (D(2020, 1, 5), 1, 0, 0, None), (D(2020, 1, 12), 2, 0, 0, None), (D(2020, 2, 20), 1, 1, 1, 39)])


def test_jobs_follow_a_changed_extract(spark, shop):
    before = jobs.sales_by_country(spark, shop).collect()
    assert jobs.unknown_customer_sales(spark, shop).count() == 1
    star_rows.write(spark, shop, crm_cust_info=star_rows.ROWS["crm_cust_info"][2:])
    assert jobs.dim_customers(spark, shop).count() == 3
    assert jobs.silver_customers(spark, shop).count() == 2
    assert jobs.sales_by_country(spark, shop).collect() != before
    assert jobs.unknown_customer_sales(spark, shop).count() == 3


#: Reports of the fact and the named dimensions.
REPORTS = {
    "sales_by_country": "c", "revenue_by_category": "p", "monthly_sales_trend": "", "yearly_sales_trend": "",
    "sales_by_country_and_month": "c", "revenue_by_category_and_subcategory": "p", "sales_by_country_and_category": "cp",
    "sales_by_product_line": "p", "sales_by_gender_and_marital_status": "c", "customer_sales_totals": "c",
    "product_sales_totals": "p", "order_totals": "", "sales_by_category_and_month": "p",
    "top_customers_by_country": "c", "sales_by_customer_age_band": "c",
}


@pytest.fixture(scope="module")
def full_star(spark, sf001):
    return tuple(df.cache() for df in jobs._star(spark, sf001))


@pytest.mark.parametrize("name", REPORTS)
def test_summed_lines_give_the_same_report_as_the_full_fact(spark, sf001, full_star, name):
    fact, customers, products = full_star
    dimensions = [{"c": customers, "p": products}[d] for d in REPORTS[name]]
    assert rows(getattr(jobs, name)(spark, sf001)) == rows(getattr(reports, name)(fact, *dimensions))


def test_gold_reports_read_stored_tables_only(spark, shop):
    first = Counter(rows(jobs.gold_reporting_run(spark, shop)))
    assert first[("sales_by_country", "Germany", 114)] == 1
    star_rows.write(spark, shop, crm_sales_details=star_rows.ROWS["crm_sales_details"][:1])
    assert Counter(rows(jobs.stored_gold_reports(spark))) == first
    assert ("sales_by_country", "Germany", 100) in rows(jobs.gold_reporting_run(spark, shop))


def test_large_dimensions_are_salted_not_broadcast(spark, shop):
    names = ["fact_sales", "star_integrity_violations", "quality_report_gold", "revenue_by_category_and_subcategory"]
    expected = {name: Counter(rows(getattr(jobs, name)(spark, shop))) for name in names}
    settings = {"goldleaf.join.broadcastMaxBytes": "0", "goldleaf.join.hotKeyRows": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for name in names:
            salted = getattr(jobs, name)(spark, shop)
            if name in ("fact_sales", "star_integrity_violations"):
                assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
            assert Counter(rows(salted)) == expected[name], name
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_lines_are_summed_before_they_meet_customers(spark, sf001):
    sales = jobs._silver(spark, sf001, ["crm_sales_details"], created_at=False)["crm_sales_details"]
    totals = gold.summed_sales(sales, [])
    assert totals.count() == sales.select("sls_cust_id").distinct().count()
    assert totals.agg(F.sum("fact_lines")).first()[0] == sales.count()
