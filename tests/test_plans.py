"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from goldleaf import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_columns(plan, table):
    cols = []
    for m in re.finditer(r"FileScan parquet \[([^\]]*)\][^\n]*?" + table + r"\.parquet", plan):
        cols.append({c.split("#")[0] for c in m.group(1).split(",") if c})
    return cols


@pytest.mark.parametrize("name", ["sales_by_country", "quality_report_bronze", "quality_report_silver",
                                  "fact_sales", "dim_customers", "approx_column_profile",
                                  "top_customers_by_country", "unknown_customer_sales"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(jobs.sales_by_country(spark, sf001))
    for cols in _scan_columns(plan, "crm_sales_details"):
        assert cols <= {"sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price"}, cols
    plan = _plan(jobs.monthly_sales_trend(spark, sf001))
    for cols in _scan_columns(plan, "crm_sales_details"):
        assert "sls_ship_dt" not in cols and "sls_ord_num" not in cols
    plan = _plan(jobs.invalid_order_dates(spark, sf001))
    assert _scan_columns(plan, "crm_sales_details") == [{"sls_order_dt"}]


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.invalid_product_costs(spark, sf001))
    assert re.search(r"PushedFilters: \[Or\(IsNull\(prd_cost\),LessThan\(prd_cost,0\)\)\]", plan)


def test_small_dimensions_are_broadcast_and_the_fact_is_not_shuffled_for_them(spark, sf001):
    plan = _plan(jobs.fact_sales(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_top_k_is_cut_per_task_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_customers_by_country(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_newest_record_per_customer_is_combined_map_side(spark, sf001):
    plan = _plan(jobs.silver_customers(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_customer_reports_aggregate_before_the_dimension_join(spark, sf001):
    plan = _plan(jobs.sales_by_country(spark, sf001))
    join = re.search(r"Join \[customer_key#\d+L?\], \[_ck#\d+L?\], Inner", plan)
    assert "HashAggregate(keys=[customer_key" in plan[join.end():]


def test_no_single_partition_exchange_over_order_lines(spark, sf001):
    for name in ("fact_sales", "order_totals", "customer_sales_totals", "sales_by_country"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for m in re.finditer(r"Exchange SinglePartition", plan):
            tail = plan[m.end():m.end() + 400]
            assert "crm_sales_details" not in tail.split("Exchange")[0], name
