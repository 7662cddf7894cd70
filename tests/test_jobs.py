"""Single checks against their reference SQL, run in DuckDB on the same files."""

import os

import pytest

from goldleaf import jobs
from goldleaf.plans import sql
from oracle import diff, duckdb_rows

CHECKS = ["duplicate_customer_ids", "duplicate_product_ids", "duplicate_erp_customer_ids", "untrimmed_values",
          "domain_profile", "invalid_product_costs", "inverted_product_intervals", "misordered_sales_dates",
          "invalid_order_dates", "missing_order_dates", "out_of_range_birth_dates", "uncategorized_products",
          "product_key_split_preview", "silver_categories", "product_end_date_preview"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference_sql(spark, data_dir, folder, name):
    source_dir = os.path.join(data_dir, folder)
    found = getattr(jobs, name)(spark, source_dir)
    columns = [c for c in found.columns if c != "dwh_create_date"]
    statement = sql.product_end_date_statement(jobs.PREVIEW_PRODUCT_KEYS) if name == "product_end_date_preview" \
        else sql.statement(name)
    expected_columns, expected = duckdb_rows(source_dir, statement)
    assert columns == expected_columns
    difference = diff(found.select(*columns).collect(), expected)
    assert not difference, difference


def test_product_end_date_preview_shows_chosen_keys(spark, sf001):
    assert {r.prd_key for r in jobs.product_end_date_preview(spark, sf001).collect()} == set(jobs.PREVIEW_PRODUCT_KEYS)
    assert jobs.product_end_date_preview(spark, sf001, []).count() == 0
