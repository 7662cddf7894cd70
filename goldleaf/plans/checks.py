"""Data-quality suites of the sales warehouse.

Each check is a function of DataFrames returning the offending rows, so it
can be inspected on its own.  ``bronze_report``, ``silver_report`` and
``gold_report`` count a layer's violations: row-level rules of one table are
counted together in a single aggregate, and the checks that need a join, a
grouping or a distinct are counted from their result rows.
The bronze checks run on the landed source tables; the checks that need a
parent (known products, customers) take it from the silver tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import category_id, normalize_country, parse_int_date
from goldleaf.operators import quality as Q
from goldleaf.plans.reports import fact_lines
from goldleaf.plans.silver import conformed_demographic_id, conformed_location_id

SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]

#: Birth dates before this day are implausible.
OLDEST_BIRTH_DATE = _dt.date(1924, 1, 1)

#: Text columns expected to carry no leading or trailing spaces.
TRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_gndr"],
    "crm_prd_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_px_cat_g1v2": ["cat", "subcat"],
}

#: Coded columns whose raw spellings are profiled.
PROFILED_COLUMNS = {
    "crm_cust_info": ["cst_gndr", "cst_marital_status"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_px_cat_g1v2": ["cat", "subcat"],
}


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    return Q.check_primary_key(customers, "cst_id")


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    return Q.check_primary_key(products, "prd_id")


def duplicate_erp_customer_ids(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Conformed ERP ids held by more than one row of their table."""
    parts = []
    for name, df, conform in (("erp_cust_az12", demographics, conformed_demographic_id),
                              ("erp_loc_a101", locations, conformed_location_id)):
        ids = df.select(conform("cid").alias("cid"))
        parts.append(Q.check_unique_key(ids, "cid", "row_count")
                     .select(F.lit(name).alias("source_table"), "cid", "row_count"))
    return parts[0].unionByName(parts[1])


def untrimmed_values(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.check_whitespace({t: (tables[t], cols) for t, cols in TRIMMED_COLUMNS.items()})


def domain_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.profile_domain({t: (tables[t], cols) for t, cols in PROFILED_COLUMNS.items()})


def invalid_product_costs(products: DataFrame) -> DataFrame:
    return Q.check_non_negative(products, "prd_cost", ["prd_id", "prd_cost"])


def inverted_product_intervals(products: DataFrame) -> DataFrame:
    return Q.check_date_range(products, "prd_start_dt", "prd_end_dt",
                              ["prd_id", "prd_start_dt", "prd_end_dt"])


def misordered_sales_dates(sales: DataFrame) -> DataFrame:
    return Q.check_date_order(sales.select(*SALES_COLUMNS), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def invalid_order_dates(sales: DataFrame) -> DataFrame:
    return Q.check_int_date(sales, "sls_order_dt")


def missing_order_dates(raw_sales: DataFrame, strict: bool = True) -> DataFrame:
    """Cleaned lines left without an order date, beside the raw value they came from."""
    rows = raw_sales.select(
        "sls_ord_num", "sls_prd_key", F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", strict).alias("_parsed"),
        F.col("sls_order_dt").alias("raw_order_dt"))
    return Q.check_not_null(rows, "_parsed", ["sls_ord_num", "sls_prd_key", "sls_cust_id", "raw_order_dt"])


def out_of_range_birth_dates(demographics: DataFrame, as_of: _dt.date, lower=OLDEST_BIRTH_DATE) -> DataFrame:
    return Q.check_date_bounds(demographics, "bdate", lower, as_of)


def unknown_product_sales(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Order lines whose product number is not a product number of any version."""
    return Q.check_foreign_key(sales.select(*SALES_COLUMNS), "sls_prd_key", silver_products, "prd_key")


def unknown_customer_sales(sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Order lines whose customer id is not a cleaned CRM customer id."""
    return Q.check_foreign_key(sales.select(*SALES_COLUMNS), "sls_cust_id", silver_customers, "cst_id")


def unmatched_erp_customers(demographics: DataFrame, locations: DataFrame,
                            silver_customers: DataFrame) -> DataFrame:
    """ERP rows whose conformed id matches no cleaned CRM customer number."""
    parts = []
    for name, df, conform in (("erp_cust_az12", demographics, conformed_demographic_id),
                              ("erp_loc_a101", locations, conformed_location_id)):
        child = df.select(F.lit(name).alias("source_table"), F.col("cid").alias("raw_cid"))
        parts.append(Q.check_normalized_key(child, conform("raw_cid"), silver_customers, "cst_key", "cid"))
    return parts[0].unionByName(parts[1])


def inconsistent_sales_measures(sales: DataFrame) -> DataFrame:
    return Q.check_measure_consistency(sales, "sls_sales", "sls_quantity", "sls_price")


def uncategorized_products(products: DataFrame, categories: DataFrame, split: bool = True) -> DataFrame:
    """Product rows whose category id is not in the category table.

    With ``split`` the category id is derived from the raw key (bronze);
    otherwise the stored ``cat_id`` is used (silver).
    """
    if split:
        child = products.select("prd_id", "prd_key", category_id("prd_key").alias("cat_id"))
    else:
        child = products.select("prd_id", "prd_key", "cat_id")
    return Q.check_foreign_key(child, "cat_id", categories, "id")


def duplicate_surrogate_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    parts = []
    for name, df, key in (("dim_customers", customers, "customer_key"),
                          ("dim_products", products, "product_key")):
        parts.append(Q.check_unique_key(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "duplicate_count"))
    return parts[0].unionByName(parts[1])


def star_integrity_violations(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    return Q.check_star_integrity(fact, [("customer_key", customers, "customer_key"),
                                         ("product_key", products, "product_key")])


def fact_grain_violations(fact: DataFrame) -> DataFrame:
    """(order number, product key) pairs held by more than one fact row."""
    from goldleaf.operators.relational import group_count_having
    return group_count_having(fact.select("order_number", "product_key"),
                              ["order_number", "product_key"], 2)


def product_key_split_preview(products: DataFrame) -> DataFrame:
    return Q.preview_key_split(products, "prd_key", ["prd_id"],
                               ["prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"])


def product_end_date_preview(products: DataFrame, keys) -> DataFrame:
    return Q.preview_end_date(products, "prd_key", "prd_start_dt", keys, ["prd_id"],
                              ["prd_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt"],
                              "prd_end_dt_derived")


def normalized_country_preview(locations: DataFrame) -> DataFrame:
    return Q.preview_normalized_domain(locations, normalize_country("cntry"), "cntry")


def _row_rules(tables: dict[str, DataFrame], layer: str) -> dict[str, tuple[DataFrame, dict]]:
    """Row-level rules of a layer as count expressions, grouped by table."""
    date_rule = ("invalid_order_dates", F.count_if(Q.invalid_int_date("sls_order_dt"))) if layer == "bronze" \
        else ("missing_order_dates", F.count_if(F.col("sls_order_dt").isNull()))
    rules = {t: (tables[t], {}) for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_px_cat_g1v2")}
    for t, cols in TRIMMED_COLUMNS.items():
        total = None
        for c in cols:
            term = F.count_if(Q.untrimmed(c))
            total = term if total is None else total + term
        rules[t][1]["untrimmed_values"] = total
    cost = F.col("prd_cost")
    rules["crm_prd_info"][1]["invalid_product_costs"] = F.count_if(cost.isNull() | (cost < 0))
    rules["crm_prd_info"][1]["inverted_product_intervals"] = F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt"))
    rules["crm_sales_details"][1][date_rule[0]] = date_rule[1]
    rules["crm_sales_details"][1]["misordered_sales_dates"] = F.count_if(
        Q.misordered("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]))
    return rules


def bronze_report(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """Violation counts of the bronze suite, scanning each table once for its row rules."""
    sales = bronze["crm_sales_details"]
    set_checks = {
        "duplicate_customer_ids": duplicate_customer_ids(bronze["crm_cust_info"]),
        "duplicate_product_ids": duplicate_product_ids(bronze["crm_prd_info"]),
        "duplicate_erp_customer_ids": duplicate_erp_customer_ids(bronze["erp_cust_az12"], bronze["erp_loc_a101"]),
        "unknown_product_sales": unknown_product_sales(sales, silver["crm_prd_info"]),
        "unknown_customer_sales": unknown_customer_sales(sales, silver["crm_cust_info"]),
        "inconsistent_sales_measures": inconsistent_sales_measures(sales),
        "unmatched_erp_customers": unmatched_erp_customers(bronze["erp_cust_az12"], bronze["erp_loc_a101"],
                                                           silver["crm_cust_info"]),
        "out_of_range_birth_dates": out_of_range_birth_dates(bronze["erp_cust_az12"], as_of),
        "uncategorized_products": uncategorized_products(bronze["crm_prd_info"], bronze["erp_px_cat_g1v2"]),
    }
    return Q.count_violations("bronze", _row_rules(bronze, "bronze"), set_checks, BRONZE_CHECKS)


def silver_report(silver: dict[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """Violation counts of the silver suite on cleaned values and types."""
    sales = silver["crm_sales_details"]
    set_checks = {
        "duplicate_customer_ids": duplicate_customer_ids(silver["crm_cust_info"]),
        "duplicate_product_ids": duplicate_product_ids(silver["crm_prd_info"]),
        "duplicate_erp_customer_ids": duplicate_erp_customer_ids(silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "unknown_product_sales": unknown_product_sales(sales, silver["crm_prd_info"]),
        "unknown_customer_sales": unknown_customer_sales(sales, silver["crm_cust_info"]),
        "inconsistent_sales_measures": inconsistent_sales_measures(sales),
        "unmatched_erp_customers": unmatched_erp_customers(silver["erp_cust_az12"], silver["erp_loc_a101"],
                                                           silver["crm_cust_info"]),
        "out_of_range_birth_dates": out_of_range_birth_dates(silver["erp_cust_az12"], as_of, lower=None),
        "uncategorized_products": uncategorized_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"],
                                                         split=False),
    }
    return Q.count_violations("silver", _row_rules(silver, "silver"), set_checks, SILVER_CHECKS)


def gold_report(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Surrogate-key uniqueness of both dimensions and the fact's integrity."""
    broken = star_integrity_violations(fact, customers, products)
    set_checks = {
        "customer_key_unique": Q.check_unique_key(customers, "customer_key"),
        "product_key_unique": Q.check_unique_key(products, "product_key"),
    }
    integrity = {"fact_dimension_integrity": F.coalesce(fact_lines(fact), F.lit(0))}
    return Q.count_violations("gold", {"fact_sales": (broken, integrity)}, set_checks,
                              [*set_checks, *integrity])


#: Checks of the bronze and silver reports, in report order.
BRONZE_CHECKS = ["duplicate_customer_ids", "duplicate_product_ids", "duplicate_erp_customer_ids",
                 "untrimmed_values", "invalid_product_costs", "inverted_product_intervals",
                 "unknown_product_sales", "unknown_customer_sales", "invalid_order_dates",
                 "misordered_sales_dates", "inconsistent_sales_measures", "unmatched_erp_customers",
                 "out_of_range_birth_dates", "uncategorized_products"]
SILVER_CHECKS = [("missing_order_dates" if c == "invalid_order_dates" else c) for c in BRONZE_CHECKS]
