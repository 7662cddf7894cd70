"""Declared schemas of the sales warehouse, layer by layer.

Source extracts are read with these schemas instead of inferring types, so a
load never needs an extra pass over the data and a changed extract fails
loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six raw extracts, in load order, as (table name, DDL schema).
SOURCE_SCHEMAS = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt date, prd_end_dt date"),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt bigint, "
        "sls_ship_dt bigint, sls_due_dt bigint, sls_sales bigint, sls_quantity bigint, "
        "sls_price bigint"),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)

#: The receipt log of the order lines; it is analysed, not loaded into bronze.
ARRIVALS_SCHEMA = "sls_ord_num string, sls_prd_key string, sls_order_dt bigint, arr_dt date"

# Silver tables: typed, cleaned columns (the audit column is added on write).
SILVER_SCHEMAS = {
    "crm_cust_info": SOURCE_SCHEMAS["crm_cust_info"],
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, "
        "prd_line string, prd_start_dt date, prd_end_dt date"),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity bigint, "
        "sls_price bigint"),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance boolean",
}

GOLD_SCHEMAS = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birth_date date, create_date date"),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance boolean, "
        "product_cost bigint, product_line string, start_date date"),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount bigint, quantity bigint, price bigint"),
}

#: Bronze audit column: the run's load time.
LOAD_TIME_COLUMN = "dwh_load_date"
#: Silver audit column: the run's creation time.
CREATE_TIME_COLUMN = "dwh_create_date"


def struct_of(ddl: str) -> T.StructType:
    """``StructType`` of a DDL column list."""
    return T._parse_datatype_string(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list, without needing a Spark session."""
    return [part.split()[0] for part in ddl.split(",") if part.strip()]
