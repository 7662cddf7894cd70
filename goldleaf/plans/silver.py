"""Silver layer: typed, cleaned and conformed tables built from bronze.

Each builder is a pure function from DataFrames to a DataFrame: it does no
I/O, so the same code serves the batch refresh, the streaming loads and the
quality previews.  Builders accept bronze tables with or without their
``dwh_load_date`` column; only the declared columns are carried.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import (
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    decode_codes,
    derived_amount,
    derived_price,
    fill_null_default,
    normalize_country,
    normalize_synonyms,
    null_after,
    parse_int_date,
    product_number,
    strip_prefix,
    strip_separator,
    trim_spaces,
    yes_no_boolean,
)
from goldleaf.operators.relational import drop_null_keys
from goldleaf.operators.windows import keep_latest, next_start_minus_one
from goldleaf.plans.schemas import CREATE_TIME_COLUMN
from goldleaf.sources.warehouse import timestamp_literal

#: Prefix some ERP demographic ids carry in front of the CRM customer number.
ERP_ID_PREFIX = "NAS"
#: Separator the ERP location ids carry inside the CRM customer number.
ERP_ID_SEPARATOR = "-"


def _stamp(df: DataFrame, created_at: _dt.datetime | None) -> DataFrame:
    if created_at is False:
        return df
    return df.withColumn(CREATE_TIME_COLUMN, timestamp_literal(created_at, ntz=True))


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender codes (row-local rules)."""
    return df.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key").cast("string").alias("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("cst_create_date"),
    )


def silver_customers(raw: DataFrame, created_at=None) -> DataFrame:
    """One row per customer id: the newest record, names trimmed, codes decoded.

    Rows without ``cst_id`` are dropped first.  The newest record is the one
    with the latest ``cst_create_date``; a NULL date loses to any date.
    """
    cols = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
            "cst_gndr", "cst_create_date"]
    latest = keep_latest(drop_null_keys(raw.select(*cols), ["cst_id"]), ["cst_id"], "cst_create_date")
    return _stamp(clean_customer_columns(latest), created_at)


def clean_product_columns(df: DataFrame, end_col=None) -> DataFrame:
    """Split the raw key, fill the cost and decode the line of product rows."""
    end = end_col if end_col is not None else F.col("prd_end_dt")
    return df.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        fill_null_default(F.col("prd_cost").cast("bigint"), 0).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        end.cast("date").alias("prd_end_dt"),
    )


def silver_products(raw: DataFrame, created_at=None) -> DataFrame:
    """All product versions, with split key, filled cost, decoded line.

    Each version's end date is rebuilt as the day before the next version's
    start, among rows sharing the raw (unsplit) key, ordered by start date and
    then id.  The source end date is discarded.
    """
    end = next_start_minus_one(["prd_key"], "prd_start_dt", tiebreak=["prd_id"])
    return _stamp(clean_product_columns(raw, end), created_at)


def clean_sales(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the three integer dates and repair amount and price; no row dropped.

    Amount and price are both repaired from the raw values, in one projection.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.select(
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        derived_amount(s, q, p).cast("bigint").alias("sls_sales"),
        q.cast("bigint").alias("sls_quantity"),
        derived_price(s, q, p).cast("bigint").alias("sls_price"),
    )


def silver_sales(raw: DataFrame, created_at=None, strict: bool = True) -> DataFrame:
    """Cleaned order lines (see ``clean_sales``), stamped with the creation time."""
    return _stamp(clean_sales(raw, strict), created_at)


def conformed_demographic_id(c="cid"):
    """ERP demographic id as a CRM customer number: one leading prefix removed."""
    return strip_prefix(c, ERP_ID_PREFIX)


def conformed_location_id(c="cid"):
    """ERP location id as a CRM customer number: every separator removed."""
    return strip_separator(c, ERP_ID_SEPARATOR)


def silver_demographics(raw: DataFrame, as_of: _dt.date, created_at=None) -> DataFrame:
    """Conformed id, future birth dates cleared, gender spellings normalized.

    Every source row is kept; there is no deduplication.
    """
    out = raw.select(
        conformed_demographic_id("cid").alias("cid"),
        null_after(F.col("bdate").cast("date"), as_of).alias("bdate"),
        normalize_synonyms("gen", GENDER_SYNONYMS).alias("gen"),
    )
    return _stamp(out, created_at)


def silver_locations(raw: DataFrame, created_at=None) -> DataFrame:
    """Id without separators, country codes mapped to names; every row kept."""
    out = raw.select(
        conformed_location_id("cid").alias("cid"),
        normalize_country("cntry").alias("cntry"),
    )
    return _stamp(out, created_at)


def silver_categories(raw: DataFrame, created_at=None) -> DataFrame:
    """Typed copy of the category table; the Yes/No flag becomes a boolean."""
    out = raw.select(
        F.col("id"), F.col("cat"), F.col("subcat"),
        yes_no_boolean("maintenance").alias("maintenance"),
    )
    return _stamp(out, created_at)


def build_silver(bronze: dict[str, DataFrame], as_of: _dt.date, created_at=None) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze (or source) tables, in load order."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], created_at),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], created_at),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], created_at),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, created_at),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], created_at),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], created_at),
    }
