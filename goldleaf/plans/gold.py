"""Gold layer: the sales star schema.

* ``dim_customers`` - CRM customers enriched with ERP demographics and
  location, numbered by a dense surrogate key in customer-id order.
* ``dim_products``  - the current version of every product with its
  category, numbered in start-date order.
* ``fact_sales``    - every cleaned order line with both surrogate keys.

Builders are pure DataFrame functions.  The fact looks keys up in whatever
dimension DataFrames it is given; the refresh job passes the stored gold
dimensions so fact keys always match the written dimension rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import master_fallback
from goldleaf.operators.joins import broadcast_if_small, enrich_left, lookup_join
from goldleaf.operators.relational import current_versions
from goldleaf.operators.windows import surrogate_key

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "gender", "birth_date", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "product_cost", "product_line",
                       "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension without its surrogate key: one row per customer and matching ERP rows.

    Customers are left-joined to demographics and locations on the customer
    number; a miss gives NULLs and a repeated ERP id multiplies rows.  Both
    joins use the same key, so the customer side is shuffled once.  Gender
    comes from the CRM unless it is unknown, then from the ERP.
    """
    ci = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                          "cst_marital_status", "cst_gndr", "cst_create_date")
    ca = demographics.select(F.col("cid").alias("_ca_cid"), F.col("bdate").alias("_ca_bdate"),
                             F.col("gen").alias("_ca_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry").alias("_loc_cntry"))
    merged = enrich_left(ci, [(ca, ci["cst_key"] == ca["_ca_cid"]), (loc, ci["cst_key"] == loc["_loc_cid"])])
    return merged.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_loc_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        master_fallback("cst_gndr", "_ca_gen").alias("gender"),
        F.col("_ca_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: ``customer_rows`` numbered by customer id.

    Ties are broken by the other columns, so reruns number identically.
    """
    order = ["customer_id", "country", "gender", "birth_date", "customer_number", "first_name",
             "last_name", "marital_status", "create_date"]
    rows = customer_rows(customers, demographics, locations)
    return surrogate_key(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension without its surrogate key: current versions (derived end date NULL) with category.

    The category table is broadcast after its size is checked.
    """
    pn = current_versions(products, "prd_end_dt")
    pc = categories.select(F.col("id").alias("_pc_id"), F.col("cat").alias("category"),
                           F.col("subcat").alias("subcategory"), F.col("maintenance"))
    joined = pn.join(broadcast_if_small(pc), pn["cat_id"] == pc["_pc_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category", "subcategory", "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: ``product_rows`` numbered by start date, product number and product id."""
    order = ["start_date", "product_number", "product_id"]
    return surrogate_key(product_rows(products, categories), order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               hot_key_rows: int | None = None) -> DataFrame:
    """Sales fact: every cleaned order line with product and customer keys.

    Lines are left-joined to the dimensions, so a miss keeps the line with a
    NULL key and a natural key held by several dimension rows multiplies it.
    The product dimension is broadcast when its size is proven small; the
    customer dimension grows with the business, so customers holding a large
    share of the lines are salted across tasks (see ``lookup_join``).
    """
    sd = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                      "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    pr = products.select(F.col("product_number").alias("_pr_number"), "product_key")
    cu = customers.select(F.col("customer_id").alias("_cu_id"), "customer_key")
    with_product = lookup_join(sd, pr, "sls_prd_key", "_pr_number", "left", rows_per_task=hot_key_rows)
    with_customer = lookup_join(with_product, cu, "sls_cust_id", "_cu_id", "left",
                                rows_per_task=hot_key_rows, key_source=sd)
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


MEASURES = ["sales_amount", "quantity", "fact_lines"]


def _count_copies(totals: DataFrame, dim: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Multiply the measures by the dimension rows that share a natural key.

    Few natural keys repeat, so the table of copies is small.
    """
    copies = (dim.where(F.col(natural_key).isNotNull()).groupBy(F.col(natural_key).alias(key))
              .agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1"))
    joined = totals.join(copies, key, "left")
    return joined.withColumns({m: F.col(m) * F.coalesce("_copies", F.lit(1)) for m in MEASURES}).drop("_copies")


def summed_sales(sales: DataFrame, by: list[Column], products: DataFrame | None = None,
                 customers: DataFrame | None = None) -> DataFrame:
    """Fact measures per customer id and the ``by`` columns, for reports.

    Lines are summed before they meet the customer dimension, so an account
    that holds a large share of all lines is a few rows by then, and no line
    needs a surrogate key.  ``customer_key`` is the customer id.  A fact has
    a row for each dimension row that shares a line's natural key: pass the
    dimensions that the report does not join itself, so they count as often.
    ``fact_lines`` says how many fact rows a row stands for.
    """
    lines = sales.select(
        F.col("sls_cust_id").alias("customer_key"), F.col("sls_prd_key").alias("product_key"),
        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
        F.lit(1).cast("long").alias("fact_lines"))
    if products is not None:
        lines = _count_copies(lines, products, "product_key", "product_number")
    totals = lines.groupBy("customer_key", *by).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return totals if customers is None else _count_copies(totals, customers, "customer_key", "customer_id")


def with_surrogate_keys(totals: DataFrame, products: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """``summed_sales`` by product number, with the dimensions' keys in place of natural ones."""
    keys = products.select(F.col("product_number").alias("_number"), F.col("product_key").alias("_key"))
    keyed = lookup_join(totals, keys, "product_key", "_number").withColumn("product_key", F.col("_key")).drop("_number", "_key")
    if customers is None:
        return keyed
    keys = customers.select(F.col("customer_id").alias("_id"), F.col("customer_key").alias("_key"))
    return lookup_join(keyed, keys, "customer_key", "_id").withColumn("customer_key", F.col("_key")).drop("_id", "_key")


def build_gold_dimensions(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both dimensions from the six silver tables."""
    return {
        "dim_customers": dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                       silver["erp_loc_a101"]),
        "dim_products": dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
    }
