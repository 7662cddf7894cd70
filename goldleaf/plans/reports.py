"""Sales reports over the gold star schema.

Reports take the stored fact and dimensions, or sums of order lines that
carry ``fact_lines`` and natural keys (see ``goldleaf.plans.gold.summed_sales``).
Every report is one declarative plan: a join of the fact to the dimension
attributes it needs (only the key and attribute columns are read), a grouped
sum that Spark combines map-side before the shuffle, and a final sort on the
small aggregated result.  Inner joins drop facts whose key is NULL or
unmatched, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators.joins import broadcast_if_small
from goldleaf.operators.relational import order_by, period_start


def fact_lines(fact: DataFrame) -> Column:
    """The fact rows of a group; summed sales say how many each row stands for."""
    return F.sum("fact_lines") if "fact_lines" in fact.columns else F.count(F.lit(1))


def _per_customer(fact: DataFrame, customers: DataFrame, attrs: list[str],
                  extra_keys: list | None = None) -> DataFrame:
    """Fact measures summed per customer key, joined to customer attributes.

    The fact is first reduced to one row per (customer key, extra keys): a
    partial aggregate that Spark combines map-side, so a customer holding a
    large share of all lines never reaches the join as a hot key.  Only the
    reduced rows are joined (inner) to the dimension; adaptive execution picks
    the join from the measured sizes.
    """
    extra_keys = extra_keys or []
    reduced = (fact.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key", *extra_keys)
               .agg(F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_units"),
                    fact_lines(fact).alias("_lines")))
    dim = customers.select(F.col("customer_key").alias("_ck"), *attrs)
    return reduced.join(dim, reduced["customer_key"] == F.col("_ck"), "inner")


def _with_product(fact: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    dim = products.select(F.col("product_key").alias("_pk"), *cols)
    return fact.join(broadcast_if_small(dim), fact["product_key"] == F.col("_pk"), "inner")


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total sales per customer country, largest first (NULL totals last)."""
    joined = _per_customer(fact, customers, ["country"])
    agg = joined.groupBy("country").agg(F.sum("_sales").alias("total_sales"))
    return order_by(agg, [("total_sales", True), "country"])


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per product category, largest first; uncategorized is NULL."""
    joined = _with_product(fact.select("product_key", "sales_amount"), products, ["category"])
    agg = joined.groupBy("category").agg(F.sum("sales_amount").alias("total_revenue"))
    return order_by(agg, [("total_revenue", True), "category"])


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Total sales per order month, oldest first; NULL dates form a last group."""
    agg = (fact.select(period_start("order_date", "month").alias("month"), "sales_amount")
           .groupBy("month").agg(F.sum("sales_amount").alias("total_sales")))
    return order_by(agg, ["month"])


def yearly_sales_trend(fact: DataFrame) -> DataFrame:
    """Total sales and units per order year, oldest first, NULL year last."""
    agg = (fact.select(F.year("order_date").alias("order_year"), "sales_amount", "quantity")
           .groupBy("order_year")
           .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity")))
    return order_by(agg, ["order_year"])


def sales_by_country_and_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly sales per customer country, by country then month, NULLs last."""
    monthly = fact.withColumn("month", period_start("order_date", "month"))
    joined = _per_customer(monthly, customers, ["country"], ["month"])
    agg = joined.groupBy("country", "month").agg(F.sum("_sales").alias("total_sales"))
    return order_by(agg, ["country", "month"])


def revenue_by_category_and_subcategory(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and units per category and subcategory, largest first."""
    joined = _with_product(fact.select("product_key", "sales_amount", "quantity"), products,
                           ["category", "subcategory"])
    agg = joined.groupBy("category", "subcategory").agg(
        F.sum("sales_amount").alias("total_revenue"), F.sum("quantity").alias("total_quantity"))
    return order_by(agg, [("total_revenue", True), "category", "subcategory"])


def sales_by_country_and_category(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per customer country and product category, largest first."""
    by_product = _with_product(fact.select("customer_key", "product_key", "sales_amount", "quantity"),
                               products, ["category"])
    joined = _per_customer(by_product, customers, ["country"], ["category"])
    agg = joined.groupBy("country", "category").agg(F.sum("_sales").alias("total_sales"))
    return order_by(agg, [("total_sales", True), "country", "category"])


def sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and fact lines per product line, largest first."""
    joined = _with_product(fact, products, ["product_line"])
    agg = joined.groupBy("product_line").agg(
        F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        fact_lines(fact).alias("fact_lines"))
    return order_by(agg, [("total_sales", True), "product_line"])


def sales_by_gender_and_marital_status(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales and fact lines per customer gender and marital status."""
    joined = _per_customer(fact, customers, ["gender", "marital_status"])
    agg = joined.groupBy("gender", "marital_status").agg(
        F.sum("_sales").alias("total_sales"), F.sum("_lines").cast("bigint").alias("fact_lines"))
    return order_by(agg, ["gender", "marital_status"])


def customer_sales_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime fact lines and sales per customer id, largest buyer first.

    Facts are reduced per surrogate key before the join (see
    ``_per_customer``); the keys of one customer id are then folded together.
    """
    joined = _per_customer(fact, customers, ["customer_id", "customer_number"])
    agg = joined.groupBy("customer_id").agg(
        F.max("customer_number").alias("customer_number"),
        F.sum("_lines").cast("bigint").alias("fact_lines"), F.sum("_sales").alias("total_sales"))
    return order_by(agg, [("total_sales", True), "customer_id"])


def product_sales_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units and sales per current product, largest first, then product key."""
    per_key = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("sales_amount").alias("total_sales"))
    dim = products.select("product_key", "product_number", "category")
    joined = per_key.join(broadcast_if_small(dim), "product_key", "inner")
    out = joined.select("product_key", "product_number", "category", "total_quantity", "total_sales")
    return order_by(out, [("total_sales", True), "product_key"])


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, units and sales per order number (exact text), by order number."""
    agg = fact.groupBy("order_number").agg(
        fact_lines(fact).alias("order_lines"), F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"))
    return order_by(agg, ["order_number"])


def sales_by_category_and_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales and units per product category, by category then month."""
    joined = _with_product(fact.select("product_key", "order_date", "sales_amount", "quantity"), products,
                           ["category"])
    agg = (joined.select("category", period_start("order_date", "month").alias("month"), "sales_amount",
                         "quantity")
           .groupBy("category", "month")
           .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity")))
    return order_by(agg, ["category", "month"])


#: Customers listed per country by ``top_customers_by_country``.
TOP_CUSTOMERS = 10


def top_customers_by_country(fact: DataFrame, customers: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` largest buyers of each country, ranked 1..k by total sales.

    Facts are reduced per customer key before the join, then per (country,
    customer id).  The rank filter sits right on the ranking window, so Spark
    keeps at most ``k`` rows per country in every task before the shuffle: a
    country holding most customers never lands whole in one task.  Ties are
    broken by customer id; NULL totals rank last.
    """
    joined = _per_customer(fact, customers, ["country", "customer_id", "customer_number"])
    totals = joined.groupBy("country", "customer_id").agg(
        F.max("customer_number").alias("customer_number"), F.sum("_sales").alias("total_sales"))
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc_nulls_last(),
                                              F.col("customer_id").asc_nulls_last())
    ranked = totals.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= k)
    out = ranked.select("country", F.col("sales_rank").cast("int").alias("sales_rank"), "customer_id",
                        "customer_number", "total_sales")
    return order_by(out, ["country", "sales_rank"])


# Age bands of the customer-age report: (label, lowest age in years), ascending,
# each band running up to the next band's lowest age.
AGE_BANDS = [("under 25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65 and over", 65)]
#: Band of lines whose age is unknown (no birth or order date, or born after the order).
UNKNOWN_AGE = "unknown"


def age_in_years(birth, on) -> "F.Column":
    """Completed years between a birth date and a later date."""
    b, o = F.col(birth), F.col(on)
    before_birthday = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    return F.year(o) - F.year(b) - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))


def sales_by_customer_age_band(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, units and fact lines by the customer's age at the order date.

    Facts are reduced per (customer key, order date) before the dimension
    join, so a customer with many lines is one row per order day.  Lines
    without a birth or order date, or dated before the birth, count as
    ``unknown``; facts without a matching customer are left out.
    """
    reduced = (fact.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key", "order_date")
               .agg(F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_units"),
                    fact_lines(fact).alias("_lines")))
    dim = customers.select(F.col("customer_key").alias("_ck"), "birth_date")
    joined = reduced.join(dim, reduced["customer_key"] == F.col("_ck"), "inner")
    age = age_in_years("birth_date", "order_date")
    band = F.when(age.isNull() | (age < 0), F.lit(UNKNOWN_AGE))
    for label, low in reversed(AGE_BANDS):
        band = band.when(age >= low, F.lit(label))
    agg = (joined.withColumn("age_band", band)
           .groupBy("age_band")
           .agg(F.sum("_sales").alias("total_sales"), F.sum("_units").alias("total_quantity"),
                F.sum("_lines").cast("bigint").alias("fact_lines")))
    order = [label for label, _ in AGE_BANDS] + [UNKNOWN_AGE]
    position = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("age_band"))
    return agg.orderBy(position).select("age_band", "total_sales", "total_quantity", "fact_lines")
