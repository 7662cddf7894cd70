"""Sales analyses beyond the star schema's standard reports.

Each function takes cleaned or raw tables and returns one result.  Order lines
are summed per key and day before they meet anything else, so an account or a
product that holds a large share of them is a few rows by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions import parse_int_date
from goldleaf.operators.joins import broadcast_if_small
from goldleaf.operators.near_keys import nearest_keys
from goldleaf.operators.period_counts import daily_sketches, distinct_in_periods
from goldleaf.operators.relational import drop_null_keys, order_by, period_start
from goldleaf.plans.silver import clean_customer_columns

#: Delays, in days, that count as a usual late delivery.
LATE_DAYS = (30, 180)

#: Calendar months before and after a month whose sales make up its trend.
TREND_MONTHS = 6

#: A month is unusual if it is this many times further off than the median month.
UNUSUAL_DEVIATIONS = 6


def late_arriving_sales(arrivals: DataFrame) -> DataFrame:
    """Late order lines per arrival batch, and the longest delay.

    A line is late if a line of a later order date had arrived on an earlier
    day; its delay counts from the first such day.  Lines without a usable
    order date, or dated after they arrived, are left out.
    """
    lines = arrivals.select("arr_dt", parse_int_date("sls_order_dt", strict=False).alias("order_date"))
    lines = lines.where("order_date <= arr_dt").groupBy("arr_dt", "order_date").agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar day, so one ordered window over all of them stays small.
    later = Window.orderBy(F.col("order_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_later = lines.groupBy("order_date").agg(F.min("arr_dt").alias("first")).select(
        "order_date", F.min("first").over(later).alias("overtaken"))
    delay = F.datediff("arr_dt", "overtaken")
    known = lines.join(first_later, "order_date").withColumn("delay", F.when(delay >= 1, delay))
    count = lambda rule: F.coalesce(F.sum(F.when(rule, F.col("n"))), F.lit(0))
    return known.groupBy("arr_dt").agg(
        F.sum("n").alias("order_lines"), count(F.col("delay").isNotNull()).alias("late_lines"),
        count(F.col("delay").between(*LATE_DAYS)).alias("late_30_to_180"),
        F.max("delay").cast("bigint").alias("max_delay_days"))


def margin_at_historical_cost(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross margin per category at the cost that was valid on each order date."""
    daily = (sales.where("sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL")
             .groupBy("sls_prd_key", "sls_order_dt")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("units")))
    versions = products.join(categories.select(F.col("id").alias("cat_id"), F.col("cat").alias("category")), "cat_id", "left")
    versions = versions.select("prd_key", "prd_cost", "prd_start_dt", "prd_end_dt", "category")
    valid = ((F.col("sls_prd_key") == F.col("prd_key")) & (F.col("sls_order_dt") >= F.col("prd_start_dt"))
             & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
    totals = daily.join(broadcast_if_small(versions), valid).groupBy("category").agg(
        F.sum("n").alias("order_lines"), F.sum("sales").alias("total_sales"),
        F.sum(F.col("units") * F.col("prd_cost")).alias("total_cost"))
    return totals.withColumn("gross_margin", F.col("total_sales") - F.col("total_cost"))


def customer_cohort_retention(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers by the month of their first order, followed month by month.

    ``monthly`` holds fact measures summed per customer id (``customer_key``)
    and month (``order_date``).
    """
    known = customers.select(F.col("customer_id").alias("customer_key"))
    monthly = monthly.where("order_date IS NOT NULL").join(known, "customer_key", "left_semi")
    cohort = F.min("order_date").over(Window.partitionBy("customer_key"))  # a row per month at most
    months = F.months_between("order_date", "cohort_month").cast("int")
    cells = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", months.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales_amount").alias("total_sales")))
    start = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", start.alias("cohort_customers"), "active_customers", "total_sales")


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products in one order, and their lift over chance.

    Pairs come from a join of the order lines with themselves, which Spark can
    split where one order number holds very many products.
    """
    lines = sales.select("sls_ord_num", "sls_prd_key").where("sls_prd_key IS NOT NULL").distinct()
    first, second = lines.toDF("order_a", "product_a"), lines.toDF("order_b", "product_b")
    same_order = F.col("order_a").eqNullSafe(F.col("order_b")) & (F.col("product_a") < F.col("product_b"))
    together = first.join(second, same_order).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    single = lines.groupBy(F.col("sls_prd_key").alias("product")).agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        together = together.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    orders = sales.select("sls_ord_num").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def shipping_performance_by_month(sales: DataFrame) -> DataFrame:
    """Shipped lines, late lines and mean days to ship, per order month."""
    dated = sales.where("sls_due_dt IS NOT NULL AND sls_ship_dt >= sls_order_dt")
    monthly = dated.groupBy(period_start("sls_order_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped_lines"), F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        F.avg(F.datediff("sls_ship_dt", "sls_order_dt")).alias("average_days_to_ship"))
    return order_by(monthly, ["month"])


def customer_dimension_history(records: DataFrame) -> DataFrame:
    """Every cleaned customer record with the days it was valid.

    A record ends the day before the customer's next later one.  A record
    without a date is older than any dated one.
    """
    cleaned = clean_customer_columns(drop_null_keys(records, ["cst_id"])).distinct()
    day = F.coalesce(F.unix_date("cst_create_date"), F.lit(-(1 << 30)))
    later = Window.partitionBy("cst_id").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    return cleaned.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"), F.date_sub(F.min("cst_create_date").over(later), 1).alias("valid_to"))


def unmatched_customer_links(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customers that ERP numbers without a CRM customer were probably meant for.

    Each ERP table is taken by itself.  A number that no customer has is linked
    to the nearest customer numbers that the table does not use: equal but for
    letter case and the ERP prefix, or else one slip apart.  ``candidates`` says
    how many links a number has.
    """
    known = customers.select("cst_key").where("cst_key IS NOT NULL").distinct()

    def conformed(text: Column) -> Column:
        return F.regexp_replace(F.upper(text), "^NAS", "")

    def links(name: str, table: DataFrame) -> DataFrame:
        used = table.select("cid").distinct()
        unmatched = used.join(known, used["cid"] == known["cst_key"], "left_anti")
        free = known.join(used, known["cst_key"] == used["cid"], "left_anti")
        found = nearest_keys(unmatched, free, "cid", "cst_key", conformed)
        return found.select(F.lit(name).alias("source_table"), "cid", F.col("cst_key").alias("customer_number"), "distance",
                            F.count(F.lit(1)).over(Window.partitionBy("cid")).alias("candidates"))

    return links("erp_cust_az12", demographics).union(links("erp_loc_a101", locations))


def daily_buyers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """A sketch of the customers who bought, per day and country."""
    bought = fact.where("order_date IS NOT NULL").select("customer_key", "order_date").distinct()
    known = bought.join(customers.select("customer_key", "customer_id", "country"), "customer_key")
    return daily_sketches(known, "order_date", ["country"], "customer_id")


def buyers_in_periods(daily: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Different customers per period and country, from the sketches of ``daily_buyers`` alone.

    Without ``periods``, each month with sales is the last of a period of twelve.
    """
    if periods is None:
        month = F.trunc("day", "month")
        periods = daily.select(F.add_months(month, -11).alias("period_start"), F.last_day("day").alias("period_end"))
    return distinct_in_periods(daily, periods, ["country"], "buyers")


def unusual_sales_months(monthly: DataFrame) -> DataFrame:
    """Months in which a category sold unusually much or little for its trend and season.

    ``monthly`` has ``total_sales`` per ``category`` and ``month``.  The trend is
    the median of the months around one, the season the median ratio to the trend
    of all months of the same name.  Medians keep single peaks out of both.
    Months without sales are left out.
    """
    def median(value: str, window) -> Column:
        return F.percentile(value, 0.5).over(window)

    category = Window.partitionBy("category")
    around = category.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-TREND_MONTHS, TREND_MONTHS)
    sold = monthly.where("month IS NOT NULL AND total_sales > 0").withColumn("trend", median("total_sales", around))
    sold = sold.withColumn("ratio", F.col("total_sales") / F.col("trend"))
    sold = sold.withColumn("season", median("ratio", Window.partitionBy("category", F.month("month"))))
    sold = sold.withColumn("off", F.abs(F.col("ratio") - F.col("season")))
    return sold.select("category", "month", "total_sales", (F.col("trend") * F.col("season")).alias("expected_sales"),
                       (F.col("off") > UNUSUAL_DEVIATIONS * median("off", category)).alias("unusual"))
