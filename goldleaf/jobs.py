"""Warehouse jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the six raw extracts as ``<name>.parquet``.  Every job
reads them with declared schemas, so all work grows with the extracts.
Jobs that write tables use the session's warehouse root (see
``goldleaf.session.warehouse_root``); rules that compare with "today" use
the session's business date (``goldleaf.session.as_of_date``).

Job groups:

* landing and refresh  - bronze_ingest, silver_refresh, gold_refresh,
  warehouse_refresh (CSV extracts: ``goldleaf.plans.extracts``)
* silver and gold tables - silver_*, dim_customers, dim_products, fact_sales
* reports              - sales_by_country, revenue_by_category, monthly and
  yearly trends, breakdowns by country, category, product line and
  demographics, customer/product/order totals, top customers per country,
  sales by customer age band
* quality              - quality_report_*, one job per check, and previews
* approximate reports  - approx_*, sales_amount_quantiles_by_category
* streaming            - *_stream jobs and fact_sales_incremental
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.dependencies import inclusions, minimal_keys
from goldleaf.operators.sessions import gap_sessions
from goldleaf.plans import analysis, approx, checks, gold, refresh, reports, silver
from goldleaf.plans.schemas import (
    ARRIVALS_SCHEMA,
    CREATE_TIME_COLUMN,
    GOLD_SCHEMAS,
    SILVER_SCHEMAS,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
)
from goldleaf.session import as_of_date, run_timestamp, stored
from goldleaf.sources.files import read_parquet_table, read_sources, spread_narrow_input
from goldleaf.sources.warehouse import Warehouse

#: Raw product keys reviewed by ``product_end_date_preview`` by default.
PREVIEW_PRODUCT_KEYS = ("AP-BI-EJ-9277-M", "AP-BI-GK-6470-48")


#: Extracts large enough to spread over the cluster when they arrive in too
#: few partitions: the order lines grow with the business.
SPREAD_TABLES = ("crm_sales_details",)


def sources(spark: SparkSession, source_dir: str, names=None, spread: bool = False) -> dict[str, DataFrame]:
    """The raw extracts of ``source_dir``, read with their declared schemas.

    With ``spread`` (used by the jobs that write every row), an order-line
    extract arriving in too few partitions is spread over the cluster first;
    aggregating jobs skip it, since their partial aggregates already shrink
    the rows inside the scanning task.
    """
    tables = read_sources(spark, source_dir, SOURCE_SCHEMAS, names)
    if not spread:
        return tables
    return {n: spread_narrow_input(df) if n in SPREAD_TABLES else df for n, df in tables.items()}


def _silver(spark, source_dir, names=None, created_at=None, spread: bool = False) -> dict[str, DataFrame]:
    src = sources(spark, source_dir, names, spread)
    as_of = as_of_date(spark)
    builders = {
        "crm_cust_info": lambda df: silver.silver_customers(df, created_at),
        "crm_prd_info": lambda df: silver.silver_products(df, created_at),
        "crm_sales_details": lambda df: silver.silver_sales(df, created_at),
        "erp_cust_az12": lambda df: silver.silver_demographics(df, as_of, created_at),
        "erp_loc_a101": lambda df: silver.silver_locations(df, created_at),
        "erp_px_cat_g1v2": lambda df: silver.silver_categories(df, created_at),
    }
    return {n: builders[n](df) for n, df in src.items()}


def _dims(spark, source_dir):
    s = _silver(spark, source_dir, ["crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101",
                                    "erp_px_cat_g1v2"], created_at=False)
    return (gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
            gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def _product_dimension(spark, source_dir) -> DataFrame:
    s = _silver(spark, source_dir, ["crm_prd_info", "erp_px_cat_g1v2"], created_at=False)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def _star(spark, source_dir):
    customers, products = _dims(spark, source_dir)
    sales = _silver(spark, source_dir, ["crm_sales_details"], created_at=False)["crm_sales_details"]
    return gold.fact_sales(sales, products, customers), customers, products


def _by_period(period: str) -> Column:
    return F.date_trunc(period, "order_date").cast("date").alias("order_date")


def _summed(spark, source_dir, *by, joins=()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines summed for a report, and both dimensions under their natural keys.

    ``joins`` names the dimensions that the report joins itself.
    """
    s = _silver(spark, source_dir, created_at=False)
    customers = gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    totals = gold.summed_sales(s["crm_sales_details"], list(by), None if "products" in joins else products,
                               None if "customers" in joins else customers)
    return (totals, customers.withColumn("customer_key", F.col("customer_id")),
            products.withColumn("product_key", F.col("product_number")))


# ---------------------------------------------------------------- landing

def bronze_ingest(spark: SparkSession, source_dir: str, loaded_at=None) -> DataFrame:
    """Land the six extracts unchanged as bronze tables; (table_name, rows)."""
    wh = Warehouse(spark)
    counts = refresh.land_bronze(wh, sources(spark, source_dir, spread=True), loaded_at)
    return refresh.counts_frame(spark, counts)


def silver_refresh(spark: SparkSession, source_dir: str, created_at=None) -> DataFrame:
    """Rebuild the six silver tables from the sources as landed in bronze."""
    wh = Warehouse(spark)
    counts = refresh.refresh_silver(wh, as_of_date(spark), created_at or run_timestamp(),
                                    bronze=sources(spark, source_dir, spread=True))
    return refresh.counts_frame(spark, counts)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the gold star schema from the silver tables built from the sources."""
    wh = Warehouse(spark)
    counts = refresh.refresh_gold(wh, _silver(spark, source_dir, created_at=False, spread=True))
    return refresh.counts_frame(spark, counts)


def warehouse_refresh(spark: SparkSession, source_dir: str, layers=("bronze", "silver", "gold"),
                      loaded_at=None, created_at=None) -> DataFrame:
    """Full rebuild, bronze then silver then gold; (layer, table_name, rows)."""
    wh = Warehouse(spark)
    counts = refresh.refresh_warehouse(wh, sources(spark, source_dir, spread=True), layers, as_of_date(spark),
                                       loaded_at, created_at)
    return refresh.counts_frame(spark, counts, with_layer=True)


# ---------------------------------------------------------------- silver tables

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ["crm_cust_info"], run_timestamp())["crm_cust_info"]


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ["crm_prd_info"], run_timestamp())["crm_prd_info"]


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ["crm_sales_details"], run_timestamp())["crm_sales_details"]


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ["erp_cust_az12"], run_timestamp())["erp_cust_az12"]


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ["erp_loc_a101"], run_timestamp())["erp_loc_a101"]


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, ["erp_px_cat_g1v2"], run_timestamp())["erp_px_cat_g1v2"]


# ---------------------------------------------------------------- gold tables

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)[0]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _product_dimension(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)[0]


# ---------------------------------------------------------------- reports

def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, joins=["customers"])
    return reports.sales_by_country(fact, customers)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = _summed(spark, source_dir, "product_key", joins=["products"])
    return reports.revenue_by_category(fact, products)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, *_ = _summed(spark, source_dir, _by_period("month"))
    return reports.monthly_sales_trend(fact)


def yearly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, *_ = _summed(spark, source_dir, _by_period("year"))
    return reports.yearly_sales_trend(fact)


def sales_by_country_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, _by_period("month"), joins=["customers"])
    return reports.sales_by_country_and_month(fact, customers)


def revenue_by_category_and_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = _summed(spark, source_dir, "product_key", joins=["products"])
    return reports.revenue_by_category_and_subcategory(fact, products)


def sales_by_country_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, products = _summed(spark, source_dir, "product_key", joins=["customers", "products"])
    return reports.sales_by_country_and_category(fact, customers, products)


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = _summed(spark, source_dir, "product_key", joins=["products"])
    return reports.sales_by_product_line(fact, products)


def sales_by_gender_and_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, joins=["customers"])
    return reports.sales_by_gender_and_marital_status(fact, customers)


def customer_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, joins=["customers"])
    return reports.customer_sales_totals(fact, customers)


def product_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    totals, _, _ = _summed(spark, source_dir, "product_key", joins=["products"])
    products = _product_dimension(spark, source_dir)
    return reports.product_sales_totals(gold.with_surrogate_keys(totals, products), products)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, *_ = _summed(spark, source_dir, "order_number")
    return reports.order_totals(fact)


def sales_by_category_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = _summed(spark, source_dir, "product_key", _by_period("month"), joins=["products"])
    return reports.sales_by_category_and_month(fact, products)


def sales_by_customer_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, "order_date", joins=["customers"])
    return reports.sales_by_customer_age_band(fact, customers)


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, joins=["customers"])
    return reports.top_customers_by_country(fact, customers)


def gold_reporting_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then answer reports and gold checks from stored gold alone."""
    warehouse_refresh(spark, source_dir)
    return stored_gold_reports(spark)


def stored_gold_reports(spark: SparkSession) -> DataFrame:
    """The standard sales reports and gold checks over the stored gold tables."""
    gold_tables = refresh.read_layer(Warehouse(spark), "gold", list(GOLD_SCHEMAS), GOLD_SCHEMAS)
    fact, customers, products = (gold_tables[t] for t in ("fact_sales", "dim_customers", "dim_products"))
    answers = {
        "sales_by_country": (reports.sales_by_country(fact, customers), "country", "total_sales"),
        "revenue_by_category": (reports.revenue_by_category(fact, products), "category", "total_revenue"),
        "monthly_sales_trend": (reports.monthly_sales_trend(fact), "month", "total_sales"),
        "quality_report_gold": (checks.gold_report(customers, products, fact), "check_name", "violations"),
    }
    parts = [answer.select(F.lit(report).alias("report"), F.col(group).cast("string").alias("group_name"),
                           F.col(value).cast("bigint").alias("value"))
             for report, (answer, group, value) in answers.items()]
    return reduce(DataFrame.union, parts)


# ---------------------------------------------------------------- analyses

def late_arriving_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.late_arriving_sales(read_parquet_table(spark, source_dir, "crm_sales_arrivals", ARRIVALS_SCHEMA))


def margin_at_historical_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir, ["crm_sales_details", "crm_prd_info", "erp_px_cat_g1v2"], created_at=False)
    return analysis.margin_at_historical_cost(s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly, customers, _ = _summed(spark, source_dir, _by_period("month"))
    return analysis.customer_cohort_retention(monthly, customers)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.products_bought_together(sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"])


def shipping_performance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir, ["crm_sales_details"], created_at=False)
    return analysis.shipping_performance_by_month(s["crm_sales_details"])


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_dimension_history(sources(spark, source_dir, ["crm_cust_info"])["crm_cust_info"])


def unusual_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a product category sold unusually much or little."""
    monthly = sales_by_category_and_month(spark, source_dir)
    return analysis.unusual_sales_months(monthly.select("category", "month", "total_sales"))


def buyers_in_any_period(spark: SparkSession, source_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Different customers per period and country, answered from the stored table ``gold.daily_buyers``."""
    wh = Warehouse(spark)
    fact, customers, _ = _summed(spark, source_dir, "order_date", joins=["customers"])
    wh.replace_table(analysis.daily_buyers(fact, customers), "gold", "daily_buyers")
    return analysis.buyers_in_periods(wh.read("gold", "daily_buyers"), periods)


# ---------------------------------------------------------------- quality

def quality_report_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    parents = _silver(spark, source_dir, ["crm_cust_info", "crm_prd_info"], created_at=False)
    return checks.bronze_report(src, parents, as_of_date(spark))


def quality_report_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.silver_report(_silver(spark, source_dir, created_at=False), as_of_date(spark))


def quality_report_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, products = _dims(spark, source_dir)
    sales = _silver(spark, source_dir, ["crm_sales_details"], created_at=False)["crm_sales_details"]
    totals = stored(gold.summed_sales(sales, ["product_key"]).select("customer_key", "product_key", "fact_lines"), "fact-totals")
    return checks.gold_report(customers, products, stored(gold.with_surrogate_keys(totals, products, customers), "fact-keys"))


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_customer_ids(sources(spark, source_dir, ["crm_cust_info"])["crm_cust_info"])


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_product_ids(sources(spark, source_dir, ["crm_prd_info"])["crm_prd_info"])


def duplicate_erp_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir, ["erp_cust_az12", "erp_loc_a101"])
    return checks.duplicate_erp_customer_ids(src["erp_cust_az12"], src["erp_loc_a101"])


def untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.untrimmed_values(sources(spark, source_dir, list(checks.TRIMMED_COLUMNS)))


def domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.domain_profile(sources(spark, source_dir, list(checks.PROFILED_COLUMNS)))


def invalid_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_product_costs(sources(spark, source_dir, ["crm_prd_info"])["crm_prd_info"])


def inverted_product_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.inverted_product_intervals(sources(spark, source_dir, ["crm_prd_info"])["crm_prd_info"])


def misordered_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.misordered_sales_dates(sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"])


def invalid_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_order_dates(sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"])


def missing_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.missing_order_dates(sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"])


def out_of_range_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.out_of_range_birth_dates(sources(spark, source_dir, ["erp_cust_az12"])["erp_cust_az12"],
                                           as_of_date(spark))


def unknown_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"]
    products = _silver(spark, source_dir, ["crm_prd_info"], created_at=False)["crm_prd_info"]
    return checks.unknown_product_sales(sales, products)


def unknown_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"]
    customers = _silver(spark, source_dir, ["crm_cust_info"], created_at=False)["crm_cust_info"]
    return checks.unknown_customer_sales(sales, customers)


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir, ["erp_cust_az12", "erp_loc_a101"])
    customers = _silver(spark, source_dir, ["crm_cust_info"], created_at=False)["crm_cust_info"]
    return checks.unmatched_erp_customers(src["erp_cust_az12"], src["erp_loc_a101"], customers)


def inconsistent_sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.inconsistent_sales_measures(
        sources(spark, source_dir, ["crm_sales_details"])["crm_sales_details"])


def duplicate_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, products = _dims(spark, source_dir)
    return checks.duplicate_surrogate_keys(customers, products)


def star_integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, products = _star(spark, source_dir)
    return checks.star_integrity_violations(stored(fact, "fact-sales"), customers, products)


def uncategorized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir, ["crm_prd_info", "erp_px_cat_g1v2"])
    return checks.uncategorized_products(src["crm_prd_info"], src["erp_px_cat_g1v2"])


def fact_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.fact_grain_violations(_star(spark, source_dir)[0])


def product_key_split_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_key_split_preview(sources(spark, source_dir, ["crm_prd_info"])["crm_prd_info"])


def product_end_date_preview(spark: SparkSession, source_dir: str, keys=PREVIEW_PRODUCT_KEYS) -> DataFrame:
    return checks.product_end_date_preview(sources(spark, source_dir, ["crm_prd_info"])["crm_prd_info"], keys)


def normalized_country_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.normalized_country_preview(sources(spark, source_dir, ["erp_loc_a101"])["erp_loc_a101"])


# ---------------------------------------------------------------- approximate

def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = _summed(spark, source_dir, joins=["customers"])
    return approx.approx_distinct_customers_by_country(fact, customers)


def approx_distinct_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    totals, _, _ = _summed(spark, source_dir, "product_key", _by_period("month"), joins=["products"])
    products = _product_dimension(spark, source_dir)
    return approx.approx_distinct_products_by_month(gold.with_surrogate_keys(totals, products))


def sales_amount_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = _star(spark, source_dir)
    return approx.sales_amount_quantiles_by_category(fact, products)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_column_profile(sources(spark, source_dir, SOURCE_TABLES))


#: Idle time that ends a visit.
VISIT_IDLE_SECONDS = 4 * 3600


def event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of each user: events without a pause of more than four hours."""
    events = spark.read.parquet(f"{source_dir}/events.parquet").select("user_id", "ts", "event_type")
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("bigint")
    return gap_sessions(events, ["user_id"], "ts", VISIT_IDLE_SECONDS,
                        {"events": F.lit(1).cast("bigint"), "purchases": purchase})


def unmatched_customer_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that unmatched ERP customer numbers were probably meant for."""
    s = _silver(spark, source_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"], created_at=False)
    return analysis.unmatched_customer_links(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of each raw extract."""
    found = [(name, ",".join(key), len(key)) for name, table in sources(spark, source_dir).items() for key in minimal_keys(table)]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


#: Least share of a column's cells, in percent, that must match for it to be a possible reference.
REFERENCE_PERCENT = 95


def inclusion_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the cleaned tables that could refer to columns of other ones."""
    return inclusions(_silver(spark, source_dir, created_at=False), REFERENCE_PERCENT)


# ---------------------------------------------------------------- streaming
#
# Streaming jobs read one extract of ``source_dir`` as a stream of files and
# run until every available file is processed.  Order lines join the stored
# bronze, silver and gold tables (``streaming.stored_sales``).  The checkpoints
# and tables of running totals live in a folder of their own per (job, source)
# under the warehouse root.  Rerunning a job resumes from its recorded progress.  Dimensions that a job
# looks up are stored first and stay fixed while it runs; once they change, the
# job starts over, so that its table never mixes two numberings of the keys.

#: Extract files taken per micro-batch; a backlog is worked off in several
#: bounded batches.  Session key ``goldleaf.stream.maxFilesPerTrigger``.
STREAM_FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source_dir: str, job: str, name: str, *lookups: DataFrame):
    from goldleaf.streaming.core import read_extract_stream, stream_home
    home = stream_home(spark, job, f"{source_dir.rstrip('/')}/{name}", *lookups)
    per_batch = int(spark.conf.get("goldleaf.stream.maxFilesPerTrigger", str(STREAM_FILES_PER_BATCH)))
    # A stream takes a folder or a pattern; the pattern matches an extract that is one file as well.
    return read_extract_stream(spark, f"{source_dir}/{name}.parque[t]", SOURCE_SCHEMAS[name], None, per_batch), home


def _append_sales(spark: SparkSession, source_dir: str, layer: str) -> DataFrame:
    """Add the extract's order lines to a layer's stored sales table, and read it."""
    from goldleaf.streaming import stored_sales
    wh = Warehouse(spark)
    stored_sales.start_over_unless_from(wh, layer, f"{source_dir}/crm_sales_details.parquet")
    stored_sales.append_sales(_stream(spark, source_dir, "sales", "crm_sales_details")[0], wh, [layer])
    return wh.read(layer, stored_sales.SALES_TABLES[layer])


def sales_landing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arriving order lines to the stored bronze sales table."""
    return _append_sales(spark, source_dir, "bronze")


def sales_stream_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean arriving order lines and append them to the stored silver sales table."""
    return _append_sales(spark, source_dir, "silver").drop(CREATE_TIME_COLUMN)


def monthly_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from goldleaf.streaming import pipelines
    return pipelines.monthly_sales_totals(*_stream(spark, source_dir, "monthly_sales", "crm_sales_details"))


def sales_by_country_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from goldleaf.streaming import pipelines
    customers = stored(_dims(spark, source_dir)[0].select("customer_id", "country"), "stream-customers")
    stream, home = _stream(spark, source_dir, "country_sales", "crm_sales_details", customers)
    return pipelines.country_sales_totals(stream, customers, home)


def customer_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge arriving customer records by id; the result becomes the stored silver table."""
    from goldleaf.streaming import pipelines
    wh, schema = Warehouse(spark), SILVER_SCHEMAS["crm_cust_info"]
    merged = pipelines.upsert_customers(*_stream(spark, source_dir, "customer_upsert", "crm_cust_info"))
    wh.typed_reload(merged, "silver", "crm_cust_info", schema, CREATE_TIME_COLUMN, run_timestamp())
    return wh.read("silver", "crm_cust_info").drop(CREATE_TIME_COLUMN)


def product_history_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from goldleaf.streaming import pipelines
    return pipelines.maintain_product_history(*_stream(spark, source_dir, "product_history", "crm_prd_info"))


def sales_quality_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from goldleaf.streaming import pipelines
    return pipelines.sales_quality_counts(*_stream(spark, source_dir, "sales_quality", "crm_sales_details"))


def fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arriving order lines to the stored gold fact, with keys of the stored dimensions.

    The dimensions are built first.  If they differ from the stored ones, they
    replace them, and the fact starts over, so that it never mixes two
    numberings of the keys.
    """
    from goldleaf.streaming.core import content_digest
    wh = Warehouse(spark)
    for name, dim in zip(("dim_customers", "dim_products"), _dims(spark, source_dir)):
        dim = stored(dim, name)
        if not wh.versions("gold", name) or content_digest(wh.read("gold", name)) != content_digest(dim):
            wh.replace_table(dim, "gold", name)
            wh.replace_table(spark.createDataFrame([], GOLD_SCHEMAS["fact_sales"]), "gold", "fact_sales",
                             spark.createDataFrame([], "file string"))
    return _append_sales(spark, source_dir, "gold")
