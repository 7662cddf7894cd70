"""Streaming loads and running totals of the sales warehouse.

Each function takes a streaming DataFrame of an extract and the folders of
its job, runs until every available file is processed, and returns the
resulting table as a batch DataFrame.  Cleaning rules are the batch rules
(``goldleaf.plans.silver``), so streamed and batch tables agree row for row.

Running totals and merged tables are streaming aggregations whose state is
kept in the checkpoint.  No watermark is set, so a row is never dropped for
arriving late, and each batch's complete result replaces the table.

``goldleaf.streaming.stored_sales`` adds arriving order lines to the stored
tables of the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.joins import lookup_join
from goldleaf.operators.quality import invalid_int_date
from goldleaf.operators.relational import period_start
from goldleaf.operators.windows import keep_latest
from goldleaf.plans import silver
from goldleaf.plans.schemas import SOURCE_SCHEMAS
from goldleaf.streaming.core import (
    StreamHome,
    overwrite_with,
    read_batch_folders,
    run_until_caught_up,
    write_batch_folder,
)

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                    "cst_create_date"]
PRODUCT_COLUMNS = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]


def _spark(df: DataFrame):
    return df.sparkSession


def monthly_sales_totals(stream: DataFrame, home: StreamHome) -> DataFrame:
    """Running sales and line counts per order month of the cleaned lines."""
    target = home.table("gold", "monthly_sales")
    totals = (silver.clean_sales(stream)
              .groupBy(period_start("sls_order_dt", "month").alias("month"))
              .agg(F.sum("sls_sales").alias("total_sales"), F.count(F.lit(1)).alias("order_lines")))
    run_until_caught_up(_spark(stream), totals.writeStream.outputMode("complete").foreachBatch(overwrite_with(target)),
                        home.checkpoint("monthly"))
    return _spark(stream).read.parquet(target)


def country_sales_totals(stream: DataFrame, customers: DataFrame, home: StreamHome) -> DataFrame:
    """Running sales per customer country, looking lines up in a fixed dimension.

    Each micro-batch is first reduced per customer id (a map-side combinable
    aggregate, so a customer holding a large share of the lines is one row
    per task), then joined to every dimension row of that id (broadcast when
    proven small, salted otherwise) and summed per country.  Each batch's
    partial totals land in their own folder, so a retried batch replaces its
    own partials and is never counted twice; the running totals are the sum
    of all partials.
    """
    target = home.table("gold", "country_sales_partials")
    dim = customers.select(F.col("customer_id").alias("_cid"), "country")

    def partials(batch: DataFrame) -> DataFrame:
        per_customer = (silver.clean_sales(batch).where(F.col("sls_cust_id").isNotNull())
                        .groupBy("sls_cust_id")
                        .agg(F.sum("sls_sales").alias("_sales"), F.count(F.lit(1)).alias("_lines")))
        joined = lookup_join(per_customer, dim, "sls_cust_id", "_cid", "inner")
        return joined.groupBy("country").agg(F.sum("_sales").alias("total_sales"),
                                             F.sum("_lines").cast("bigint").alias("order_lines"))

    run_until_caught_up(_spark(stream), stream.writeStream.foreachBatch(write_batch_folder(target, partials)),
                        home.checkpoint("country"))
    parts = read_batch_folders(_spark(stream), target, "country string, total_sales bigint, order_lines bigint")
    return parts.groupBy("country").agg(F.sum("total_sales").alias("total_sales"),
                                        F.sum("order_lines").cast("bigint").alias("order_lines"))


def upsert_customers(stream: DataFrame, home: StreamHome) -> DataFrame:
    """Merge arriving customer records by id, keeping the newest record.

    The merge runs in the state of a streaming aggregation: per id, the
    maximum of (date present, date, other columns), so a later date wins, a
    NULL date loses, and the outcome does not depend on arrival order.  In
    ``update`` mode each batch emits only the ids whose record changed; they
    are written as that batch's changes, and the silver table is the newest
    change per id (``keep_latest`` over the changes, the same rule), so no
    batch rewrites the whole table.
    """
    target = home.table("silver", "crm_cust_info_changes")
    cleaned = silver.clean_customer_columns(stream.where(F.col("cst_id").isNotNull()))
    rest = [c for c in CUSTOMER_COLUMNS if c not in ("cst_id", "cst_create_date")]
    best = cleaned.groupBy("cst_id").agg(F.max(F.struct(
        F.col("cst_create_date").isNotNull().alias("_present"), "cst_create_date", *rest)).alias("_best"))

    def unpack(batch: DataFrame) -> DataFrame:
        return batch.select("cst_id", *[F.col(f"_best.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])

    run_until_caught_up(_spark(stream),
                        best.writeStream.outputMode("update").foreachBatch(write_batch_folder(target, unpack)),
                        home.checkpoint("customers"))
    changes = read_batch_folders(_spark(stream), target, SOURCE_SCHEMAS["crm_cust_info"])
    return keep_latest(changes, ["cst_id"], "cst_create_date")


def maintain_product_history(stream: DataFrame, home: StreamHome) -> DataFrame:
    """Keep the silver product history current as product rows arrive in any order.

    Versions are merged by ``prd_id`` in the query state; each batch rebuilds
    the end dates of the stored versions from the full set, so a version that
    stops being the last gains an end date.
    """
    target = home.table("silver", "crm_prd_info")
    rest = [c for c in PRODUCT_COLUMNS if c != "prd_id"]
    versions = stream.groupBy("prd_id").agg(F.max(F.struct(*rest)).alias("_v"))

    def rebuild(batch: DataFrame) -> DataFrame:
        raw = batch.select("prd_id", *[F.col(f"_v.{c}").alias(c) for c in rest])
        return silver.silver_products(raw, created_at=False)

    run_until_caught_up(_spark(stream),
                        versions.writeStream.outputMode("complete").foreachBatch(overwrite_with(target, rebuild)),
                        home.checkpoint("products"))
    return _spark(stream).read.parquet(target)


def sales_quality_counts(stream: DataFrame, home: StreamHome) -> DataFrame:
    """Running counts of invalid order dates, misordered dates and inconsistent measures."""
    target = home.table("gold", "sales_quality")
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    o = F.col("sls_order_dt")
    flags = stream.select(
        F.coalesce(invalid_int_date(o), F.lit(False)).cast("long").alias("invalid_order_dates"),
        F.coalesce((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt")), F.lit(False)).cast("long")
        .alias("misordered_sales_dates"),
        F.coalesce(s.isNull() | q.isNull() | p.isNull() | (s != q * p), F.lit(False)).cast("long")
        .alias("inconsistent_sales_rows"))
    totals = flags.groupBy().agg(*[F.sum(c).alias(c) for c in flags.columns])

    def unpivot(batch: DataFrame) -> DataFrame:
        return batch.unpivot([], list(flags.columns), "check_name", "violations").select(
            "check_name", F.col("violations").cast("bigint").alias("violations"))

    run_until_caught_up(_spark(stream),
                        totals.writeStream.outputMode("complete").foreachBatch(overwrite_with(target, unpivot)),
                        home.checkpoint("quality"))
    return _spark(stream).read.parquet(target)
