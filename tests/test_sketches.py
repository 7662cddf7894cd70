"""Approximate reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from goldleaf import jobs


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact if exact else estimate == 0


def test_distinct_customers_by_country(spark, sf01):
    fact, customers, _ = jobs._star(spark, sf01)
    est = {r.country: r.buying_customers for r in jobs.approx_distinct_customers_by_country(spark, sf01).collect()}
    exact = {r.country: r.n for r in fact.join(customers, "customer_key").groupBy("country")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact), (est, exact)


def test_distinct_products_by_month(spark, sf01):
    fact = jobs.fact_sales(spark, sf01)
    est = {r.month: r.products_sold for r in jobs.approx_distinct_products_by_month(spark, sf01).collect()}
    exact = {r.month: r.n for r in fact.groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.countDistinct("product_key").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_column_profile_counts_are_exact(spark, sf01):
    prof = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, sf01).collect()}
    src = jobs.sources(spark, sf01)
    assert len(prof) == sum(len(df.columns) for df in src.values())
    for name, df in src.items():
        n = df.count()
        for c in df.columns:
            row = prof[(name, c)]
            assert row.rows == n
            assert row.null_count == df.where(F.col(c).isNull()).count()
            exact = df.where(F.col(c).isNotNull()).select(F.col(c).cast("string")).distinct().count()
            assert _within(row.approx_distinct, exact), (name, c, row.approx_distinct, exact)
