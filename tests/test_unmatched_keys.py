"""Rows without a match are found without moving the rows that have one."""

import pytest

from goldleaf.operators.joins import not_in_anti_join
from goldleaf.plans import checks


@pytest.fixture
def large_dimensions(spark):
    """Settings under which 1000 keys count as a large table and a few do not."""
    conf = {"goldleaf.join.broadcastMaxBytes": "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _moves_rows(df):
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_unknown_keys(spark, large_dimensions):
    child = spark.createDataFrame([(5, n) for n in range(300)] + [(5000, 1), (5000, 1), (None, 2)], "k long, n int")
    found = not_in_anti_join(child, "k", spark.range(1000), "id")
    assert [tuple(r) for r in found.collect()] == [(5000, 1), (5000, 1)]
    assert not _moves_rows(found)


def _star(spark):
    fact = spark.createDataFrame([(5, 6)] * 300 + [(5000, 6), (5, 7000), (5, 7000), (None, 6), (5, None)],
                                 "customer_key long, product_key long")
    return fact, spark.range(1000).toDF("customer_key"), spark.range(1000).toDF("product_key")


def test_facts_without_their_dimension_row(spark, large_dimensions):
    found = checks.star_integrity_violations(*_star(spark))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [(5000, 6), (5, 7000), (5, 7000), (None, 6), (5, None)]))
    assert not _moves_rows(found)


def test_gold_report(spark, large_dimensions):
    fact, customers, products = _star(spark)
    report = checks.gold_report(customers, products, fact)
    assert [r.violations for r in report.collect()] == [0, 0, 5]
    assert not _moves_rows(report)
