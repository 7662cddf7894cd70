"""Buyers of any period, and unusual months; all rows are made up for the tests."""

import datetime as dt
import random
from statistics import median

import pytest

from goldleaf.plans.analysis import buyers_in_periods, daily_buyers, unusual_sales_months

D = dt.date


@pytest.fixture(scope="module")
def bought():
    rng = random.Random(4)
    return [(rng.randrange(9_000), D(2023, 1, 1) + dt.timedelta(rng.randrange(500))) for _ in range(40_000)] + [
        (None, D(2023, 1, 1)), (1, None)]


def _country(customer):
    return None if customer % 50 == 0 else ["n/a", "Germany", "germany"][customer % 3]


def _exact(bought, periods):
    found = {}
    for customer, day in bought:
        for start, end in periods:
            if customer is not None and day is not None and start <= day <= end:
                found.setdefault((start, end, _country(customer)), set()).add(customer)
    return {key: len(customers) for key, customers in found.items()}


@pytest.fixture(scope="module")
def daily(spark, bought):
    fact = spark.createDataFrame(bought, "customer_key long, order_date date")
    customers = spark.createDataFrame([(n, n, _country(n)) for n in range(9_000)],
                                      "customer_key long, customer_id long, country string")
    return daily_buyers(fact, customers).cache()


def test_periods_that_nobody_prepared(spark, daily, bought):
    periods = [(D(2023, 2, 14), D(2023, 2, 14)), (D(2023, 1, 31), D(2023, 3, 1)), (D(2023, 2, 1), D(2023, 2, 28)),
               (D(2023, 3, 5), D(2024, 1, 20)), (D(1900, 1, 1), D(2100, 1, 1)), (D(2030, 1, 1), D(2030, 2, 1))]
    asked = spark.createDataFrame([*periods, periods[0], (D(2023, 2, 2), D(2023, 2, 1)), (None, D(2024, 1, 1))],
                                  "period_start date, period_end date")
    found = {tuple(r)[:3]: r.buyers for r in buyers_in_periods(daily, asked).collect()}
    exact = _exact(bought, periods)
    assert found == {key: pytest.approx(n, rel=0.05) for key, n in exact.items()}


def test_twelve_months_by_default(daily, bought):
    ends = {(d.year * 12 + d.month - 1) for c, d in bought if c is not None and d is not None}
    day = lambda month: D(month // 12, month % 12 + 1, 1)
    periods = [(day(m - 11), day(m + 1) - dt.timedelta(1)) for m in ends]
    found = {tuple(r)[:3]: r.buyers for r in buyers_in_periods(daily).collect()}
    assert found == {key: pytest.approx(n, rel=0.05) for key, n in _exact(bought, periods).items()}


def _expected(sales):
    """Trend, season and verdict of one category's months, month by month."""
    trend = {m: median(v for n, v in sales.items() if abs(n - m) <= 6) for m in sales}
    ratio = {m: sales[m] / trend[m] for m in sales}
    season = {m: median(r for n, r in ratio.items() if n % 12 == m % 12) for m in sales}
    usual = median(abs(ratio[m] - season[m]) for m in sales)
    return {m: (sales[m], trend[m] * season[m], abs(ratio[m] - season[m]) > 6 * usual) for m in sales}


def test_unusual_months(spark):
    rng = random.Random(8)
    planted = {"Bikes": {2019 * 12 + 4: 3.0, 2021 * 12 + 7: 0.2}, None: {2020 * 12 + 11: 4.0}}
    rows, expected = [(None, None, 5), ("Bikes", None, 7), ("Bikes", D(2017, 1, 1), 0), ("Bikes", D(2017, 2, 1), None)], {}
    for category, peaks in planted.items():
        months = [m for m in range(2018 * 12, 2023 * 12) if m % 19]  # some months are missing
        sales = {m: int(10_000 * (1 + 0.01 * (m - months[0])) * (1.5 if m % 12 == 11 else 1) * rng.uniform(0.95, 1.05)
                        * peaks.get(m, 1)) for m in months}
        rows += [(category, D(m // 12, m % 12 + 1, 1), n) for m, n in sales.items()]
        expected |= {(category, D(m // 12, m % 12 + 1, 1)): v for m, v in _expected(sales).items()}
        assert all(_expected(sales)[m][2] for m in peaks)
    found = unusual_sales_months(spark.createDataFrame(rows, "category string, month date, total_sales long")).collect()
    assert {(r.category, r.month): (r.total_sales, pytest.approx(r.expected_sales), r.unusual) for r in found} == expected
