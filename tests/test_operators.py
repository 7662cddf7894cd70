"""Relational, window and join operators against brute-force expectations."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from goldleaf.operators import joins, relational, windows

D = dt.date


def test_keep_latest_prefers_latest_date_and_null_loses(spark):
    rows = [(1, "a", D(2020, 1, 1)), (1, "b", D(2020, 2, 1)), (1, "c", None),
            (2, "d", None), (3, "e", D(2021, 1, 1)), (3, "e", D(2021, 1, 1))]
    df = spark.createDataFrame(rows, "id long, v string, d date")
    got = sorted(tuple(r) for r in windows.keep_latest(df, ["id"], "d").collect())
    assert got == [(1, "b", D(2020, 2, 1)), (2, "d", None), (3, "e", D(2021, 1, 1))]


def test_keep_latest_on_a_hot_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(0 if rng.random() < 0.4 else rng.randint(1, 50), rng.randint(0, 10**6),
             D(2000, 1, 1) + dt.timedelta(days=rng.randint(0, 9000)) if rng.random() > 0.1 else None)
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long, d date").repartition(7)
    best = {}
    for k, v, d in rows:
        cur = best.get(k)
        rank = (d is not None, d or D.min, v)
        if cur is None or rank > (cur[1] is not None, cur[1] or D.min, cur[0]):
            best[k] = (v, d)
    got = {r.id: (r.v, r.d) for r in windows.keep_latest(df, ["id"], "d").collect()}
    assert got == best


def test_derive_end_date(spark):
    rows = [(1, "K", D(2011, 7, 1)), (2, "K", D(2012, 7, 1)), (3, "K", D(2013, 7, 1)), (4, "J", D(2013, 7, 1))]
    df = spark.createDataFrame(rows, "id long, k string, s date").withColumn("e", F.lit(None).cast("date"))
    got = {r.id: r.e for r in windows.derive_end_date(df, ["k"], "s", "e", ["id"]).collect()}
    assert got == {1: D(2012, 6, 30), 2: D(2013, 6, 30), 3: None, 4: None}


def test_surrogate_key_is_dense_and_follows_the_global_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 500) if rng.random() > 0.05 else None, rng.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "a long, b double").repartition(11)
    keyed = windows.surrogate_key(df, ["a", "b"], "k").collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert [(r.a, r.b) for r in sorted(keyed, key=lambda r: r.k)] == expected


def test_surrogate_key_equals_a_global_row_number(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("x")).repartition(5)
    mine = {r.x: r.k for r in windows.surrogate_key(df, ["x"], "k").collect()}
    ref = {r.x: r.k for r in df.select("x", F.row_number().over(Window.orderBy("x")).alias("k")).collect()}
    assert mine == ref


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert windows.surrogate_key(df, ["a"], "k").collect() == []


def test_not_in_anti_join_null_rules(spark):
    child = spark.createDataFrame([(1,), (None,), (3,)], "k long")

    def run(parent_rows):
        parent = spark.createDataFrame(parent_rows, "p long")
        return sorted((r.k for r in joins.not_in_anti_join(child, "k", parent, "p").collect()),
                      key=lambda v: (v is None, v))

    assert run([(1,)]) == [3]
    assert run([(1,), (None,)]) == []
    assert run([]) == [1, 3, None]


def _plain_left(left, right, lk, rk):
    index = {}
    for r in right:
        index.setdefault(r[0], []).append(r)
    out = Counter()
    for row in left:
        matches = index.get(row[lk]) if row[lk] is not None else None
        if matches:
            for m in matches:
                out[tuple(row) + tuple(m)] += 1
        else:
            out[tuple(row) + (None,) * len(right[0])] += 1
    return out


def test_salted_join_equals_the_plain_join(spark):
    rng = random.Random(11)
    left = [(rng.choice([7, 7, 7, 7, 3, None, rng.randint(0, 40)]), i) for i in range(4000)]
    right = [(k, f"r{k}") for k in range(0, 30)] + [(7, "r7b"), (None, "rn")]
    ldf = spark.createDataFrame(left, "k long, i long").repartition(6)
    rdf = spark.createDataFrame(right, "rk long, label string")
    got = joins.salted_join(ldf, rdf, "k", "rk", "left", rows_per_task=100)
    assert Counter(tuple(r) for r in got.collect()) == _plain_left(left, right, 0, 0)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_lookup_join_broadcasts_small_dimensions(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    dim = spark.createDataFrame([(1, 10), (1, 11)], "dk long, key long")
    out = joins.lookup_join(fact, dim, "k", "dk")
    assert Counter(tuple(r) for r in out.collect()) == Counter(
        [(1, "a", 1, 10), (1, "a", 1, 11), (2, "b", None, None), (None, "c", None, None)])
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_salts_beyond_the_broadcast_bound(spark):
    rng = random.Random(5)
    fact_rows = [(rng.choice([1, 1, 1, 2, 3, None]), i) for i in range(600)]
    dim_rows = [(k, k * 10) for k in range(0, 50)]
    fact = spark.createDataFrame(fact_rows, "k long, i long")
    dim = spark.createDataFrame(dim_rows, "dk long, key long")
    spark.conf.set(joins.BROADCAST_MAX_BYTES_KEY, "100")
    out = joins.lookup_join(fact, dim, "k", "dk", rows_per_task=50)
    spark.conf.unset(joins.BROADCAST_MAX_BYTES_KEY)
    assert "_salt" in out._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(tuple(r) for r in out.collect()) == _plain_left(fact_rows, dim_rows, 0, 0)


def test_group_count_having_keeps_null_group(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = {r.k: r.row_count for r in relational.group_count_having(df, ["k"], 2, include_null_key=True).collect()}
    assert got == {1: 2, None: 1}
    got = {r.k: r.row_count for r in relational.group_count_having(df, ["k"], 2).collect()}
    assert got == {1: 2}


def test_order_by_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "k long")
    assert [r.k for r in relational.order_by(df, ["k"]).collect()] == [1, 2, None]
    assert [r.k for r in relational.order_by(df, [("k", True)]).collect()] == [2, 1, None]


def test_filter_in_list_empty_keeps_nothing(spark):
    df = spark.createDataFrame([("a",)], "k string")
    assert relational.filter_in_list(df, "k", []).count() == 0
    assert relational.filter_in_list(df, "k", ["a"]).count() == 1


def test_salted_join_spreads_null_keys_and_keeps_them(spark):
    left = [(None, i) for i in range(300)] + [(1, 1000), (2, 1001)]
    right = [(1, "one"), (None, "never")]
    ldf = spark.createDataFrame(left, "k long, i long")
    rdf = spark.createDataFrame(right, "rk long, label string")
    got = joins.salted_join(ldf, rdf, "k", "rk", "left", rows_per_task=10**6)
    assert Counter(tuple(r) for r in got.collect()) == _plain_left(left, right, 0, 0)
    salts = joins.salted_join(ldf, rdf, "k", "rk", "inner", rows_per_task=10**6)
    assert salts.count() == 1
