"""Links between mistyped keys, and sessions of events, against plain loops."""

import datetime as dt
import random

import pytest

from goldleaf.operators.near_keys import one_slip_apart
from goldleaf.operators.sessions import gap_sessions
from goldleaf.plans.analysis import unmatched_customer_links


def one_slip(a, b):
    """Whether one character added, left out or replaced, or two neighbours swapped, makes ``a`` into ``b``."""
    letters = set(b)
    made = {a[:i] + a[i + 1:] for i in range(len(a))}
    made |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in made


def test_finds_every_pair_one_slip_apart(spark):
    rng = random.Random(6)
    words = lambda: ["".join(rng.choices("ab1", k=rng.randint(0, 5))) for _ in range(120)] + [None]
    left, right = words(), words()
    found = one_slip_apart(spark.createDataFrame([(w,) for w in left], "a string"),
                           spark.createDataFrame([(w,) for w in right], "b string"), "a", "b")
    expected = {(a, b) for a in left for b in right if a is not None and b is not None and one_slip(a, b)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_links_of_unmatched_numbers(spark):
    customers = spark.createDataFrame([("CU001",), ("CU002",), ("cu003",), ("CU014",), ("CU041",), (None,), ("CU900",), ("CU900",)], "cst_key string")
    numbers = ["CU001", "NASCU002", "CU003", "CU0014", "CU90", "XX", "CU0014"]
    erp = spark.createDataFrame([(n,) for n in numbers], "cid string")
    found = unmatched_customer_links(customers, erp, erp.limit(0)).collect()
    assert sorted(map(tuple, found)) == [
        ("erp_cust_az12", "CU0014", "CU014", 1, 1),
        ("erp_cust_az12", "CU003", "cu003", 0, 1),
        ("erp_cust_az12", "CU90", "CU900", 1, 1),
        ("erp_cust_az12", "NASCU002", "CU002", 0, 1)]


@pytest.mark.parametrize("idle", [60, 3600])
def test_sessions_equal_a_plain_loop(spark, idle):
    rng = random.Random(idle)
    start = dt.datetime(2024, 3, 30, 22)
    events = [(rng.choice([1, 1, 1, 2, 3]), start + dt.timedelta(seconds=rng.randint(0, 200) * 30)) for _ in range(150)]
    events += [(4, start), (4, start + dt.timedelta(seconds=idle)), (4, start + dt.timedelta(seconds=2 * idle + 1)), (None, start), (5, None)]
    expected, last = [], {}
    for user, at in sorted(e for e in events if None not in e):
        if user in last and (at - last[user][2]).total_seconds() <= idle:
            last[user][2], last[user][3] = at, last[user][3] + 1
        else:
            last[user] = [user, at, at, 1]
            expected.append(last[user])
    from pyspark.sql import functions as F
    found = gap_sessions(spark.createDataFrame(events, "user int, at timestamp_ntz"), ["user"], "at", idle, {"n": F.lit(1)})
    assert sorted(map(list, found.collect())) == sorted(expected)
