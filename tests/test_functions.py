"""Edge cases of the column-level cleansing rules."""

import datetime as dt

import pytest

from goldleaf import functions as G

D = dt.date

# (amount, quantity, price) -> (repaired amount, repaired price)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)),
    ((-20, 2, None), (None, -10)),
    ((None, 2, None), (None, None)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)),
    ((7, 2, None), (7, 4)),
    ((5, 2, None), (5, 2)),
    ((-7, 2, None), (None, -4)),
    ((9, -2, None), (9, -4)),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s long, q long, p long")
    out = df.select(G.derived_amount("s", "q", "p").alias("a"), G.derived_price("s", "q", "p").alias("pr"),
                    "s", "q", "p").collect()
    got = {(r.s, r.q, r.p): (r.a, r.pr) for r in out}
    for raw, expected in REPAIRS:
        assert got[raw] == expected, raw


def test_half_even_division_is_exact_for_large_values(spark):
    big = 2 ** 61 + 1
    df = spark.createDataFrame([(big, 2), (3 * 7, 2), (-5, 2), (2 ** 62, 3)], "n long, d long")
    got = [r[0] for r in df.select(G.div_round_half_even("n", "d")).collect()]
    assert got == [2 ** 60, 10, -2, 2 ** 62 // 3]


def test_decode_codes(spark):
    df = spark.createDataFrame([(" s",), ("S",), ("s ",), ("m",), ("X",), ("",), (None,), ("\ts",)], "c string")
    got = [r[0] for r in df.select(G.decode_codes("c", G.MARITAL_STATUS_CODES)).collect()]
    assert got == ["Single", "Single", "Single", "Married", "n/a", "n/a", "n/a", "n/a"]


def test_normalize_synonyms(spark):
    df = spark.createDataFrame([(" male",), ("F ",), ("FEMALE",), (" ",), (None,), ("?",), ("Female",)], "c string")
    got = [r[0] for r in df.select(G.normalize_synonyms("c", G.GENDER_SYNONYMS)).collect()]
    assert got == ["Male", "Female", "Female", "n/a", "n/a", "n/a", "Female"]


def test_normalize_country(spark):
    rows = [("USA ",), (" ",), (None,), ("de",), ("France ",), ("DE",), ("　US",), ("",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(G.normalize_country("c")).collect()]
    assert got == ["United States", "n/a", "n/a", "de", "France ", "Germany", "United States", "n/a"]


def test_trim_removes_unicode_spaces_but_not_tabs(spark):
    df = spark.createDataFrame([(" a　",), ("\tb ",), (" c ",), (None,)], "c string")
    got = [r[0] for r in df.select(G.trim_spaces("c")).collect()]
    assert got == ["a", "\tb", "c", None]


def test_key_split_and_prefixes(spark):
    df = spark.createDataFrame([("AC-HE-HL-U509-R",), ("AB",), ("",)], "k string")
    got = [tuple(r) for r in df.select(G.category_id("k"), G.product_number("k")).collect()]
    assert got == [("AC_HE", "HL-U509-R"), ("AB", ""), ("", "")]
    ids = spark.createDataFrame([("NASAW1",), ("NASNAS1",), ("nasAW1",), (None,)], "c string")
    assert [r[0] for r in ids.select(G.strip_prefix("c", "NAS")).collect()] == ["AW1", "NAS1", "nasAW1", None]
    locs = spark.createDataFrame([("CU-0001-2",), ("CU0003",)], "c string")
    assert [r[0] for r in locs.select(G.strip_separator("c")).collect()] == ["CU00012", "CU0003"]


def test_parse_int_date(spark):
    df = spark.createDataFrame([(20131201,), (20600101,), (0,), (32154,), (-2013120,), (None,)], "d long")
    got = [r[0] for r in df.select(G.parse_int_date("d")).collect()]
    assert got == [D(2013, 12, 1), D(2060, 1, 1), None, None, None, None]


def test_parse_int_date_fails_on_impossible_date(spark):
    df = spark.createDataFrame([(20210230,)], "d long")
    with pytest.raises(Exception, match="not a calendar date"):
        df.select(G.parse_int_date("d")).collect()
    assert df.select(G.parse_int_date("d", strict=False)).collect()[0][0] is None


def test_null_after_and_fallback(spark):
    as_of = D(2026, 1, 1)
    df = spark.createDataFrame([(as_of,), (D(2026, 1, 2),), (D(1916, 2, 10),), (None,)], "d date")
    assert [r[0] for r in df.select(G.null_after("d", as_of)).collect()] == [as_of, None, D(1916, 2, 10), None]
    pairs = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")],
                                  "a string, b string")
    assert [r[0] for r in pairs.select(G.master_fallback("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_yes_no(spark):
    df = spark.createDataFrame([("Yes",), ("no",), ("YES",), (None,), ("maybe",)], "c string")
    assert [r[0] for r in df.select(G.yes_no_boolean("c")).collect()] == [True, False, True, None, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1, 2, 3, "x")], "s long, q long, p long, c string")
    plan = df.select(G.derived_price("s", "q", "p"), G.decode_codes("c", G.GENDER_CODES),
                     G.parse_int_date("s"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_parse_int_date_agrees_with_the_calendar(spark):
    import random
    rng = random.Random(1)
    values = [10000000, 99999999, 99991231, 20240229, 20230229, 20211331, 20210431, 20210100, 20210001,
              9999999, 100000000, -20210101, 0]
    values += [rng.randint(10**7, 10**8 - 1) for _ in range(3000)]
    values += [rng.randint(1900, 2100) * 10000 + rng.randint(0, 13) * 100 + rng.randint(0, 32) for _ in range(3000)]

    def expected(v):
        if v <= 0 or len(str(v)) != 8:
            return None
        try:
            return D(v // 10000, v // 100 % 100, v % 100)
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.select("v", G.parse_int_date("v", strict=False).alias("d")).collect()
    assert {r.v: r.d for r in got} == {v: expected(v) for v in values}


def test_age_in_years_matches_calendar_arithmetic(spark):
    import random
    from goldleaf.plans.reports import age_in_years
    rng = random.Random(4)
    pairs = [(D(2000, 2, 29), D(2001, 2, 28)), (D(2000, 2, 29), D(2001, 3, 1)), (D(1990, 5, 10), D(2020, 5, 10)),
             (D(1990, 5, 10), D(2020, 5, 9)), (D(2020, 1, 1), D(2019, 12, 31))]
    pairs += [(D(1920, 1, 1) + dt.timedelta(days=rng.randint(0, 36000)),
               D(1990, 1, 1) + dt.timedelta(days=rng.randint(0, 15000))) for _ in range(2000)]

    def expected(b, o):
        return o.year - b.year - ((o.month, o.day) < (b.month, b.day))

    df = spark.createDataFrame(pairs, "b date, o date")
    got = [r[0] for r in df.select(age_in_years("b", "o")).collect()]
    assert got == [expected(b, o) for b, o in pairs]
