"""Property tests: the text rules agree with plain-Python statements of the same rules."""

from hypothesis import given, settings
from hypothesis import strategies as st

from goldleaf import functions as G

SPACE_CHARS = list(G.SPACES) + ["\t", "\n"]
CODES = ["s", "S", "m", "M", "f", "F", "de", "DE", "US", "USA", "us", "female", "MALE", "x", "", "France"]

text = st.one_of(
    st.none(),
    st.builds(lambda pre, core, post: pre + core + post,
              st.text(st.sampled_from(SPACE_CHARS), max_size=3),
              st.sampled_from(CODES),
              st.text(st.sampled_from(SPACE_CHARS), max_size=3)),
    st.text(max_size=6),
)


def py_trim(v):
    return None if v is None else v.strip(G.SPACES)


def py_decode(v, mapping):
    return mapping.get(py_trim(v).upper(), "n/a") if v is not None else "n/a"


def py_country(v):
    if v is None:
        return "n/a"
    t = py_trim(v)
    if t == "DE":
        return "Germany"
    if t in ("US", "USA"):
        return "United States"
    if t == "":
        return "n/a"
    return v


@settings(max_examples=25, deadline=None)
@given(st.lists(text, min_size=1, max_size=40))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", G.trim_spaces("v").alias("t"), G.decode_codes("v", G.GENDER_CODES).alias("g"),
                     G.normalize_synonyms("v", G.GENDER_SYNONYMS).alias("s"),
                     G.normalize_country("v").alias("c")).collect()
    for r in rows:
        v = values[r.i]
        assert r.t == py_trim(v)
        assert r.g == py_decode(v, G.GENDER_CODES)
        expected_s = "n/a" if v is None else next(
            (label for label, spellings in G.GENDER_SYNONYMS.items() if py_trim(v).upper() in spellings), "n/a")
        assert r.s == expected_s
        assert r.c == py_country(v)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**6, 10**6)),
                          st.one_of(st.none(), st.integers(-50, 50)),
                          st.one_of(st.none(), st.integers(-10**4, 10**4))), min_size=1, max_size=40))
def test_measure_repairs_match_python(spark, triples):
    from fractions import Fraction

    def amount(s, q, p):
        expected = None if q is None or p is None else q * abs(p)
        bad = s is None or s <= 0 or (expected is not None and s != expected)
        return expected if bad else s

    def price(s, q, p):
        if p is None or p <= 0:
            if s is None or q is None or q == 0:
                return None
            return round(Fraction(s, q))  # Python rounds halves to even
        return p

    df = spark.createDataFrame([(i, *t) for i, t in enumerate(triples)], "i int, s long, q long, p long")
    rows = df.select("i", G.derived_amount("s", "q", "p").alias("a"), G.derived_price("s", "q", "p").alias("pr")).collect()
    for r in rows:
        s, q, p = triples[r.i]
        assert r.a == amount(s, q, p), (s, q, p)
        assert r.pr == price(s, q, p), (s, q, p)
