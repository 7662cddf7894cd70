"""Find secrets in text: known shapes, and strings that look random.

Known shapes are patterns.  Random-looking strings are runs of one character
class in which some window of 20 characters has a high Shannon entropy for that
class, unless an allow list explains them.  Only the lengths between matches leave a text;
running sums turn them into positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.text import let, text_of

#: Characters of the sliding window.
WINDOW = 20

#: Names put together from words and short numbers, such as identifiers and file
#: names.  Between separators, letters of one case are a word; elsewhere a word is
#: one that can be spoken: three letters or more, a vowel, never four consonants on end.
ORDINARY_NAME = (
    r"(?:[-_/=]|(?<![A-Za-z0-9])(?:[A-Z]++|[A-Z]?[a-z]++)(?![A-Za-z0-9])|[0-9]{1,4}+(?![0-9])|[A-Z][a-z]{1,2}+(?![a-z])"
    r"|[A-Z]*+(?=[a-z]*[aeiouy])(?![a-z]*[b-df-hj-np-tv-xz]{4})[a-z]{3,}+)++"
)

#: What the search for random strings leaves out: plain words, plain numbers,
#: UUIDs, ordinary names, documented example keys, and the strings
#: that the known shapes ``access`` and ``hex`` report.
ALLOWED = (
    r"[A-Za-z]+",
    r"[0-9]+",
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    ORDINARY_NAME,
    r".*EXAMPLE.*",
    r"AKIA[A-Z0-9]{16,}",
    r"[0-9a-f]{24,}",
)

#: The entropy that makes an unbroken run of letters and digits look random, by
#: its characters: 99 % of random strings of 20 such characters reach it.
#: Upper case includes base32.  ``random_hex`` judges the hexadecimal runs.
CLASS_BITS = ((r"[a-z0-9]+", 3.42), (r"[A-Z0-9]+", 3.34), (r"[A-Za-z0-9]+", 3.64))

#: The same for runs with other characters, which are often joined words.
MIXED_BITS = 3.9


@dataclass(frozen=True)
class Kind:
    """A pattern and the test that each of its matches must pass."""

    name: str
    pattern: str
    test: Callable[[Column], Column]
    tested_group: int = 0


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters of ``text``.

    The window moves one character at a time; only the counts of the character
    that leaves and of the one that enters change the sum.  Shorter texts give
    NULL.
    """
    def part(n: Column) -> Column:  # n * log2(n)
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(chars: Column, char: Column) -> Column:
        return F.size(chars) - F.size(F.array_remove(chars, char))

    def slide(chars: Column) -> Column:
        def step(state: Column, char: Column, at: Column) -> Column:
            full = at >= window
            inside = F.slice(chars, F.greatest(at - window, F.lit(0)) + 1, F.least(at, F.lit(window)))
            kept = F.when(full, F.slice(inside, 2, window)).otherwise(inside)
            leaves = F.when(full, let(count(inside, F.get(inside, F.lit(0))), lambda n: part(n) - part(n - 1))).otherwise(0.0)
            enters = let(count(kept, char), lambda n: part(n + 1) - part(n))
            return let(state["sum"] - leaves + enters, lambda now: F.struct(
                now.alias("sum"), F.when(at >= window - 1, F.least(state["least"], now)).alias("least")))

        places = F.transform(chars, lambda char, at: F.struct(char.alias("char"), at.alias("at")))
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))
        return F.aggregate(places, start, lambda state, place: step(state, place["char"], place["at"]),
                           lambda state: F.log2(F.lit(float(window))) - state["least"] / window)

    return let(F.split(text, ""), slide)


def _explained(text: Column) -> Column:
    return text.rlike("^(?:" + "|".join(f"(?:{pattern})" for pattern in ALLOWED) + ")$")


def _looks_random(text: Column, bits: Column) -> Column:
    return F.when(_explained(text), False).otherwise(F.coalesce(peak_entropy(text) >= bits, F.lit(False)))


def _random_run(text: Column) -> Column:
    """Whether a run, or an unbroken part of it, looks random for its class of characters."""
    def bits(part: Column) -> Column:
        limit = F.when(part.rlike("^[0-9A-Fa-f]+$"), MIXED_BITS)
        for pattern, least in CLASS_BITS:
            limit = limit.when(part.rlike(f"^{pattern}$"), least)
        return limit.otherwise(MIXED_BITS)

    parts = F.regexp_extract_all(text, F.lit(f"[A-Za-z0-9]{{{WINDOW},}}"), F.lit(0))
    return ~_explained(text) & F.exists(F.array_distinct(F.concat(F.array(text), parts)), lambda part: _looks_random(part, bits(part)))


#: The known shapes come first; spans with equal starts keep this order.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda value: F.length(value) >= 6, tested_group=2),
    Kind("access", r"AKIA[A-Z0-9]+", lambda text: F.length(text) >= 20),
    Kind("hex", r"[0-9a-f]{24,}", lambda text: F.lit(True)),
    Kind("random_hex", r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}+", lambda text: _looks_random(text, F.lit(3.0))),
    Kind("random_base64", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", _random_run),
)


def _steps(text: Column, order: int, kind: Kind) -> Column:
    """For each match: characters since the start of the one before, its length, and its test."""
    pattern = F.lit(kind.pattern)
    gaps = F.split(text, kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(kind.tested_group))
    before = lambda m, at: F.coalesce(F.length(F.get(m, at - 1)), F.lit(0))
    steps = let(gaps, lambda g: let(tested, lambda t: let(found, lambda m: F.transform(m, lambda text, at: F.struct(
        F.lit(order).alias("kind"), at.alias("at"), (F.length(F.get(g, at)) + before(m, at)).alias("step"),
        F.length(text).alias("length"), kind.test(F.get(t, at)).alias("secret"))))))
    return F.when(text.rlike(kind.pattern), steps).otherwise(
        F.array().cast("array<struct<kind:int,at:int,step:int,length:int,secret:boolean>>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the spans of all secrets; one row per input row.

    Returns ``id_col`` and ``spans``, an array of (``start``, ``kind``,
    ``stop``) sorted by start and then by the kind's place in ``KINDS``, which
    ``kind`` is.  Positions count characters from 0, ``stop`` excluded.  A
    random-looking string may also lie in a span of a known shape.  A text
    without secrets, an empty and a NULL one have an empty array.
    """
    text = text_of(text_col)
    steps = F.concat(*[_steps(text, order, kind) for order, kind in enumerate(KINDS)])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), steps.alias("steps"))
    rows = rows.select("row", "id", F.explode_outer("steps").alias("m")).select("row", "id", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.repartition("row").withColumn("start", F.sum("step").over(so_far))
    span = F.struct(F.col("start"), F.col("kind"), (F.col("start") + F.col("length")).alias("stop"))
    return rows.groupBy("row").agg(
        F.first("id").alias(id_col), F.sort_array(F.collect_list(F.when(F.col("secret"), span))).alias("spans")).drop("row")
