"""Find personal data in text, with labelers that vote and a classifier that learns from them.

Patterns propose spans.  Those of a known form (e-mail and IP addresses, payment
cards, international phone numbers) are always reported.  The others need a
verdict, for which no labelled text exists.  Four labelers vote on every span:
its form, a gazetteer, the words before it, and known personal data close by.
Expectation-maximisation finds out how reliable each labeler is from the way
they agree, and so how likely each span is personal data.  From these
probabilities a classifier learns how such spans look, and it decides: it
averages the log odds of a span's features.

Texts and spans are only handled by DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.text import let, text_of
from goldleaf.session import stored

#: Characters before and after a span that its judges see.
CONTEXT = 40

#: Characters within which known personal data counts as close by.
CLOSE = 80

#: Buckets that the classifier's features are hashed into.
BUCKETS = 1 << 12

#: Spans of unknown form are reported from this probability on.
MIN_PROBABILITY = 0.5

#: Fitting ends once a round explains the votes no better than this per span.
LEAST_GAIN = 1e-6

TITLES = r"(?:Mrs?|Ms|Dr|Prof|Herrn?|Frau|Señora?|Monsieur|Madame)\.?"

#: Frequent given names of several languages.
GIVEN_NAMES = ("Alexander Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christine Claudia Daniel David "
               "Elizabeth Emma Francisco Hans Isabel James Javier Jean Jennifer John José Juan Julia Karin Laura "
               "Linda Lucas Manuel Maria Marie Mark Martin Mary Michael Monika Nathalie Nicolas Patricia Paul Peter "
               "Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William Wolfgang").split()

#: Words before a span that speak for or against personal data.
FOR_WORDS = (r"(?i)(?:call|phone|tel|fax|mobile|contact|e-?mail|card|account|iban|ssn|passport|dear|name|telefon|kontakt|"
             r"konto|karte|correo|teléfono|tarjeta|cuenta|courriel|téléphone|carte|compte)[^\p{L}\n]{0,6}$")
AGAINST_WORDS = (r"(?i)(?:version|release|isbn|issn|doi|order|invoice|article|section|page|figure|table|total|price|rfc|"
                 r"eur|usd)[^\p{L}\n]{0,6}$|[$€£#§]\x20?$")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    def value(digit: Column, place: Column) -> Column:
        return let(digit.cast("int") * (1 + place % 2), lambda n: n - F.when(n > 9, 9).otherwise(0))

    digits = F.regexp_extract_all(F.reverse(_digits(text)), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, n: total + n) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """A pattern, the test that its matches must pass, and what the first two labelers look for in them."""

    name: str
    pattern: str
    test: Callable[[Column], Column]
    good_form: str
    bad_form: str
    listed: str
    unlisted: str = "^$"


_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CARD_FORM = r"^(?:[0-9]{13,19}|(?:[0-9]{4}[\x20-]){3}[0-9]{4}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})$"
_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"

#: Patterns are possessive where giving back characters can't help, so that
#: they take no more time or stack on very long matches.
KNOWN = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda text: F.lit(True),
         good_form=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$", bad_form=r"(?i)\.(?:png|jpe?g|gif|svg|js|css)$",
         listed=r"(?i)\.(?:com|org|net|edu|gov|info|io|eu|de|at|ch|fr|es|it|nl|uk|us|ca|mx)$"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda text: text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
         good_form=r"^(?:[1-9][0-9]*(?:\.|$)){4}", bad_form=r"(?:^|\.)0[0-9]",
         listed="^$", unlisted=r"^(?:0|10|127|169\.254|192\.168|2[234][0-9]|25[0-5])\."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda text: F.length(_digits(text)).between(13, 19) & _passes_luhn(text),
         good_form=_CARD_FORM, bad_form=r"^([0-9])\1*$", listed=_ISSUERS),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: F.length(_digits(text)).between(9, 15),
         good_form=r"^\+[0-9]{1,3}[\x20.-]?(?:\([0-9]+\)[\x20.-]?)?[0-9]++(?:[\x20.-][0-9]++)*+$", bad_form=r"[\x20().-]{4}",
         listed=r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"),
)
SUSPECTED = (
    Kind("number", r"(?<![\p{L}0-9.+-])\(?[0-9][\x20()/.0-9-]{6,}[0-9](?![\p{L}0-9])", lambda text: F.length(_digits(text)).between(9, 19),
         good_form=_CARD_FORM + r"|^\(?0[0-9]{1,4}\)?[\x20/-]{0,3}[0-9]{3,}+(?:[\x20-][0-9]{2,}+)*+$",
         bad_form=r"^[0-9]{1,3}(?:[.\x20][0-9]{3})++$|[0-9]{4}-[0-9]{2}-[0-9]{2}|^(?:19|20)[0-9]{2}\x20?-", listed=_ISSUERS + r"|^\(?0"),
    Kind("name", rf"(?<![\p{{L}}])(?:{TITLES}\x20(?:\p{{Lu}}\p{{L}}+)|{'|'.join(GIVEN_NAMES)})(?:\x20\p{{Lu}}\p{{Ll}}++)++", lambda text: F.lit(True),
         good_form=f"^{TITLES}\\x20", bad_form=r"\x20(?:Street|Avenue|University|Inc|GmbH|Company|Straße)$",
         listed=rf"(?:^|\x20)(?:{'|'.join(GIVEN_NAMES)})\x20"),
    Kind("written_email", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]++)++",
         lambda text: F.lit(True), good_form=r"[A-Za-z]{2,}$", bad_form="^$", listed=r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk)$"),
)
KINDS = KNOWN + SUSPECTED
VOTES = ("form", "gazetteer", "words", "company")

_STEP = "struct<kind:int,at:int,step:int,length:int,passed:boolean,value:string,before:string,after:string>"


def _steps(text: Column, order: int, kind: Kind) -> Column:
    """For each match: characters since the start of the one before, its length, its test and what surrounds it."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    steps = let(F.split(text, kind.pattern), lambda gaps: let(found, lambda values: F.transform(values, lambda value, at: F.struct(
        F.lit(order).alias("kind"), at.alias("at"),
        (F.length(F.get(gaps, at)) + F.coalesce(F.length(F.get(values, at - 1)), F.lit(0))).alias("step"),
        F.length(value).alias("length"), kind.test(value).alias("passed"), value.alias("value"),
        F.right(F.get(gaps, at), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, at + 1), F.lit(CONTEXT)).alias("after")))))
    return F.when(text.rlike(kind.pattern), steps).otherwise(F.array().cast(f"array<{_STEP}>"))


def _by_kind(choose: Callable[[Kind], Column]) -> Column:
    """``choose`` for the kind of each row."""
    first, *rest = [(F.col("kind") == place, choose(kind)) for place, kind in enumerate(KINDS)]
    return reduce(lambda chain, case: chain.when(*case), rest, F.when(*first))


def _vote(against: Column, in_favour: Column) -> Column:
    """0 against, 2 in favour, 1 undecided."""
    return F.when(against, 0).when(in_favour, 2).otherwise(1)


def find_candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All spans that may be personal data, with the labelers' votes.

    A document without any has one row whose ``passed`` is not true.  Spans of
    unknown form that overlap one of a known form are left out.
    """
    text = text_of(text_col)
    steps = F.concat(*[_steps(text, order, kind) for order, kind in enumerate(KINDS)])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), steps.alias("steps"))
    rows = rows.select("row", "id", F.explode_outer("steps").alias("m")).select("row", "id", "m.*").repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.sum("step").over(so_far)).withColumn("stop", F.col("start") + F.col("length"))

    known = F.col("passed") & (F.col("kind") < len(KNOWN))
    order = Window.partitionBy("row").orderBy("start", "kind")
    rows = rows.select("*", F.max(F.when(known, F.col("stop"))).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("left"),
                       F.min(F.when(known, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("right"))
    overlaps = F.coalesce(F.col("left") > F.col("start"), F.lit(False)) | F.coalesce(F.col("right") < F.col("stop"), F.lit(False))
    close = F.coalesce(F.col("start") - F.col("left") <= CLOSE, F.lit(False)) | F.coalesce(F.col("right") - F.col("stop") <= CLOSE, F.lit(False))
    value, before = F.col("value"), F.col("before")
    return rows.select(
        "row", "id", "kind", "start", "stop", "value", "before", "after",
        (F.col("passed") & (known | ~overlaps)).alias("passed"),
        _vote(_by_kind(lambda k: value.rlike(k.bad_form)), _by_kind(lambda k: value.rlike(k.good_form))).alias("form"),
        _vote(_by_kind(lambda k: value.rlike(k.unlisted)), _by_kind(lambda k: value.rlike(k.listed))).alias("gazetteer"),
        _vote(before.rlike(AGAINST_WORDS), before.rlike(FOR_WORDS)).alias("words"),
        _vote(F.lit(False), close).alias("company"))


def _slots() -> Column:
    """A span's kind and each of its votes, as places in the tables that ``fit_labelers`` returns."""
    votes = [len(KINDS) + 3 * i + F.col(vote) for i, vote in enumerate(VOTES)]
    return F.array("kind", *votes)


def _total(slots: Column, table: np.ndarray) -> Column:
    values = F.lit(table)
    return F.aggregate(slots, F.lit(0.0), lambda total, slot: total + F.get(values, slot))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_labelers(candidates: DataFrame) -> np.ndarray:
    """Log probabilities of every kind and of every labeler's votes, by whether a span is personal data.

    Row 0 is for other spans, row 1 for personal data.  The first columns are
    the kinds, with the share of personal data in each; three more per labeler
    say how often it votes against, not at all and in favour.  Spark counts the
    spans of each kind with equal votes.  That gives a few hundred numbers however
    large the corpus is, and the fit needs nothing else.  The first round trusts
    every labeler a bit more than chance.
    """
    cases = candidates.groupBy(_slots().alias("slots")).agg(F.count("*").alias("n")).collect()
    slots, n = np.array([row["slots"] for row in cases]), np.array([row["n"] for row in cases], float)
    table = np.log(np.hstack([np.full((2, len(KINDS)), 0.5), np.tile([[0.5, 0.3, 0.2], [0.2, 0.3, 0.5]], len(VOTES))]))
    explained = -math.inf
    while len(cases):
        log = table[:, slots].sum(axis=2)  # of each case, if its spans are other ones or personal data
        either = np.logaddexp(*log)
        now = n @ either / n.sum()
        if now < explained + LEAST_GAIN:
            break
        explained = now
        counts = np.ones_like(table)  # one made-up span each keeps all rates above zero
        for row, part in zip(counts, n * np.exp(log - either)):
            np.add.at(row, slots, part[:, None])
        kinds, votes = counts[:, :len(KINDS)], counts[:, len(KINDS):].reshape(2, -1, 3)
        table = np.log(np.hstack([kinds / kinds.sum(axis=0), (votes / votes.sum(axis=2, keepdims=True)).reshape(2, -1)]))
    return table


def _features() -> Column:
    """Buckets of what the classifier looks at: a span's looks and its surroundings, each by kind."""
    value = F.col("value")
    shape = F.regexp_replace(F.regexp_replace(value, r"[0-9]+", "9"), r"\p{L}+", "a")
    seen = [F.lit(""), shape, F.length(_digits(value)), F.left(value, F.lit(1)), F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1),
            F.right("before", F.lit(1)), F.left("after", F.lit(1))]
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), "kind", x), F.lit(BUCKETS)).cast("int") for i, x in enumerate(seen)])


def train_classifier(candidates: DataFrame) -> np.ndarray:
    """The log odds that each feature bucket speaks for, learned from the labelers' probabilities."""
    table = fit_labelers(candidates)
    p = _probability(_total(_slots(), table[1] - table[0]))
    seen = candidates.select(p.alias("p"), F.explode(_features()).alias("bucket"))
    sums = seen.groupBy("bucket").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()  # BUCKETS rows at most
    counts = np.ones((2, BUCKETS))
    for row in sums:
        counts[:, row["bucket"]] += row["no"], row["yes"]
    return np.log(counts[1] / counts[0])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the spans of personal data in every whole text; one row per input row.

    Returns ``id_col`` and ``spans``, an array of (``start``, ``kind``, ``stop``,
    ``probability``) sorted by start and then by the kind's place in ``KINDS``,
    which ``kind`` is.  Positions count characters from 0, ``stop`` excluded.
    Spans of known form are reported whatever their probability.  NULL and empty
    texts, and texts without personal data, have an empty array; rows that
    repeat are each searched.
    """
    rows = stored(find_candidates(docs, id_col, text_col), "personal-data-candidates")
    weights = train_classifier(rows.where("passed"))
    features = _features()
    odds = _total(features, weights) / F.size(features)
    rows = rows.withColumn("probability", F.when(F.col("passed"), _probability(odds)))
    reported = F.col("passed") & ((F.col("kind") < len(KNOWN)) | (F.col("probability") >= MIN_PROBABILITY))
    span = F.struct("start", "kind", "stop", "probability")
    return rows.groupBy("row").agg(F.first("id").alias(id_col),
                                   F.sort_array(F.collect_list(F.when(reported, span))).alias("spans")).drop("row")
