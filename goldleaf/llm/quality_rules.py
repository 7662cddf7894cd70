"""Quality rules: counts of a text's shape and an n-gram likelihood ratio.

The shape rules reject very short and very repetitive texts.  All others are
judged by how much likelier their n-grams are in trusted text than in the
corpus at large.  One- and two-word n-grams are hashed into a fixed number of
buckets; each side is a smoothed multinomial over the buckets, and a text's
score is the mean log ratio of its n-grams, so length does not matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.text import let, one_space, sampled_ids, text_of

#: Buckets of the two multinomials; their log ratios travel with the plan.
BUCKETS = 1 << 14

#: Trusted documents the target side learns from, at most (8 bytes each, broadcast).
TRUSTED_DOCUMENTS = 100_000

#: Added to every bucket's count on both sides.
SMOOTHING = 1.0

#: A text whose mean log ratio lies below this is rejected.
MIN_SCORE = -0.08

#: The shape rules: fewest words, and the largest share of repeated words.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _words(text: Column) -> Column:
    return F.filter(F.split(F.trim(one_space(text)), " "), lambda word: word != "")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows of three that occur more than once.

    ``windows`` holds a hash of the window that starts at each word.
    """
    def covered(order: Column) -> Column:
        repeats = F.filter(order, lambda w, i: (F.get(order, i - 1)["hash"].eqNullSafe(w["hash"]))
                           | F.get(order, i + 1)["hash"].eqNullSafe(w["hash"]))
        starts = F.array_sort(F.transform(repeats, lambda w: w["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
            lambda done: done["n"])

    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(order, covered))


def _buckets(words: Column, buckets: int) -> Column:
    """The bucket of every word and of every pair of neighbours (the last word's has one word)."""
    slot = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    return F.concat(F.transform(words, lambda w: slot(w, F.lit(1))),
                    F.transform(words, lambda w, i: slot(w, F.get(words, i + 1))))


def text_shape(text: Column) -> Column:
    """A struct of counts over a text without NULL, and its n-gram source ``words``.

    ``word_chars``: characters in words; ``n_symbols``: characters among
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in three-word windows that occur twice or
    more, the first time included.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        let(windows(words), _repeated_words).cast("long").alias("n_repeat_words"),
        words.alias("words")))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               buckets: int = BUCKETS, trusted_documents: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """The log ratio of trusted to raw probability of each bucket.

    ``trusted`` lists the ids of trusted documents.  Without any, every ratio
    is zero.
    """
    ids = F.broadcast(sampled_ids(trusted, id_col, trusted_documents).withColumn("target", F.lit(1)))
    marked = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body")).join(ids, "id", "left")
    grams = marked.select("target", F.explode(let(_words(F.col("body")), lambda w: _buckets(w, buckets))).alias("bucket"))
    counts = np.zeros((2, buckets))
    for row in grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("target").alias("target")).collect():
        counts[:, row["bucket"]] = row["target"], row["raw"]
    if not counts[0].any():
        return np.zeros(buckets)
    target, raw = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    return np.log(target / raw)


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", min_score: float = MIN_SCORE,
                        buckets: int = BUCKETS) -> DataFrame:
    """Judge every text; one row per input row.

    Returns ``id_col``, the counts of ``text_shape``, ``base_failed`` (too few
    or too often repeated words), ``score`` (mean log ratio; NULL without a
    word) and ``kept``.  NULL, empty and blank texts have no words and fail.
    ``trusted`` holds the ids of documents known to be good; with none at all
    only the shape rules decide.
    """
    ratios = F.lit(log_ratios(docs, trusted, id_col, text_col, buckets))
    mean_ratio = let(_buckets(F.col("shape.words"), buckets), lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket)) / F.size(grams))
    scored = docs.select(F.col(id_col).alias("id"), text_shape(text_of(text_col)).alias("shape")).select(
        "id", "shape.*", F.when(F.col("shape.n_words") > 0, mean_ratio).alias("score"))
    shape = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(F.col("id").alias(id_col), *shape, failed.alias("base_failed"), "score",
                         (~failed & (F.coalesce("score", F.lit(0.0)) >= min_score)).alias("kept"))
