"""Quality classifier: perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of 4-grams of
characters, every code point being a character of its own.  Its tables grow
with the text and stay sharded: discounts, context weights and continuation
counts come from joins and aggregates of the count tables.

Documents are dealt into blocks.  Only the distinct grams of a block are joined
to the model, and their log probabilities return to the block, where they are
summed for each document.

A document is rejected if its perplexity exceeds a limit set by quantiles of
the trusted documents of its own language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.text import text_of
from goldleaf.operators.joins import broadcast_if_small
from goldleaf.session import stored

ORDER = 4

#: Code points there are, and the bits that hold one.  The three characters
#: before a gram's last one share a 64-bit number, its context.
CODE_POINTS = 0x110000
POINT_BITS = 21

#: Bytes of text in a block, about.  Larger blocks repeat fewer grams, smaller
#: ones need less memory.
BLOCK_BYTES = 6 << 20

#: Characters' worth of average trusted text added to each document, so that
#: a few unusual words do not condemn a short one.
PRIOR_CHARS = 100

#: The limit is the median plus this many times the distance from the median
#: to the upper quantile, both over the logarithm of trusted perplexities.  Few
#: trusted documents would not show a quantile near 1 itself.
UPPER_QUANTILE = 0.95
SPREAD = 2.5

#: Codes below this are told apart by marking them in an array, others by sorting.
_MARKED = 1 << 25


def _distinct(codes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place of each code among them."""
    if bound > _MARKED:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(bound, bool)
    seen[codes] = True
    values = np.flatnonzero(seen)
    places = np.zeros(bound, np.int32)
    places[values] = np.arange(len(values))
    return values, places[codes]


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and last characters of the distinct 4-grams, and each character's gram.

    Every text starts after three line breaks, so it has as many grams as
    characters.
    """
    start = "\n" * (ORDER - 1)
    points = np.frombuffer("".join([start + text for text in texts]).encode("utf-32-le", "replace"), "<u4")
    inside = np.ones(len(points), bool)
    starts = np.cumsum([0] + [len(text) + ORDER - 1 for text in texts])[:-1]
    for shift in range(ORDER - 1):
        inside[starts + shift] = False
    alphabet, chars = _distinct(points, CODE_POINTS)
    known, places = alphabet.astype(np.int64), chars
    for length in range(2, ORDER + 1):
        codes = places[:-1].astype(np.int64) * len(alphabet) + chars[length - 1:]
        if length == ORDER:
            codes = codes[inside[ORDER - 1:]]
        values, places = _distinct(codes, len(known) * len(alphabet))
        before, last = known[values // max(1, len(alphabet))], alphabet[values % max(1, len(alphabet))]
        known = before << POINT_BITS | last if length < ORDER else before
    return known, last, places


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every text: blocks are formed twice, which moves all texts twice."""
    zstd = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        bodies = pa.array([zstd.compress(body) for body in batch["body"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("body"), "body", bodies)


def _bodies(texts: pa.Table) -> list[str]:
    zstd = zstandard.ZstdDecompressor()
    return [zstd.decompress(body).decode("utf-8", "replace") for body in texts["body"].to_pylist()]


def _count_grams(key: tuple, texts: pa.Table, ids: pa.Table) -> pa.Table:
    """A block's distinct grams, with their count in trusted texts."""
    bodies = _bodies(texts)
    contexts, last, places = _grams(bodies)
    trusted = pc.is_in(texts["id"], value_set=ids["id"].combine_chunks()).to_numpy()
    counted = places[np.repeat(trusted.astype(bool), [len(body) for body in bodies])]
    return pa.table({
        "block": pa.array(np.full(len(contexts), key[0].as_py()), pa.int32()),
        "place": pa.array(np.arange(len(contexts)), pa.int32()), "context": pa.array(contexts, pa.int64()),
        "last": pa.array(last, pa.int32()), "n": pa.array(np.bincount(counted, minlength=len(contexts)), pa.int64())})


def _score(texts: pa.Table, grams: pa.Table) -> pa.Table:
    """Log likelihood of each text of a block."""
    bodies = _bodies(texts)
    chars = np.array([len(body) for body in bodies], np.int64)
    logs = np.zeros(len(grams))
    logs[grams["place"].to_numpy()] = grams["log"].to_numpy()
    so_far = np.concatenate([[0.0], np.cumsum(logs[_grams(bodies)[2]])])
    ends = np.cumsum(chars)
    return pa.table({"id": texts["id"], "lang": texts["lang"], "n_chars": chars,
                     "log_likelihood": so_far[ends] - so_far[ends - chars]})


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    row = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    once, rest = row[0], row[1:]
    if not once or not all(rest):
        return [0.5, 0.75, 1.0]  # too little text for the estimate
    y = once / (once + 2 * rest[0])
    return [min(k, max(0.1, k - (k + 1) * y * row[k] / row[k - 1])) for k in (1, 2, 3)]


def _end_of_context(chars: int) -> Column:
    return F.col("context").bitwiseAND(F.lit((1 << POINT_BITS * chars) - 1).cast("long"))


def log_probabilities(counts: DataFrame) -> DataFrame:
    """Log probability of each gram's last character after its context.

    ``counts`` has ``context``, ``last`` and ``n``, the gram's count in trusted
    text, which may be 0.  The characters of all grams are equally likely where
    trusted text tells nothing.
    """
    tables = [counts]
    for chars in range(ORDER - 2, -1, -1):  # shorter grams count the characters seen before them
        shorter = tables[-1].groupBy(_end_of_context(chars).alias("context"), "last")
        tables.append(stored(shorter.agg(F.count_if(F.col("n") > 0).alias("n")), "gram-counts"))

    likely = None
    for chars, table in enumerate(reversed(tables)):
        one, two, more = _discounts(table)
        n, total = F.col("n"), F.col("total")
        taken = F.when(n == 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)
        same = Window.partitionBy("context")
        table = table.select("context", "last", "n", taken.alias("taken"), F.sum("n").over(same).alias("total"),
                             F.sum(taken).over(same).alias("left_over"))
        if likely is None:
            table = table.withColumn("shorter", F.lit(1 / max(1, table.count())))
        else:
            table = table.withColumn("end", _end_of_context(chars - 1)).join(
                likely.select(F.col("context").alias("end"), "last", F.col("likely").alias("shorter")), ["end", "last"])
        seen = (n - F.col("taken") + F.col("left_over") * F.col("shorter")) / total
        likely = table.select("context", "last", F.when(total > 0, seen).otherwise(F.col("shorter")).alias("likely"))
    return likely.select("context", "last", F.log("likely").alias("log"))


def _log_likelihoods(texts: DataFrame, ids: DataFrame, kind: str) -> DataFrame:
    """Score ``texts`` under a model of those whose ids are in ``ids``."""
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)
    block = lambda value: F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int").alias("block")
    # Texts without an id are never trusted, so they need not meet the ids and are spread by what they say.
    dealt = texts.select("id", "lang", F.col("body").cast("binary").alias("body"),
                         F.when(F.col("id").isNull(), block("body")).otherwise(block("id")).alias("block"))
    dealt = dealt.mapInArrow(_compress, f"id {kind}, lang string, body binary, block int").groupBy("block")
    grams = stored(dealt.cogroup(ids.select("id", block("id")).groupBy("block")).applyInArrow(
        _count_grams, "block int, place int, context long, last int, n long"), "block-grams")
    counts = stored(grams.groupBy("context", "last").agg(F.sum("n").alias("n")), "gram-counts")
    found = grams.join(log_probabilities(counts), ["context", "last"]).select("block", "place", "log")
    return stored(dealt.cogroup(found.groupBy("block")).applyInArrow(
        _score, f"id {kind}, lang string, n_chars long, log_likelihood double"), "log-likelihoods")


def classify_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """Score every text against trusted text of its language; one row per input row.

    ``trusted`` holds the ids of trusted documents; all of them train the
    model.  Returns ``id_col``, ``perplexity`` (per character), ``max_perplexity``
    and ``kept``.  Documents without a language form a language of their own.
    A language without trusted documents takes the limit of all trusted text;
    without any at all, every document is kept.  Empty and NULL texts have the
    average perplexity and are kept: this classifier finds no fault in them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                        text_of(text_col).alias("body"))
    # Trusted ids grow with the corpus, so they meet the texts in a shuffle, never in a broadcast.
    ids = trusted.select(F.col(id_col).cast(kind).alias("id")).where("id IS NOT NULL").distinct().hint("merge")
    scores = _log_likelihoods(texts, ids, kind)

    good = scores.join(ids, "id", "left_semi")
    total = good.agg(F.sum("log_likelihood"), F.sum("n_chars")).first()
    average = -total[0] / total[1] if total[1] else math.log(CODE_POINTS)
    entropy = (PRIOR_CHARS * average - F.col("log_likelihood")) / (PRIOR_CHARS + F.col("n_chars"))
    points = F.percentile_approx(entropy, F.array(F.lit(0.5), F.lit(UPPER_QUANTILE)), F.lit(10_000))
    limit = (points[0] + SPREAD * (points[1] - points[0])).alias("limit")
    limits = stored(good.groupBy("lang").agg(limit), "language-limits")
    overall = good.agg(limit).first()["limit"]
    judged = scores.withColumn("entropy", entropy).join(broadcast_if_small(limits), "lang", "left")
    judged = judged.withColumn("limit", F.coalesce("limit", F.lit(overall).cast("double"), F.lit(math.inf)))
    return judged.select(F.col("id").alias(id_col), F.exp("entropy").alias("perplexity"),
                         F.exp("limit").alias("max_perplexity"), (F.col("entropy") <= F.col("limit")).alias("kept"))
