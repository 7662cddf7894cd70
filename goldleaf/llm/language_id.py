"""Language identification with error-correcting output codes.

Every language gets a codeword, and one binary classifier per bit decides from
a text's character trigrams on which side of that bit its language lies.  The
codewords are rows of a Hadamard matrix, so any two differ in half of their
bits and single wrong classifiers are outvoted.  Decoding weighs each
classifier's loss by how well its two sides can be told apart and takes the
codeword with the least total loss; a runner-up close behind makes the text
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.text import text_of

#: Buckets that trigrams are hashed into.
BUCKETS = 1 << 14

#: Prediction of a text without a letter.
UNDETERMINED = "und"

#: A text is ambiguous if the best language's score is below this.
CLEAR_SCORE = 0.8

_PART = 1 << 20


def _trigrams(text: str) -> np.ndarray:
    """How often each bucket occurs among the trigrams of a lower-cased text."""
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data) - 2, _PART):
        part = data[at:at + _PART + 2].astype(np.uint32)
        codes = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount((codes * np.uint32(2654435761)) >> 18, minlength=BUCKETS)
    return counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("body"), batch.column("lang")):
            counts = _trigrams(text.as_py())
            lang = lang.as_py()
            totals[lang] = totals[lang] + counts if lang in totals else counts
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; every column tells some of them apart."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < max(8, languages):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    words = matrix[:languages]
    return words[:, (words != words[:1]).any(axis=0)]


class LanguageModel:
    """Classifiers of all bits, fitted on trigram counts per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.words = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        sides = [np.array([share[bit == side].mean(axis=0) for bit in self.words.T]) for side in (1, -1)]
        self.weights = np.log(sides[0] / sides[1]).T if self.words.size else np.zeros((BUCKETS, 0))
        apart = ((sides[0] - sides[1]) * self.weights.T).sum(axis=1) if self.words.size else np.zeros(0)
        self.trust = apart / apart.sum() if apart.sum() else apart

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its score between 0 and 1."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = _trigrams(text)
        margins = counts @ self.weights / np.sqrt(counts.sum())
        losses = np.logaddexp(0, -self.words * margins) @ self.trust
        likely = np.exp(2 * (losses.min() - losses))
        best = int(likely.argmax())
        return self.languages[best], float(likely[best] / likely.sum())


def train(texts: DataFrame) -> LanguageModel:
    """Fit the classifiers on all rows of ``texts`` (``body`` and a non-NULL ``lang``)."""
    counts = (texts.mapInArrow(_count_by_language, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # languages x BUCKETS rows at most
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    return LanguageModel(languages, table)


def _predictor(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: LanguageModel = model.value
        for batch in batches:
            found = [fitted.predict(text.as_py()) for text in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict the language of every text from its characters alone.

    ``known`` holds texts with their language under the same column names; rows
    without a language are ignored.  Returns one row per input row: ``id_col``,
    ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.  NULL texts and texts
    without a letter are ``und`` with score 0, as is every text if nothing is
    known.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[id_col]
    examples = known.where(F.col(lang_col).isNotNull()).select(text_of(text_col).alias("body"), F.col(lang_col).alias("lang"))
    model = spark.sparkContext.broadcast(train(examples))
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body"))
    found = texts.mapInArrow(_predictor(model), f"id {kind}, lang_pred string, score double")
    return found.select(F.col("id").alias(id_col), "lang_pred", "score", (F.col("score") < CLEAR_SCORE).alias("ambiguous"))
