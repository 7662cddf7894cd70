"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, folder)``, works on all documents the stage
before it kept, and returns what is left.  Decisions fall per ``doc_id``;
documents without an id are never dropped for what another document holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import queries
from goldleaf.llm.exact_dedup import exact_duplicates
from goldleaf.llm.perplexity import classify_quality
from goldleaf.llm.simhash import near_duplicates
from goldleaf.session import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the dropped ids, which grow with the corpus and are never broadcast."""
    dropped = dropped.select("doc_id").distinct().hint("merge")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _whole_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns beside the whole row, whose other names then can't clash."""
    return docs.select(*needed, F.struct("*").alias("whole_row"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    judged = classify_quality(docs, queries.trusted_documents(spark, folder))
    return _without(docs, judged.where("NOT kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    grouped = exact_duplicates(_whole_rows(docs, "doc_id", "text"), carry=["whole_row"])
    return grouped.where("kept").select("whole_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    grouped = near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return _without(docs, grouped.where("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    mixed = queries.mix(_whole_rows(docs, "doc_id", "text", "source", "lang"), carry=["whole_row"])
    return mixed.where("sampled").select("whole_row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents.parquet`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
