"""The corpus operators applied to a folder of corpus tables.

Each function takes a session and a folder holding ``documents.parquet`` (and
``labels.parquet`` where it learns from judged documents) and returns one
DataFrame over the whole table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.alignment import align_texts, count_links
from goldleaf.llm.exact_dedup import exact_duplicates
from goldleaf.llm.language_id import identify_languages
from goldleaf.llm.mixing import mix_documents
from goldleaf.llm.packing import pack_sequences
from goldleaf.llm.personal_data import KINDS as PERSONAL_KINDS
from goldleaf.llm.personal_data import KNOWN, find_personal_data
from goldleaf.llm.perplexity import classify_quality
from goldleaf.llm.quality_rules import apply_quality_rules
from goldleaf.llm.repeated_passages import remove_repeated_passages
from goldleaf.llm.secrets import KINDS, find_secrets
from goldleaf.llm.simhash import near_duplicates
from goldleaf.llm.text import estimated_tokens, one_space, text_of
from goldleaf.llm.tokens import count_tokens, token_pieces
from goldleaf.llm.vector_codes import codebooks_digest, compress_vectors
from goldleaf.operators.joins import broadcast_if_small
from goldleaf.session import checkpoint_dir, stored

#: Session key naming the folder of token counts kept from run to run.  When
#: unset, a run starts with an empty folder of its own.
TOKEN_CACHE_KEY = "goldleaf.tokens.cache"

#: Tokens of one training sequence, and the id that ends a document.
SEQUENCE_TOKENS = 1024
END_ID = 2

#: Documents over this many tokens are flagged.
TOKEN_LIMIT = 512

#: Near duplicates: words of a shingle, and bits in which fingerprints may differ.
SHINGLE_WORDS = 3
MAX_BITS = 3

#: One document in so many is held out when languages are learned.
LANGUAGE_FOLDS = 5

#: How far the mixture flattens each dimension (1: natural shares, 0: equal ones).
MIXING_POWERS = {"source": 0.8, "lang": 0.8, "topic": 1.0}

#: Vector codes: parts of a vector, entries of a part's codebook, and rounds of learning.
VECTOR_PARTS = 8
CODEBOOK_ENTRIES = 16
CODEBOOK_ROUNDS = 6


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that reviewers judged to be of good quality."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the limit."""
    cache = spark.conf.get(TOKEN_CACHE_KEY, None) or f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    docs = _documents(spark, folder).select(
        "doc_id", "text", F.octet_length(text_of("text")).cast("long").alias("n_bytes"))
    return count_tokens(docs, _tokenizer(), cache, carry=["n_bytes"]).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of equal text, with the digest of each normalised text."""
    docs = _documents(spark, folder).select(
        "doc_id", "text", F.sha2(one_space(text_of("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences; ids appear as a checksum per piece."""
    pieces = token_pieces(docs, _tokenizer(), SEQUENCE_TOKENS, END_ID)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length",
                                  F.crc32("ids").alias("ids_crc32")), "token-pieces")
    carried = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pack_sequences(pieces, SEQUENCE_TOKENS, carried)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(_documents(spark, folder))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles nearly agree."""
    return near_duplicates(_documents(spark, folder), SHINGLE_WORDS, MAX_BITS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its shape and by how much it reads like trusted text."""
    return apply_quality_rules(_documents(spark, folder), trusted_documents(spark, folder))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its perplexity under a model of trusted text."""
    return classify_quality(_documents(spark, folder), trusted_documents(spark, folder))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of them is held out from learning."""
    docs = _documents(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    found = identify_languages(docs, docs.where(fold != 0))
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, listed as ``kind:start:end``."""
    base = {kind.name: place for place, kind in enumerate(KINDS) if kind.name in ("assign", "access", "hex")}
    names = F.array(*[F.lit(kind.name) for kind in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long").alias(f"n_{name}")
              for name, place in base.items()]
    known = F.filter("spans", lambda s: s["kind"].isin(*base.values()))
    return find_secrets(_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _topic(text: Column) -> Column:
    """What a text is about, as far as plain marks tell."""
    return (F.when(text.rlike(r"(?i)all rights reserved|copyright|licen[cs]ed? under"), "legal")
            .when(text.rlike(r"[\w.+-]+@[\w-]+\.\w+|\+\d[\d ()-]{8,}"), "contact")
            .otherwise("general"))


def mix(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Balance documents over sources, languages and topics by their estimated tokens."""
    text = text_of("text")
    return mix_documents(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": _topic(text)},
                         estimated_tokens(text), MIXING_POWERS, carry=carry)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return mix(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier in the corpus."""
    cut = remove_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all vectors of ``embeddings.parquet`` to codes of eight bytes, with the error per vector and label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), VECTOR_PARTS,
                                        CODEBOOK_ENTRIES, CODEBOOK_ROUNDS, carry=["label"])
    coded = stored(coded, "vector-codes")
    totals = broadcast_if_small(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).alias("t")
    return coded.alias("c").join(totals, F.col("c.label").eqNullSafe(F.col("t.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align every document's tokens under two tokenizers, and say how usual its links are."""
    aligned = align_texts(_documents(spark, folder), _tokenizer(), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = count_links(aligned.select("*", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document, listed as ``kind:start:end``."""
    names = F.array(*[F.lit(kind.name) for kind in PERSONAL_KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def of(place: int) -> Column:
        return F.filter("spans", lambda s: s["kind"] == place)

    of_kind = [of(place) for place in range(len(KNOWN))]
    counts = [F.size(spans).cast("long").alias(f"n_{kind.name}") for kind, spans in zip(KNOWN, of_kind)]
    by_kind = F.concat(*of_kind, F.filter("spans", lambda s: s["kind"] >= len(KNOWN)))
    return find_personal_data(_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(listed(F.concat(*of_kind)), 256).alias("base_sha256"), listed(by_kind).alias("spans"))
