"""Token ids and token counts of a byte-level BPE tokenizer file.

Counting goes through a digest cache: a table of (text digest, tokens) per
tokenizer version.  Only texts whose digest the cache lacks are encoded, each
distinct one once, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.text import text_of

#: How byte-level BPE splits a text before merging: contractions, then runs of
#: letters, digits or other marks with one leading space, then white space.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from text to its ids, as the ``tokenizers`` library gives them.

    ``definition`` is the content of a byte-level BPE ``tokenizer.json`` without
    a normaliser.  The library itself encodes texts that hold a special token's
    string; all others go through ``tiktoken`` with the same vocabulary, which
    gives the same ids several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    content = json.loads(definition)
    if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("a byte-level BPE tokenizer without a normaliser is needed")
    special = [t["content"] for t in content["added_tokens"]]
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in piece): rank
             for piece, rank in content["model"]["vocab"].items() if piece not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(fast.encode_ordinary(text), dtype="<u4")

    return encode


def _counter(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        for batch in batches:
            tokens = [len(encode(text.as_py())) for text in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(tokens, pa.int64())], ["digest", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Tokens of every whole text, by way of the digest cache in folder ``cache``.

    Returns one row per input row: ``id_col``, the ``carry`` columns and
    ``n_tokens``.  A NULL text counts as empty and has no tokens.  No begin,
    end or padding tokens are counted.  Runs may share a cache folder, also at
    the same time: a digest that two runs append counts once.  Rows that repeat an
    id together with its text are each encoded.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    cache = f"{cache.rstrip('/')}/tokenizer={version}"
    schema = "digest string, n_tokens long"
    spark.createDataFrame([], schema).write.mode("append").parquet(cache)  # makes the folder

    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text_of(text_col), 256).alias("digest"),
                       *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)])
    known = spark.read.schema(schema).parquet(cache)
    misses = (rows.groupBy("digest").agg(F.min("id").alias("id"))
              .join(known, "digest", "left_anti"))

    # One row of each missing text; its id keeps copies of a text from meeting in one task.
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body"))
    texts = texts.withColumn("digest", F.sha2("body", 256)).alias("t")
    wanted = misses.alias("m")
    texts = texts.join(wanted, (F.col("t.digest") == F.col("m.digest"))
                       & F.col("t.id").eqNullSafe(F.col("m.id")), "left_semi")
    (texts.select("digest", "body").mapInArrow(_counter(definition), schema)
     .write.mode("append").parquet(cache))

    counts = (spark.read.schema(schema).parquet(cache)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return rows.join(counts, "digest").select(
        F.col("id").alias(id_col), *[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)],
        "n_tokens")


def _piece_cutter(definition: str, capacity: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        for batch in batches:
            source, number, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("body")):
                tokens = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(tokens) % capacity or capacity
                edges = [0, *range(first, len(tokens) + 1, capacity)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    source.append(row)
                    number.append(n)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(source, pa.int64())), pa.array(number, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"])
    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as token ids followed by ``end_id``, cut to ``capacity``.

    Returns per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers).  Only documents over ``capacity`` are cut; all their pieces but
    the first are full.  A NULL or empty text is the end id alone.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body"))
    pieces = texts.mapInArrow(_piece_cutter(definition, capacity, end_id),
                              f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)

