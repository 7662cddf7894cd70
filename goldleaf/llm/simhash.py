"""Near-duplicate detection by SimHash with pivot distance tables.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form components.

Two fingerprints that differ in at most ``d`` bits agree in at least three of
``d + 3`` bit blocks.  So each distinct fingerprint is filed once under every
choice of three blocks, and only fingerprints filed together are compared.
Inside such a bucket a table of Hamming distances to fixed pivot fingerprints
discards pairs: the distances of two fingerprints to any pivot differ by no
more than the fingerprints do from each other.  Pairs that pass every pivot are
verified bit by bit.

A bucket never emits its pairs.  It is searched breadth first, comparing what
was reached with what was not, and yields one link per fingerprint reached.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.components import connected_components
from goldleaf.llm.text import text_of
from goldleaf.session import stored

#: Reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)

_SPACES = re.compile(rb"[\x20\x09-\x0D]+")
_UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Shingle hashes whose bits are counted at once.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a UTF-8 text over shingles of ``words`` words.

    A bit is set if more than half of the shingles' XXH64 (seed 42) have it.
    """
    import xxhash

    parts = _SPACES.sub(b" ", text.translate(_UPPER_TO_LOWER)).strip(b" ")
    if not parts:
        return 0
    spaces = np.flatnonzero(np.frombuffer(parts, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(parts)]
    if len(starts) > words:
        starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    else:
        starts, ends = [0], [len(parts)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(parts[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("body")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])
    return run


def _near(one: np.uint64, one_table: np.ndarray, prints: np.ndarray, tables: np.ndarray,
          max_bits: int) -> np.ndarray:
    """Positions in ``prints`` within ``max_bits`` of ``one``."""
    passed = np.flatnonzero((np.abs(tables - one_table) <= max_bits).all(axis=1))
    return passed[np.bitwise_count(prints[passed] ^ one) <= max_bits]


def _bucket_links(prints: np.ndarray, tables: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of near fingerprints connect."""
    links, unseen = [], np.arange(len(prints))
    while len(unseen) > 1:
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            at = reached.pop()
            near = _near(prints[at], tables[at], prints[unseen], tables[unseen], max_bits)
            if len(near):
                links += [(at, to) for to in unseen[near]]
                reached += unseen[near].tolist()
                unseen = np.delete(unseen, near)
    return links


def _links(max_bits: int):
    """Link fingerprints in batches that are sorted by bucket."""
    def search(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.uint64)
        edges = np.flatnonzero(np.diff(bucket)) + 1
        first, size = np.r_[0, edges], np.diff(np.r_[0, edges, len(bucket)])
        shared = np.repeat(size > 1, size)
        tables = np.zeros((len(prints), len(PIVOTS)), np.int8)
        tables[shared] = np.bitwise_count(prints[shared, None] ^ PIVOTS)
        pairs = first[size == 2]
        near = (np.abs(tables[pairs] - tables[pairs + 1]) <= max_bits).all(axis=1)
        pairs = pairs[near]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        links = [np.column_stack([pairs, pairs + 1])]
        for a, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            found = _bucket_links(prints[a:a + n], tables[a:a + n], max_bits)
            if found:
                links.append(np.array(found) + a)
        ends = prints[np.concatenate(links)].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            bucket = np.r_[bucket, batch.column("bucket").to_numpy()]
            prints = np.r_[prints, batch.column("print").to_numpy()]
            done = np.searchsorted(bucket, bucket[-1]) if len(bucket) else 0  # the last may go on
            if done:
                yield search(bucket[:done], prints[:done])
                bucket, prints = bucket[done:], prints[done:]
        if len(bucket):
            yield search(bucket, prints)
    return run


def _bucket_keys(max_bits: int) -> list:
    """A hash of each choice of three bit blocks, with the choice itself."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(blocks, 3)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.col("print").bitwiseAND(F.lit(signed)), F.lit(n)))
    return keys


def near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents by chains of near fingerprints.

    Letters A-Z are lowered, a shingle is ``words`` consecutive words (all of
    them in a shorter text), and documents are linked whose fingerprints differ
    in at most ``max_bits`` bits.  Returns one row per input row: ``id_col``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    links reach.

    NULL, empty and blank texts have fingerprint zero and are linked like any
    other.  A NULL id is never the smallest unless a component has no other.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("body"))
    marked = stored(texts.mapInArrow(_fingerprints(words), f"id {kind}, print long"), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("id").alias("first_id"))

    filed = (distinct.select("print", F.explode(F.array(*_bucket_keys(max_bits))).alias("bucket"))
             .repartition("bucket").sortWithinPartitions("bucket"))
    links = filed.mapInArrow(_links(max_bits), "a long, b long").distinct()
    roots = connected_components(stored(links, "fingerprint-links"))

    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left")
    grouped = grouped.select("print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
