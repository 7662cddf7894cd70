import os

import numpy as np
import pytest
from corpus import ODD, frame
from tokenizers import Tokenizer

from goldleaf.llm.packing import best_fit_decreasing, pack_sequences, sequences_needed
from goldleaf.llm.tokens import count_tokens, text_encoder, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TRICKY = ["a  b   c ", "\n\n x\t\t", "it's we'll 12345 #*!", "<|endoftext|> in a text", "ß 　é😀", "a" * 5000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_encoder_gives_the_library_ids(library):
    encode = text_encoder(open(FILE, encoding="utf-8").read())
    for text in TRICKY + [t or "" for _, t, *_ in ODD]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_and_cache(spark, scratch, library):
    docs = frame(spark, ODD + [(None, "no id", "en", "a")])
    first = {(r.doc_id, r.n_tokens) for r in count_tokens(docs, FILE, scratch).collect()}
    assert first == {(i, len(library.encode(t or "", add_special_tokens=False).ids))
                     for i, t, *_ in ODD + [(None, "no id")]}
    cached = spark.read.parquet(scratch)
    distinct = cached.count()
    assert distinct == cached.select("digest").distinct().count()
    again = count_tokens(docs, FILE, scratch)
    assert {(r.doc_id, r.n_tokens) for r in again.collect()} == first
    assert count_tokens(docs.union(docs), FILE, scratch).count() == 2 * docs.count()
    assert spark.read.parquet(scratch).count() == distinct  # nothing was encoded twice
    assert count_tokens(docs.limit(0), FILE, scratch).count() == 0


def test_pieces_restore_every_document(spark, library):
    pieces = token_pieces(frame(spark, ODD), FILE, capacity=64, end_id=2).collect()
    for doc_id, text, *_ in ODD:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.length == 64 for p in own[1:]) and len(own) == -(-len(ids) // 64)


def test_best_fit_stays_within_bounds():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 100, 500), np.full(7, 51), np.array([100]), rng.integers(34, 60, 300)):
        sequence, _ = best_fit_decreasing(lengths, 100)
        used = sequence.max() + 1
        assert np.bincount(sequence, weights=lengths).max() <= 100
        assert sequences_needed(lengths, 100) <= used
    assert sequences_needed(np.full(7, 51), 100) == 7


@pytest.mark.parametrize("shard", [40, 10_000])
def test_packing_places_everything_without_gaps(spark, shard):
    rng = np.random.default_rng(2)
    lengths = [int(n) for n in rng.integers(1, 101, 400)]
    pieces = spark.createDataFrame([(i % 390, n) for i, n in enumerate(lengths)], "doc int, length long")
    placed = pack_sequences(pieces, 100, ["doc", "length"], shard_pieces=shard).collect()
    assert sorted((p.doc, p.length) for p in placed) == sorted((i % 390, n) for i, n in enumerate(lengths))
    sequences = {}
    for p in placed:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(sequences) <= sequences_needed(np.array(lengths), 100) * 1.05 + 1
    assert pack_sequences(pieces.limit(0), 100, ["doc"]).count() == 0
