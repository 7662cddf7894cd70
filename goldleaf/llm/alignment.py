"""Align the tokens of two tokenizers over the same texts.

A and B cut a text's bytes at different places.  Two tokens are linked if
their bytes overlap, and where tokens of both end, a group ends: the smallest
stretch of text that both tokenizers spell out in whole tokens.

All documents of a block are merged in lockstep.  One state vector holds a pair
of pointers per document; every step links the two tokens pointed at and moves
on past the one that ends first, or past both at a cut.  Finished documents
leave the vector.  Long texts take part in several stretches, so that no
document keeps the others waiting.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.text import text_of
from goldleaf.llm.tokens import _SPLIT, _byte_alphabet
from goldleaf.session import stored

#: Characters of the texts that are merged together; a longer text is a block of its own.
BLOCK_CHARS = 1 << 21

#: Tokens of A after which a long text's next stretch begins.
STRETCH = 256

Tokenizer = tuple[Callable[[str], list[int]], list[bytes]]


def byte_level_tokenizer(definition: str) -> Tokenizer:
    """The ids of a space followed by the text, and every id's bytes.

    ``definition`` is the content of a byte-level BPE ``tokenizer.json``.
    Strings of special tokens are plain text.
    """
    import tiktoken

    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in piece): rank
             for piece, rank in content["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, rank in ranks.items():
        entries[rank] = entry
    return lambda text: encoding.encode_ordinary(" " + text), entries


def piece_tokenizer(model: bytes) -> Tokenizer:
    """The same for a SentencePiece model with byte fallback, which adds the space itself."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return library.encode_as_ids, [bytes([int(piece[3:5], 16)]) if library.is_byte(i) else
                                   piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How the merge of two token sequences moves on after each link.

    ``ends_*`` say at which byte every token ends, over all documents of a
    block one after another; ``starts`` are the tokens of A at which a stretch
    begins.  Returns a number per link, in order: 1 if only the token of A ends
    there, 2 if only that of B does, 3 for a cut.
    """
    moves = np.zeros(len(ends_a) + len(ends_b), np.int8)
    a, stop = starts, np.append(starts[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        past_a, past_b = end_a <= end_b, end_b <= end_a
        moves[a + b] = past_a + 2 * past_b
        a, b = a + past_a, b + past_b
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return moves[moves > 0]


class _Aligner:
    """Aligns a block of texts at a time."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.sides = a, b
        self.sizes = [np.array([len(entry) for entry in entries], np.int64) for _, entries in self.sides]
        self.words = [[np.array([f"{i}{mark}" for i in range(len(sizes))], object) for mark in (",", last)]
                      for sizes, last in zip(self.sizes, "|;")]

    def _ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of A and B; none unless both spell out the text."""
        ids = tuple(encode(text) if text else [] for encode, _ in self.sides)
        whole = (" " + text).encode() if text else b""
        spelled = all(b"".join([entries[i] for i in side]) == whole for side, (_, entries) in zip(ids, self.sides))
        return ids if spelled else ([], [])

    def _written(self, side: int, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Each id as text, with the mark that follows it within a group or, for the ids at ``last``, after one."""
        inner, final = self.words[side]
        out = inner[ids]
        out[last] = final[ids[last]]
        return out

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """The columns of ``align_texts`` for the texts of one block."""
        found = [self._ids(text) for text in texts]
        (a, to_a), (b, to_b) = ((np.fromiter(chain.from_iterable(ids[side] for ids in found), np.int64),
                                 np.cumsum([0] + [len(ids[side]) for ids in found])) for side in (0, 1))
        starts = np.concatenate([np.arange(first, stop, STRETCH) for first, stop in zip(to_a, to_a[1:])])
        moves = merge_in_lockstep(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), starts)

        past_a, past_b = np.cumsum(moves & 1), np.cumsum(moves >> 1)
        link_a, link_b = past_a - (moves & 1), past_b - (moves >> 1)
        pairs, place, n = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True, return_counts=True)
        place = place.astype(np.min_scalar_type(len(pairs)))
        to_link = np.searchsorted(link_a, to_a)

        cuts = np.flatnonzero(moves == 3)
        cut_a, cut_b = past_a[cuts], past_b[cuts]
        sized_a, sized_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.repeat(cut_b - sized_b, sized_a)] = self._written(0, a, cut_a - 1)
        written[np.arange(len(b)) + np.repeat(cut_a, sized_b)] = self._written(1, b, cut_b - 1)
        to_written = to_a + to_b
        return {
            "n_a": np.diff(to_a), "n_b": np.diff(to_b), "n_groups": np.diff(np.searchsorted(cut_a, to_a, side="right")),
            "n_links": np.diff(to_link),
            "groups": ["".join(written[x:y])[:-1] for x, y in zip(to_written, to_written[1:])],
            "links": [place[x:y].tobytes() for x, y in zip(to_link, to_link[1:])],
            "pairs": [[{"a": p >> 32, "b": p & 0xFFFFFFFF, "n": k} for p, k in zip(pairs.tolist(), n.tolist())]]
            + [None] * (len(texts) - 1)}


_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
            "pairs array<struct<a:int,b:int,n:long>>, block long")
_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def _block_aligner(definition: str, model: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_level_tokenizer(definition), piece_tokenizer(model))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("body").to_pylist()
            filled = np.cumsum([len(text or "") for text in texts]) // BLOCK_CHARS
            edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
            for first, stop in zip(edges, edges[1:]):
                columns = aligner.align(texts[first:stop])
                columns["pairs"] = pa.array(columns["pairs"], _PAIRS)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id")[first:stop], **columns,
                                                  "block": np.full(stop - first, block)})
                block += 1
    return align


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Align every whole text under a byte-level BPE (A) and a SentencePiece model (B).

    Both read the text after one space.  Returns one row per input row:
    ``id_col``; the numbers of tokens ``n_a`` and ``n_b``, groups ``n_groups``
    and links ``n_links``; and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``.
    NULL and empty texts have no tokens, nor have texts that one of the
    tokenizers changes, so that its tokens don't spell them out.

    The links themselves are ``links``: one number per link, which is a place in
    the ``pairs`` of the row's ``block``.  The first row of a block holds them.
    """
    definition, model = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_block_aligner(definition, model), f"id {kind}, {_ALIGNED}").withColumnRenamed("id", id_col)


def _add_up(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of each document of a block."""
    size = len(pairs)
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy(zero_copy_only=False)
    kind = np.min_scalar_type(size)
    links = [np.frombuffer(row.as_py(), kind) for row in rows["links"]]
    return (rows.drop_columns(["links", "block"]).append_column("n_best", pa.array([int(best[x].sum()) for x in links]))
            .append_column("count_sum", pa.array([int(count[x].sum()) for x in links])))


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to each row of ``align_texts`` how common its links are in the whole corpus.

    A pair of ids counts as often as it is linked anywhere.  ``count_sum`` adds
    up the counts of a row's links; ``n_best`` says how many of them join a token
    of B to the token of A that it is most often linked to, ties included.
    Other columns stay, except for those that hold the links.

    Counts per block are summed over the corpus and return to the blocks, so
    a block is never larger than the texts it was made of.
    """
    aligned = stored(aligned, "aligned-texts")
    pairs = aligned.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.*")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # at most one row per entry of B's vocabulary
    known = pairs.join(counts, ["a", "b"]).join(F.broadcast(highest), "b").select(
        F.col("block").alias("of_block"), "place", "count", (F.col("count") == F.col("highest")).alias("best"))
    rows = aligned.drop("pairs")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("links", "block").schema.fields)
    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        _add_up, f"{kept}, n_best long, count_sum long")
