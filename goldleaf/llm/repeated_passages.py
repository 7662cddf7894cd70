"""Remove passages that occur earlier in the corpus, byte by byte.

A byte goes if any 100-byte string over it also starts earlier: in a document
with a smaller id, or further up in the same one.

Sorting every suffix of a corpus would move it many times over.  Instead, each
100-byte window is filed under the 32-byte string in it that has the smallest
hash.  Neighbouring windows mostly share that anchor, so one segment stands for
a few dozen windows, and equal windows always meet under the same anchor:

1. Segments meet by anchor.  A segment that is equal to an earlier one repeats
   it in full; its text is never looked at.
2. Where an anchor has different segments, the first of each is fetched, and
   the suffixes that start in them are sorted by the deep-shallow method: a
   multikey sort orders them to a shallow depth, and blind tries order the
   groups that still agree there.  Suffixes equal over 100 bytes are repeats.
3. The repeats of each document are cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.text import text_of
from goldleaf.session import stored

#: Length of the repeated strings, of the anchors in them, and the number of
#: anchors that fit into one string.
LENGTH = 100
ANCHOR = 32
PLACES = LENGTH - ANCHOR + 1

#: Bytes that suffixes are sorted by before the tries take over.
SHALLOW = 24

_BLOCK = 1 << 20  # bytes of a text handled at once; a place in it takes 20 bits
_PLACE = np.uint64(_BLOCK - 1)
_RANDOM = np.random.default_rng(32)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_ODD = _RANDOM.integers(0, 1 << 63, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    return (a ^ (a >> np.uint64(29))) * _ODD[step] + b


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    hashes, size = _BYTE[data], 1
    for step in range(5):
        hashes, size = _mix(hashes[:-size], hashes[size:], step), size * 2
    return hashes ^ (hashes >> np.uint64(32))


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor, in a text of 100 bytes or more.

    Returns the anchor's hash, the segment's hash, the first window's start,
    the number of windows and how far behind that start the anchor lies.
    """
    parts = []
    for base in range(0, len(data) - LENGTH + 1, _BLOCK - LENGTH + 1):
        hashes = _anchor_hashes(data[base:base + _BLOCK])
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while size < 64:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        least = np.minimum(least[:64 - PLACES], least[PLACES - 64:])
        anchor = (least & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        windows = np.diff(np.r_[start, len(anchor)])
        last = windows + LENGTH - 1 - ANCHOR
        whole = windows.astype(np.uint64)
        for step in range(6):
            whole = _mix(whole, hashes[start + np.minimum(ANCHOR * step, last)], step)
        parts.append((hashes[anchor[start]], whole, start + base, windows, anchor[start] - start))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _file_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = np.empty(0, np.uint64), np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    for batch in batches:
        texts = [np.frombuffer(text.as_py(), np.uint8) for text in batch.column("body")]
        found = [segments(data) if len(data) >= LENGTH else nothing for data in texts]
        if not found:
            continue
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        anchor, whole, start, windows, offset = (np.concatenate(column) for column in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("id").take(pa.array(rows)),
             pa.array(start << 16 | windows << 8 | offset)], ["anchor", "whole", "id", "place"])


def _meet_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark repeats and first segments in rows sorted by anchor, segment, id and place.

    Only the latest first segment waits, for it is not known yet whether its
    anchor has another.
    """
    waiting, shared = None, False
    names = ["id", "place", "repeats"]
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        anchor, whole = rows["anchor"].to_numpy(), rows["whole"].to_numpy()
        other = np.r_[True, anchor[1:] != anchor[:-1]]
        first = other | np.r_[True, whole[1:] != whole[:-1]]
        firsts = np.flatnonzero(first)
        joined = np.r_[shared, ~other[firsts[1:]]]  # with the first segment before it
        told = firsts[:-1][joined[:-1] | joined[1:]]
        repeats = np.flatnonzero(~first)
        chosen = np.r_[repeats, told]
        yield pa.RecordBatch.from_arrays(
            [rows["id"].combine_chunks().take(pa.array(chosen)), rows["place"].combine_chunks().take(pa.array(chosen)),
             pa.array(np.arange(len(chosen)) < len(repeats))], names)
        last = int(firsts[-1])
        waiting, shared = rows.slice(last, 1).to_batches()[0], bool(joined[-1])
    if waiting is not None and shared:
        yield pa.RecordBatch.from_arrays([waiting["id"], waiting["place"], pa.array([False])], names)


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each first segment, filed by the 66 bytes that its windows share.

    Windows that hold the 34 bytes before the anchor go by these, the others by
    the 34 bytes after it.  A phrase that the whole corpus uses is thus dealt
    out by its surroundings.
    """
    import xxhash

    side = (PLACES - 1) // 2
    for batch in batches:
        keys, rows, starts, windows, texts = [], [], [], [], []
        for row, (text, places) in enumerate(zip(batch.column("body"), batch.column("places"))):
            text = text.as_py()
            for place in places.as_py():
                start, count, offset = place >> 16, place >> 8 & 255, place & 255
                anchor = start + offset
                middle = min(max(anchor - side + 1, start), start + count)
                for a, b, shared in ((start, middle, anchor - side), (middle, start + count, anchor)):
                    if a < b:
                        digest = xxhash.xxh64_intdigest(text[shared:shared + ANCHOR + side])
                        keys.append(digest - (1 << 63))
                        rows.append(row)
                        starts.append(a)
                        windows.append(b - a)
                        texts.append(text[a:b + LENGTH - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
             pa.array(windows, pa.int64()), pa.array(texts, pa.binary())], ["shared", "id", "start", "windows", "piece"])


def _split(groups: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and keys, keeping ties as they are; number the groups anew."""
    order = np.lexsort((*reversed(keys), groups))
    change = np.zeros(len(order), bool)
    for key in (groups, *keys):
        change[1:] |= key[order][1:] != key[order][:-1]
    return order, np.cumsum(change)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which suffixes equal an earlier one of their group over 100 bytes.

    Suffixes are compared in words of eight bytes.  ``starts`` lists them in
    order of occurrence.
    """
    data = np.r_[data, np.zeros(8, np.uint8)]
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    read = lambda at: np.ascontiguousarray(words[at]).view(">u8")[:, 0].astype(np.uint64)
    repeated = np.zeros(len(starts), bool)
    left = np.arange(len(starts))

    def drop_single(left: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        several = np.bincount(groups)[groups] > 1
        return left[several], groups[several]

    _, groups = np.unique(groups, return_inverse=True)
    for depth in range(0, SHALLOW, 8):  # multikey sort: one word a step, ties only
        left, groups = drop_single(left, groups)
        order, groups = _split(groups, read(starts[left] + depth))
        left = left[order]

    # Blind tries, all at once: the first suffix of a group is a path of the
    # trie, and the others leave it at the word where they first differ.
    depths = np.r_[np.arange(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    left, groups = drop_single(left, groups)
    while len(left):
        heads = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        head = left[heads][np.cumsum(np.r_[False, groups[1:] != groups[:-1]])]
        branch = np.full(len(left), len(depths))
        leaving = np.zeros(len(left), np.uint64)
        on_path = np.arange(len(left))
        for number, depth in enumerate(depths):
            own = read(starts[left[on_path]] + depth)
            off = own != read(starts[head[on_path]] + depth)
            branch[on_path[off]], leaving[on_path[off]] = number, own[off]
            on_path = on_path[~off]
        repeated[left[on_path]] = head[on_path] != left[on_path]
        off = branch < len(depths)
        left, groups, branch, leaving = left[off], groups[off], branch[off], leaving[off]
        order, groups = _split(groups, branch, leaving)
        left, groups = drop_single(left[order], groups)
    return repeated


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in rows sorted by shared bytes, id and start."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        pieces = rows["piece"].combine_chunks()
        windows, first = rows["windows"].to_numpy(), rows["start"].to_numpy()
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        base = np.r_[0, np.cumsum(windows + LENGTH - 1)[:-1]]
        row = np.repeat(np.arange(len(windows)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        repeated = np.flatnonzero(repeated_suffixes(data, base[row] + within, rows["shared"].to_numpy()[row]))
        row, start = row[repeated], first[row[repeated]] + within[repeated]
        opens = np.r_[True, (np.diff(row) != 0) | (np.diff(start) != 1)][:len(row)]
        closes = np.r_[opens[1:], True][:len(row)]
        return pa.RecordBatch.from_arrays(
            [rows["id"].combine_chunks().take(pa.array(row[opens])), pa.array(start[opens]),
             pa.array(start[closes] + LENGTH)], ["id", "start", "stop"])

    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        shared = held["shared"].to_numpy()
        done = int(np.searchsorted(shared, shared[-1])) if len(shared) else 0  # the last group may go on
        if done:
            yield search(held.slice(0, done))
            held = held.slice(done)
    if held is not None and held.num_rows:
        yield search(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, cuts in zip(batch.column("body"), batch.column("cuts")):
            text, at, parts, runs = text.as_py(), 0, [], 0
            for cut in sorted((c["start"], c["stop"]) for c in cuts.as_py() or ()):
                if cut[0] > at or not runs:
                    parts.append(text[at:cut[0]])
                    runs += 1
                at = max(at, cut[1])
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that an earlier 100-byte string covers.

    Returns one row per input row: ``id_col``, ``n_removed`` bytes, ``n_spans``
    (maximal runs of them) and ``kept``, the other bytes in order (binary, for a
    cut may part a character).  Texts are read as UTF-8, NULL as empty, and
    judged as they came in.  An id names one document: rows that repeat it lose
    the same places, and rows without an id keep all their bytes.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("body"))
    filed = texts.where("id IS NOT NULL").mapInArrow(_file_segments, f"anchor long, whole long, id {kind}, place long")
    met = stored(filed.repartition("anchor").sortWithinPartitions("anchor", "whole", "id", "place")
                 .mapInArrow(_meet_segments, f"id {kind}, place long, repeats boolean"), "segments")

    wanted = met.where("NOT repeats").groupBy("id").agg(F.collect_list("place").alias("places")).hint("merge")
    fetched = texts.join(wanted, "id").mapInArrow(
        _fetch_segments, f"shared long, id {kind}, start long, windows long, piece binary")
    sorted_ = (fetched.repartition("shared").sortWithinPartitions("shared", "id", "start")
               .mapInArrow(_sort_segments, f"id {kind}, start long, stop long"))

    start = F.shiftright("place", 16)
    whole = met.where("repeats").select(
        "id", start.alias("start"), (start + F.shiftright("place", 8).bitwiseAND(255) + LENGTH - 1).alias("stop"))
    cuts = whole.union(sorted_).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts")).hint("merge")
    return texts.join(cuts, "id", "left").mapInArrow(
        _cut, f"id {kind}, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
