"""Best-fit packing of token pieces into sequences, certified by lower bounds.

Pieces are dealt into shards, and each shard is packed by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences a shard needs.  A
shard that reaches its bound is certified: no packing of it is shorter.
Shards with a gap release the pieces of their unfilled sequences, which meet
those of other shards in fewer, newly dealt shards and are packed again.  This
goes on while it saves sequences.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from goldleaf.session import stored

#: Pieces packed together by one task; a few MB with their keys.
SHARD_PIECES = 50_000

_PLACED = [StructField("length", LongType()), StructField("sequence_id", LongType()),
           StructField("offset", LongType()), StructField("again", BooleanType())]


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences of ``capacity`` that hold all ``lengths``.

    The largest of the bounds that two families of dual feasible functions
    give: one drops small pieces and counts their large partners as full, the
    other rounds lengths to multiples of ``capacity / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = int(counts @ size)
    for least in range(1, capacity // 2 + 1):
        image = np.where(size > capacity - least, capacity, np.where(size >= least, size, 0))
        best = max(best, int(counts @ image))
    for k in range(1, 21):
        steps = (k + 1) * size
        scaled = np.where(steps % capacity == 0, size * k, steps // capacity * capacity)
        best = max(best, -(-int(counts @ scaled) // k))
    return -(-best // capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece.

    Longest first, each piece goes to the fullest sequence that still has room
    for it.  ``room`` has a bit for each amount of free space that some open
    sequence has, so finding that sequence takes one step.
    """
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = waiting[free].pop()
            if not waiting[free]:
                room &= ~(1 << free)
        else:
            free, number = capacity, opened
            opened += 1
        sequence[i], offset[i] = number, capacity - free
        if free > length:
            waiting[free - length].append(number)
            room |= 1 << (free - length)
    return sequence, offset


def _pack_shard(capacity: int, round_no: int):
    def pack(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(sequence, weights=lengths).astype(np.int64)
        gap = len(fill) - sequences_needed(lengths, capacity)
        first = (round_no << 56) + (rows["shard"][0].as_py() << 28)
        again = (fill[sequence] < capacity) & (gap > 0)
        return (rows.drop_columns(["shard"]).append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset)).append_column("again", pa.array(again)))
    return pack


def pack_sequences(pieces: DataFrame, capacity: int, key_cols: Sequence[str],
                   length_col: str = "length", shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Returns the ``key_cols``, ``sequence_id`` (unique, otherwise any number)
    and ``offset``; the pieces of a sequence follow each other without gaps
    from offset 0.  Rows with equal keys are placed separately.  Lengths must
    lie between 1 and ``capacity``; other rows raise an error.
    """
    length = F.col(length_col).cast("long")
    checked = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(F.lit(f"piece lengths must lie between 1 and {capacity}")).cast("long"))
    keys = [f"key_{i}" for i in range(len(key_cols))]
    rows = pieces.select(*[F.col(c).alias(k) for c, k in zip(key_cols, keys)], checked.alias("length"))
    schema = StructType([*rows.schema.fields[:-1], *_PLACED])
    full = rows.where(F.col("length") == capacity).select(
        *keys, (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))

    left, parts, before, round_no = rows.where(F.col("length") < capacity), [full], None, 0
    while count := left.count():
        shards = -(-count // shard_pieces)
        dealt = left.withColumn("shard", F.pmod(F.xxhash64(*keys, F.lit(round_no)), F.lit(shards)))
        packed = stored(dealt.groupBy("shard").applyInArrow(_pack_shard(capacity, round_no), schema),
                        "packed-pieces")
        if before and packed.select("sequence_id").distinct().count() >= before[1]:
            parts.append(before[0])
            break
        parts.append(packed.where("not again"))
        gaps = packed.where("again")
        if shards == 1:
            parts.append(gaps)
            break
        before = gaps, gaps.select("sequence_id").distinct().count()
        left, round_no = gaps.select(*keys, "length"), round_no + 1
    placed = reduce(DataFrame.union, [p.select(*keys, "sequence_id", "offset") for p in parts])
    return placed.withColumnsRenamed(dict(zip(keys, key_cols)))
