"""Compress vectors to short codes by product quantisation.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in that part's codebook.  Codebooks are learned by k-means
on integers, so every machine gets the same codes.

The nearest entry is found by an equal-average search.  Entries are sorted by
the sum of their components.  The squared difference of two sums, divided by
the number of components, never exceeds the squared distance, so a search that
starts at a part's own sum and works outward can stop once that bound exceeds
the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.session import stored

#: Steps that one unit of a component is divided into.
SCALE = 4096

#: Distances are exact in 64 bits for components up to this size.
MAX_COMPONENT = 1 << 24


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row of ``parts``, and its squared distance.

    Ties go to the lower entry number.  All rows search at once; each step
    compares every unfinished row with the closest sum it has not yet visited.
    """
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries[order].sum(axis=1)
    far = np.iinfo(np.int64).max
    own = parts.sum(axis=1)
    best, found = np.full(len(parts), far), np.zeros(len(parts), np.int64)
    above = np.searchsorted(sums, own)
    below = above - 1
    rows = np.arange(len(parts))
    while len(rows):
        down = np.where(below >= 0, own - sums[np.maximum(below, 0)], far)
        up = np.where(above < len(sums), sums[np.minimum(above, len(sums) - 1)] - own, far)
        gap = np.minimum(down, up)
        # Floating point, as products may not fit 64 bits; rounding may add a step, but never leaves one out.
        going = (gap < far) & (gap.astype(np.float64) ** 2 <= best[rows].astype(np.float64) * width * (1 + 1e-9))
        rows, own, above, below, down, up = (x[going] for x in (rows, own, above, below, down, up))
        lower = down <= up
        entry = order[np.where(lower, below, above)]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        closer = (distance < best[rows]) | (distance == best[rows]) & (entry < found[rows])
        best[rows[closer]], found[rows[closer]] = distance[closer], entry[closer]
        below, above = below - lower, above + ~lower
    return found, best


def _quantised(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Vectors of ``length`` components as rows of integers."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(flat) and np.abs(flat).max() > MAX_COMPONENT:
        raise ValueError(f"components must lie within {MAX_COMPONENT / SCALE:g} of zero")
    return flat.astype(np.int64).reshape(-1, length)


def _part_sums(codebooks: np.ndarray):
    """Per part and entry: how many parts of the task are nearest to it, and their sum."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            rows = _quantised(batch.column("vector"), parts * width)
            for p in range(parts):
                own = rows[:, p * width:(p + 1) * width]
                entry, _ = nearest_entries(own, codebooks[p])
                counts[p] += np.bincount(entry, minlength=size)
                np.add.at(sums[p], entry, own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": np.repeat(part, width), "entry": np.repeat(entry, width),
            "place": np.tile(np.arange(width), len(part)), "total": sums[part, entry].ravel(),
            "n": np.repeat(counts[part, entry], width)})
    return add_up


def _coder(codebooks: np.ndarray):
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _quantised(batch.column("vector"), parts * width)
            codes, error = np.empty((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for p in range(parts):
                codes[:, p], distance = nearest_entries(rows[:, p * width:(p + 1) * width], codebooks[p])
                error += distance
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 1)),
                 pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)],
                [*batch.schema.names[:-1], "code", "error"])
    return encode


def learn_codebooks(vectors: DataFrame, first: np.ndarray, parts: int, rounds: int) -> np.ndarray:
    """Codebooks, shaped (part, entry, component), after ``rounds`` of k-means.

    ``first`` holds the vectors whose parts are the first entries.  Each round
    reads all rows of ``vectors``; only sums per entry leave its tasks.
    """
    codebooks = np.ascontiguousarray(first.reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(
            _part_sums(codebooks), "part long, entry long, place long, total long, n long")
        means = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        codebooks = codebooks.copy()
        for row in means.collect():  # one row per component of a codebook at most
            codebooks[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int, entries: int, rounds: int, id_col: str = "vec_id",
                     vector_col: str = "embedding", carry: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns the coded rows and the codebooks.

    A row has ``id_col``, the ``carry`` columns, ``code`` (one byte per part)
    and ``error`` (squared distance to what the code stands for, in steps of
    1 / 4096).  Codebooks start from the ``entries`` vectors of the smallest ids
    (of equal ids, the smaller vector first; rows without an id last).  Rows
    whose vector is NULL, empty, or has NULL, infinite or NaN components are
    dropped, and so are vectors of another length than the first one.  Repeated
    rows count each time.  Without any vector the result is empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries per part")
    names = [f"carry_{i}" for i in range(len(carry))]
    rows = vectors.select(F.col(id_col).alias("id"), *[F.col(c).alias(n) for c, n in zip(carry, names)],
                          F.col(vector_col).alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(rows.where((F.size("vector") > 0) & finite), "vectors")
    start = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    length = len(start[0]["vector"]) if start else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components don't divide into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    first = [row["vector"] for row in start if len(row["vector"]) == length] or [[0.0] * length]
    codebooks = learn_codebooks(rows, _quantised(pa.array(first), length), parts, rounds)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    coded = rows.mapInArrow(_coder(codebooks), f"{kinds}, code binary, error long")
    return coded.withColumnsRenamed({"id": id_col, **dict(zip(names, carry))}), codebooks
