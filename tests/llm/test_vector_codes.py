import hashlib
import math
import random

import numpy as np
import pytest

from goldleaf.llm.queries import vector_codes
from goldleaf.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, code int"


def table(spark, rows):
    """Vectors with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "y", 0) for row in rows], SCHEMA)


def plain_codes(rows, parts, entries, rounds):
    """Product quantisation with nothing but loops: id -> (code, error), and the codebooks."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in kept:
                groups.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, [nearest(cut(v, p), books[p]) for p in range(parts)]) for i, v in kept]
    return sorted((i, bytes(k for _, k in near), sum(d for d, _ in near)) for i, near in found), books


def test_search_finds_the_nearest_entry():
    rng = np.random.default_rng(3)
    for width in (1, 2, 8):
        parts, entries = rng.integers(-9, 9, (500, width)), rng.integers(-9, 9, (16, width))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, best = nearest_entries(parts, entries)
        assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def odd_vectors():
    rng = random.Random(2)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.2))) for _ in range(8)], i % 3 or None) for i in range(200)]
    rows += [(500 + i, rows[7][1], 1) for i in range(300)]  # one very common vector
    return rows + [(3, rows[3][1], 0), (900, None, 1), (901, [], 1), (902, [0.1] * 7 + [None], 1),
                   (903, [0.1] * 7 + [math.nan], 1), (904, [math.inf] + [0.1] * 7, 1)]


def test_codes_equal_a_plain_version(spark):
    rows = odd_vectors()
    coded, books = compress_vectors(table(spark, rows), parts=4, entries=16, rounds=3)
    expected, plain_books = plain_codes(rows, 4, 16, 3)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == expected
    assert books.tolist() == plain_books


def test_fewer_vectors_than_entries_and_none(spark):
    rows = odd_vectors()
    coded, books = compress_vectors(table(spark, rows[:3]), parts=4, entries=16, rounds=2)
    assert [r.error for r in coded.collect()] == [0, 0, 0] and books.shape == (4, 3, 2)
    assert compress_vectors(table(spark, rows[-5:]), parts=4, entries=16, rounds=2)[0].count() == 0
    assert compress_vectors(table(spark, []), parts=4, entries=16, rounds=2)[0].count() == 0


def test_unusable_vectors_raise(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table(spark, [(1, [0.5] * 7, 1)]), parts=4, entries=16, rounds=1)


def test_query_adds_errors_per_label(spark, scratch):
    rows = [(i, v, label) for i, v, label in odd_vectors() if i != 3]
    table(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = plain_codes(rows, 8, 16, 6)
    labels = {i: label for i, _, label in rows}
    totals = {}
    for i, _, error in expected:
        totals[labels[i]] = totals.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    found = vector_codes(spark, scratch).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(i, code.hex(), error) for i, code, error in expected]
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)
    assert {r.codebooks_sha256 for r in found} == {digest}
