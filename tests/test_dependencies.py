"""Undeclared keys and references, against brute force over small random tables."""

import random
from itertools import combinations

import pytest

from goldleaf.operators import dependencies
from goldleaf.operators.dependencies import inclusions, minimal_keys


def plain_keys(rows, names):
    rows = set(rows)
    found = []
    for size in range(1, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if not any(set(k) <= set(columns) for k in found) and len({tuple(r[c] for c in columns) for r in rows}) == len(rows):
                found.append(columns)
    return sorted(tuple(names[c] for c in key) for key in found)


@pytest.mark.parametrize("seed, rows, values", [(1, 12, 3), (2, 900, 9), (3, 700, 40), (4, 1, 2), (5, 0, 2)])
def test_keys_equal_brute_force(spark, seed, rows, values):
    rng = random.Random(seed)
    names = ["b", "a", "odd.name", "d", "e"]
    made = [tuple(rng.choice([None, "", "x", "X "] + [str(v) for v in range(values)]) for _ in names) for _ in range(rows)]
    made += made[:5]
    table = spark.createDataFrame(made, ", ".join(f"`{n}` string" for n in names))
    assert sorted(minimal_keys(table)) == plain_keys(made, names)


def test_few_candidates_are_compared_on_all_rows(spark, monkeypatch):
    tested, whole = [], dependencies._rare_repeats
    monkeypatch.setattr(dependencies, "SLICE_ROWS", 300)
    monkeypatch.setattr(dependencies, "_rare_repeats", lambda rows, columns: tested.append(columns) or whole(rows, columns))
    names = ["a", "b", "c", "d"]
    made = [(i, i // 2, i % 2, i % 700) for i in range(3000)] + [(7, 9000, 0, 1)]  # only 7 repeats in a
    found = minimal_keys(spark.createDataFrame(made, "a int, b int, c int, d int"))
    assert sorted(found) == plain_keys(made, names)
    assert len(tested) <= len(found) + 1


def test_inclusions_equal_brute_force(spark):
    rng = random.Random(7)
    cell = lambda top: rng.choice([None, *range(top)])
    tables = {"one": [(cell(5), str(cell(9)), None) for _ in range(60)], "two": [(cell(30), "x", 1) for _ in range(300)],
              "three": [(7, str(cell(4)), 2)] * 2 + [(None, "8", 1)]}
    schema = "n bigint, s string, m bigint, d date"
    frames = {name: spark.createDataFrame([(*row, None) for row in rows], schema) for name, rows in tables.items()}
    expected = set()
    for child, rows in tables.items():
        for parent, others in tables.items():
            for i, j in [(0, 0), (0, 2), (2, 0), (2, 2), (1, 1)]:
                filled = [r[i] for r in rows if r[i] is not None]
                matched = sum(v in {r[j] for r in others} for v in filled)
                if child != parent and filled and matched >= 0.8 * len(filled):
                    expected.add((child, "nsm"[i], parent, "nsm"[j], len(filled), matched))
    found = [tuple(r) for r in inclusions(frames, 80).collect()]
    assert len(expected) > 4 and len(found) == len(set(found)) and set(found) == expected
