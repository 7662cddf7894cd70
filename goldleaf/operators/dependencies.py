"""Find keys and references that nobody has declared."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Rows whose pairs are compared before the search begins.
SAMPLE_ROWS = 500

#: About how many rows the first test of a set of columns compares.
SLICE_ROWS = 100_000

#: Values held by different rows that are looked up at once.
SHARED_VALUES = 100

Columns = frozenset[int]


def _agreeing(a: Row, b: Row) -> Columns:
    return frozenset(i for i, (x, y) in enumerate(zip(a, b)) if x == y)


def _smallest(sets: set[Columns]) -> set[Columns]:
    return {s for s in sets if not any(other < s for other in sets)}


def _without(candidates: set[Columns], agreeing: Columns, width: int) -> set[Columns]:
    """The smallest sets left once two rows are known to agree in the ``agreeing`` columns."""
    refuted = {c for c in candidates if c <= agreeing}
    grown = {c | {column} for c in refuted for column in range(width) if column not in agreeing}
    return _smallest(candidates - refuted | grown) if refuted else candidates


def _value(columns: Iterable[str]) -> Column:
    """One number for what a row holds in ``columns``; NULL counts as a value."""
    columns = list(columns)
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _unequal_rows(rows: DataFrame, *by: str) -> DataFrame:
    """Two different rows (``a``, ``b``) of each group that has any; ``row`` holds all columns."""
    return rows.groupBy(*by).agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a != b")


def _frequent_repeats(rows: DataFrame, candidates: list[Columns], slices: int) -> set[Columns]:
    """Columns in which different rows agree, looked for in one of ``slices`` of each candidate's values."""
    values = [_value(rows.columns[j] for j in sorted(c)) for c in candidates]
    in_slice = lambda value: F.pmod(value, F.lit(slices)) == 0
    cells = F.array(*[F.struct(F.lit(i).alias("candidate"), value.alias("value")) for i, value in enumerate(values)])
    chosen = F.explode(F.filter(cells, lambda cell: in_slice(cell["value"]))).alias("chosen")
    rows = rows.where(reduce(Column.__or__, map(in_slice, values)))
    pairs = _unequal_rows(rows.select(F.struct(*rows.columns).alias("row"), chosen).select("row", "chosen.*"), "candidate", "value")
    return {_agreeing(*pair) for _, *pair in pairs.groupBy("candidate").agg(F.min_by("a", "value"), F.min_by("b", "value")).collect()}


def _rare_repeats(rows: DataFrame, candidate: Columns) -> set[Columns]:
    """Columns in which different rows agree that share a value of ``candidate``; empty if no rows do.

    Only numbers made of the values are shuffled; the rows themselves are
    compared where these say that different rows share a value.
    """
    names = [rows.columns[i] for i in sorted(candidate)]
    numbers = rows.select(_value(names).alias("value"), _value(rows.columns).alias("row"))
    shared = [r["value"] for r in _unequal_rows(numbers, "value").select("value").take(SHARED_VALUES)]
    if not shared:
        return set()
    whole = rows.select(*names, F.struct(*rows.columns).alias("row"))
    found = _unequal_rows(whole.where(_value(names).isin(shared)), *names).select("a", "b").take(SHARED_VALUES)
    if not found and len(shared) == SHARED_VALUES:  # different values had equal numbers, and there may be more
        found = _unequal_rows(whole, *names).select("a", "b").take(SHARED_VALUES)
    return {_agreeing(*pair) for pair in found}


def minimal_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """All smallest sets of columns in which no two different rows of ``table`` agree.

    Rows that repeat count once, and NULL agrees with NULL.  With fewer than two
    different rows every single column is a key.

    The search goes from small sets to larger ones.  Two rows that agree in some
    columns rule out every set among these at once, so a small sample already
    leaves few candidates.  Those that fail often show it in a small share of
    their values.  The others are tested one by one on all rows; a failure shows
    two more such rows, and what remains passes on the whole table.
    """
    names = table.columns
    rows = table.toDF(*[f"c{i}" for i in range(len(names))])
    candidates = {frozenset([i]) for i in range(len(names))}
    for agreeing in {_agreeing(a, b) for a, b in combinations(set(rows.take(SAMPLE_ROWS)), 2)}:
        candidates = _without(candidates, agreeing, len(names))
    slices = max(1, rows.count() // SLICE_ROWS)
    confirmed: set[Columns] = set()
    while waiting := sorted(candidates - confirmed, key=lambda c: (len(c), sorted(c))):
        agreeing = _frequent_repeats(rows, waiting, slices)
        if not any(c <= columns for c in waiting for columns in agreeing):
            for candidate in waiting:
                if agreeing := _rare_repeats(rows, candidate):
                    break
                confirmed.add(candidate)
        for columns in agreeing:
            candidates = _without(candidates, columns, len(names))
    return [tuple(names[i] for i in key) for key in sorted(map(sorted, candidates))]


def inclusions(tables: Mapping[str, DataFrame], least_percent: int) -> DataFrame:
    """Pairs of columns of which one could refer to the other.

    Considers every column of ``bigint`` or ``string`` against every one of the same
    type in another table.  Returns ``child_table``, ``child_column``,
    ``parent_table``, ``parent_column``, ``child_rows`` (filled cells of the child)
    and ``matched_rows`` (those whose value the parent holds) where at least
    ``least_percent`` of the child's cells match.

    Every value is brought together once with the columns that hold it.  Values
    held by the same columns are then counted as one, so what is compared pair by
    pair is as many rows as there are such groups of columns.
    """
    columns = [(name, field.name, field.dataType.simpleString()) for name, table in tables.items()
               for field in table.schema.fields if field.dataType.simpleString() in ("bigint", "string")]
    cells = []
    for name, table in tables.items():
        own = [F.struct(F.lit(i).alias("child"), F.lit(kind).alias("kind"), F.col(f"`{column}`").cast("string").alias("value"))
               for i, (of, column, kind) in enumerate(columns) if of == name]
        if own:
            cells.append(table.select(F.explode(F.array(*own)).alias("cell")).select("cell.*").where("value IS NOT NULL"))
    counts = reduce(DataFrame.union, cells).groupBy("kind", "value", "child").agg(F.count("*").alias("n"))
    holders = counts.groupBy("kind", "value").agg(F.sort_array(F.collect_list(F.struct("child", "n"))).alias("held"))
    groups = holders.select(F.col("held.child").alias("parents"), F.explode("held").alias("h")).groupBy("parents", "h.child").agg(
        F.sum("h.n").alias("n"))
    pairs = groups.select("child", F.explode("parents").alias("parent"), "n").groupBy("child", "parent").agg(F.sum("n").alias("matched_rows"))
    filled = pairs.where("child = parent").select("child", F.col("matched_rows").alias("child_rows"))
    listed = [(i, name, column) for i, (name, column, _) in enumerate(columns)]
    named = lambda side: tables[columns[0][0]].sparkSession.createDataFrame(listed, f"{side} int, {side}_table string, {side}_column string")
    found = pairs.join(filled, "child").join(F.broadcast(named("child")), "child").join(F.broadcast(named("parent")), "parent")
    return found.where((F.col("child_table") != F.col("parent_table")) & (F.col("matched_rows") * 100 >= F.col("child_rows") * least_percent)).select(
        "child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows")
