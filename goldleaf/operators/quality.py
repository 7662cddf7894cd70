"""Reusable data-quality checks.

A check returns the offending rows as a DataFrame: an empty result means the
data is clean.  Checks are lazy and compose, so a suite can count many of
them in one job (see ``count_rows``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import trim_spaces
from goldleaf.operators.joins import lookup_join, not_in_anti_join, unmatched_keys
from goldleaf.operators.relational import group_count_having, order_by


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row has one."""
    return group_count_having(df.select(key), [key], 2, include_null_key=True, count_name=count_name)


def check_unique_key(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row; a single NULL passes."""
    return group_count_having(df.select(key), [key], 2, include_null_key=False, count_name=count_name)


def check_whitespace(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Text cells that differ from their trimmed value, as (table, column, value).

    ``tables`` maps a table name to ``(df, columns)``.  Each table is scanned
    once: its checked columns are unpivoted into rows and filtered.
    """
    parts = []
    for table, (df, cols) in tables.items():
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], list(cols), "column_name", "value")
        parts.append(long.where(untrimmed("value"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value"))
    return _union(parts)


def profile_domain(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct raw values (NULL included) per profiled column."""
    parts = []
    for table, (df, cols) in tables.items():
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], list(cols), "column_name", "value")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "value").distinct())
    return _union(parts)


def check_non_negative(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is NULL or below zero (zero passes)."""
    c = F.col(col)
    return df.where(c.isNull() | (c < 0)).select(*keep)


def check_date_range(df: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``end`` lies strictly before ``start`` (NULLs pass)."""
    return df.where(F.col(end) < F.col(start)).select(*keep)


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` value is greater than any of the ``later`` values."""
    return df.where(misordered(first, later))


def invalid_int_date(c, lo: int = 19000101, hi: int = 20500101) -> Column:
    """True for a ``yyyymmdd`` integer that is not positive, not 8 characters
    or outside ``[lo, hi]``; NULL for a NULL value."""
    col = _col(c)
    return (col <= 0) | (F.length(col.cast("string")) != 8) | (col > hi) | (col < lo)


def check_int_date(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Invalid ``yyyymmdd`` integers, with 0 shown as NULL; NULL inputs pass."""
    return df.where(invalid_int_date(col, lo, hi)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def check_not_null(df: DataFrame, col: str, keep: Sequence) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull()).select(*keep)


def check_date_bounds(df: DataFrame, col: str, lo: _dt.date | None, hi: _dt.date | None) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi`` (bounds themselves pass)."""
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return df.where(cond).select(col).distinct()


def check_foreign_key(child: DataFrame, key, parent: DataFrame, parent_key) -> DataFrame:
    """Child rows whose key is ``NOT IN`` the parent keys (SQL NULL rules)."""
    return not_in_anti_join(child, key, parent, parent_key)


def check_normalized_key(child: DataFrame, key_expr: Column, parent: DataFrame, parent_key,
                         name: str = "cid") -> DataFrame:
    """Child rows whose key, once normalized by ``key_expr``, is ``NOT IN`` the parent keys.

    The normalized key is kept as column ``name`` beside the child's columns.
    """
    return not_in_anti_join(child.withColumn(name, key_expr), name, parent, parent_key)


def check_measure_consistency(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that disagree, with proposed repairs.

    A triple disagrees when any value is NULL or amount differs from
    quantity times price.  The proposed amount follows ``derived_amount``;
    the proposed price is the unrounded ``amount / quantity``.
    """
    from goldleaf.functions import derived_amount, derived_price
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = s.isNull() | q.isNull() | p.isNull() | (s != q * p)
    triples = df.where(bad).select(s.alias("old_sales"), q.alias(qty), p.alias("old_price")).distinct()
    s2, q2, p2 = F.col("old_sales"), F.col(qty), F.col("old_price")
    out = triples.select(
        "old_sales", qty, "old_price",
        derived_amount(s2, q2, p2).cast("bigint").alias(f"{amount}_derived"),
        derived_price(s2, q2, p2, rounded=False).cast("double").alias(f"{price}_derived"),
    )
    return order_by(out, ["old_sales", qty, "old_price"])


def check_star_integrity(fact: DataFrame, dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose key misses any dimension; a NULL key never matches.

    ``dims`` holds ``(fact_key, dimension, dimension_key)``.  The few keys that
    a dimension lacks are found first and looked up per fact row, so fact rows
    are never multiplied and rarely moved.  The fact is read once for each
    dimension and once for the result: pass a stored one.
    """
    out, broken = fact, F.lit(False)
    for i, (fk, dim, dk) in enumerate(dims):
        missing = f"_missing{i}"
        out = lookup_join(out, unmatched_keys(fact, fk, dim, dk, missing), fk, missing, key_source=fact)
        broken = broken | F.col(fk).isNull() | F.col(missing).isNotNull()
    return out.where(broken).select(*fact.columns)


def preview_key_split(df: DataFrame, key: str, cols_before: Sequence[str], cols_after: Sequence[str]) -> DataFrame:
    """Rows with a composite key split into category id and product number."""
    from goldleaf.functions import category_id, product_number
    return df.select(*cols_before, category_id(key).alias("cat_id"), product_number(key).alias(key),
                     *cols_after)


def preview_end_date(df: DataFrame, key: str, start: str, keys: Iterable, tiebreak: Sequence[str],
                     keep: Sequence[str], name: str) -> DataFrame:
    """Rows of the chosen keys with stored and derived end dates side by side."""
    from goldleaf.operators.relational import filter_in_list
    from goldleaf.operators.windows import next_start_minus_one
    chosen = filter_in_list(df, key, keys)
    return chosen.select(*keep, next_start_minus_one([key], start, tiebreak).alias(name))


def preview_normalized_domain(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Sorted distinct values of a normalization expression."""
    return order_by(df.select(expr.alias(name)).distinct(), [name])


def untrimmed(c) -> Column:
    """True for a non-NULL text value that differs from its trimmed value."""
    col = _col(c)
    return col.isNotNull() & (col != trim_spaces(col))


def misordered(first, later: Sequence) -> Column:
    """True when ``first`` is greater than any of ``later`` (NULL comparisons are false)."""
    cond = None
    for c in later:
        term = F.coalesce(_col(first) > _col(c), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def count_violations(layer: str, row_rules: Mapping[str, tuple[DataFrame, Mapping[str, Column]]],
                     set_checks: Mapping[str, DataFrame], order: Sequence[str]) -> DataFrame:
    """(layer, check_name, violations) for a suite, counting each table once.

    ``row_rules`` maps a table to ``(df, {check_name: count expression})``:
    every row-level rule of that table is a ``count_if`` in one aggregate, so
    the table is scanned once for all of them.  A check may have count
    expressions on several tables (they are added up).  ``set_checks`` are
    checks that need a join, a grouping or a distinct; their result rows are
    counted.  Rows come in ``order``.
    """
    parts = []
    for df, rules in row_rules.values():
        wide = df.agg(*[expr.cast("bigint").alias(name) for name, expr in rules.items()])
        parts.append(wide.unpivot([], list(rules), "check_name", "violations"))
    for name, df in set_checks.items():
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("check_name"), "violations"))
    summed = _union(parts).groupBy("check_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    position = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check_name"))
    return summed.orderBy(position).select(F.lit(layer).alias("layer"), "check_name", "violations")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
