"""Small relational operators: projection, filters, grouping and ordering.

They are thin on purpose: each names one warehouse idiom so the table
builders read like the data model, while Catalyst still sees one declarative
plan (filters and projections reach the Parquet scan).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Discard rows whose business key is missing."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions (``end_col`` is NULL)."""
    return df.where(F.col(end_col).isNull())


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose value is in a literal list; an empty list keeps nothing."""
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def group_count_having(df: DataFrame, keys: Sequence[str], min_count: int = 2,
                       include_null_key: bool = False, count_name: str = "row_count") -> DataFrame:
    """Count rows per key and keep groups of at least ``min_count`` rows.

    NULL keys form one group.  With ``include_null_key`` the NULL group is kept
    whatever its size (a NULL key is itself a violation).  The count is an
    algebraic aggregate, so a hot key is combined map-side before the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) >= min_count
    if include_null_key:
        for k in keys:
            cond = cond | F.col(k).isNull()
    return counted.where(cond)


def period_start(date_col, unit: str) -> Column:
    """First day of the period (``month``, ``year``, ``quarter``...) holding a date."""
    return F.trunc(_col(date_col), unit)


def order_by(df: DataFrame, keys: Sequence[tuple[str, bool]] | Sequence[str]) -> DataFrame:
    """Global sort, NULLs last in both directions.

    ``keys`` are column names (ascending) or ``(name, descending)`` pairs.
    """
    cols = []
    for k in keys:
        name, desc = (k, False) if isinstance(k, str) else k
        c = F.col(name)
        cols.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return df.orderBy(*cols)
