"""Versioning and numbering operators.

* ``keep_latest``      - newest row per business key (top-1 per group).
* ``derive_end_date``  - validity intervals from successive start dates.
* ``surrogate_key``    - dense 1..N keys in a global order, without moving
  every row into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.session import checkpoint_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str,
                tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep the row with the latest ``order_col`` per key; a NULL value loses.

    Rows tied on ``order_col`` are resolved by ``tiebreak`` and then by the
    remaining columns, so the result never depends on partitioning.

    Implemented as a ``max`` over a struct rather than a ranking window: the
    aggregate is combined map-side, so a key holding a large share of the
    rows is reduced to one row per task before the shuffle instead of being
    sorted in a single task.
    """
    keys = list(keys)
    tiebreak = list(tiebreak or [])
    rest = [c for c in df.columns if c not in keys and c != order_col and c not in tiebreak]
    ordering = [F.col(order_col).isNotNull().alias("_present"), F.col(order_col).alias(order_col)]
    ordering += [F.col(c).alias(c) for c in tiebreak + rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordering)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)


def next_start_minus_one(keys: Sequence[str], start_col: str,
                         tiebreak: Sequence[str] | None = None) -> Column:
    """End date of a version: the next version's start date minus one day.

    NULL for the last version of each key.  Versions are ordered by
    ``start_col`` (NULLs last) and then ``tiebreak``.
    """
    order = [F.col(start_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (tiebreak or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return F.date_sub(F.lead(F.col(start_col)).over(w), 1)


def derive_end_date(df: DataFrame, keys: Sequence[str], start_col: str, end_col: str,
                    tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Replace ``end_col`` by the day before the next version's start."""
    return df.withColumn(end_col, next_start_minus_one(keys, start_col, tiebreak))


def surrogate_key(df: DataFrame, order_cols: Sequence, name: str) -> DataFrame:
    """Prepend a dense ``long`` key numbering rows 1..N in ``order_cols`` order.

    ``order_cols`` are column names (ascending, NULLs last) or Columns with an
    explicit sort direction.  They should form a total order (tie-breakers on
    the remaining columns), so that recomputing the key gives the same result.

    Rows are numbered in two passes, so no task ever holds more than one range
    of the data:

    1. the rows are range-partitioned and sorted by the order columns, then
       checkpointed to the session's reliable checkpoint folder, which fixes
       the range boundaries (they are sampled) and survives executor loss;
    2. the rows per partition are counted, turned into running offsets over
       one row per partition (a bounded, broadcast table) and each row's key
       is its partition offset plus its position inside the partition.
    """
    sort_cols = [(_col(c).asc_nulls_last() if isinstance(c, str) else c) for c in order_cols]
    return _two_pass_key(df, sort_cols, name)


def _two_pass_key(df: DataFrame, sort_cols: list, name: str) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*sort_cols).checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        pid.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns])
