"""Join operators for star-schema work at scale.

* ``broadcast_if_small``    - broadcast a side only after measuring its bytes.
* ``lookup_join``           - fact-to-dimension lookup that picks a broadcast
  join for a small dimension and otherwise salts hot keys of the fact.
* ``salted_join``           - shuffle join that splits each hot key of the
  left side over several tasks.
* ``unmatched_keys``        - distinct keys of one side that the other lacks.
* ``not_in_anti_join``      - anti join with SQL ``NOT IN`` NULL semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from goldleaf.session import stored

#: A side up to this many bytes is broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20

#: A join key holding more rows than this on the large side is "hot" and is
#: spread over several tasks (about this many rows per task).
HOT_KEY_ROWS = 2_000_000

#: Session keys overriding the two thresholds above.
BROADCAST_MAX_BYTES_KEY = "goldleaf.join.broadcastMaxBytes"
HOT_KEY_ROWS_KEY = "goldleaf.join.hotKeyRows"


def _setting(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` fits the broadcast bound.

    Its bytes are summed up in every task, so one number per task is all that
    moves.  ``df`` is computed for it: pass stored or cheap tables.
    """
    limit = _setting(df, BROADCAST_MAX_BYTES_KEY, BROADCAST_MAX_BYTES)
    if limit <= 0:
        return False
    size = F.lit(16 + 8 * len(df.columns))
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
    return (df.agg(F.sum(size.cast("long"))).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is small, else for the optimizer to join."""
    return F.broadcast(df) if is_small(df) else df


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "left", rows_per_task: int | None = None,
                key_source: DataFrame | None = None) -> DataFrame:
    """Equi-join that spreads each hot key of ``left`` over several tasks.

    A hot key's left rows get a salt from a hash of the whole row (stable
    under task retries), and the right rows of that key are repeated once
    per salt value.  Rows without a key count as one key: they match nothing,
    so they are only spread.  Cold keys keep salt 0 and join as usual, so the
    result equals the plain join.  Splits grow with a key's rows, and the
    hot-key table (at most rows / ``rows_per_task`` keys) is computed once.

    Hot keys are counted on ``key_source`` (default ``left``), which only
    needs the key column: when ``left`` is itself the output of a join, its
    base table gives the same hot keys without recomputing that join.  The
    counts only steer how keys are split, never which rows match.
    """
    per_task = rows_per_task or _setting(left, HOT_KEY_ROWS_KEY, HOT_KEY_ROWS)
    counts = (key_source if key_source is not None else left).groupBy(F.col(left_key).alias("_hk")).agg(
        F.count(F.lit(1)).alias("_rows"))
    hot = stored(counts.where(F.col("_rows") > per_task).select(
        "_hk", F.ceil(F.col("_rows") / F.lit(per_task)).cast("int").alias("_splits")), "hot-keys")
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (left.join(hot, F.col(left_key).eqNullSafe(F.col("_hk")), "left")
                   .withColumn("_salt", F.pmod(row_hash, F.coalesce("_splits", F.lit(1))).cast("int"))
                   .drop("_hk", "_splits"))
    salted_right = (right.join(hot, F.col(right_key) == F.col("_hk"), "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - F.lit(1))))
                    .drop("_hk", "_splits"))
    cond = (F.col(f"_l.{left_key}") == F.col(f"_r.{right_key}")) & (F.col("_l._salt") == F.col("_r._salt"))
    joined = salted_left.alias("_l").join(salted_right.alias("_r"), cond, how)
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns],
                         *[F.col(f"_r.{c}") for c in right.columns])


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "left", rows_per_task: int | None = None,
                key_source: DataFrame | None = None) -> DataFrame:
    """Join a fact to a dimension on one key, keeping every fact column.

    A small dimension is broadcast (no shuffle of the fact at all); a larger
    one is joined with ``salted_join`` so a customer or product holding a large
    share of the facts does not stall one task.
    """
    if not is_small(dim):
        return salted_join(fact, dim, fact_key, dim_key, how, rows_per_task, key_source)
    cond = F.col(f"_l.{fact_key}") == F.col(f"_r.{dim_key}")
    joined = fact.alias("_l").join(F.broadcast(dim).alias("_r"), cond, how)
    return joined.select("_l.*", *[F.col(f"_r.{c}") for c in dim.columns])


def unmatched_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """The distinct keys of ``child`` that ``parent`` lacks, as column ``name``; NULLs are left out.

    Only distinct keys are shuffled, so a key that many rows hold is a single
    row per task.  The result is stored, as lookups measure it first.
    """
    keys = child.select(F.col(child_key).alias(name)).where(F.col(name).isNotNull()).distinct()
    held = parent.select(F.col(parent_key).alias("_held")).where("_held IS NOT NULL").distinct()
    return stored(keys.join(held, F.col(name) == F.col("_held"), "left_anti"), "unmatched-keys")


def not_in_anti_join(child: DataFrame, child_key, parent: DataFrame, parent_key) -> DataFrame:
    """Rows of ``child`` whose key is ``NOT IN`` the parent keys.

    SQL semantics are kept exactly: when any parent key is NULL nothing is
    returned, and a NULL child key is returned only when the parent is
    empty.  Both NULL rules come from one scalar subquery (computed once).
    The keys that the parent lacks are found first (``unmatched_keys``) and
    looked up per child row, so a key held by a large share of the rows never
    brings them to one task.
    """
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    pk = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    keys = parent.select(pk.alias("_pk"))
    stats = keys.agg(F.count_if(F.col("_pk").isNull()).alias("nulls"),
                     F.count(F.lit(1)).alias("rows")).select(F.struct("nulls", "rows")).scalar()
    parent_has_null = stats["nulls"] > 0
    parent_is_empty = stats["rows"] == 0
    marked = child.withColumn("_ck", ck)
    looked_up = lookup_join(marked, unmatched_keys(marked, "_ck", keys, "_pk", "_missing"), "_ck", "_missing")
    kept = looked_up.where(~parent_has_null & (F.col("_missing").isNotNull() | (F.col("_ck").isNull() & parent_is_empty)))
    return kept.drop("_ck", "_missing")


def enrich_left(df: DataFrame, others: Sequence[tuple[DataFrame, Column | str | list]]) -> DataFrame:
    """Left equi-join ``df`` to each ``(other, on)`` in turn.

    A miss gives NULLs and a repeated key on the other side multiplies rows.
    Joins on the same key reuse one shuffle of ``df``.
    """
    out = df
    for other, on in others:
        out = out.join(other, on, "left")
    return out
