"""Match keys that were mistyped by a single slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_one_left_out(table: DataFrame, key: str) -> DataFrame:
    """Every key as it is and with each of its characters left out once."""
    text = F.col(key)
    places = F.sequence(F.lit(0), F.length(text))  # 0 leaves nothing out
    left_out = F.transform(places, lambda at: F.struct(
        at.alias("at"), F.substring(text, at, F.when(at > 0, 1).otherwise(0)).alias("char"),
        F.when(at == 0, text).otherwise(F.concat(F.left(text, at - 1), F.substring(text, at + 1, F.length(text)))).alias("rest")))
    return table.select(key, F.explode(left_out).alias("v")).select(key, "v.*")


def one_slip_apart(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Pairs of different keys that one slip makes equal.

    A slip is a character added, left out or replaced, or two neighbours
    swapped.  Keys that are one slip apart become equal once a character is
    left out of one or both, so an equality join on such remainders finds every
    pair, and none of the others needs to be compared.  ``left_key`` and
    ``right_key`` must have different names; NULL keys match nothing.
    """
    a = _with_one_left_out(left.select(left_key).where(F.col(left_key).isNotNull()).distinct(), left_key).alias("a")
    b = _with_one_left_out(right.select(right_key).where(F.col(right_key).isNotNull()).distinct(), right_key).alias("b")
    x, y = F.col(left_key), F.col(right_key)
    swapped = (F.length(x) == F.length(y)) & (F.abs(F.col("a.at") - F.col("b.at")) == 1) & (F.col("a.char") == F.col("b.char")) \
        & (F.col("a.at") > 0) & (F.col("b.at") > 0)
    pairs = a.join(b, F.col("a.rest") == F.col("b.rest")).where((x != y) & (swapped | (F.levenshtein(x, y) == 1)))
    return pairs.select(left_key, right_key).distinct()


def nearest_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, normal_form) -> DataFrame:
    """Link each key of ``left`` to all keys of ``right`` at its smallest distance.

    Keys are compared in their normal form, which ``normal_form`` makes of a
    column: distance 0 if they are equal, 1 if one slip makes them equal;
    farther ones don't count.  Returns ``left_key``, ``right_key`` and ``distance``.
    """
    def normal(table: DataFrame, key: str, name: str) -> DataFrame:
        text: Column = F.col(key)
        return table.select(key).where(text.isNotNull()).distinct().withColumn(name, normal_form(text))

    a, b = normal(left, left_key, "_left"), normal(right, right_key, "_right")
    equal = a.join(b, F.col("_left") == F.col("_right")).select(left_key, right_key, F.lit(0).alias("distance"))
    rest = a.join(equal.select(left_key).distinct(), left_key, "left_anti")
    slips = one_slip_apart(rest, b, "_left", "_right")
    near = rest.join(slips, "_left").join(b, "_right").select(left_key, right_key, F.lit(1).alias("distance"))
    return equal.union(near)
