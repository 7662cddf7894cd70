"""Sessions: runs of events without a longer pause between them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, by: Sequence[str], at: str, idle_seconds: int, measures: Mapping[str, Column]) -> DataFrame:
    """One row per session: the ``by`` columns, ``session_start``, ``session_end`` and summed ``measures``.

    An event belongs to the session of the event before it if at most
    ``idle_seconds`` lie between them.  Rows without a key or time are left out.

    Events are first summed per slot of ``idle_seconds``, as no session can end
    within one.  So a key has at most one row per slot when its slots are put
    in order, however many events it has.
    """
    slot = F.window(at, f"{idle_seconds} seconds")["start"]
    known = events.dropna(subset=[*by, at])
    slots = known.groupBy(*by, slot.alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), *[F.sum(value).alias(name) for name, value in measures.items()])
    in_order = Window.partitionBy(*by).orderBy("slot")
    pause_over = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(secs=F.lit(idle_seconds))
    numbered = slots.withColumn("starts", F.coalesce(pause_over, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(*by, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *[F.sum(name).alias(name) for name in measures]).drop("session")
