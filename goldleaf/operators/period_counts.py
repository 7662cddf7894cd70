"""Distinct counts of any period, from one stored sketch per day and group.

The sketches are HyperLogLog summaries, which merge without loss: the sketch of
a period is the union of its days' sketches, whoever asks for it and when.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of the registers in a sketch: 16 KiB at most, and a standard error
#: of 0.8 %.  A few thousand values take less room and are counted exactly.
SKETCH_BITS = 14


def daily_sketches(rows: DataFrame, day: str, keys: Sequence[str], value: str) -> DataFrame:
    """One ``sketch`` of the distinct values per ``day`` and group, ready to be stored."""
    return rows.groupBy(F.col(day).alias("day"), *keys).agg(F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias("sketch"))


def distinct_in_periods(daily: DataFrame, periods: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Estimated distinct values per period and group that has any.

    ``periods`` has ``period_start`` and ``period_end``, both included.  A period
    is put together from whole months, merged once for all periods, and from
    single days at its ends.  Periods that end before they start, or lack an
    end, are left out.
    """
    union = F.hll_union_agg("sketch").alias("sketch")
    monthly = daily.groupBy(F.trunc("day", "month").alias("day"), *keys).agg(union)
    pieces = monthly.withColumn("whole", F.lit(True)).unionByName(daily.withColumn("whole", F.lit(False)))

    start, end, month = F.col("period_start"), F.col("period_end"), F.col("month")
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    parts = periods.where(start <= end).distinct().withColumn("month", F.explode(months))
    parts = parts.withColumn("whole", (month >= start) & (F.last_day(month) <= end))
    days = F.sequence(F.greatest(month, start), F.least(F.last_day(month), end))
    parts = parts.withColumn("day", F.explode(F.when(F.col("whole"), F.array(month)).otherwise(days)))
    return parts.join(pieces, ["whole", "day"]).groupBy("period_start", "period_end", *keys).agg(union).select(
        "period_start", "period_end", *keys, F.hll_sketch_estimate("sketch").cast("double").alias(name))
