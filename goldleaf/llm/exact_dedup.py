"""Exact deduplication by progressive refinement.

Texts are equal when they agree after every white-space run becomes one
space.  Groups are refined in three steps, each looking only at what the step
before left: normalised length, then a hash of the first characters, then the
SHA-256 of the whole text.  Full texts are hashed only where length and prefix
repeat.

What survives a step reaches the next scan as a set of slots (hashes modulo a
fixed number), so the broadcast has a fixed upper size whatever the corpus.
Two keys that share a slot only cause a text to be hashed in vain: the last
step alone decides which texts are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.text import one_space, text_of
from goldleaf.session import stored

#: Slots that carry surviving keys from one step to the next (8 bytes each).
SLOTS = 1 << 20

#: Leading characters hashed in the second step.
PREFIX_CHARS = 256


def _repeated_slots(rows: DataFrame, keys: Sequence[str], slot: Column) -> DataFrame:
    """Slots of the key values that occur on more than one row."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    return repeated.select(slot.alias("slot")).distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] = (), slots: int = SLOTS,
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Label every document with the document of equal text that stays.

    Returns one row per input row: ``id_col``, the ``carry`` columns,
    ``keep_id`` (smallest id of the group), ``group_size`` (its rows) and
    ``kept`` (whether this is the row that stays).

    A NULL text equals an empty one.  Of rows that repeat the kept id with its
    text, one stays.  A NULL id never wins over another id.
    """
    length_slot = F.pmod(F.xxhash64("length"), F.lit(slots))
    prefix_slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(slots))
    texts = docs.select(F.col(id_col).alias("id"), one_space(text_of(text_col)).alias("body"),
                        *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)])
    sized = texts.withColumn("length", F.octet_length("body"))

    lengths = _repeated_slots(sized, ["length"], length_slot)
    prefixed = (sized.withColumn("slot", length_slot)
                .join(F.broadcast(lengths), "slot", "left_semi")
                .withColumn("prefix", F.xxhash64(F.substring("body", 1, prefix_chars))))
    prefixes = _repeated_slots(prefixed, ["length", "prefix"], prefix_slot)

    # A row that dropped out gets a key of its own, which spreads such rows
    # over all tasks and matches no digest.
    digested = (sized.withColumn("prefix", F.xxhash64(F.substring("body", 1, prefix_chars)))
                .withColumn("slot", prefix_slot)
                .join(F.broadcast(prefixes.withColumn("survives", F.lit(True))), "slot", "left")
                .withColumn("survives", F.coalesce("survives", F.lit(False)))
                .withColumn("digest", F.when(F.col("survives"), F.sha2("body", 256))
                            .otherwise(F.hex(F.xxhash64("id"))))
                .withColumn("row", F.monotonically_increasing_id())
                .drop("body", "length", "prefix", "slot"))
    digested = stored(digested, "text-digests")

    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    groups = (digested.where("survives").groupBy("digest")
              .agg(first.alias("keep"), F.count("*").alias("group_size")).where("group_size > 1").hint("merge"))
    labelled = digested.alias("digested").join(groups, "digest", "left")
    return labelled.select(
        F.col("id").alias(id_col),
        *[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)],
        F.coalesce("keep.id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("digested.row") == F.col("keep.row"), F.lit(True)).alias("kept"))
