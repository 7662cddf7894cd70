"""Text expressions and samples shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of anything but the ASCII space, tab, line feed, vertical
#: tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: White-space runs other than a single space.  Only these change when every
#: run becomes one space, so most of a text is copied as it is.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_of(name: str) -> Column:
    """The text column, NULL read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def one_space(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    return F.regexp_replace(text, _UNEVEN_SPACE, " ")


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a byte-level BPE learned from English makes of ``text``.

    Up to five ASCII letters, three digits, or one other character are a token,
    and ideographs and kana are two.
    """
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,5}|[0-9]{1,3}|[^\sA-Za-z0-9]")) + F.regexp_count(text, F.lit(r"[\u2E80-\uD7FF]"))


def sampled_ids(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """About ``limit`` of the distinct ids at most, all of them if there are fewer.

    Ids are chosen by their hash, so the same table always gives the same
    sample.  Returns one column, ``id``; NULL ids are left out.
    """
    ids = rows.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
    share = min(1.0, limit / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < round(share * (1 << 30)))
