"""Reading delimited text files that nobody has declared.

``detect_format`` finds the separator and the column names from the first lines,
and ``column_types`` the types from every value.  Types are never guessed from
a sample: a column of a billion numbers and one word is text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.sources.files import CSV_OPTIONS

SEPARATORS = (",", ";", "\t", "|")

#: Lines that the separator is found from.
SAMPLE_LINES = 200

_QUOTED = r'"(?:[^"]|"")*+"'
_WHOLE_NUMBER = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class TextFormat:
    """How a set of delimited files is laid out."""

    separator: str
    names: tuple[str, ...]
    header: bool
    multi_line: bool


def _separator(lines: DataFrame) -> str:
    """The separator that most lines hold as often as the first one does; of several, the most frequent."""
    bare = F.regexp_replace("value", _QUOTED, "")
    counts = lines.select(*[F.regexp_count(bare, F.lit("[" + s + "]")).alias(str(i)) for i, s in enumerate(SEPARATORS)]).collect()
    score = lambda i: (counts[0][i] > 0, sum(row[i] == counts[0][i] for row in counts), counts[0][i])
    return SEPARATORS[max(range(len(SEPARATORS)), key=score)] if counts else SEPARATORS[0]


def detect_format(spark: SparkSession, path: str) -> TextFormat:
    """Find out how the files of ``path`` are laid out.

    The first line holds the column names, unless one of its fields is empty,
    repeated, a number or a date: then it is data, and columns are called
    ``column_1`` and so on.  Files in which no quoted field runs over the end of
    a line are read by many tasks each; the others by one.
    """
    lines = spark.read.text(path)
    separator = _separator(lines.limit(SAMPLE_LINES))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    multi_line = bool(lines.where(quotes % 2 == 1).take(1))
    options = {**CSV_OPTIONS, "header": "false", "sep": separator, "multiLine": str(multi_line).lower(), "mode": "PERMISSIVE"}
    first = spark.read.options(**options).csv(path).first()
    fields = list(first) if first else []
    holds_values = any(re.search(f"{_WHOLE_NUMBER}|{_DATE}", field or "") for field in fields)
    header = all(fields) and len(set(fields)) == len(fields) and not holds_values
    names = fields if header else [f"column_{i + 1}" for i in range(len(fields))]
    return TextFormat(separator, tuple(names), header, multi_line)


def read_as_text(spark: SparkSession, path: str, layout: TextFormat) -> DataFrame:
    """The files of ``path`` with every column as text, spaces kept, and empty fields as NULL."""
    options = {**CSV_OPTIONS, "sep": layout.separator, "header": str(layout.header).lower(), "multiLine": str(layout.multi_line).lower()}
    return spark.read.schema(", ".join(f"`{name.replace('`', '``')}` string" for name in layout.names)).options(**options).csv(path)


def _typed(value: Column) -> dict[str, Column]:
    """``value`` under every type but text, NULL where it has another form."""
    return {
        "bigint": F.when(value.rlike(_WHOLE_NUMBER), value.try_cast("bigint")),
        "date": F.when(value.rlike(_DATE), value.try_cast("date")),
        "boolean": F.when(F.lower(value).isin("yes", "no"), F.lower(value) == "yes"),
    }


@dataclass(frozen=True)
class ColumnProfile:
    """A column's type, and its NULL or empty cells."""

    name: str
    type: str
    null_cells: int


def column_types(table: DataFrame) -> tuple[int, list[ColumnProfile]]:
    """Row count, and the type that fits every filled cell of each text column.

    ``bigint``: whole numbers within 64 bits; ``date``: calendar dates
    yyyy-mm-dd; ``boolean``: Yes or No in any letter case; otherwise, and
    without any filled cell, ``string``.  One pass counts per column and type how
    many cells fit; such counts add up over tasks, so nothing else leaves them.
    """
    counts = [F.count("*")]
    for name in table.columns:
        cell = F.nullif(F.col(f"`{name.replace('`', '``')}`"), F.lit(""))
        counts += [F.count(cell), *[F.count(value) for value in _typed(cell).values()]]
    rows, *found = table.agg(*[c.alias(str(i)) for i, c in enumerate(counts)]).first()
    kinds = list(_typed(F.lit("")))
    profiles = []
    for name, at in zip(table.columns, range(0, len(found), 1 + len(kinds))):
        filled, fitting = found[at], found[at + 1:at + 1 + len(kinds)]
        kind = next((k for k, n in zip(kinds, fitting) if n == filled > 0), "string")
        profiles.append(ColumnProfile(name, kind, rows - filled))
    return rows, profiles


def with_types(table: DataFrame, profiles: list[ColumnProfile]) -> DataFrame:
    """Text columns under the types found for them; text stays as it is."""
    columns = []
    for p in profiles:
        value = F.col(f"`{p.name.replace('`', '``')}`")
        columns.append((value if p.type == "string" else _typed(value)[p.type]).alias(p.name))
    return table.select(*columns)
