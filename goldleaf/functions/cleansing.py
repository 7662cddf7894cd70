"""Column-level cleansing rules.

Every function takes and returns ``Column`` objects built only from Spark
built-ins, so the rules stay inside whole-stage code generation and can be
reused by batch and streaming jobs alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: U+0020 space, U+00A0 no-break space,
# U+1680 ogham space mark, U+2000..U+200A (en quad .. hair space),
# U+202F narrow no-break space, U+205F medium mathematical space and
# U+3000 ideographic space.  Tabs and line breaks are deliberately kept.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

#: Label given to codes that cannot be decoded.
UNKNOWN = "n/a"

# Code tables of the CRM source: marital status, gender and product line.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Sport", "T": "Touring"}

# Free-text gender spellings of the ERP source, grouped by label.
GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# Country codes of the ERP location table mapped to country names.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip the ``SPACES`` characters from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(SPACES))


def normalized_code(c) -> Column:
    """Trimmed, upper-cased code, the form that code tables are keyed on."""
    return F.upper(trim_spaces(c))


def decode_codes(c, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map the trimmed, upper-cased code to a label; anything else gives ``default``."""
    norm = normalized_code(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(norm == F.lit(code), F.lit(label)) if out is None
               else out.when(norm == F.lit(code), F.lit(label)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_synonyms(c, groups: Mapping[str, Iterable[str]], default: str = UNKNOWN) -> Column:
    """Fold several spellings of one value into a label after trim and upper."""
    norm = normalized_code(c)
    out = None
    for label, spellings in groups.items():
        cond = norm.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_country(c, aliases: Mapping[str, Iterable[str]] = COUNTRY_ALIASES,
                      default: str = UNKNOWN) -> Column:
    """Map country codes to names, case-sensitively, after trimming.

    Blank or NULL gives ``default``; any other value passes through exactly as
    written, untrimmed.
    """
    raw = _col(c)
    t = trim_spaces(raw)
    out = None
    for name, codes in aliases.items():
        cond = t.isin(list(codes))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    blank = (t == F.lit("")) | raw.isNull()
    out = F.when(blank, F.lit(default)) if out is None else out.when(blank, F.lit(default))
    return out.otherwise(raw)


def category_id(key) -> Column:
    """Characters 1-5 of a composite product key with ``-`` turned into ``_``."""
    return F.replace(F.substring(_col(key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(key) -> Column:
    """The product number: the composite key from character 7 on (empty if shorter)."""
    return F.substr(_col(key), F.lit(7))


def strip_prefix(c, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def strip_separator(c, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def fill_null_default(c, value) -> Column:
    """Replace NULL by ``value``; every other value stays."""
    return F.coalesce(_col(c), F.lit(value))


def parse_int_date(c, strict: bool = True) -> Column:
    """Parse a ``yyyymmdd`` integer into a date.

    NULL when the value is NULL, at most 0, or its decimal text is not 8
    characters long.  A positive 8-digit value that is no calendar date
    raises an error when ``strict`` (the default) and gives NULL otherwise.

    For a positive integer, "8 characters" means 10,000,000 to 99,999,999.
    The value is split with integer arithmetic and assembled by one
    ``try_make_timestamp_ntz`` call, which gives NULL for an impossible day;
    this keeps the generated code small even when the expression is inlined
    into several filters.
    """
    col = _col(c).cast("long")
    candidate = (col >= 10_000_000) & (col <= 99_999_999)
    parsed = F.try_make_timestamp_ntz(
        (col / 10_000).cast("int"), (col / 100 % 100).cast("int"), (col % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")
    if strict:
        parsed = F.coalesce(parsed, F.raise_error(
            F.concat(F.lit("not a calendar date (yyyymmdd): "), col.cast("string"))))
    return F.when(candidate, parsed)


def null_after(c, as_of) -> Column:
    """A date later than ``as_of`` becomes NULL; earlier dates stay."""
    col = _col(c)
    if isinstance(as_of, Column):
        bound = as_of
    elif isinstance(as_of, str):
        bound = F.to_date(F.lit(as_of))
    else:
        bound = F.lit(as_of)
    return F.when(col <= bound, col)


def div_round_half_even(numerator, denominator) -> Column:
    """Exact ``numerator / denominator`` of two integers, rounded half to even.

    NULL when either side is NULL or the denominator is 0.  Computed with
    integer arithmetic, so no precision is lost for large values.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    sign = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    nn = n * sign
    dd = F.abs(d)
    rem = F.pmod(nn, dd)
    quotient = ((nn - rem).cast("decimal(38,0)") / dd).cast("long")
    twice = rem * F.lit(2)
    round_up = (twice > dd) | ((twice == dd) & (F.pmod(quotient, F.lit(2)) == 1))
    return F.when(dd != 0, quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def derived_amount(amount, quantity, price) -> Column:
    """``quantity * |price|`` when the amount is NULL, not positive or disagrees.

    A comparison with NULL is not true, so a positive amount survives a NULL
    quantity or price.
    """
    s, q, p = _col(amount), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def derived_price(amount, quantity, price, rounded: bool = True) -> Column:
    """Price from the raw ``amount / quantity`` when the price is NULL or not positive.

    With ``rounded`` the quotient is rounded half to even into a whole number;
    without, it is the unrounded fraction (a double).
    """
    s, q, p = _col(amount), _col(quantity), _col(price)
    repaired = div_round_half_even(s, q) if rounded else F.try_divide(s.cast("double"), F.nullif(q, F.lit(0)).cast("double"))
    return F.when(p.isNull() | (p <= 0), repaired).otherwise(p)


def master_fallback(primary, fallback, unknown: str = UNKNOWN) -> Column:
    """Primary value unless it is unknown or NULL, then the fallback, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))


def yes_no_boolean(c) -> Column:
    """``Yes``/``No`` in any letter case to true/false; anything else gives NULL."""
    norm = F.lower(_col(c))
    return F.when(norm == "yes", F.lit(True)).when(norm == "no", F.lit(False))
