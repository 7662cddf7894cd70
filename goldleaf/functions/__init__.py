"""Column-level cleansing rules built from Spark built-in functions."""

from goldleaf.functions.cleansing import (
    COUNTRY_ALIASES,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    SPACES,
    UNKNOWN,
    category_id,
    decode_codes,
    derived_amount,
    derived_price,
    div_round_half_even,
    fill_null_default,
    master_fallback,
    normalize_country,
    normalize_synonyms,
    normalized_code,
    null_after,
    parse_int_date,
    product_number,
    strip_prefix,
    strip_separator,
    trim_spaces,
    yes_no_boolean,
)

__all__ = [
    "COUNTRY_ALIASES",
    "GENDER_CODES",
    "GENDER_SYNONYMS",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "SPACES",
    "UNKNOWN",
    "category_id",
    "decode_codes",
    "derived_amount",
    "derived_price",
    "div_round_half_even",
    "fill_null_default",
    "master_fallback",
    "normalize_country",
    "normalize_synonyms",
    "normalized_code",
    "null_after",
    "parse_int_date",
    "product_number",
    "strip_prefix",
    "strip_separator",
    "trim_spaces",
    "yes_no_boolean",
]
