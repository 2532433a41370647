"""Column-level building blocks: text splitting and strict value parsing."""

from contrail.functions.text import (
    count_char,
    field,
    normalize_name,
    parse_quoted_fields,
    split_plain,
    split_quoted,
    strip_trailing_cr,
    unquote,
)
from contrail.functions.values import (
    date_in_name,
    is_valid_iso_date,
    parse_as,
    parse_bigint,
    parse_boolean,
    parse_double,
    parse_int,
    parse_iso_date,
)

__all__ = [
    "count_char",
    "date_in_name",
    "field",
    "is_valid_iso_date",
    "normalize_name",
    "parse_as",
    "parse_bigint",
    "parse_boolean",
    "parse_double",
    "parse_int",
    "parse_iso_date",
    "parse_quoted_fields",
    "split_plain",
    "split_quoted",
    "strip_trailing_cr",
    "unquote",
]
