"""Column expressions: measures, text cutting, lenient and strict number parsing."""

from quarry.functions.columns import (
    TEXT_WIDTH,
    cut,
    duration,
    hash_uniform,
    is_decimal_number,
    is_integer_text,
    lenient_integer,
    ratio,
    sign_encode,
    strict_double,
    strip_one_cr,
    to_label,
    tokens,
    traffic,
    trim_spaces,
)

__all__ = [
    "TEXT_WIDTH",
    "cut",
    "duration",
    "hash_uniform",
    "is_decimal_number",
    "is_integer_text",
    "lenient_integer",
    "ratio",
    "sign_encode",
    "strict_double",
    "strip_one_cr",
    "to_label",
    "tokens",
    "traffic",
    "trim_spaces",
]
