"""Scalar column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text columns of the session table are declared 30 characters wide.
TEXT_WIDTH = 30

# A decimal number: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent.  Applied after trimming spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def traffic(dl="dl_data", ul="ul_data") -> Column:
    """Download plus upload bytes in 64 bits; NULL when either is NULL."""
    return _col(dl).cast("bigint") + _col(ul).cast("bigint")


def duration(start="start_time", end="end_time") -> Column:
    """End minus start; negative values are kept, NULL when either is NULL."""
    return _col(end).cast("bigint") - _col(start).cast("bigint")


def cut(c, width: int = TEXT_WIDTH) -> Column:
    """The first ``width`` characters (code points), as a fixed-width column stores them."""
    return F.substring(_col(c), 1, width)


def strip_one_cr(c) -> Column:
    """Remove one trailing carriage return, if present."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_spaces(c) -> Column:
    """Trim U+0020 spaces on both sides (tabs and other blanks are kept)."""
    return F.trim(_col(c))


def is_decimal_number(c) -> Column:
    """True when the text, spaces trimmed, is a plain or scientific decimal number."""
    return F.coalesce(trim_spaces(c).rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer_text(c) -> Column:
    """True when the text, spaces trimmed, is an optionally signed run of digits."""
    return F.coalesce(trim_spaces(c).rlike(INTEGER_PATTERN), F.lit(False))


def strict_double(c) -> Column:
    """The value of a decimal-number text as double; NULL for anything else."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _no_fraction(t: Column) -> Column:
    """True when a decimal number's digits all stand before the point, by its text.

    A cast would round a long fraction first and take 0.99...9 for 1.
    """
    mantissa = F.regexp_extract(t, r"^[+-]?([0-9.]+)", 1)
    digits = F.replace(mantissa, F.lit("."))
    decimals = F.when(mantissa.contains("."), F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
    exponent = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    kept = F.length(F.regexp_replace(digits, "0+$", ""))
    return (kept == 0) | (decimals - exponent <= F.length(digits) - kept)


def lenient_integer(c, type_name: str = "int") -> Column:
    """Load-time integer: the integral value of a decimal or scientific number
    (``3e+05`` is 300000) when it fits ``type_name``; 0 for anything else,
    including empty text, ``NA`` and NULL.  Never NULL.

    Plain digits, by far the most common form, are cast directly; only other
    numbers are searched for a fraction.
    """
    t = trim_spaces(c)
    integral = F.when(t.rlike(DECIMAL_PATTERN) & _no_fraction(t), t.try_cast("decimal(38,18)"))
    number = F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name)).otherwise(integral.try_cast(type_name))
    return F.coalesce(number, F.lit(0).cast(type_name))


def sign_encode(c, positive: str = "male") -> Column:
    """+1.0 on an exact match with ``positive``, otherwise -1.0 (NULL included)."""
    return F.when(_col(c) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(-1.0))


def to_label(score, threshold: float = 0.5) -> Column:
    """1.0 when ``score >= threshold`` (exactly the threshold gives 1.0), else 0.0."""
    s = _col(score)
    return F.when(s.isNull(), F.lit(None).cast("double")).when(
        s >= F.lit(threshold), F.lit(1.0)
    ).otherwise(F.lit(0.0))


def ratio(a, b) -> Column:
    """a / b as double; NULL (not an error, not NaN) when b is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def tokens(c) -> Column:
    """Split on U+0020 only, the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept as empty words, trailing ones are
    dropped; an empty line gives one empty word and a line of only spaces
    gives none.  Tabs and no-break spaces stay inside tokens.
    """
    v = _col(c)
    trimmed = F.rtrim(v)
    return F.when(
        (F.length(v) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def hash_uniform(id_col, salt) -> Column:
    """A uniform number in [0, 1) from the md5 of ``salt:id`` (salt a value or a
    column; the id one column or a list of columns forming the identity).

    It depends only on the id and the salt, never on row order or
    partitioning, so splits built on it are reproducible.
    """
    salt_col = salt.cast("string") if isinstance(salt, Column) else F.lit(str(salt))
    if isinstance(id_col, (list, tuple)):
        # A composite identity: its parts joined, each part's NULL written as \N.
        ident = F.concat_ws(":", *[F.coalesce(_col(c).cast("string"), F.lit("\\N")) for c in id_col])
    else:
        ident = _col(id_col).cast("string")
    key = F.concat(salt_col, F.lit(":"), ident)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
