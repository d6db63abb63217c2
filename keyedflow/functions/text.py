"""Column functions for splitting and strictly parsing delimited text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns a field must match exactly (ASCII digits, no white space) before it
# is converted. Java regular expressions: \A and \z anchor at the true ends of
# the text, so a trailing newline does not slip through as it would with $.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MONEY_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(text: Column | str, sep: str) -> Column:
    """Split on a single literal character the way ``String.split`` does.

    Leading and inner empty fields are kept, trailing empty fields are
    dropped, an empty text gives one empty field and a text made only of
    separators gives none. Null stays null.
    """
    c = _col(text)
    esc = re.escape(sep)
    parts = F.split(F.regexp_replace(c, f"(?:{esc})+\\z", ""), esc, -1)
    # A text of only separators strips to "" and splits to [""]; it has no fields.
    no_fields = F.array().cast("array<string>")
    bound = F.transform(F.array(parts), lambda p: F.when((F.size(p) == 1) & (p[0] == ""), no_fields)
                        .otherwise(p))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .otherwise(F.element_at(bound, 1))
    )


def field(parts: Column, index: int) -> Column:
    """The 1-based ``index``-th field of a split, null when it is missing."""
    return F.get(parts, index - 1)


def strict_int(text: Column) -> Column:
    """A signed 32-bit integer when the text is exactly ``[+-]?[0-9]+`` and fits, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """The 64-bit form of :func:`strict_int`."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """A double when the text is a plain decimal number (no exponent, no blanks), else null."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def strict_money(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """An exact decimal when the text has at most two decimals, else null."""
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def starts_with(text: Column, prefix: str) -> Column:
    """Case-sensitive prefix test; reaches a Parquet scan as ``StringStartsWith``."""
    return text.startswith(prefix)

