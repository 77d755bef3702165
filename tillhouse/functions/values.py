"""Blank checks, number parsing and timestamp parsing for raw values.

Spark's casts accept more than the warehouse does (tab padding, non-ASCII digits, ``1d``), so each
cast is guarded by a regex. None of these expressions raises, with or without ANSI mode.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.schemas import AMOUNT, DATE, DOUBLE, INT, STRING, TOTAL

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_NUMBER_PATTERN = rf"\A *+{_NUMBER_PATTERN} *+\z"
_PADDED_INT_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_PADDED_DOUBLE_PATTERN = rf"\A *+(?:{_NUMBER_PATTERN}|(?i:nan|[+-]?infinity)) *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor ``''``. Whitespace counts as non-empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def is_blank(field: StructField) -> Column:
    """Check whether a value of any type is null or ``''``."""
    return (
        ~is_non_empty(field.name)
        if field.dataType == STRING
        else F.col(field.name).isNull()
    )


def is_int(text: Column) -> Column:
    """Check whether text is a 32-bit integer, with optional sign and space padding."""
    return text.rlike(_PADDED_INT_PATTERN) & text.try_cast(INT).isNotNull()


def is_double(text: Column) -> Column:
    """Check for decimal or scientific notation, NaN or Infinity, with optional space padding."""
    return text.rlike(_PADDED_DOUBLE_PATTERN)


def text_amount(text: Column) -> Column:
    """Text as decimal(18,4), halves away from zero; null if it is no number or doesn't fit."""
    decimal_value = text.try_cast(AMOUNT)
    has_only_plain_characters = ~text.rlike(r"[^ +\-.0-9]")
    # The decimal cast can't handle extreme exponents like 0e50 or 1e-999999999; both should be 0.
    is_near_zero = F.abs(text.try_cast(DOUBLE)) < 1e-5
    return F.when(has_only_plain_characters, decimal_value).when(
        text.rlike(_PADDED_NUMBER_PATTERN),
        F.when(is_near_zero, F.lit(0).cast(AMOUNT)).otherwise(decimal_value),
    )


def parse_amount(field: StructField) -> Column:
    """A text or double cell as decimal(18,4); null if blank, junk, NaN, infinite or too large."""
    value = F.col(field.name)
    return text_amount(value) if field.dataType == STRING else value.try_cast(AMOUNT)


def is_invalid_amount(field: StructField) -> Column:
    """Check whether a non-blank amount fails to parse, which would exclude it from sums."""
    return ~is_blank(field) & parse_amount(field).isNull()


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum, or 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0).cast(TOTAL))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast(DOUBLE), denominator.cast(DOUBLE))


def date_of_time(text: Column) -> Column:
    """Extract the date from ``yyyy-MM-dd HH:mm:ss`` text; null if invalid. Time zone independent."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast(DATE)
    )


def parse_hour(text: Column) -> Column:
    """Extract the hour from a timestamp string that :func:`date_of_time` accepts."""
    return F.substring(text, 12, 2).try_cast(INT)


def distinct_sketch(value: Column) -> Column:
    """Aggregate distinct non-null values into a mergeable HyperLogLog sketch.

    2**14 buckets give a standard error of 0.8%. Values are hashed first because the sketch does
    not support doubles and ignores ``''``.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
