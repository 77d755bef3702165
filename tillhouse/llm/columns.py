"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_valid_text(name: str) -> Column:
    """Sanitize a text column for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def to_utf8_bytes(name: str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def tie_breaker(df: DataFrame) -> Column:
    """Hash the whole row to break ties deterministically."""
    return F.xxhash64(*(F.xxhash64(column(name).cast("string")) for name in df.columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
