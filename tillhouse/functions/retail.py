"""Column expressions that apply retail business rules to the raw tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import (
    parse_amount,
    any_of,
    is_blank,
    is_non_empty,
    is_invalid_amount,
)
from tillhouse.schemas import COSTS, INT, TRANS, Feed


def units() -> Column:
    return parse_amount(TRANS.schema["sales_units"])


def dollars() -> Column:
    return parse_amount(TRANS.schema["sales_dollars"])


def discount_amount() -> Column:
    return parse_amount(TRANS.schema["discount_dollars"])


def standard_cost() -> Column:
    return parse_amount(COSTS.schema["average_unit_standardcost"])


def landed_cost() -> Column:
    return parse_amount(COSTS.schema["average_unit_landedcost"])


def is_sale() -> Column:
    return F.col("type") == "sale"


def is_return() -> Column:
    return F.col("type") == "return"


def is_outbound() -> Column:
    """Check whether a line is a sale or an exchange, and therefore returnable."""
    return F.col("type").isin("sale", "exchange")


def has_key(feed: Feed) -> Column:
    """Check whether all of a row's key columns are non-blank."""
    return ~any_of(is_blank(feed.schema[name]) for name in feed.key)


def has_blank(feed: Feed) -> Column:
    return any_of(is_blank(field) for field in feed.schema)


def is_missing_required(feed: Feed) -> Column:
    return any_of(
        is_blank(field) for field in feed.schema if field.name not in feed.optional
    )


def has_unreadable_amount(feed: Feed) -> Column:
    return any_of(is_invalid_amount(feed.schema[name]) for name in feed.amounts)


def references_original() -> Column:
    """Check whether a transaction has an original order id and a 1-9 digit original line id."""
    line_is_number = F.col("original_line_id").rlike(r"\A[0-9]{1,9}\z")
    return (
        is_non_empty("original_order_id")
        & is_non_empty("original_line_id")
        & line_is_number
    )


def original_order() -> Column:
    """Return the referenced order id, or null if :func:`references_original` is false."""
    return F.when(references_original(), F.col("original_order_id"))


def original_line() -> Column:
    """Return the referenced line number, or null if :func:`references_original` is false."""
    return F.when(references_original(), F.col("original_line_id").try_cast(INT))


def bare_sku(sku_id: Column) -> Column:
    """Normalize a SKU id as a spreadsheet would: trim spaces, then strip leading zeros."""
    return F.regexp_replace(F.trim(sku_id), r"\A0+", "")


def label_key(label: Column) -> Column:
    """Lowercase and trim a label, and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(label)), " {2,}", " ")
