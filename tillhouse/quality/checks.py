"""Data quality rules for the raw tables.

Row rules are evaluated on each row independently. Key rules need the whole table: one scan finds
the violating keys for all key rules, and a second matches rows to those keys and applies all rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import (
    has_blank,
    has_unreadable_amount,
    landed_cost,
    standard_cost,
)
from tillhouse.functions.values import any_of, is_invalid_amount
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.keys import (
    find_duplicate_rows,
    find_duplicate_keys,
    scan_keys,
    find_orphan_keys,
    with_key_flag,
    with_bloom_filter_flag,
)
from tillhouse.schemas import COSTS, FACTS, FEEDS, PRODUCTS, STRING, Feed

# Returns the raw table for a feed.
Reader = Callable[[Feed], DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A row-level rule for ``feeds``, defined by the condition that marks a violation."""

    name: str
    feeds: tuple[Feed, ...]
    is_broken: Callable[[Feed], Column]


@dataclass(frozen=True)
class KeyRule:
    """A constraint on ``feeds``: ``key`` is unique or, if ``is_foreign``, references a product."""

    name: str
    feeds: tuple[Feed, ...]
    key: Callable[[Feed], tuple[str, ...]]
    is_foreign: bool = False


NOT_NULL = "not_null"

ROW_RULES = (
    RowRule(NOT_NULL, FEEDS, has_blank),
    RowRule("data_type", FACTS, has_unreadable_amount),
)
KEY_RULES = (
    KeyRule("unique_sku", (COSTS, PRODUCTS), lambda feed: PRODUCTS.key),
    KeyRule("unique_grain", FACTS, lambda feed: feed.key),
    KeyRule("foreign_key", FACTS, lambda feed: PRODUCTS.key, is_foreign=True),
)


def get_rule_names(feed: Feed) -> list[str]:
    return [rule.name for rule in (*ROW_RULES, *KEY_RULES) if feed in rule.feeds]


def violation_column_name(rule_name: str) -> str:
    """Return the name of the boolean column that flags violations of a rule."""
    return f"breaks_{rule_name}"


def flag_violations(read_table: Reader, feed: Feed) -> DataFrame:
    """Return a feed's raw table with one flag per rule, named by :func:`violation_column_name`."""
    flagged_df = _with_key_flags(
        read_table(feed), _find_violating_keys(read_table, feed)
    )
    return flagged_df.withColumns(
        {
            violation_column_name(rule.name): rule.is_broken(feed)
            for rule in ROW_RULES
            if feed in rule.feeds
        }
    )


def _find_violating_keys(read_table: Reader, feed: Feed) -> dict[str, DataFrame]:
    """Map each key rule's :func:`violation_column_name` to the distinct keys that violate it."""
    df = read_table(feed)
    products_df = read_table(PRODUCTS).select(*PRODUCTS.key)
    rules = [rule for rule in KEY_RULES if feed in rule.feeds]
    unique_keys = {
        violation_column_name(rule.name): rule.key(feed)
        for rule in rules
        if not rule.is_foreign
    }
    foreign_keys = {
        violation_column_name(rule.name): rule.key(feed)
        for rule in rules
        if rule.is_foreign
    }
    key_scan = scan_keys(
        df, list(unique_keys.values()), products_df if foreign_keys else None
    )
    duplicates = {
        flag: find_duplicate_keys(df, key, key_scan)
        for flag, key in unique_keys.items()
    }
    orphans = {
        flag: find_orphan_keys(df, products_df, key, key_scan)
        for flag, key in foreign_keys.items()
    }
    return duplicates | orphans


def _with_key_flags(df: DataFrame, violating_keys: dict[str, DataFrame]) -> DataFrame:
    """Add a flag column for each set of violating keys.

    If the keys are too large to broadcast, Bloom filters limit the shuffle to candidate rows.
    """
    candidates_df, valid_dfs = df, []
    if not all(map(fits_broadcast, violating_keys.values())):
        bloom_flagged_df = df
        is_candidate = any_of(map(F.col, violating_keys))
        for flag, keys_df in violating_keys.items():
            bloom_flagged_df = with_bloom_filter_flag(bloom_flagged_df, keys_df, flag)
        candidates_df = bloom_flagged_df.where(is_candidate).drop(*violating_keys)
        valid_dfs = [bloom_flagged_df.where(~is_candidate)]
    flagged_df = candidates_df
    for flag, keys_df in violating_keys.items():
        flagged_df = with_key_flag(flagged_df, keys_df, flag, keys_like=candidates_df)
    return union_all([flagged_df, *valid_dfs])


def find_invalid_amounts(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid amount that would be excluded from sums.

    Each row has the source columns plus ``column_name`` and ``raw_value``. ``raw_value`` is null
    for non-string columns.
    """
    violations = []
    for field in (feed.schema[name] for name in feed.amounts):
        raw_value = (
            F.col(field.name) if field.dataType == STRING else F.lit(None).cast(STRING)
        )
        violation = F.struct(
            F.lit(field.name).alias("column_name"), raw_value.alias("raw_value")
        )
        violations.append(F.when(is_invalid_amount(field), violation))
    return df.select("*", F.inline(F.array(*violations))).where(
        F.col("column_name").isNotNull()
    )


def summarize_duplicate_costs(costs_df: DataFrame) -> DataFrame:
    """Return the row count, distinct versions and landed cost range per duplicate cost key."""
    duplicates_df = find_duplicate_rows(costs_df, COSTS.key)
    versions_df = duplicates_df.groupBy(
        *COSTS.key, standard_cost(), landed_cost().alias("landed")
    ).count()
    return versions_df.groupBy(*COSTS.key).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.min("landed").alias("min_landed_cost"),
        F.max("landed").alias("max_landed_cost"),
    )
