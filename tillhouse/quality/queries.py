"""Data quality queries over an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.operators.keys import find_duplicate_rows, orphan_rows
from tillhouse.quality import checks, completeness, plausibility, profile
from tillhouse.quality.repair import deduplicate_order_lines
from tillhouse.quality.report import run_checks
from tillhouse.schemas import COSTS, FACTS, FEEDS, PRODUCTS, TRANS
from tillhouse.sources.extract import Extract, for_each_feed


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null, key, foreign key and type checks, and return the written report."""
    return run_checks(Extract(spark, data_dir).as_warehouse(*FEEDS))


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw table."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: profile.profile_table_size(extract.rows(feed))
    )


def raw_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first five cost and hierarchy rows in sort order."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: profile.preview(extract.rows(feed)), [COSTS, PRODUCTS]
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in every raw column."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: profile.count_missing_values(extract.rows(feed))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark, lambda feed: profile.estimate_cardinalities(extract.rows(feed))
    )


def pk_dups_fact_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cost rows with a duplicate product ID, regardless of date."""
    return find_duplicate_rows(Extract(spark, data_dir).costs, PRODUCTS.key)


def pk_dups_fact_avgs_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cost rows with a duplicate (date, product) key."""
    return find_duplicate_rows(Extract(spark, data_dir).costs, COSTS.key)


def pk_dups_hier_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hierarchy rows with a duplicate product ID."""
    return find_duplicate_rows(Extract(spark, data_dir).products, PRODUCTS.key)


def pk_dups_fact_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions with a duplicate (order, line number) key."""
    return find_duplicate_rows(Extract(spark, data_dir).trans, TRANS.key)


def cost_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish identical from conflicting costs for each duplicate (date, product) key."""
    return decimals_as_doubles(
        checks.summarize_duplicate_costs(Extract(spark, data_dir).costs)
    )


def fk_orphans_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cost rows with no matching product."""
    extract = Extract(spark, data_dir)
    return orphan_rows(extract.costs, extract.products, PRODUCTS.key)


def fk_orphans_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions with no matching product."""
    extract = Extract(spark, data_dir)
    return orphan_rows(extract.trans, extract.products, PRODUCTS.key)


def type_violations_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded amounts that are not valid numbers."""
    extract = Extract(spark, data_dir)
    invalid_df = for_each_feed(
        spark, lambda feed: checks.find_invalid_amounts(extract.rows(feed), feed), FACTS
    )
    return invalid_df.select(
        "table_name", "column_name", *TRANS.key, *COSTS.key, "raw_value"
    )


def calendar_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fiscal dates in the fact tables that are missing from the calendar."""
    extract = Extract(spark, data_dir)
    return for_each_feed(
        spark,
        lambda feed: completeness.find_unknown_days(
            extract.rows(feed), extract.calendar
        ),
        FACTS,
    )


def site_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an open site had no transactions, which may indicate missing POS uploads."""
    extract = Extract(spark, data_dir)
    return completeness.find_trading_gaps(extract.trans, extract.calendar)


def incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with gaps in their line numbers, which may indicate upstream data loss."""
    return completeness.find_orders_with_gaps(Extract(spark, data_dir).trans)


def sign_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List returns with positive amounts and sales with negative ones, which distort net sales."""
    return decimals_as_doubles(
        plausibility.find_sign_errors(Extract(spark, data_dir).trans)
    )


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type, site and price state codes whose case or padding splits the mart's groups."""
    return plausibility.find_inconsistent_codes(Extract(spark, data_dir).trans)


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-positive costs, per-product outliers and landed costs below the standard cost."""
    return decimals_as_doubles(
        plausibility.find_cost_anomalies(Extract(spark, data_dir).costs)
    )


def dedupe_fact_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions by order line and return the resulting table."""
    return deduplicate_order_lines(Extract(spark, data_dir).as_warehouse(TRANS))
