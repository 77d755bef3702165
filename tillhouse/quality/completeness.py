"""Completeness checks for the fact tables: trading gaps, unknown dates and missing order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import is_non_empty
from tillhouse.schemas import DATE, STRING
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.staging.dimensions import with_calendar
from tillhouse.tasks import small_tasks

# Acceptable probability of flagging a random gap at a site that trades at a steady rate.
FALSE_POSITIVE_RATE = 0.01


def find_trading_gaps(trans_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return statistically significant runs of days on which a site had no transactions.

    Row and key rules cannot detect a missing POS upload. ``expected_lines`` is the gap length times
    the site's average lines per day over its other open days, including days without sales. A gap
    is ``still_open`` if it extends to the latest date across all sites, which is also the case for
    a closed store. Site IDs are normalized for case and padding, and blank IDs are excluded.
    """
    site_id = F.upper(F.trim("pos_site_id"))
    order_count = F.greatest(F.count_if(F.col("line_id") == 1), F.lit(1))
    dated_df = with_calendar(trans_df.where(site_id != ""), calendar_df, "cal_date")
    daily_df, (latest_day,) = materialize_with_metrics(
        dated_df.groupBy(site_id.alias("pos_site_id"), "cal_date").agg(
            F.count("*").alias("lines"), order_count.alias("orders")
        ),
        F.max("cal_date").cast(STRING),
    )
    # Window partitions stay small: each site has at most one row per calendar day.
    site_window = Window.partitionBy("pos_site_id")
    next_day = F.lead("cal_date").over(site_window.orderBy("cal_date"))
    gap_end = F.coalesce(F.date_sub(next_day, 1), F.lit(latest_day).cast(DATE))
    missing_days = F.datediff(gap_end, "cal_date")
    open_days = (
        F.datediff(
            F.max("cal_date").over(site_window), F.min("cal_date").over(site_window)
        )
        + 1
    )
    baseline_days = open_days - F.when(F.isnull(next_day), 0).otherwise(missing_days)
    # The first and last orders bound the open period, so only the others could fall in the gap.
    gap_probability = (baseline_days / (baseline_days + missing_days)) ** (
        F.sum("orders").over(site_window) - 2
    )
    gaps_df = daily_df.select(
        "pos_site_id",
        F.date_add("cal_date", 1).alias("first_day"),
        gap_end.alias("last_day"),
        missing_days.alias("missing_days"),
        (missing_days * F.sum("lines").over(site_window) / baseline_days).alias(
            "expected_lines"
        ),
        F.isnull(next_day).alias("still_open"),
        (F.count("*").over(site_window) * gap_probability).alias("chance"),
    )
    return gaps_df.where(F.col("chance") < FALSE_POSITIVE_RATE).drop("chance")


def find_unknown_days(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return each ``fscldt_id`` missing from the calendar. Date-based reports omit its rows.

    ``likely_date`` is the calendar date, if any, that matches once non-digits are stripped.
    """
    day_counts_df = df.groupBy("fscldt_id").agg(F.count("*").alias("row_count"))
    unmatched_df = with_calendar(
        day_counts_df, calendar_df, "cal_date", keep_undated=True
    ).where("cal_date IS NULL")
    digits = F.regexp_replace("fscldt_id", "[^0-9]", "")
    normalized_df = unmatched_df.select(
        F.col("fscldt_id").alias("as_written"), digits.alias("fscldt_id"), "row_count"
    )
    return with_calendar(
        normalized_df, calendar_df, "cal_date", keep_undated=True
    ).select(
        F.col("as_written").alias("fscldt_id"),
        "row_count",
        F.col("cal_date").alias("likely_date"),
    )


def find_orders_with_gaps(trans_df: DataFrame) -> DataFrame:
    """Return orders missing lines between 1 and their highest line number, with the missing count.

    Rows with a null line number were still received, so ``unnumbered_rows`` is subtracted.
    """
    max_line_id = F.max("line_id")
    unnumbered_count = F.count_if(F.isnull("line_id"))
    incomplete_df = (
        trans_df.where(
            is_non_empty("order_id") & (F.isnull("line_id") | (F.col("line_id") > 0))
        )
        .groupBy("order_id")
        .agg(
            max_line_id.alias("last_line_id"),
            unnumbered_count.alias("unnumbered_rows"),
            (max_line_id - F.count_distinct("line_id") - unnumbered_count).alias(
                "missing_lines"
            ),
        )
        .where(F.col("missing_lines") > 0)
    )
    with small_tasks(trans_df):
        return materialize(incomplete_df)
