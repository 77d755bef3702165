"""Plausibility checks for incorrect values that pass the null, key and type checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import (
    dollars,
    is_outbound,
    is_return,
    landed_cost,
    standard_cost,
    units,
)
from tillhouse.functions.values import is_non_empty
from tillhouse.operators.frames import with_columns_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import exact_medians
from tillhouse.schemas import COSTS, TRANS
from tillhouse.sources.scratch import materialize

# The mart groups by the raw values of these columns, so each variant creates a separate group.
CODE_COLUMNS = ["type", "pos_site_id", "price_substate_id"]


def find_inconsistent_codes(trans_df: DataFrame) -> DataFrame:
    """Return codes that differ only in case or padding from a more frequent ``usual_value``."""
    variants_df = materialize(
        trans_df.groupBy(*CODE_COLUMNS)
        .count()
        .unpivot("count", CODE_COLUMNS, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.sum("count").alias("lines"))
        .withColumn("code", F.lower(F.trim("raw_value")))
        .where(is_non_empty("code"))
    )
    most_frequent_df = variants_df.groupBy("column_name", "code").agg(
        F.max_by("raw_value", F.struct("lines", "raw_value")).alias("usual_value"),
        F.max("lines").alias("usual_lines"),
    )
    joined_df = variants_df.join(most_frequent_df, ["column_name", "code"]).drop("code")
    return joined_df.where(F.col("raw_value") != F.col("usual_value"))


def find_sign_errors(trans_df: DataFrame) -> DataFrame:
    """Find returns with positive units or dollars, and sales or exchanges with negative ones.

    The mart sums amounts without correcting signs, so a positive return overstates net sales by
    twice its amount. This is reported as ``overstated_dollars``.
    """
    expected_sign = F.when(is_return(), -1).otherwise(1)
    known_types_df = trans_df.where(is_return() | is_outbound())
    parsed_df = with_columns_once(known_types_df, units=units(), dollars=dollars())
    wrong_units_sign, wrong_dollars_sign = (
        F.col(name) * expected_sign < 0 for name in ("units", "dollars")
    )
    overstated_dollars = F.when(wrong_dollars_sign, F.col("dollars") * 2).otherwise(0)
    return parsed_df.where(wrong_units_sign | wrong_dollars_sign).select(
        *TRANS.key,
        "type",
        "units",
        "dollars",
        overstated_dollars.alias("overstated_dollars"),
    )


def find_cost_anomalies(costs_df: DataFrame, factor: int = 10) -> DataFrame:
    """Return cost rows that would distort margins, labeled with the first matching ``finding``.

    - 'not_positive': the standard or landed cost is zero or negative.
    - 'far_from_usual': the landed cost is more than ``factor`` times above or below the median of
      the product's positive landed costs.
    - 'below_standard': the landed cost is below the standard cost, although it includes freight.
    """
    standard = F.col("standard_cost")
    landed = F.col("landed_cost")
    median = F.col("usual_cost")
    parsed_df = with_columns_once(
        costs_df, standard_cost=standard_cost(), landed_cost=landed_cost()
    )
    counts_df = (
        parsed_df.where(is_non_empty("sku_id") & (landed > 0))
        .groupBy("sku_id", landed)
        .count()
    )
    medians_df = exact_medians(
        materialize(counts_df), ["sku_id"], "landed_cost", "count", "usual_cost"
    )
    anomaly_type = (
        F.when(F.least(standard, landed) <= 0, "not_positive")
        .when((landed > median * factor) | (landed * factor < median), "far_from_usual")
        .when(landed < standard, "below_standard")
    )
    return (
        lookup_join(parsed_df, materialize(medians_df), ["sku_id"], keys_like=costs_df)
        .select(*COSTS.key, standard, landed, median, anomaly_type.alias("finding"))
        .where(F.col("finding").isNotNull())
    )
