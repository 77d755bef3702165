"""Product dimension maintenance: duplicates, late-arriving products and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import bare_sku, label_key
from tillhouse.functions.values import is_non_empty
from tillhouse.operators.frames import union_all, with_columns_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schemas import (
    BOOLEAN,
    DELIVERY_ORDER,
    INT,
    PRODUCTS,
    STAGES,
    TIMESTAMP,
    TableSpec,
    columns,
)
from tillhouse.sources.delimited import parse_keyed_lines
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.dimensions import with_calendar
from tillhouse.staging.hierarchy import PRODUCT
from tillhouse.tasks import small_tasks

PLACEHOLDER_LABEL = "(not in hierarchy)"

PRODUCT_HISTORY = TableSpec(
    STAGES,
    "product_history_tbl",
    columns(
        *PRODUCTS.schema,
        version=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
)


def find_duplicate_labels(products_df: DataFrame) -> DataFrame:
    """Return the products that share a label with another product, ignoring case and spacing."""
    labelled_df = with_columns_once(
        products_df.where(is_non_empty("sku_id")),
        label_key=label_key(F.col("sku_label")),
    )
    sku_labels_df = materialize(
        labelled_df.where(is_non_empty("label_key"))
        .select("label_key", "sku_id")
        .distinct()
    )
    counts_df = sku_labels_df.groupBy("label_key").agg(
        F.count("*").alias("sku_count"), F.min("sku_id").alias("first_sku_id")
    )
    return lookup_join(
        sku_labels_df,
        materialize(counts_df.where(F.col("sku_count") > 1)),
        ["label_key"],
        "inner",
    )


def find_missing_products(
    trans_df: DataFrame,
    costs_df: DataFrame,
    products_df: DataFrame,
    calendar_df: DataFrame,
) -> DataFrame:
    """Return the fact table SKUs missing from the hierarchy, with row counts and first-seen date.

    ``likely_sku_id`` is a known id that matches once dropped zeros and extra spaces are ignored.
    """
    facts_df = union_all(
        [
            trans_df.select("sku_id", "fscldt_id", F.lit(True).alias("is_trans")),
            costs_df.select("sku_id", "fscldt_id", F.lit(False).alias("is_trans")),
        ]
    )
    dated_df = with_calendar(
        facts_df.where(is_non_empty("sku_id")),
        calendar_df,
        "cal_date",
        keep_undated=True,
    )
    known_skus_df = products_df.where(is_non_empty("sku_id")).select("sku_id")
    # Avoid an anti join: Spark would push it below the aggregation and sort all rows of a SKU in
    # one task.
    unmatched_df = (
        union_all([dated_df, known_skus_df.withColumn("is_known", F.lit(True))])
        .groupBy("sku_id")
        .agg(
            F.count_if("is_trans").alias("trans_rows"),
            F.count_if(~F.col("is_trans")).alias("cost_rows"),
            F.min("cal_date").alias("first_date"),
            F.count("is_known").alias("product_rows"),
        )
        .where(F.col("product_rows") == 0)
        .drop("product_rows")
    )
    normalised_sku = bare_sku(F.col("sku_id")).alias("bare")
    with small_tasks(unmatched_df):
        missing_df = materialize(unmatched_df.select("*", normalised_sku))
    sku_lookup_df = known_skus_df.groupBy(normalised_sku).agg(
        F.min("sku_id").alias("likely_sku_id")
    )
    return lookup_join(
        missing_df, sku_lookup_df.where(is_non_empty("bare")), ["bare"]
    ).drop("bare")


def add_placeholders(warehouse: Warehouse, missing_df: DataFrame) -> None:
    """Add a placeholder row for each SKU from :func:`find_missing_products` not already staged."""
    table = warehouse.table(PRODUCT.table)
    staged_df = table.read()
    new_df = missing_df.select("sku_id").join(
        staged_df.select("sku_id").distinct(), "sku_id", "left_anti"
    )
    table.replace(
        union_all([staged_df, new_df.withColumn("sku_label", F.lit(PLACEHOLDER_LABEL))])
    )


def build_product_versions(lines: DataFrame) -> DataFrame:
    """Return every product version in the hierarchy deliveries, with its validity period.

    A line starts a new version if any column differs from the product's previous line. A product
    omitted from a later file keeps its current version.
    """
    records_df = materialize(parse_keyed_lines(lines, PRODUCTS))
    product_struct = F.struct(*PRODUCTS.names)
    versions = (
        OrderedGroups.of(records_df, PRODUCTS.key, DELIVERY_ORDER)
        .with_previous("before", product_struct)
        .where(~product_struct.eqNullSafe(F.col("before")))
        .with_running_sums(version=F.lit(1))
        .with_next("valid_to", F.col("arrived_at"))
    )
    return versions.rows.select(
        *PRODUCTS.names,
        F.col("version").cast(INT),
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def write_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Rebuild the history table from all deliveries, so that late files are ordered correctly."""
    return warehouse.table(PRODUCT_HISTORY).replace(build_product_versions(lines))
