"""Stage the transaction and cost fact tables. Every raw row is either staged or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import has_unreadable_amount, landed_cost, standard_cost
from tillhouse.operators.frames import greatest_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import (
    AMOUNT,
    COSTS,
    PRODUCTS,
    STAGES,
    STRING,
    TRANS,
    TableSpec,
    columns,
)
from tillhouse.sources.warehouse import BASE_PARTITION, Warehouse
from tillhouse.staging.dimensions import with_product_flag
from tillhouse.tasks import repartition_if_needed, small_tasks

ORPHAN = "orphan"
BAD_TYPE = "bad_type"

LEVEL_KEYS = ("stylclr_id", "styl_id", "subcat_id", "cat_id", "dept_id")

STAGED_TRANS = TableSpec(
    STAGES,
    "fact_trans_tbl",
    columns(*TRANS.schema, *(PRODUCTS.schema[k] for k in LEVEL_KEYS)),
)
TRANS_REJECTS = TRANS.audit_table("rejects", reason=STRING)

STAGED_COSTS = TableSpec(
    STAGES,
    "fact_avgs_tbl",
    columns(fscldt_id=STRING, sku_id=STRING, standard_cost=AMOUNT, landed_cost=AMOUNT),
)
COST_REJECTS = COSTS.audit_table("rejects", reason=STRING)


def stage_transactions(warehouse: Warehouse) -> None:
    """Stage transactions with a foreign key per hierarchy level, rejecting unknown products.

    Products are deduplicated to the row with the greatest level keys to prevent join fan-out.
    """
    products_df = warehouse.table(PRODUCTS.table).read().select("sku_id", *LEVEL_KEYS)
    lookup_df = greatest_per_key(products_df, ["sku_id"], LEVEL_KEYS).withColumn(
        "known", F.lit(True)
    )
    trans_df = warehouse.table(TRANS.table).read()
    reason = F.when(F.col("known").isNull(), ORPHAN)
    # Join inside this block so that skewed product keys are split to fit the tasks that sort them.
    with small_tasks(trans_df):
        joined_df = lookup_join(
            repartition_if_needed(trans_df),
            lookup_df,
            ["sku_id"],
            size_like=products_df,
            keys_like=trans_df,
        )
        validated_df = joined_df.select(*STAGED_TRANS.names, reason.alias("reason"))
        _write_staged_and_rejects(warehouse, validated_df, STAGED_TRANS, TRANS_REJECTS)


def stage_costs(warehouse: Warehouse) -> None:
    """Cast costs to decimals, rejecting rows with unknown products or unparseable amounts."""
    costs_df = warehouse.table(COSTS.table).read()
    products_df = warehouse.table(PRODUCTS.table).read()
    reason = F.when(~F.col("has_product"), ORPHAN).when(
        has_unreadable_amount(COSTS), BAD_TYPE
    )
    validated_df = with_product_flag(
        repartition_if_needed(costs_df), products_df
    ).select(
        *COSTS.names,
        standard_cost().alias("standard_cost"),
        landed_cost().alias("landed_cost"),
        reason.alias("reason"),
    )
    _write_staged_and_rejects(warehouse, validated_df, STAGED_COSTS, COST_REJECTS)


def _write_staged_and_rejects(
    warehouse: Warehouse, df: DataFrame, staged_spec: TableSpec, rejects_spec: TableSpec
) -> None:
    """Overwrite both tables in a single pass over ``df``. Rows with a ``reason`` are rejected."""
    destination = F.when(F.col("reason").isNull(), "staged").otherwise("rejected")
    folders = warehouse.table(staged_spec).write_split(df, destination)
    for spec, partition in ((rejects_spec, "rejected"), (staged_spec, "staged")):
        warehouse.table(spec).commit(
            {BASE_PARTITION: folders[partition]} if partition in folders else {}
        )
