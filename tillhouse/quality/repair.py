"""Deduplicate the transaction table by key, preserving discarded rows in an audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import has_key
from tillhouse.operators.frames import greatest_per_key
from tillhouse.operators.keys import find_duplicate_keys, with_key_flag
from tillhouse.schemas import LONG, STAGES, STRING, TRANS, TableSpec, columns
from tillhouse.sources.warehouse import Warehouse

# Output partitions: order lines that were already unique, and those that needed deduplication.
_SINGLE = "single"
_CHOSEN = "chosen"

UNIQUE_TRANS = TableSpec(
    STAGES, "unique_trans_tbl", columns(*TRANS.schema, copies=LONG), appendable=True
)
DISCARDED_TRANS = TRANS.audit_table("set_aside", reason=STRING, copies=LONG)


def deduplicate_order_lines(warehouse: Warehouse) -> DataFrame:
    """Write and return the latest transaction per order line, by POS timestamp.

    Ties are broken by the greatest values of the remaining columns, so the result is independent of
    row order. ``copies`` is the line's input row count. All other rows go to the audit table as
    'keyless' or 'discarded', with identical rows collapsed into one row and a count.

    Nearly all order lines are already unique and are written as read; only the rest are sorted.
    """
    trans_df = warehouse.table(TRANS.table).read()
    target_table = warehouse.table(UNIQUE_TRANS)
    flagged_df = with_key_flag(
        trans_df, find_duplicate_keys(trans_df, TRANS.key), "is_repeated"
    )
    is_unique = has_key(TRANS) & ~F.col("is_repeated")
    folders = target_table.write_split(
        flagged_df.withColumn("copies", F.lit(1)),
        F.when(is_unique, _SINGLE).otherwise(_CHOSEN),
    )

    key_violations_df = target_table.scan(
        [folders[_CHOSEN]] if _CHOSEN in folders else []
    )
    duplicates_df = key_violations_df.where(has_key(TRANS)).drop("copies")
    latest_df = greatest_per_key(
        duplicates_df, TRANS.key, ["dt"], F.count("*").alias("copies")
    )
    deduped_folder = target_table.write(latest_df)

    warehouse.table(DISCARDED_TRANS).replace(
        _get_discarded_rows(key_violations_df, target_table.scan([deduped_folder]))
    )
    target_table.commit(folders | {_CHOSEN: deduped_folder})
    return target_table.read()


def _get_discarded_rows(
    key_violations_df: DataFrame, deduped_df: DataFrame
) -> DataFrame:
    """Return the rows with a duplicate or missing key, minus one copy of each retained row."""
    reason = F.when(has_key(TRANS), "discarded").otherwise("keyless")
    return (
        key_violations_df.unionByName(deduped_df.withColumn("copies", F.lit(-1)))
        .groupBy(*TRANS.names)
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
        .withColumn("reason", reason)
    )
