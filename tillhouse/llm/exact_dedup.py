"""Sort-based exact deduplication of documents.

Spark samples range boundaries and range-partitions the normalised bytes. Its external sort makes
equal texts adjacent, and adjacent texts are compared in full, so hash collisions cannot cause
false matches.

The partition key is a text's prefix, hash and id. This keeps range boundaries small regardless of
text length, and lets them split texts with a common prefix or a very large duplicate group.
Runs that touch a boundary are merged afterwards, using one row per run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tillhouse.llm.batches import Batches, to_list_array, map_batches
from tillhouse.llm.columns import column, tie_breaker
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LONG, columns
from tillhouse.sources.scratch import materialize

Normaliser = Callable[[Column], Column]
Keep = Literal["smallest", "largest"]

SORT_PREFIX_BYTES = 32


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_spacing(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Normaliser = unchanged,
    keep: Keep = "smallest",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and normalised ``text_sha256``.

    Exactly one row per duplicate group is kept: the one with the smallest or largest id. Null text
    is treated as empty. A null id is kept only if the group has no non-null id. Identical rows are
    ordinary duplicates: all count towards the group size and at most one is kept.
    """
    content = _normalised_bytes(text_column, normalise)
    projected_df = docs.select(column(id_column), column(text_column))
    runs = _find_duplicate_runs(
        projected_df, column(id_column), content, F.sha2(content, 256), keep
    )
    return runs.select("*", F.posexplode("ids").alias("position", "id")).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("leads") & (F.col("position") == 0)).alias("kept"),
        F.col("payload").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Normaliser = unchanged,
    keep: Keep = "smallest",
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged.

    Full rows are carried through the sort, so the corpus is shuffled only once. Ties between rows
    with the same id and text are broken by a hash of the whole row.
    """
    content = _normalised_bytes(text_column, normalise)
    runs = _find_duplicate_runs(docs, column(id_column), content, F.struct("*"), keep)
    return runs.where("leads").select("payload.*")


def _normalised_bytes(text_column: str, normalise: Normaliser) -> Column:
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    return F.coalesce(normalise(text), F.lit("")).cast("binary")


def _find_duplicate_runs(
    docs: DataFrame, row_id: Column, content: Column, payload: Column, keep: Keep
) -> DataFrame:
    """Return runs of adjacent duplicates, with ``ids`` in keep order and the first ``payload``.

    ``keep_id`` and ``group_size`` describe the whole duplicate group, which may span several runs.
    ``leads`` marks the run that contains the row to keep.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_sort_order(value: Column) -> Column:
        return value.asc_nulls_last() if keep == "smallest" else value.desc_nulls_last()

    prefix = F.substring(content, 1, SORT_PREFIX_BYTES)
    checksum = F.xxhash64(content)
    sorted_df = (
        docs.repartitionByRange(prefix, checksum, apply_sort_order(row_id))
        .select(prefix, checksum, content, row_id, tie_breaker(docs), payload)
        .toDF("head", "checksum", "content", "id", "tie", "payload")
        .sortWithinPartitions(
            "head",
            "checksum",
            "content",
            apply_sort_order(F.col("id")),
            apply_sort_order(F.col("tie")),
        )
        .drop("head")
    )
    schema = columns(
        ids=ArrayType(sorted_df.schema["id"].dataType),
        tie=LONG,
        payload=sorted_df.schema["payload"].dataType,
        border_content=BinaryType(),
    )
    runs = map_batches(sorted_df, _collapse_adjacent_duplicates, schema)
    return _merge_boundary_runs(
        materialize(runs.withColumn("run", F.monotonically_increasing_id())), keep
    )


def _collapse_adjacent_duplicates(batches: Batches) -> Batches:
    """Emit one row per run of equal texts, retaining the text if the run may span batches."""
    for batch in filter(len, batches):
        content = batch["content"]
        checksum = batch["checksum"].to_numpy()
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.append(True, is_new_run))
        is_interior = ~np.isin(checksum[run_starts], checksum[[0, -1]])
        yield pa.record_batch(
            {
                "ids": to_list_array(batch["id"], np.append(run_starts, len(batch))),
                "tie": batch["tie"].take(run_starts),
                "payload": batch["payload"].take(run_starts),
                "border_content": content.take(pa.array(run_starts, mask=is_interior)),
            }
        )


def _merge_boundary_runs(runs: DataFrame, keep: Keep) -> DataFrame:
    first_id = F.col("ids")[0]
    run_size = F.size("ids").cast(LONG)
    agg_fn, nulls_last_key = (
        (F.min, F.isnull) if keep == "smallest" else (F.max, F.isnotnull)
    )
    interior_runs = runs.where(F.isnull("border_content")).withColumns(
        {"keep_id": first_id, "group_size": run_size, "leads": F.lit(True)}
    )
    boundary_runs = runs.where(F.isnotnull("border_content"))
    groups = boundary_runs.groupBy("border_content").agg(
        agg_fn(
            F.struct(nulls_last_key(first_id), first_id.alias("id"), "tie", "run")
        ).alias("best"),
        F.sum(run_size).alias("group_size"),
    )
    merged_runs = lookup_join(
        boundary_runs, materialize(groups), ["border_content"]
    ).withColumns(
        {"keep_id": F.col("best.id"), "leads": F.col("run") == F.col("best.run")}
    )
    return interior_runs.unionByName(merged_runs.drop("best"))
