"""Resample sources to target mixture weights using only DataFrame functions.

Tokens are summed per source, and each source gets a target size that determines its sampling rate.
Each document is emitted floor(rate) times, plus once more with probability rate - floor(rate).
Only the totals are shuffled, provided the sources table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import column, to_valid_text, tie_breaker
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schemas import DOUBLE, INT, LONG, STRING, columns
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(to_valid_text(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        LONG
    )


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        schema = columns(source=STRING, weight=DOUBLE)
        weights_df = create_literal_df(sources.sparkSession, schema, weights.items())
        return lookup_join(sources, weights_df, ["source"])

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources in code point order, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed_df = sources.withColumns({"all": F.lit(0), "unnamed": F.isnull("source")})
        ordered = OrderedGroups.of(keyed_df, ["all"], ["unnamed", "source"])
        weight_index = ((F.col("position") - 1) % len(weights)).cast(INT)
        weight = F.lit([float(weight) for weight in weights])[weight_index].alias(
            "weight"
        )
        return ordered.with_running_sums(position=F.lit(1)).rows.select(
            *sources.columns, weight
        )

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    list_unused: bool = False,
) -> DataFrame:
    """Return one row per sampled copy, with the original ``document`` and a 1-based ``copy_no``.

    ``document`` is a struct. Each row also has the document's number of ``copies``, its ``size``
    (word count by default), and its source's ``source_size`` and ``target``. The budget is
    ``budget_share`` of the total size and is allocated by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources.
    With ``list_unused``, a document with no copies gets one row with a null ``copy_no``.

    Null is treated as a regular source, and a null size as 0. A source of size 0 yields no copies.
    The extra copy is sampled using only the id and seed, so the draw is the same across reruns,
    task retries and rows with the same id. Rows with a null id use a hash of all columns instead.
    """
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast(LONG)
    hash_keys = column(id_column), F.when(
        F.isnull(column(id_column)), tie_breaker(docs)
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(*hash_keys, F.lit(seed)), 64 - _RANDOM_BITS
    )
    prepared_df = docs.select(
        F.struct("*"),
        column(source_column).cast(STRING),
        size,
        hash_bits / 2.0**_RANDOM_BITS,
    ).toDF("document", "source", "size", "draw")
    sources = materialize(
        prepared_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(weighting(sources), budget_share, max_repeats)

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rate = F.least(rate, F.lit(float(max_repeats)))
    copies = F.floor(rate).cast(INT) + (F.col("draw") < rate - F.floor(rate)).cast(INT)
    explode_fn = F.explode_outer if list_unused else F.explode
    copy_no = explode_fn(
        F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    ).alias("copy_no")
    sampled_df = lookup_join(prepared_df, targets, ["source"]).withColumn(
        "copies", copies
    )
    return sampled_df.select(
        "document", copy_no, "copies", "size", "source_size", "target"
    )


def compute_source_targets(
    weighted_df: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, allocated by water-filling.

    A target is the weight times a common scale factor, limited to the source's cap. The factor is
    increased until no more sources reach their cap, with one aggregation per iteration. Null and
    negative weights are treated as 0.
    """
    if budget_share < 0 or max_repeats < 0:
        raise ValueError("budget_share and max_repeats can't be negative")
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    sources, (total_size, uncapped_weight) = materialize_with_metrics(
        weighted_df, F.sum("source_size"), F.sum(weight)
    )
    budget = (total_size or 0) * budget_share
    scale, num_capped, capped_total = 0.0, 0, 0.0
    while uncapped_weight:
        scale = max(scale, (budget - capped_total) / uncapped_weight)
        prev_num_capped = num_capped
        is_capped = weight * scale > cap
        num_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped:
            break
    return sources.select(
        "source", "source_size", F.least(cap, weight * scale).alias("target")
    )
