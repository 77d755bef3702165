"""Group rows by key and cluster them by time span, such as a month, for writing in one shuffle.

Aggregating and then repartitioning shuffles every group twice. That is still cheaper when
aggregation greatly reduces the row count, and is the only safe option for a span with a hot key,
so span statistics are collected first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.schemas import INT, LONG, STRING, columns
from tillhouse.tasks import needs_repartition, get_rows_per_task, small_tasks

SPAN = "_span"
TASK = "_task"

# Number of hash buckets per span for skew detection. A hot key shows up as an oversized bucket.
_BUCKETS = 8
# A task buffers each repartitioned row three times: in two hash tables and the writer's sort. This
# factor limits the combined total to half the usual number of rows per task.
_TASKS_PER_SHARE = 6

_SPAN_RANGE_SCHEMA = columns(**{SPAN: STRING}, _start=LONG, _size=LONG)


@dataclass(frozen=True)
class SpanLayout:
    """Row counts (``sizes``) of the spans that can be shuffled as is, and the ``hot`` spans."""

    keys: Sequence[str]
    span: Column
    sizes: dict[str, int]
    hot: list[str]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the rows, excluding hot spans, and add the ``SPAN`` and ``TASK`` columns.

        Spans are mapped to consecutive offset ranges, which are split into equal-sized partitions.
        Each key stays in one partition, so grouping by these two columns and the keys needs no
        further shuffle.
        """
        spark = df.sparkSession
        total_rows = sum(self.sizes.values())
        num_tasks = math.ceil(total_rows * _TASKS_PER_SHARE / get_rows_per_task(spark))
        span_ranges = zip(
            self.sizes, accumulate(self.sizes.values(), initial=0), self.sizes.values()
        )
        unskewed_df = df.withColumn(SPAN, self.span).where(~F.col(SPAN).isin(self.hot))
        joined_df = unskewed_df.join(
            F.broadcast(create_literal_df(spark, _SPAN_RANGE_SCHEMA, span_ranges)),
            SPAN,
            "left",
        )
        offset = F.col("_start") + F.pmod(F.xxhash64(*self.keys), F.col("_size"))
        task_id = (offset / math.ceil(total_rows / num_tasks)).cast(INT)
        return joined_df.select(*df.columns, SPAN, task_id.alias(TASK)).repartitionById(
            num_tasks, TASK
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in hot spans, which :meth:`deal` excludes."""
        return df.where(self.span.isin(self.hot))


def plan_span_layout(
    df: DataFrame, keys: Sequence[str], date_col: str, span: Column
) -> SpanLayout | None:
    """Plan a layout from a single scan of the keys.

    Return None if the input is small or aggregation would at least halve the unskewed rows.

    ``span`` must be derived from the key column ``date_col``, be non-null, and have bounded
    cardinality. The estimates only affect partitioning, never results.
    """
    if not needs_repartition(df):
        return None
    hashed_df = df.select(date_col, F.xxhash64(*keys).alias("hash"))
    daily_stats_df = hashed_df.groupBy(
        date_col, F.pmod("hash", _BUCKETS).alias("bucket")
    ).agg(
        F.count("*").alias("size"),
        F.approx_count_distinct("hash", rsd=0.15).alias("groups"),
    )
    totals = [F.sum(name).alias(name) for name in ("size", "groups")]
    bucket_stats_df = daily_stats_df.groupBy(span.alias("span"), "bucket").agg(*totals)
    is_hot = F.max("size") - F.sum("size") / _BUCKETS > get_rows_per_task(
        df.sparkSession
    )
    with small_tasks(df):
        span_stats = sorted(
            bucket_stats_df.groupBy("span")
            .agg(*totals, is_hot.alias("is_hot"))
            .collect()
        )

    unskewed_stats = [row for row in span_stats if not row.is_hot]
    if 2 * sum(row.groups for row in unskewed_stats) <= sum(
        row.size for row in unskewed_stats
    ):
        return None
    hot_spans = [row.span for row in span_stats if row.is_hot]
    return SpanLayout(
        keys, span, {row.span: row.size for row in unskewed_stats}, hot_spans
    )
