"""Compare the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import sort_rows, get_query_plan, collect_sorted_rows
from tillhouse.operators import joins
from tillhouse.operators.chains import trace_roots
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import join_as_of, join_null_safe, lookup_join
from tillhouse.operators.keys import find_duplicate_rows, orphan_rows
from tillhouse.operators.ordered import OrderedGroups, exact_medians
from tillhouse.operators.pairs import Baskets, find_frequent_pairs

ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(shuffling):
    """A third of the rows have the key 'hot', and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key"
    return shuffling.range(ROWS, numPartitions=16).selectExpr(
        key_expr, "id", "hash(id) % 1000 AS value"
    )


@pytest.fixture(scope="module")
def side(shuffling):
    key_expr = "CASE id WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    return shuffling.range(300).selectExpr(key_expr, "id AS found")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_null_and_empty_keys_match_only_themselves(spark):
    keys = ["a", "", None, "b", "b", "zz", "", None]
    df = spark.createDataFrame(list(enumerate(keys, 1)), "n int, key string")
    assert [n for n, _ in collect_sorted_rows(find_duplicate_rows(df, ["key"]))] == [
        2,
        3,
        4,
        5,
        7,
        8,
    ]
    for parent_ids, orphan_ids in [
        ([1, 3, 4], [2, 6, 7]),
        ([1, 2, 4], [3, 6, 8]),
        ([], [*range(1, 9)]),
    ]:
        parent_df = df.where(F.col("n").isin(parent_ids))
        assert [
            n for n, _ in collect_sorted_rows(orphan_rows(df, parent_df, ["key"]))
        ] == orphan_ids


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, side, how):
    expected_df = join_null_safe(skewed, side, ["key"], how)
    assert collect_sorted_rows(
        lookup_join(skewed, side, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_lookup_join_distributes_identical_rows_across_partitions(skewed, side):
    keys_df = skewed.select("key")
    assert largest_task_share(join_null_safe(keys_df, side, ["key"], "left")) > 1 / 3
    assert largest_task_share(lookup_join(keys_df, side, ["key"])) < 1 / 4


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT, "10000")
    df = session.range(100)
    small_lookup_df = session.range(50).withColumn("note", F.lit("x"))
    large_lookup_df = small_lookup_df.withColumn("note", F.repeat("note", 1000))
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(df, small_lookup_df, ["id"])
    )
    assert "Broadcast" not in get_query_plan(lookup_join(df, large_lookup_df, ["id"]))


def test_as_of_join_matches_latest_entry_and_distributes_hot_keys(shuffling, skewed):
    entries = [
        (key, valid_from, valid_from * 2)
        for key in ("hot", None, "2", "5")
        for valid_from in (-500, 0, 1, 700)
    ]
    timeline_df = shuffling.createDataFrame(entries, "key string, value int, price int")
    joined_df = join_as_of(skewed, timeline_df, ["key"], "value")

    def get_price_as_of(key, value):
        return max(
            (
                price
                for k, valid_from, price in entries
                if k == key and valid_from <= value
            ),
            default=None,
        )

    assert collect_sorted_rows(joined_df) == [
        (key, n, v, get_price_as_of(key, v))
        for key, n, v in collect_sorted_rows(skewed)
    ]
    assert largest_task_share(joined_df) < 1 / 4


def test_ordered_groups_match_native_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    # The filter empties whole slices in the middle of the hot-key groups.
    predicate = (value > 0) & ~F.col("id").between(ROWS * 0.2, ROWS * 0.8)
    expected_df = (
        skewed.withColumn("before", F.lag(value).over(window))
        .where(predicate)
        .withColumn("sum", F.sum(value).over(window))
        .withColumn("sum_total", F.sum(value).over(Window.partitionBy("key")))
        .withColumn("after", F.lead(value).over(window))
    )
    groups = OrderedGroups.of(skewed, ["key"], ["id"]).with_previous("before", value)
    result = (
        groups.where(predicate).with_running_sums(sum=value).with_next("after", value)
    )
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(expected_df)
    assert largest_task_share(groups.rows) < 1 / 3


def test_exact_medians(skewed):
    values_by_key = defaultdict(list)
    for key, _, value in collect_sorted_rows(skewed):
        values_by_key[key].append(value)
    expected = sort_rows(
        (key, float(statistics.median(group))) for key, group in values_by_key.items()
    )
    counts_df = skewed.groupBy("key", "value").count()
    assert (
        collect_sorted_rows(exact_medians(counts_df, ["key"], "value", "count"))
        == expected
    )


def test_exact_median_of_group_spanning_multiple_slices(skewed):
    counts_df = skewed.where("key = 'hot'").withColumn("count", F.lit(1))
    median = statistics.median(range(0, ROWS, 3))
    assert collect_sorted_rows(exact_medians(counts_df, ["key"], "id", "count")) == [
        ("hot", median)
    ]


def test_trace_roots_handles_long_chains_stars_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 300)} | {n: 1000 for n in range(1001, 1200)}
    parents |= {2000: 2000, 2001: 2000} | {
        3000 + n: 3000 + (n + 1) % 6 for n in range(9)
    }

    def find_root_and_depth(node):
        for depth in range(1, len(parents) + 1):
            if (node := parents[node]) not in parents:
                return node, depth
        return None, None

    edges_df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert collect_sorted_rows(trace_roots(edges_df)) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_frequent_pairs_across_basket_sizes(spark, min_baskets):
    rng = Random(min_baskets)
    sizes = [60, 55, 40, 30, 30, 30, 20, 12, 9, 5, *rng.choices(range(1, 5), k=300)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    with_duplicates_df = spark.createDataFrame(
        basket_items + basket_items[::7], "basket int, item int"
    )
    grouped_baskets = Baskets.of(with_duplicates_df, block_size=4)
    pairs_df = find_frequent_pairs(grouped_baskets, min_baskets)
    assert grouped_baskets.count() == len(baskets)
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_oversized_basket_counts_toward_support_without_pair_explosion(spark):
    oversized_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = spark.range(8).selectExpr(
        "1 + id DIV 2 AS basket", "id % 2 AS item"
    )
    assert collect_sorted_rows(
        find_frequent_pairs(
            Baskets.of(oversized_basket_df.union(small_baskets_df)), min_baskets=5
        )
    ) == [(0, 1, 5)]


def test_frequent_itemsets_of_every_size(spark):
    rng = Random(0)
    samples = [rng.sample(range(9), rng.randint(1, 5)) for _ in range(200)]
    baskets = Counter(tuple(sorted(items)) for items in samples)
    baskets.update({tuple(range(9)): 2, (0, 2, 4, 6, 8): 5})
    counts = Counter()
    for items, frequency in baskets.items():
        for size in range(1, len(items) + 1):
            counts.update(dict.fromkeys(combinations(items, size), frequency))
    baskets_df = spark.createDataFrame(
        list(baskets.items()), "items array<int>, baskets long"
    )
    actual = {
        tuple(items): n for items, n in find_frequent_itemsets(baskets_df, 7).collect()
    }
    assert actual == {items: n for items, n in counts.items() if n >= 7}
    assert max(map(len, actual)) == 5
