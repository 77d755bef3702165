"""Approximate nearest neighbour search by cosine similarity, with a vantage-point tree per shard.

A small tree, fitted on a sample, partitions the unit sphere into regions. Each region's vectors are
hash-partitioned into shards by id, so even duplicate vectors are evenly distributed. The index is a
table with one row per tree.

A query first searches its own region. Its k-th best score there becomes the pruning threshold, and
it is routed only to the other regions that the triangle inequality cannot rule out. Queries are
batched into blocks, each task searches one tree for one block, and only the top k results of each
search are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_column,
    lengths_to_offsets,
)
from tillhouse.llm.columns import column
from tillhouse.llm.vantage_tree import RegionTree, VantageTree
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import INT, LONG, columns
from tillhouse.sources.scratch import materialize

# Sizes in vector elements: the average for a region, a shard and a query block, and the maximum
# for the sample used to fit the regions.
REGION_ELEMENTS = 1 << 23
SHARD_ELEMENTS = 1 << 19
BLOCK_ELEMENTS = 1 << 18
SAMPLE_ELEMENTS = 1 << 22

_SAMPLES_PER_REGION = 32
_REGION_KEY = ["dimension", "region"]
_TREE_COLUMNS = ("ids", "vectors", "vantages", "radii")


def build_index(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    region_numbers: int = REGION_ELEMENTS,
    shard_numbers: int = SHARD_ELEMENTS,
    sample_numbers: int = SAMPLE_ELEMENTS,
    leaf_size: int = 64,
) -> DataFrame:
    """Build an index of all valid vectors, with one row per tree. It can be stored as Parquet.

    A vector is skipped if it or its integer id is null, or if it is empty, all zeros, or has a null
    or non-finite element. Duplicate ids are resolved by keeping the greatest vector.

    Vectors of the most common dimension are partitioned into regions, fitted on a sample of at most
    ``sample_numbers`` elements; the row with a null ``region`` stores the region tree. Every other
    dimension gets a single region, as does one with too few vectors to partition.
    """
    vectors = _prepare_vectors(df, id_column, vector_column)
    regions = _fit_regions(vectors, region_numbers, sample_numbers)
    shards = _pack_vectors(_assign_regions(vectors, regions), shard_numbers)
    schema = (
        "dimension int, region int, shard int, shards int, ids array<long>, "
        f"vectors {_get_storage_type(vectors)}, vantages array<long>, radii array<double>"
    )
    trees = map_batches(shards, partial(_build_trees, leaf_size=leaf_size), schema)
    if regions:
        region_row = {
            "dimension": regions.dimension,
            "vectors": regions.vantage_points.ravel().tolist(),
            "radii": regions.radii.tolist(),
        }
        trees = trees.union(
            df.sparkSession.createDataFrame([region_row], schema).coalesce(1)
        )
    return materialize(trees)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    factor: float = 1.5,
    block_numbers: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The output has ``query_id``, ``rank``, the neighbour's id and ``score``, the cosine similarity
    in double precision. Ties are broken by the smaller id. A query never matches its own id or
    vectors of another dimension. Invalid query vectors are skipped, as in ``build_index``.

    With ``factor`` 1 the search is exact. Larger values prune more, both across regions and within
    trees, and the k-th neighbour returned is at most ``factor`` times as far as the true one.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    regions = _load_regions(index)
    trees = index.where(F.isnotnull("region"))
    search = partial(
        _search_regions, trees, k=k, factor=factor, block_numbers=block_numbers
    )
    assigned = _assign_regions(
        _prepare_vectors(queries, id_column, vector_column), regions
    )
    top_k = _select_top_k(search(assigned.withColumn("bar", F.lit(-math.inf))), k)
    if regions:
        top_k = materialize(top_k)
        thresholds = (
            top_k.where(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "bar")
        )
        visits = _route_to_other_regions(
            assigned.join(thresholds, "id", "left"), regions, factor
        )
        top_k = _select_top_k(top_k.drop("rank").union(search(visits)), k)
    return top_k.withColumnRenamed("id", id_column)


def compute_recall(
    results: DataFrame, exact: DataFrame, *, id_column: str = "vec_id"
) -> float:
    """Return the fraction of ``exact`` neighbours present in ``results``, for tuning ``factor``."""
    hits = results.select("query_id", column(id_column), F.lit(1.0).alias("hit"))
    recall = exact.join(hits, ["query_id", id_column], "left").agg(
        F.avg(F.nvl("hit", F.lit(0.0)))
    )
    return recall.fillna(1.0).first()[0]


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    vectors = df.select(column(id_column).cast(LONG), column(vector_column)).toDF(
        "id", "vector"
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    by_id = vectors.where(F.isnotnull("id") & is_valid).groupBy("id")
    return materialize(
        by_id.agg(F.max("vector").alias("vector")).withColumn(
            "dimension", F.size("vector")
        )
    )


def _fit_regions(
    vectors: DataFrame, region_numbers: int, sample_numbers: int
) -> RegionTree | None:
    counts = vectors.groupBy("dimension").count().orderBy(F.desc("count"), "dimension")
    dimension, count = counts.first() or (1, 0)
    target_regions = math.ceil(count * dimension / region_numbers)
    num_regions = min(
        target_regions, min(count, sample_numbers // dimension) // _SAMPLES_PER_REGION
    )
    if num_regions < 2:
        return None
    sample_size = num_regions * _SAMPLES_PER_REGION
    sample_key = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53
    candidates = vectors.where(
        (F.col("dimension") == dimension) & (sample_key < 2 * sample_size / count)
    )
    sample = candidates.orderBy(sample_key, "id").limit(sample_size).toArrow()
    points = _to_matrix(sample["vector"].combine_chunks())
    return RegionTree.fit(
        sample["id"].to_numpy(), points.astype(np.float64), num_regions
    )


def _load_regions(index: DataFrame) -> RegionTree | None:
    row = index.where(F.isnull("region")).first()
    return row and RegionTree(
        np.reshape(row.vectors, (-1, row.dimension)), np.array(row.radii)
    )


def _assign_regions(vectors: DataFrame, regions: RegionTree | None) -> DataFrame:
    """Add a ``region`` column identifying the region that contains each vector."""
    with_default_region = vectors.withColumn("region", F.lit(0))
    if not regions:
        return with_default_region

    def find_regions(values: pa.Array) -> Iterator[list[np.ndarray]]:
        yield [regions.homes(_to_matrix(values))]

    matches_dimension = F.col("dimension") == regions.dimension
    assigned = map_column(
        vectors.where(matches_dimension),
        F.col("vector"),
        find_regions,
        columns(region=INT),
        vectors.columns,
    )
    return materialize(assigned.union(with_default_region.where(~matches_dimension)))


def _route_to_other_regions(
    queries: DataFrame, regions: RegionTree, factor: float
) -> DataFrame:
    """Replicate each query to the other regions not pruned by its score threshold (``bar``).

    A query with a null threshold is routed to all other regions.
    """

    def find_candidate_regions(values: pa.Array) -> Iterator[list[pa.Array]]:
        vectors, thresholds = values.flatten()
        for is_candidate in regions.within_reach(
            _to_matrix(vectors), thresholds.to_numpy(), factor
        ):
            region_ids = np.nonzero(is_candidate)[1].astype(np.int32)
            yield [
                to_list_array(region_ids, lengths_to_offsets(is_candidate.sum(axis=1)))
            ]

    routable = queries.where(F.col("dimension") == regions.dimension).fillna(
        {"bar": -math.inf}
    )
    routes = map_column(
        routable,
        F.struct("vector", "bar"),
        find_candidate_regions,
        columns(open=ArrayType(INT)),
        routable.columns,
    )
    other_regions = F.explode(F.array_remove("open", F.col("region")))
    return materialize(routes).withColumn("region", other_regions).drop("open")


def _search_regions(
    trees: DataFrame, visits: DataFrame, k: int, factor: float, block_numbers: int
) -> DataFrame:
    """Return the top ``k`` matches per tree for each (query, region) pair in ``visits``."""
    blocks = materialize(_pack_vectors(visits, block_numbers, "bar"))
    blocks = blocks.withColumnsRenamed({"part": "block", "parts": "blocks"})

    def replicate(
        df: DataFrame, other: DataFrame, count_column: str, part_column: str
    ) -> DataFrame:
        """Replicate each row of ``df`` once per partition that ``other`` has in the same region."""
        with_counts = lookup_join(
            df,
            other.select(*_REGION_KEY, count_column).distinct(),
            _REGION_KEY,
            "inner",
        )
        part_ids = F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))
        return with_counts.withColumn(part_column, part_ids).drop(count_column)

    cogroup_key = [*_REGION_KEY, "shard", "block"]
    grouped_trees = replicate(trees, blocks, "blocks", "block").groupBy(cogroup_key)
    return grouped_trees.cogroup(
        replicate(blocks, trees, "shards", "shard").groupBy(cogroup_key)
    ).applyInArrow(
        lambda tree, block: _search_tree(tree, block, k, factor),
        "query_id long, id long, score double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _pack_vectors(
    vectors: DataFrame, target_elements: int, *extra_columns: str
) -> DataFrame:
    """Hash-partition each region by id and collect each ``part`` into a ``members`` array.

    The ``parts`` column holds the region's partition count.
    """
    num_parts = F.least(
        F.ceil(F.count("*") * F.col("dimension") / target_elements), F.count("*")
    )
    part_counts = vectors.groupBy(_REGION_KEY).agg(num_parts.cast(INT).alias("parts"))
    part_id = F.pmod(F.xxhash64("id"), "parts").cast(INT).alias("part")
    member = F.struct(
        "id",
        F.col("vector").cast(_get_storage_type(vectors)).alias("vector"),
        *extra_columns,
    )
    by_part = lookup_join(vectors, part_counts, _REGION_KEY).groupBy(
        *_REGION_KEY, part_id, "parts"
    )
    return by_part.agg(F.collect_list(member).alias("members"))


def _get_storage_type(vectors: DataFrame) -> str:
    """Return the SQL type used to store and shuffle vectors.

    Floats stay single precision to halve their size. Trees upcast them before any arithmetic.
    """
    return (
        "array<float>"
        if dict(vectors.dtypes)["vector"] == "array<float>"
        else "array<double>"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_trees(batches: Batches, leaf_size: int) -> Batches:
    for batch in batches:
        for row_index, members in enumerate(batch["members"]):
            ids, vectors = members.values.flatten()
            tree = VantageTree.build(ids.to_numpy(), _to_matrix(vectors), leaf_size)
            tree_arrays = [
                pa.array([getattr(tree, name).ravel()]) for name in _TREE_COLUMNS
            ]
            key_arrays = (
                batch.select([*_REGION_KEY, "part", "parts"])
                .slice(row_index, 1)
                .columns
            )
            yield pa.record_batch(
                key_arrays + tree_arrays,
                [*_REGION_KEY, "shard", "shards", *_TREE_COLUMNS],
            )


def _search_tree(
    tree_table: pa.Table, block: pa.Table, k: int, factor: float
) -> pa.Table:
    ids, vectors, vantages, radii = (
        tree_table[name][0].values.to_numpy() for name in _TREE_COLUMNS
    )
    tree = VantageTree(ids, vectors.reshape(len(ids), -1), vantages, radii)
    query_ids, queries, thresholds = block["members"][0].values.flatten()
    query_ids = query_ids.to_numpy()
    neighbour_ids, scores = tree.search(
        query_ids, _to_matrix(queries), k, factor, thresholds.to_numpy()
    )
    hits = np.nonzero(np.isfinite(scores))
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "id": neighbour_ids[hits],
            "score": scores[hits],
        }
    )
