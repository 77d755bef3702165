from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import mix_sources, named_weights, cyclic_weights, word_count

SCHEMA = "doc_id long, source string, text string"


def make_source_docs(spark, word_counts: dict[str | None, int]):
    rows = [
        (n, source, "word " * count)
        for n, (source, count) in enumerate(word_counts.items())
    ]
    return spark.createDataFrame(rows, SCHEMA)


def collect_source_targets(mixed_df) -> dict:
    return dict(mixed_df.select("document.source", "target").collect())


def test_word_count_splits_on_ascii_whitespace(spark):
    counts_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count()
    )
    expected = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert [count for _, count in sorted(counts_df.collect())] == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 1, 2, 3, 1, 2. Capping "a" pushes "B" over its own cap.
    docs_df = make_source_docs(spark, {"": 400, "B": 80, "a": 10, "é": 210, None: 300})
    targets = collect_source_targets(
        mix_sources(docs_df, cyclic_weights([1, 2, 3]), list_unused=True)
    )
    assert targets == pytest.approx(
        {"": 182.5, "B": 240, "a": 30, "é": 182.5, None: 365}
    )


def test_oversized_budget_respects_caps_and_skips_unweighted_or_empty_sources(spark):
    docs_df = make_source_docs(spark, {"a": 10, "b": 20, "unnamed": 500, "wordless": 0})
    mixed_df = mix_sources(
        docs_df, named_weights({"a": 1, "b": 1, "wordless": 5}), list_unused=True
    )
    assert collect_source_targets(mixed_df) == {
        "a": 30,
        "b": 60,
        "unnamed": 0,
        "wordless": 0,
    }
    sampled_df = mixed_df.where("copy_no IS NOT NULL").select(
        "document.source", "copy_no"
    )
    assert sorted(sampled_df.collect()) == [
        (source, n) for source in "ab" for n in (1, 2, 3)
    ]


def test_samples_at_target_rate_regardless_of_partitioning(spark, scattered):
    def count_copies(session, partitions: int) -> Counter:
        source_col = (
            F.when(F.col("id") < 6000, "large").otherwise("small").alias("source")
        )
        docs_df = session.range(8000, numPartitions=partitions).select(
            F.col("id").alias("doc_id"), source_col, F.lit("two words").alias("text")
        )
        docs_df = with_conflicting_columns(docs_df)
        mixed_df = mix_sources(docs_df, named_weights({"large": 3, "small": 5})).select(
            "document.*"
        )
        assert mixed_df.columns == docs_df.columns
        return Counter(row.doc_id for row in mixed_df.select("doc_id").collect())

    counts = count_copies(spark, 2)
    large_counts = [counts[n] for n in range(6000)]
    small_counts = [counts[n] for n in range(6000, 8000)]
    assert set(large_counts) == {0, 1} and sum(large_counts) == pytest.approx(
        3000, rel=0.05
    )
    assert set(small_counts) == {2, 3} and sum(small_counts) == pytest.approx(
        5000, rel=0.02
    )
    assert count_copies(scattered, 7) == counts


def test_samples_documents_with_null_ids_independently(spark):
    docs_df = spark.createDataFrame(
        [(None, "web", f"text {n}") for n in range(2000)], SCHEMA
    )
    mixed_df = mix_sources(docs_df, named_weights({"web": 1}), budget_share=0.5)
    assert mixed_df.count() == pytest.approx(1000, rel=0.1)


def test_query_preserves_duplicate_rows_and_duplicate_or_null_ids(spark, tmp_path):
    # The nine-word budget allocates three to "a" (half its size) and six to "b" (twice its size).
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "x"),
        (None, "a", "x"),
        (None, "a", None),
    ]
    rows += [(None, "b", "x"), (None, "b", "x y")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    downsampled, upsampled = (
        [row for row in actual if row.source_size == size] for size in (6, 3)
    )
    row_counts = Counter((row.doc_id, row.size) for row in downsampled)
    assert row_counts == {(1, 2): 2, (1, 1): 1, (None, 1): 1, (None, 0): 1}
    assert all(row.target == 3 and row.taken in (0, row.size) for row in downsampled)
    assert sorted((row.size, row.target, row.taken) for row in upsampled) == [
        (1, 6, 2),
        (2, 6, 4),
    ]


def test_query_meets_targets_without_python_udfs(spark, large_data):
    mixed_df = queries.source_mix(spark, large_data)
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(large_data, "documents")
    }
    rows = mixed_df.collect()
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[source_by_id[row.doc_id]] += row.taken
    targets = {source_by_id[row.doc_id]: row.target for row in rows}
    assert sorted(row.doc_id for row in rows) == sorted(source_by_id)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_words == pytest.approx(targets, rel=0.25)
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().executedPlan().toString()
    )
