from __future__ import annotations

from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sha256,
    with_conflicting_columns,
)
from tillhouse.definitions import read_query_sql
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_spacing,
)


def reference_duplicate_groups(texts: dict[int, str | None], select_id) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        group = [
            other_id
            for other_id, other_text in texts.items()
            if (other_text or "") == (text or "")
        ]
        rows.append(
            (
                doc_id,
                select_id(group),
                len(group),
                doc_id == select_id(group),
                sha256(text or ""),
            )
        )
    return rows


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = Random(1)
    long_text = prose(rng, 40_000)
    pool = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "!",
        *(prose(rng, 20) for _ in range(60)),
    ]
    return {n: pool[-1] if n % 3 == 0 else rng.choice(pool) for n in range(-20, 400)}


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_partitions_and_batches(scattered, texts, keep, best):
    result_df = find_exact_duplicates(documents(scattered, texts.items()), keep=keep)
    assert sorted(result_df.collect()) == reference_duplicate_groups(texts, best)


def test_hash_collisions_do_not_merge_distinct_texts(scattered, monkeypatch):
    texts = {
        n: "the same long beginning of every single text, " + "abc"[n % 3]
        for n in range(90)
    }
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    result_df = find_exact_duplicates(documents(scattered, texts.items()))
    assert sorted(result_df.collect()) == reference_duplicate_groups(texts, min)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(scattered):
    rows = [(5, "a")] * 30 + [(None, "a"), (None, "b"), (None, "b")]
    actual = (
        find_exact_duplicates(documents(scattered, rows)).drop("text_sha256").collect()
    )
    assert Counter(map(tuple, actual)) == {
        (5, 5, 31, True): 1,
        (5, 5, 31, False): 29,
        (None, 5, 31, False): 1,
        (None, None, 2, True): 1,
        (None, None, 2, False): 1,
    }


def test_deduplication_leaves_retained_rows_unchanged(spark):
    rows = [
        (1, " Hello\u00a0 WORLD"),
        (2, "hello world"),
        (3, None),
        (4, " "),
        (5, "other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df, normalise=fold_case_and_spacing)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.collect()) == sorted(
        docs_df.where("doc_id IN (1, 3, 5)").collect()
    )


def test_query_matches_reference_sql(spark, small_data):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = conn.sql(read_query_sql(queries.exact_duplicates)).fetchall()
    assert sorted(queries.exact_duplicates(spark, small_data).collect()) == sorted(
        expected
    )
