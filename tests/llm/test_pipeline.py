from __future__ import annotations

import inspect
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_hamming_pairs,
    reference_connected_components,
    sha256,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.simhash import fingerprint
from tillhouse.sources.scratch import materialize

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


def collect_stage_results(spark, docs_df, data_dir: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
        results.append(docs_df.collect())
    return results


@pytest.fixture(scope="module")
def no_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-texts")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    filtered, exact_deduped, near_deduped, mixed, tokenised = collect_stage_results(
        spark, docs_df, small_data
    )

    assert (
        set(filtered) < set(docs_df.collect()) and len(filtered) > 0.8 * docs_df.count()
    )
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(filtered)}.values()
    )
    fingerprints = {
        row.doc_id: fingerprint(row.text.encode(), 3) for row in exact_deduped
    }
    root_ids = set(
        reference_connected_components(
            fingerprints, reference_hamming_pairs(fingerprints, 3)
        ).values()
    )
    assert sorted(near_deduped) == sorted(
        row for row in exact_deduped if row.doc_id in root_ids
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    decoded_counts = Counter((row.doc_id, row.decoded_sha256) for row in tokenised)
    assert decoded_counts == Counter((row.doc_id, sha256(row.text)) for row in mixed)
    assert sorted(corpus_pipeline.run(spark, small_data).collect()) == sorted(tokenised)


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, no_data):
    rows = [
        (n, text, None, "abc"[n % 3], None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [(None, None, None, None, None), (None, "without any id", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    filtered, exact_deduped, near_deduped, mixed, tokenised = collect_stage_results(
        spark, docs_df, no_data
    )
    # Null is treated as '', and both share a fingerprint with the two whitespace-only texts.
    assert [len(filtered), len(exact_deduped), len(near_deduped)] == [
        len(rows),
        len(EDGE_CASE_TEXTS),
        len(EDGE_CASE_TEXTS) - 2,
    ]
    assert len(tokenised) == len(mixed) > 0


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_produce_empty_results(spark, no_data, query):
    assert query(spark, no_data).collect() == []
