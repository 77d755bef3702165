"""Verify that retries are idempotent when a task or job fails after producing its output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.test_retries import fail_first_task_attempt
from tillhouse.llm import warc
from tillhouse.llm.batches import map_batches
from tillhouse.llm.exact_dedup import find_exact_duplicates


def test_task_retry_does_not_duplicate_exported_pages(spark, tmp_path, monkeypatch):
    rows = [(n, "https://example.org", f"made-up page {n}") for n in range(20)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    monkeypatch.setattr(
        warc, "map_batches", lambda *args: fail_first_task_attempt(map_batches(*args))
    )
    archives_df = warc.write_archives(pages_df, str(tmp_path))
    responses = (
        warc.read_archives(archives_df).where("record_type = 'response'").collect()
    )
    assert sorted(int(row.headers["page-id"]) for row in responses) == list(range(20))
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * archives_df.count()


def test_incomplete_export_is_rejected_until_rerun(spark, tmp_path, monkeypatch):
    rows = [(n, "https://example.org", f"made-up page {n}") for n in range(20)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    error_col = F.when(
        F.col("records") > 0, F.raise_error("made up for the test")
    ).cast("long")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(
            warc,
            "map_batches",
            lambda *args: map_batches(*args).withColumn("records", error_col),
        )
        warc.write_archives(pages_df, str(tmp_path))

    assert list(tmp_path.glob("*.warc.gz"))
    with pytest.raises(FileNotFoundError, match="didn't finish"):
        warc.list_archives(spark, str(tmp_path))
    warc.write_archives(pages_df, str(tmp_path))
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    responses = records_df.where("record_type = 'response'").collect()
    assert sorted(int(row.headers["page-id"]) for row in responses) == list(range(20))


def test_task_retry_does_not_inflate_duplicate_counts(spark):
    docs_df = fail_first_task_attempt(
        documents(spark, [(n, "ab"[n % 2]) for n in range(40)], partitions=2)
    )
    actual = find_exact_duplicates(docs_df).drop("text_sha256").collect()
    assert sorted(actual) == [(n, n % 2, 20, n < 2) for n in range(40)]
