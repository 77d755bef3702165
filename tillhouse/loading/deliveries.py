"""Pre-load validation and batching of delivered files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import is_int, text_amount
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schemas import INT, STRING, Feed
from tillhouse.sources.delimited import (
    DELIMITER,
    field_text,
    is_data_line,
    split_fields,
    with_fields,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.tasks import small_tasks

# A row group is read by a single task, so keep backlog row groups small for parallelism.
BACKLOG_ROW_GROUP_BYTES = 1024 * 1024


def select_earliest_files(lines: DataFrame, share: float) -> DataFrame:
    """Return the lines of roughly the oldest ``share`` of files, to load a backlog in batches."""
    arrivals = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    cutoff = arrivals.agg(F.percentile_approx("arrived_at", share)).scalar()
    earliest_files = arrivals.where(F.col("arrived_at") <= cutoff).select("file_name")
    return lookup_join(lines, materialize(earliest_files), ["file_name"], "left_semi")


def split_by_arrival_date(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of lines per date, in order, grouping files by their earliest arrival.

    The lines are first written partitioned by date, so each batch scans only its own partition.
    A single partition can still be read by multiple tasks.
    """
    spark = lines.sparkSession
    arrival_date = F.to_date(F.min("arrived_at")).alias("date")
    dated_lines = lookup_join(
        lines,
        materialize_lookup(lines.groupBy("file_name").agg(arrival_date)),
        ["file_name"],
    )
    folder = Folder(spark, create_scratch_folder(spark, "backlog"))
    writer = (
        dated_lines.hint("rebalance", "date").write.mode("append").partitionBy("date")
    )
    with small_tasks(lines):
        writer.option("parquet.block.size", BACKLOG_ROW_GROUP_BYTES).parquet(
            folder.path
        )
    for name in folder.names("date=*"):
        yield spark.read.schema(lines.schema).parquet(folder.child(name))


def check_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compare each file's header with the table schema and count its ``data_lines``.

    Columns are loaded by position. A 'cosmetic' difference (case, padding, byte order mark) is
    harmless. A 'reordered' header would put values in the wrong columns. An 'unknown' header
    often means the first line is a data row, which a load would skip.
    """
    file_stats = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, _header_match_score(feed))).alias("grade"),
        F.count_if(is_data_line()).alias("data_lines"),
    )
    verdicts = F.lit(["unknown", "reordered", "cosmetic", "exact"])
    verdict = F.get(verdicts, F.coalesce("grade", F.lit(0)))
    return file_stats.select("file_name", verdict.alias("verdict"), "data_lines")


def _header_match_score(feed: Feed) -> Column:
    normalized_header = F.trim(F.lower(F.regexp_replace("line_text", "\\A\ufeff", "")))
    header_fields = split_fields(
        F.regexp_replace(normalized_header, f" *\\{DELIMITER} *", DELIMITER)
    )
    return (
        F.when(F.col("line_text") == DELIMITER.join(feed.names), 3)
        .when(header_fields == F.lit(feed.names), 2)
        .when(F.sort_array(header_fields) == F.lit(sorted(feed.names)), 1)
    )


def find_type_violations(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a row for each non-empty int or amount field that fails to parse.

    This is stricter than a load, which does not validate amounts stored as strings.
    """
    violations = []
    for field in feed.schema:
        raw_value = field_text(feed, field.name)
        if field.name in feed.amounts:
            is_invalid = text_amount(raw_value).isNull()
        elif field.dataType == INT:
            is_invalid = ~is_int(raw_value)
        else:
            continue
        violation = F.struct(
            F.lit(field.name).alias("column_name"), raw_value.alias("raw_value")
        )
        violations.append(F.when((raw_value != "") & is_invalid, violation))
    return (
        with_fields(lines.where(is_data_line()))
        .where(F.size("fields") == len(feed.schema))
        .select("file_name", "line_no", F.inline(F.array(*violations)))
        .where(F.col("column_name").isNotNull())
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Map each file with data to the earliest ``first_file`` with the same data lines in order.

    A line count and checksum rule out most files as duplicates without shuffling their lines.
    Only files that match on both have their lines numbered and hashed with SHA-256.
    """
    file_stats = materialize(
        lines.groupBy("file_name")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count_if(is_data_line()).alias("data_lines"),
            F.bit_xor(F.when(is_data_line(), F.xxhash64("line_text"))).alias(
                "checksum"
            ),
        )
        .where(F.col("data_lines") > 0)
    )
    fingerprint_cols = ["data_lines", "checksum"]
    duplicate_fingerprints = (
        file_stats.groupBy(*fingerprint_cols).count().where(F.col("count") > 1)
    )
    candidate_files = lookup_join(
        file_stats, duplicate_fingerprints, fingerprint_cols, "left_semi"
    ).select("file_name")
    data_lines = lines.where(is_data_line()).select("file_name", "line_no", "line_text")
    digests = _compute_file_digests(
        materialize(
            lookup_join(data_lines, candidate_files, ["file_name"], "left_semi")
        )
    )

    files_with_digest = materialize(file_stats.join(digests, "file_name", "left"))
    first_file_per_digest = (
        files_with_digest.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min_by("file_name", F.struct("arrived_at", "file_name")).alias(
                "first_file"
            )
        )
    )
    first_file = F.coalesce("first_file", "file_name")
    return lookup_join(files_with_digest, first_file_per_digest, ["digest"]).select(
        "file_name",
        "data_lines",
        first_file.alias("first_file"),
        (first_file != F.col("file_name")).alias("is_resend"),
    )


def _compute_file_digests(data_lines: DataFrame) -> DataFrame:
    """Hash each line with its position and sum per file, which allows partial aggregation."""
    ordered_groups = OrderedGroups.of(data_lines, ["file_name"], ["line_no"])
    numbered_lines = ordered_groups.with_running_sums(position=F.lit(1)).rows
    line_hash = F.sha2(
        F.concat_ws(":", F.col("position").cast(STRING), "line_text"), 256
    )
    hash_chunks = [
        F.conv(F.substring("hash", start, 16), 16, 10) for start in range(1, 64, 16)
    ]
    chunk_sums = [
        F.sum(chunk.cast("decimal(28,0)")).cast(STRING) for chunk in hash_chunks
    ]
    hashed_lines = numbered_lines.select("file_name", line_hash.alias("hash"))
    return hashed_lines.groupBy("file_name").agg(
        F.concat_ws("-", *chunk_sums).alias("digest")
    )
