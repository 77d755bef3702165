"""Tests for reading delimited source files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, datetime

from tests.support import (
    cost,
    make_file_lines,
    create_df,
    header,
    write_feed_file,
    collect_sorted_rows,
)
from tillhouse.loading.load_log import get_finished_files, read_load_log
from tillhouse.loading.loader import load_lines
from tillhouse.loading.queries import file_header_check
from tillhouse.schemas import COSTS, DOUBLE, FILE_LINES, INT, STRING, Feed, columns
from tillhouse.sources.delimited import (
    is_valid_line,
    parse_lines,
    read_files,
    read_new_files,
)
from tillhouse.sources.extract import Extract

NOTES = Feed(
    "notes", "notes", columns(id=STRING, n=INT, label=STRING, rate=DOUBLE), key=("id",)
)
FILE_LINE_COLUMNS = ("file_name", "line_no", "line_text")


def test_parsing_preserves_quotes_whitespace_and_empty_strings(spark):
    content = ["h|1|h|1", 'o1|1|5" pipe "x"|1.5', "o2||  |", "|||", '"q| 2 |z"| 3e0 ']
    lines_df = create_df(spark, FILE_LINES, make_file_lines("f", content))
    assert collect_sorted_rows(
        parse_lines(lines_df, NOTES).where(is_valid_line()), "line_no", *NOTES.names
    ) == [
        (2, "o1", 1, '5" pipe "x"', 1.5),
        (3, "o2", None, "  ", None),
        (4, "", None, "", None),
        (5, '"q', 2, 'z"', 3.0),
    ]


def test_parsing_assigns_validation_status_to_every_line(spark):
    content = ["junk", "", "a|x|q|1", "a|1|q| ", "a|1|q|1|", "a|x", " ", "a|1|q|1"]
    parsed_df = parse_lines(
        create_df(spark, FILE_LINES, make_file_lines("f", content)), NOTES
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "line_no", "verdict", "field_count")
    ] == [
        ("skipped", 1),
        ("skipped", 1),
        ("type", 4),
        ("type", 4),
        ("width", 5),
        ("width", 2),
        ("width", 1),
        ("good", 4),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.dlm": ["" if n % 7 == 0 else f"{n}|" + "é" * (n % 90) for n in range(3000)],
        "b.dlm": ["header", "x" * 50_000, "last"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), "utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    lines = read_files(session, str(tmp_path))

    assert lines.rdd.getNumPartitions() > 10
    assert collect_sorted_rows(lines, *FILE_LINE_COLUMNS) == [
        (name, n, text)
        for name, texts in lines_by_file.items()
        for n, text in enumerate(texts, 1)
    ]


def test_reads_compressed_files_part_files_and_names_with_special_characters(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "parts.dlm").mkdir(parents=True)
    (landing_dir / "parts.dlm" / "part-1").write_text("c\n")
    (landing_dir / "parts.dlm" / "part-0").write_text("a\nb\n")
    (landing_dir / "packed.dlm.gz").write_bytes(gzip.compress(b"d\ne\n"))
    (landing_dir / "100% a+b.dlm").write_bytes(b"f\r\n\r\ng\r\n")
    (landing_dir / "_still_uploading").write_text("h\n")

    assert collect_sorted_rows(
        read_files(spark, str(landing_dir)), *FILE_LINE_COLUMNS
    ) == [
        ("100% a+b.dlm", 1, "f"),
        ("100% a+b.dlm", 2, ""),
        ("100% a+b.dlm", 3, "g"),
        ("packed.dlm.gz", 1, "d"),
        ("packed.dlm.gz", 2, "e"),
        ("parts.dlm", 1, "a"),
        ("parts.dlm", 2, "b"),
        ("parts.dlm", 3, "c"),
    ]


def test_arrival_time_is_file_modification_time(shuffling, tmp_path):
    (tmp_path / "a.dlm").write_text("a\n")
    mtime = datetime(2025, 2, 2, 5, tzinfo=UTC).timestamp()
    os.utime(tmp_path / "a.dlm", (mtime, mtime))
    lines_df = read_files(shuffling, tmp_path.as_uri() + "/")
    assert collect_sorted_rows(lines_df) == [("a.dlm", 1, datetime(2025, 2, 2, 5), "a")]


def test_empty_directory_returns_no_lines(spark, tmp_path):
    assert collect_sorted_rows(read_files(spark, str(tmp_path))) == []


def test_processed_files_are_never_opened(spark, tmp_path):
    # This file is deliberately invalid gzip, so any attempt to read it would fail.
    (tmp_path / "old 1.dlm.gz").write_text("not compressed")
    (tmp_path / "new [2].dlm").write_text("header\nrow")
    processed_df = spark.createDataFrame(
        [("old 1.dlm.gz",), ("new [2].dlm",)], "file_name string"
    )
    (lines_df,) = read_new_files(
        spark, str(tmp_path), processed_df.where("file_name LIKE 'old%'")
    )
    assert collect_sorted_rows(lines_df, "file_name", "line_no") == [
        ("new [2].dlm", 1),
        ("new [2].dlm", 2),
    ]
    assert not list(read_new_files(spark, str(tmp_path), processed_df))


def test_new_files_are_read_in_bounded_batches(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text("header")
    processed_df = spark.createDataFrame([], "file_name string")
    batches = read_new_files(spark, str(tmp_path), processed_df, files_per_batch=2)
    assert [collect_sorted_rows(lines_df, "file_name") for lines_df in batches] == [
        [("a",), ("b",)],
        [("c",)],
    ]


def test_header_check_detects_byte_order_marks_and_empty_files(spark, tmp_path):
    for subdir in ("trans", "avgs/in parts", "hier"):
        (tmp_path / subdir).mkdir(parents=True)
    bom_by_file = {"plain": "", "marked": "\ufeff", "in parts/part-0": "\ufeff"}
    for name, bom in bom_by_file.items():
        (tmp_path / "avgs" / name).write_text(f"{bom}{header(COSTS)}\nrow", "utf-8")
    (tmp_path / "avgs" / "empty").touch()
    assert collect_sorted_rows(
        file_header_check(spark, str(tmp_path)).drop("table_name")
    ) == [
        ("empty", "unknown", 0),
        ("in parts", "cosmetic", 1),
        ("marked", "cosmetic", 1),
        ("plain", "exact", 1),
    ]


def test_unreadable_files_are_logged_and_retried(spark, warehouse, tmp_path):
    def run_incremental_load() -> list[tuple]:
        extract = Extract(spark, str(tmp_path))
        for lines_df in extract.lines_except(
            COSTS, get_finished_files(warehouse, COSTS)
        ):
            load_lines(warehouse, COSTS, lines_df)
        return collect_sorted_rows(
            read_load_log(warehouse, COSTS), "file_name", "status", "loaded_rows"
        )

    write_feed_file(tmp_path, COSTS, "_late.dlm", [cost("a")])
    (tmp_path / "avgs" / "slow.dlm").touch()
    assert run_incremental_load() == [
        ("_late.dlm", "IGNORED", 0),
        ("slow.dlm", "EMPTY", 0),
    ]
    write_feed_file(tmp_path, COSTS, "slow.dlm", [cost("b")])
    assert run_incremental_load()[-1] == ("slow.dlm", "FINISHED", 1)
