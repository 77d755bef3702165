"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import CALENDAR, FEEDS, FILE_LINES, PRICE_PLAN, Feed, TableSpec
from tillhouse.sources.partitions import span_of
from tillhouse.sources.warehouse import Table, Warehouse

SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    **{f"{feed.stem}_file_lines": FILE_LINES for feed in FEEDS},
    "fiscal_calendar": CALENDAR,
    "promo_calendar": PRICE_PLAN,
}

FIRST_DAY = date(2023, 1, 29)


def day(number: int) -> str:
    """Return the fiscal date ID for ``number`` days after ``FIRST_DAY``."""
    return f"{FIRST_DAY + timedelta(number):%Y%m%d}"


def make_calendar_rows(years: int = 3) -> list[dict]:
    period_by_week = [
        period for period in range(1, 13) for _ in range(5 if period % 3 == 2 else 4)
    ]
    return [
        {
            "fscldt_id": day(n),
            "cal_date": FIRST_DAY + timedelta(n),
            "week_start": FIRST_DAY + timedelta(n - n % 7),
            "fiscal_year": FIRST_DAY.year + n // 364,
            "fiscal_period": period_by_week[n // 7 % 52],
            "fiscal_week": n // 7 % 52 + 1,
        }
        for n in range(364 * years)
    ]


def sale(order_id: str | None = "o1", line_id: int | None = 1, **changes) -> dict:
    return {
        "order_id": order_id,
        "line_id": line_id,
        "type": "sale",
        "dt": "2023-01-29 10:00:00",
        "pos_site_id": "WEB",
        "sku_id": "a",
        "fscldt_id": day(0),
        "price_substate_id": "REG",
        "sales_units": "1",
        "sales_dollars": "10",
        "discount_dollars": 0.0,
        "original_order_id": "",
        "original_line_id": "",
    } | changes


def make_return(
    order_id: str,
    original_order: str | None,
    original_line: str | None = "1",
    **changes,
) -> dict:
    original_sale_key = {
        "original_order_id": original_order,
        "original_line_id": original_line,
    }
    amounts = {"sales_units": "-1", "sales_dollars": "-10"}
    return sale(order_id, type="return", **original_sale_key, **amounts) | changes


def cost(
    sku_id: str | None = "a", on: str | None = day(0), standard="4", landed="5"
) -> dict:
    return {
        "fscldt_id": on,
        "sku_id": sku_id,
        "average_unit_standardcost": standard,
        "average_unit_landedcost": landed,
    }


def product(sku_id: str | None = "a", **changes) -> dict:
    return {
        "sku_id": sku_id,
        "sku_label": f"Clog {sku_id}",
        "stylclr_id": "s1-red",
        "stylclr_label": "Clog, red",
        "styl_id": "s1",
        "styl_label": "Clog",
        "subcat_id": "sub1",
        "subcat_label": "Clogs",
        "cat_id": "c1",
        "cat_label": "Shoes",
        "dept_id": "d1",
        "dept_label": "Footwear",
        "issvc": 0,
        "isasmbly": 0,
        "isnfs": 0,
    } | changes


def make_price_plan_entry(
    entry_id: int = 1, price: str | None = "10", **changes
) -> dict:
    return {
        "entry_id": entry_id,
        "styl_id": "s1",
        "week_start": FIRST_DAY,
        "price_substate_id": "REG",
        "regular_price": "10",
        "selling_price": price,
    } | changes


def as_text(row: dict | str) -> str:
    if isinstance(row, str):
        return row
    return "|".join("" if value is None else str(value) for value in row.values())


def header(feed: Feed) -> str:
    return "|".join(feed.names)


def make_file_lines(
    file_name: str, content: Iterable[dict | str], arrived_day: int = 1
) -> list[dict]:
    """Build ``FILE_LINES`` records, numbered from 1, from row dicts or raw text lines."""
    arrived_at = datetime(2025, 2, arrived_day, 5)
    return [
        {
            "file_name": file_name,
            "line_no": n,
            "arrived_at": arrived_at,
            "line_text": as_text(row),
        }
        for n, row in enumerate(content, start=1)
    ]


def create_df(
    spark: SparkSession, schema: StructType, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_extract(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path.

    Omitted tables are empty, except the fiscal calendar, which gets the default rows.
    """
    tables.setdefault("fiscal_calendar", make_calendar_rows())
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def populate_feed_table(warehouse: Warehouse, feed: Feed, rows: Sequence[dict]) -> None:
    warehouse.table(feed.table).replace(create_df(warehouse.spark, feed.schema, rows))


def create_file_lines_df(
    spark: SparkSession, feed: Feed, **files: Sequence[dict | str]
) -> DataFrame:
    """Create a ``FILE_LINES`` DataFrame with a header per file and arrivals in argument order."""
    numbered_files = enumerate(files.items(), start=1)
    lines_per_file = [
        make_file_lines(name, [header(feed), *rows], n)
        for n, (name, rows) in numbered_files
    ]
    return create_df(
        spark, FILE_LINES, [line for lines in lines_per_file for line in lines]
    )


def write_feed_file(
    source_dir: Path, feed: Feed, file_name: str, rows: Sequence[dict | str]
) -> None:
    """Write a delimited file with a header to the feed's directory."""
    (source_dir / feed.stem).mkdir(parents=True, exist_ok=True)
    (source_dir / feed.stem / file_name).write_text(
        "\n".join([header(feed), *map(as_text, rows)]), "utf-8"
    )


def reopen_warehouse(warehouse: Warehouse, new_catalog: bool = False) -> Warehouse:
    """Reopen the warehouse to simulate a subsequent run.

    With ``new_catalog``, use a new schema prefix so that only on-disk state carries over.
    """
    prefix = warehouse.schema_prefix + ("later_" if new_catalog else "")
    return Warehouse(warehouse.spark, warehouse.path, prefix)


def get_rewritten_partitions(folders_before: dict[str, str], table: Table) -> set[str]:
    """Return the partitions in which a folder from ``folders_before`` was replaced or removed."""
    return {span_of(name) for name, _ in folders_before.items() - table.folders.items()}


@contextmanager
def recording_writes(spec: TableSpec) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to the given table's partitions."""
    written_dfs = []
    original_write = Table.write_split

    def record_write(table: Table, df: DataFrame, by) -> dict[str, str]:
        if table.spec == spec:
            written_dfs.append(df)
        return original_write(table, df, by)

    with mock.patch.object(Table, "write_split", record_write):
        yield written_dfs


class SimulatedJobFailure(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(spec: TableSpec) -> Iterator[None]:
    """Simulate a job failure after the table's files are written but before they are committed."""
    original_commit = Table.commit

    def fail_commit(table: Table, *args, **kwargs) -> None:
        if table.spec == spec:
            raise SimulatedJobFailure
        original_commit(table, *args, **kwargs)

    with mock.patch.object(Table, "commit", fail_commit):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, selecting only ``columns`` if any are given."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since rounding varies across engines."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return non_float_key, [
            math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
        ]

    return sorted(rows, key=sort_key)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sorted_tables = [
        sort_rows(zip(*t.to_pydict().values())) for t in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
