"""Read an input folder containing Parquet raw tables, the calendar and pending deliveries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_with_label
from tillhouse.schemas import (
    CALENDAR,
    COSTS,
    FEEDS,
    FILE_LINES,
    PRICE_PLAN,
    PRODUCTS,
    TRANS,
    Feed,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import (
    read_files,
    read_new_files,
    with_byte_order_marks,
    with_unread_files,
    exclude_files,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.warehouse import BASE_PARTITION, Warehouse

# Streams process a backlog in micro-batches of this size, so a restart reprocesses at most one.
STREAM_BATCH_BYTES = 256 * 1024**3


class Extract:
    """Reader for the inputs in one folder. Only the entries a job reads need to exist.

    Tables are ``fact_trans``, ``fact_avgs``, ``hier_prod``, ``fiscal_calendar`` and
    ``promo_calendar``, each a file or folder with a ``.parquet`` suffix. A feed's deliveries are
    either a folder of delimited files (``trans/``, ``avgs/``, ``hier/``), or an archive of such
    files with one row per line (e.g. ``trans_file_lines.parquet``).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no input folder {self.folder.path}")

    @property
    def trans(self) -> DataFrame:
        return self.rows(TRANS)

    @property
    def costs(self) -> DataFrame:
        return self.rows(COSTS)

    @property
    def products(self) -> DataFrame:
        return self.rows(PRODUCTS)

    @property
    def calendar(self) -> DataFrame:
        return self._read("fiscal_calendar.parquet", CALENDAR)

    @property
    def price_plan(self) -> DataFrame:
        return self._read("promo_calendar.parquet", PRICE_PLAN)

    def rows(self, feed: Feed) -> DataFrame:
        return self._read(_table_file_name(feed), feed.schema)

    def has_deliveries(self, feed: Feed) -> bool:
        return self.folder.has(feed.stem) or self.folder.has(_archive_file_name(feed))

    def archive(self, feed: Feed) -> DataFrame:
        return self._read(_archive_file_name(feed), FILE_LINES)

    def lines(self, feed: Feed, *, exact_headers: bool = False) -> DataFrame:
        """Read the lines of a feed's delivered files. ``exact_headers`` keeps byte order marks."""
        if not self.folder.has(feed.stem):
            return self.archive(feed)
        folder = self.folder.child(feed.stem)
        lines_df = with_unread_files(read_files(self.spark, folder), folder)
        return with_byte_order_marks(lines_df, folder) if exact_headers else lines_df

    def lines_except(self, feed: Feed, files_df: DataFrame) -> Iterator[DataFrame]:
        """Yield a feed's lines in batches, excluding any whose ``file_name`` is in ``files_df``."""
        if self.folder.has(feed.stem):
            yield from read_new_files(
                self.spark, self.folder.child(feed.stem), files_df
            )
        elif not (lines_df := exclude_files(self.lines(feed), files_df)).isEmpty():
            yield lines_df

    def row_stream(self, feed: Feed, **options: str) -> DataFrame:
        """Stream a raw table. ``options`` are passed to Spark's file source to set batch size."""
        return self._stream(_table_file_name(feed), feed.schema, options)

    def line_stream(self, feed: Feed, **options: str) -> DataFrame:
        """Stream a feed's line archive."""
        return self._stream(_archive_file_name(feed), FILE_LINES, options)

    def attach_to(self, warehouse: Warehouse) -> list[Feed]:
        """Attach this folder's tables to any empty raw tables and return the attached feeds."""
        available_feeds = [
            feed for feed in FEEDS if self.folder.has(_table_file_name(feed))
        ]
        feeds_to_attach = [
            feed
            for feed in available_feeds
            if not warehouse.table(feed.table).has_rows()
        ]
        for feed in feeds_to_attach:
            warehouse.table(feed.table).attach(
                self.folder.child(_table_file_name(feed))
            )
        return feeds_to_attach

    def as_warehouse(self, *feeds: Feed) -> Warehouse:
        """Create a temporary warehouse over these raw tables without copying or modifying them."""
        warehouse = Warehouse.temporary(self.spark)
        for feed in feeds:
            warehouse.table(feed.table).commit(
                {BASE_PARTITION: self.folder.child(_table_file_name(feed))}
            )
        return warehouse

    def _read(self, entry: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder.child(entry))

    def _stream(
        self, entry: str, schema: StructType, options: dict[str, str]
    ) -> DataFrame:
        # The file source rejects a single-file path but accepts a glob pattern that matches it.
        pattern = self.folder.child("{" + entry + "}")
        options = options or {"maxBytesPerTrigger": str(STREAM_BATCH_BYTES)}
        return self.spark.readStream.schema(schema).options(**options).parquet(pattern)


def for_each_feed(
    spark: SparkSession, job: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Run a job for each feed concurrently and union the results, labelled by ``table_name``."""
    results = run_concurrently(spark, [partial(job, feed) for feed in feeds])
    return union_with_label(
        "table_name", {feed.name: df for feed, df in zip(feeds, results)}
    )


def _table_file_name(feed: Feed) -> str:
    return f"{feed.name}.parquet"


def _archive_file_name(feed: Feed) -> str:
    return f"{feed.stem}_file_lines.parquet"
