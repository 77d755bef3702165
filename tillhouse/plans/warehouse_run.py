"""Run the warehouse pipeline: load missing data, validate it, stage it and build the mart.

Every step checks the stored state before acting and updates each table atomically, so the same
call handles an initial run, a rerun and recovery from an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.load_log import (
    BadLinePolicy,
    get_finished_files,
    filter_unloaded_lines,
)
from tillhouse.loading.loader import load_lines
from tillhouse.loading.screening import screen_files
from tillhouse.marts.sales import MART, BuildMode, build_mart
from tillhouse.marts.upkeep import catch_up
from tillhouse.operators.frames import count_rows, create_literal_df, union_all
from tillhouse.quality.profile import PREVIEW_ROWS, preview
from tillhouse.quality.report import run_checks
from tillhouse.schemas import (
    COSTS,
    FEEDS,
    LONG,
    PRODUCTS,
    STRING,
    Feed,
    TableSpec,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.facts import stage_costs, stage_transactions
from tillhouse.staging.hierarchy import (
    ALL_LEVELS,
    LevelRowMode,
    raise_on_staging_failure,
    stage_levels,
)

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
REPLACED = "replaced"
FAILED = "failed"


@dataclass(frozen=True)
class RunOptions:
    """Load, validation, staging and mart options for a run.

    By default only empty raw tables are loaded, and an existing mart is kept as a snapshot. With
    ``incremental``, files with new names are appended and added to the mart, and ``mart_mode`` is
    ignored. ``screen_files`` excludes redelivered files and those with a mismatched header, at the
    cost of rereading the files already loaded.
    """

    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE
    screen_files: bool = False
    fail_on_violations: bool = False
    level_rows: LevelRowMode = LevelRowMode.DISTINCT
    stage_facts: bool = False
    mart_mode: BuildMode = BuildMode.IF_ABSENT
    incremental: bool = False
    schema_prefix: str = ""


@dataclass(frozen=True)
class TableOutcome:
    """The result of processing one table in a run."""

    name: str
    table: TableSpec
    action: str
    rejected_lines: int | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    """The table outcomes and data quality results of a run.

    ``tables`` has each table's ``table_name``, the ``action`` taken, its final ``row_count``, its
    feed's ``rejected_lines``, and the ``error`` if it failed. ``checks`` is the data quality
    report. ``failures`` maps each failed table to its exception.
    """

    tables: DataFrame
    checks: DataFrame
    failures: dict[str, Exception]

    def require_success(self) -> None:
        """Raise if any table failed to be written."""
        raise_on_staging_failure(self.failures)


def run_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Bring the warehouse in ``warehouse_dir`` up to date with the files in ``source_dir``.

    A hierarchy table that fails to stage is recorded in the report and doesn't abort other steps.
    """
    source = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, options.schema_prefix)
    load_outcomes = run_concurrently(
        spark, [partial(_load_feed, source, warehouse, f, options) for f in FEEDS]
    )
    update_mart = (
        catch_up if options.incremental else partial(build_mart, mode=options.mart_mode)
    )
    return validate_and_build_tables(
        warehouse, load_outcomes, partial(update_mart, warehouse), options
    )


def validate_and_build_tables(
    warehouse: Warehouse,
    load_outcomes: Sequence[TableOutcome],
    update_mart: Callable[[], str],
    options: RunOptions,
) -> RunReport:
    """Validate and stage the loaded raw tables, update the mart, and return the run report."""
    validate = partial(_run_quality_checks, warehouse, options)
    build_tables = partial(_build_mart_and_staging, warehouse, update_mart, options)
    if options.fail_on_violations:
        checks_df, build_outcomes = validate(), build_tables()
    else:
        checks_df, build_outcomes = run_concurrently(
            warehouse.spark, [validate, build_tables]
        )
    if failures := {
        outcome.name: outcome.error for outcome in build_outcomes if outcome.error
    }:
        log.error("the run has failed: could not stage %s", ", ".join(failures))
    tables_df = union_all(
        _build_report_row(warehouse, outcome)
        for outcome in (*load_outcomes, *build_outcomes)
    )
    return RunReport(tables_df, checks_df, failures)


def _build_report_row(warehouse: Warehouse, outcome: TableOutcome) -> DataFrame:
    if outcome.error:
        row_count_df = create_literal_df(
            warehouse.spark, columns(row_count=LONG), [[None]]
        )
        cause = getattr(outcome.error, "java_exception", outcome.error)
        message = str(cause).strip().partition("\n")[0] or type(cause).__name__
    else:
        row_count_df = count_rows(warehouse.table(outcome.table).read())
        message = None
    return row_count_df.select(
        F.lit(outcome.name).alias("table_name"),
        F.lit(outcome.action).alias("action"),
        "row_count",
        F.lit(outcome.rejected_lines).cast(LONG).alias("rejected_lines"),
        F.lit(message).cast(STRING).alias("error"),
    )


def _load_feed(
    source: Extract, warehouse: Warehouse, feed: Feed, options: RunOptions
) -> TableOutcome:
    """Load a feed if its raw table is empty or the run is incremental.

    Raw tables are checked independently, so an empty one never triggers a reload of the others.
    """
    should_load = options.incremental or not warehouse.table(feed.table).has_rows()
    if not (should_load and source.has_deliveries(feed)):
        return TableOutcome(feed.name, feed.table, SKIPPED, rejected_lines=0)
    batches = _waiting(source, warehouse, feed, options)
    counts = [
        load_lines(warehouse, feed, lines_df, options.on_bad_line)
        for lines_df in batches
    ]
    action = (
        SKIPPED if options.incremental and not any(c.loaded for c in counts) else LOADED
    )
    return TableOutcome(
        feed.name, feed.table, action, sum(count.rejected for count in counts)
    )


def _waiting(
    source: Extract, warehouse: Warehouse, feed: Feed, options: RunOptions
) -> Iterable[DataFrame]:
    if options.screen_files:
        accepted_df = screen_files(warehouse, feed, source.lines(feed))
        return [filter_unloaded_lines(warehouse, feed, accepted_df)]
    if options.incremental:
        return source.lines_except(feed, get_finished_files(warehouse, feed))
    return [source.lines(feed)]


def _run_quality_checks(warehouse: Warehouse, options: RunOptions) -> DataFrame:
    run_concurrently(
        warehouse.spark, [partial(_show, warehouse, feed) for feed in (COSTS, PRODUCTS)]
    )
    return run_checks(warehouse, fail_on_violations=options.fail_on_violations)


def _show(warehouse: Warehouse, feed: Feed) -> None:
    rows = preview(warehouse.table(feed.table).read()).take(PREVIEW_ROWS)
    log.info("%s begins:\n%s", feed.name, "\n".join(row.row_text for row in rows))


def _build_mart_and_staging(
    warehouse: Warehouse, update_mart: Callable[[], str], options: RunOptions
) -> list[TableOutcome]:
    """Write the mart and the staging tables concurrently."""
    steps = [update_mart, partial(stage_levels, warehouse, options.level_rows)]
    if options.stage_facts:
        steps += [
            partial(stage_transactions, warehouse),
            partial(stage_costs, warehouse),
        ]
    mart_action, errors, *_ = run_concurrently(warehouse.spark, steps)
    level_outcomes = [
        TableOutcome(
            level.name, level.table, FAILED if error else REPLACED, error=error
        )
        for level, error in zip(ALL_LEVELS, errors.values())
    ]
    return [*level_outcomes, TableOutcome(MART.name, MART, mart_action)]
