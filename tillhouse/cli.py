"""Command-line interface: ``python -m tillhouse`` or ``spark-submit tillhouse/__main__.py``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from enum import StrEnum

from pyspark.sql import DataFrame

from tillhouse.loading.load_log import BadLinePolicy
from tillhouse.loading.loader import LoadError
from tillhouse.marts.sales import (
    MART,
    PUBLIC_MART,
    BuildMode,
    MartExistsError,
    build_mart,
)
from tillhouse.marts.upkeep import MartWriterError
from tillhouse.plans.housekeeping import compact_warehouse
from tillhouse.plans.warehouse_run import RunOptions, RunReport, run_warehouse
from tillhouse.plans.warehouse_update import update_warehouse
from tillhouse.quality.report import QualityError
from tillhouse.registry import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.hierarchy import LevelRowMode, StagingError
from tillhouse.tables import open_warehouse, unused_folders

log = logging.getLogger("tillhouse")

_EXPECTED_ERRORS = (
    FileNotFoundError,
    LoadError,
    MartExistsError,
    MartWriterError,
    QualityError,
    StagingError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a data or warehouse error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except _EXPECTED_ERRORS as error:
        log.error("stopped: %s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Load, check and stage the data, and build the mart."""
    _run_and_report(run_warehouse, args)


def _merge(args: argparse.Namespace) -> None:
    """Apply new files as corrections, restate the mart, and check and stage again."""
    _run_and_report(update_warehouse, args)


def _run_and_report(job: Callable[..., RunReport], args: argparse.Namespace) -> None:
    options = {
        f.name: getattr(args, f.name) for f in fields(RunOptions) if f.name in args
    }
    report = job(
        build_session(args.master), args.source, args.warehouse, RunOptions(**options)
    )
    report.tables.show(truncate=False)
    report.checks.show(truncate=False)
    report.require_success()


def _compact(args: argparse.Namespace) -> None:
    """Combine small files, and list the folders that can then be removed."""
    for folder in compact_warehouse(_open_warehouse(args)):
        print(folder)


def _import_tables(args: argparse.Namespace) -> None:
    """Fill empty raw tables with existing Parquet tables."""
    for feed in _open_source(args).attach_to(_open_warehouse(args)):
        log.info("%s: adopted", feed.name)


def _build_mart(args: argparse.Namespace) -> None:
    """Build the sales mart alone."""
    spec = PUBLIC_MART if args.public else MART
    log.info(
        "%s.%s: %s",
        spec.namespace,
        spec.name,
        build_mart(_open_warehouse(args), args.mode, spec),
    )


def _run_sql(args: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse's tables."""
    warehouse = open_warehouse(
        build_session(args.master), args.warehouse, args.schema_prefix
    )
    _output_result(warehouse.spark.sql(args.statement), args)


def _unused(args: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in unused_folders(_open_warehouse(args)):
        print(folder)


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query on an input folder."""
    _output_result(
        discover_queries()[args.name](build_session(args.master), args.data), args
    )


def _list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:<29}{query.__doc__.splitlines()[0]}")


def _open_source(args: argparse.Namespace) -> Extract:
    return Extract(build_session(args.master), args.source)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse, args.schema_prefix)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True)

    source, warehouse, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source.add_argument(
        "source", help="input folder, with deliveries in trans/, avgs/ and hier/"
    )
    warehouse.add_argument("warehouse", help="folder of the warehouse")
    warehouse.add_argument(
        "--schema-prefix", default="", help="put before the SQL schema names"
    )
    output.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    modelling = argparse.ArgumentParser(add_help=False)
    _add_choice(
        modelling,
        "--level-rows",
        LevelRowMode.DISTINCT,
        "which rows the level tables get",
    )
    _add_flag(
        modelling,
        "--fail-on-violations",
        "stop after the quality report if any check fails",
    )
    _add_flag(modelling, "--stage-facts", "also stage transactions and costs")

    run = add_command("run", _run, source, warehouse, modelling)
    _add_choice(
        run, "--on-bad-line", BadLinePolicy.SKIP_LINE, "what a bad line takes with it"
    )
    _add_choice(
        run, "--mart-mode", BuildMode.IF_ABSENT, "what to do if the mart exists"
    )
    _add_flag(
        run, "--screen-files", "hold back resent files, and those with a wrong header"
    )
    _add_flag(run, "--incremental", "append new files, and add them to the mart")

    add_command("merge", _merge, source, warehouse, modelling)
    add_command("compact", _compact, warehouse)
    add_command("adopt", _import_tables, source, warehouse)

    mart = add_command("mart", _build_mart, warehouse)
    _add_choice(mart, "--mode", BuildMode.REFRESH, "what to do if the mart exists")
    mart.add_argument(
        "--public", action="store_true", help="build it beside the raw tables"
    )

    add_command("sql", _run_sql, warehouse, output).add_argument(
        "statement", help="a SELECT statement"
    )
    add_command("unused", _unused, warehouse)

    query = add_command("query", _run_query, output)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data", help="input folder")

    add_command("list", _list_queries)
    return parser


def _add_flag(parser: argparse.ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(flag, action="store_true", help=help_text)


def _add_choice(
    parser: argparse.ArgumentParser, flag: str, default: StrEnum, help_text: str
) -> None:
    enum_type = type(default)
    full_help = f"{help_text} (default: {default})"
    parser.add_argument(
        flag, type=enum_type, choices=list(enum_type), default=default, help=full_help
    )
