"""Run all data quality checks on a warehouse's raw tables and publish the results."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.retail import is_missing_required
from tillhouse.functions.values import any_of
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality.checks import (
    NOT_NULL,
    violation_column_name,
    flag_violations,
    get_rule_names,
)
from tillhouse.schemas import (
    AUDIT,
    BOOLEAN,
    FEEDS,
    LONG,
    STRING,
    Feed,
    TableSpec,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT = TableSpec(
    AUDIT,
    "dq_report",
    columns(table_name=STRING, check_name=STRING, violations=LONG, passed=BOOLEAN),
)


class QualityError(RuntimeError):
    """Raised when checks find violations and ``fail_on_violations`` is set."""


def violations_table(feed: Feed) -> TableSpec:
    """Return the audit table spec for a feed's invalid rows, with one flag column per rule."""
    return feed.audit_table(
        "violations",
        **{violation_column_name(name): BOOLEAN for name in get_rule_names(feed)},
    )


def run_checks(warehouse: Warehouse, *, fail_on_violations: bool = False) -> DataFrame:
    """Validate the raw tables, then write and return a report with one row per table and check.

    Invalid rows go to each feed's :func:`violations_table`, and failures are logged as warnings.
    With ``fail_on_violations``, failures also raise :class:`QualityError` after all writes finish.
    """
    feed_counts = run_concurrently(
        warehouse.spark, [partial(_check_feed, warehouse, feed) for feed in FEEDS]
    )
    results = [
        (feed.name, check, violation_count, violation_count == 0)
        for feed, counts_by_check in zip(FEEDS, feed_counts)
        for check, violation_count in counts_by_check.items()
    ]
    report_df = warehouse.table(REPORT).replace(
        create_literal_df(warehouse.spark, REPORT.schema, results)
    )

    failures = [
        f"{table} fails {check} in {n} rows" for table, check, n, _ in results if n
    ]
    for failure in failures:
        log.warning(failure)
    if failures and fail_on_violations:
        raise QualityError("; ".join(failures))
    return report_df


def _check_feed(warehouse: Warehouse, feed: Feed) -> dict[str, int]:
    """Write a feed's invalid rows and count violations per rule in the same scan."""
    rule_names = get_rule_names(feed)
    observation = Observation()
    flagged_df = flag_violations(lambda f: warehouse.table(f.table).read(), feed)
    observed_df = flagged_df.observe(
        observation,
        *(F.count_if(violation_column_name(name)).alias(name) for name in rule_names),
    )
    # Regular sales have no original line, so blanks in optional columns are counted but not stored.
    violates_other_rule = any_of(
        F.col(violation_column_name(name)) for name in rule_names if name != NOT_NULL
    )
    violations_df = observed_df.where(is_missing_required(feed) | violates_other_rule)
    warehouse.table(violations_table(feed)).replace(violations_df)
    return observation.get
