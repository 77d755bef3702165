"""SparkSession setup and concurrent execution of independent job steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.tasks import get_original_settings

Result = TypeVar("Result")

# These settings only improve performance or reduce console output; results don't depend on them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a job's SparkSession. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Return a new session with the settings of ``spark``, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**defaults, **get_original_settings(spark)}.items():
        if inherited_conf.get(key) != value and (
            key in defaults or spark.conf.isModifiable(key)
        ):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that small steps don't leave the cluster idle.

    Results are returned in input order. All steps finish before the first failure is raised.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
