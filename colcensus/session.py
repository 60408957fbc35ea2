"""SparkSession utilities. The library works with any session; the CLI builds its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for each expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse compiled code across runs: one profile generates more classes than the default codegen
    # cache holds, and stage IDs in class names would cause cache misses for identical code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("colcensus").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def alongside(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``work`` in a background thread with the caller's job group and scratch scope, and yield its future."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(work))


def open_concurrently(
    open_fn: Callable[[str], Result], names: Sequence[str]
) -> dict[str, Result]:
    """Open tables or files concurrently, since each call blocks on file system or database I/O."""
    if len(names) < 2:
        return {name: open_fn(name) for name in names}
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(open_fn), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
