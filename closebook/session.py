"""Spark session setup, configuration helpers and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``master`` defaults to the one set at submit time."""
    builder = SparkSession.builder.appName("closebook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Any]]
) -> Iterator[tuple[str, Future]]:
    """Run independent Spark jobs concurrently to make use of idle cores.

    Yields each job's name and future as it completes. A failed job does not cancel the others.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(job)): name
            for name, job in jobs.items()
        }
        for future in as_completed(future_to_name):
            yield future_to_name[future], future


def run_all(spark: SparkSession, **jobs: Callable[[], Any]) -> dict[str, Any]:
    """Run jobs concurrently and return their results by name, or raise the first failure in argument order."""
    futures = dict(run_concurrently(spark, jobs))
    return {name: futures[name].result() for name in jobs}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
