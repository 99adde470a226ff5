"""Spark session setup for tests and a helper for running slow test cases concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tillworks import build_session

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)

# Spark's defaults for the features that `start_session` disables.
PRODUCTION_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def start_session() -> SparkSession:
    """Start a local session that partitions even tiny datasets, to mimic a cluster.

    Code generation costs more than it saves on so few rows, so most of it is disabled. The session
    time zone is far from UTC to verify that no result depends on it.
    """
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark runtime configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def precompute_in_background(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[Callable]:
    """Submit `func` to a thread pool for each distinct parameter set of the selected tests.

    Only tests that use the requesting fixture are included. On tiny tables, job time is dominated
    by single-threaded query planning, so running jobs concurrently is several times faster. Yields
    a function that returns the result for a test's parameters.
    """
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    submitted: list[tuple[dict, Future]] = []
    for params in param_sets:
        if all(params != other for other, _ in submitted):
            submitted.append((params, pool.submit(func, **params)))
    yield lambda **params: next(
        future for other, future in submitted if other == params
    ).result()
    pool.shutdown(cancel_futures=True)
