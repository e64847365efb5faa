"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These options only affect performance and timestamp display, not results.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job with many stages would evict its own generated code from the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "logtide", options: Mapping[str, str] | None = None
) -> SparkSession:
    """A session tuned for these jobs. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Apply ``options`` within the block and restore the previous configuration on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def filter_unset_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``options`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
