"""Spark session creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

# Applied on top of the cluster configuration in sessions that this library starts.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches rerun more distinct stages than the default 100 cache entries hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 8

# Per (session, key): the original value, then each active `settings` override, keyed by its token.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = Lock()


def start_session(job_name: str) -> SparkSession:
    """Get or create a CLI job's session. Master, memory and catalog come from `spark-submit`."""
    builder = SparkSession.builder.appName(f"threadlake {job_name}").config(
        map=JOB_SETTINGS
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override the session's SQL configuration for the duration of the block.

    Blocks in different threads may overlap. The original value is restored when the last one exits.
    """
    token = object()
    try:
        with _conf_overrides_lock:
            for key, value in conf.items():
                overrides = _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )
                overrides[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            for key in conf:
                _release_conf_override(spark, key, token)


def _release_conf_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _conf_overrides.get((spark, key), {})
    if overrides.pop(token, None) is None:
        return
    *earlier_values, value = overrides.values()
    if not earlier_values:
        del _conf_overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)
