"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared directory configured by `spark.checkpoint.dir`. Each gets its own
subdirectory, which is deleted when its enclosing `scope` exits or when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from threadlake.runtime import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_DIR_NAME = f"run-{uuid.uuid4().hex}"
_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    Local mode falls back to a temporary directory. On a cluster the setting is required, since
    executors cannot access the driver's local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="threadlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_run_dir(get_scratch_root(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data staged or checkpointed inside the block (e.g. for a micro-batch)."""
    scratch_dirs: list[str] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            filesystem.remove_scratch_dir(spark, scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, a cheap way to keep state across iterations."""
    get_scratch_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    if not _register_in_scope(checkpoint_path):
        _remove_at_exit(rows.sparkSession, checkpoint_path)
    return checkpointed_df


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    accurate size statistics, which suits a result that is reused in several joins.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(stage_files(rows))


def stage_files(rows: DataFrame, rows_per_file: int = 0) -> str:
    """Write `rows` to a new scratch directory and return its path.

    `rows_per_file` caps the number of rows in each file; 0 means no limit.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    writer = filesystem.create_parquet_writer(rows).option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.mode("errorifexists").parquet(path)
    _register_in_scope(path)
    return path


@cache
def _get_run_dir(scratch_root: str) -> str:
    spark = SparkSession.active()
    run_dir = f"{scratch_root}/{_RUN_DIR_NAME}"
    filesystem.make_dirs(spark, run_dir)
    _remove_at_exit(spark, run_dir)
    return run_dir


def _register_in_scope(scratch_dir: str) -> bool:
    scratch_dirs = _scoped_dirs.get()
    if scratch_dirs is not None:
        scratch_dirs.append(scratch_dir)
    return scratch_dirs is not None


def _remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
