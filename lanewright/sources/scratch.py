"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, protects it against executor loss, and gives Spark accurate
size statistics, so it is broadcast only if it really is small.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from lanewright.concurrency import run_concurrently
from lanewright.sources.files import UniqueFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CODEC = "zstd"

_folder_lock = Lock()
_process_folders: dict[str, UniqueFolder] = {}
_scope: ContextVar[str] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="lanewright-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate results written inside the block when it exits.

    Results written outside a scope are kept until the application exits, because a DataFrame
    returned by a job may still read them.
    """
    folder = _new_scratch_folder(spark)
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_get_scratch_folder(spark)}/{uuid4().hex}"


def write_and_count(
    rows: DataFrame, path: str, count_condition: Column | None = None
) -> int:
    """Write all rows to new Parquet files, counting ``count_condition`` matches in the same pass."""
    observation = Observation()
    count_expr = count(lit(1)) if count_condition is None else count_if(count_condition)
    rows.observe(observation, count_expr.alias("rows")).write.parquet(
        path, compression=_CODEC
    )
    return observation.get["rows"]


def materialize(rows: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write rows to scratch storage and read them back, using the ``into`` session if given."""
    spark = into or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest version is kept in storage.

    Attributes:
        rows: the latest version.
        pending: the number of rows left to process: those matching the condition, or all if unset.
    """

    def __init__(
        self, rows: DataFrame, pending_condition: Column | None = None
    ) -> None:
        self._condition = pending_condition
        self._folder: UniqueFolder | None = None
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Write the next version and delete the previous one, which can no longer be read."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, _new_scratch_folder(spark)
        self.pending = write_and_count(rows, self._folder.path, self._condition)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)
        if previous_folder:
            previous_folder.discard()


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_path := _scope.get(None):
        return scope_path
    checkpoint_dir = get_checkpoint_dir(spark)
    with _folder_lock:
        if checkpoint_dir not in _process_folders:
            _process_folders[checkpoint_dir] = UniqueFolder(
                spark, f"{checkpoint_dir}/lanewright"
            )
            _process_folders[checkpoint_dir].discard_at_exit()
        return _process_folders[checkpoint_dir].path


def _new_scratch_folder(spark: SparkSession) -> UniqueFolder:
    return UniqueFolder(spark, _get_scratch_folder(spark))
