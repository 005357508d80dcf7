"""Scratch storage in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import session_settings
from tillroll.sources.location import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


@cache
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def _current_folder(spark: SparkSession) -> str:
    return (
        _scope_folder.get() or _application_folder(spark, get_checkpoint_folder(spark))
    ).uri


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    return f"{_current_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_in(folder: TemporaryFolder) -> Iterator[None]:
    """Use `folder` for scratch storage within the block. The caller is responsible for removing it."""
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Long-running applications need this to avoid leaking storage."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    try:
        with scratch_in(folder):
            yield
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read the result back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics for
    choosing between a broadcast join and a shuffle join.
    """
    return _store(rows, _current_folder(rows.sparkSession))


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. The DataFrames must not be read again."""
    for df in dfs:
        _table_folders.pop(df).remove()


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate tables and shuffle files."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        outer_folder = _current_folder(spark)
        with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _store(operator(rows, *args, **kwargs), outer_folder)

    return wrapper


def _store(rows: DataFrame, parent: str) -> DataFrame:
    folder = TemporaryFolder(rows.sparkSession, parent)
    rows.write.parquet(f"{folder.uri}/table")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.uri}/table"
    )
    _table_folders[materialized_df] = folder
    return materialized_df
