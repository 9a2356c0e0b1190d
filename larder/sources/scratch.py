"""Working space in the shared folder that the session names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from larder.sources.files import FileSystem

_cleanup_by_df: WeakKeyDictionary[DataFrame, Callable] = WeakKeyDictionary()
_active_scope: ContextVar[list[Callable] | None] = ContextVar("scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted on application exit, and return its path."""
    path = f"{get_scratch_root(spark)}/larder-{label}-{uuid.uuid4().hex}"
    FileSystem(spark, path).make_temporary_folder(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so reusing it avoids recomputation.

    Unlike a cache, the copy survives executor loss and truncates the lineage. It also gives the
    optimizer an actual size instead of an estimate. It is kept until it is released, the
    enclosing ``scratch_scope`` exits, or the application ends.
    """
    return _write_to_scratch(df, _active_scope.get())


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _cleanup_by_df.pop(df)()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release everything materialized within the block when it exits.

    Yields a function to use in place of ``materialize`` for results that must outlive the block.
    """
    outer_scope = _active_scope.get()
    cleanup_callbacks = []
    token = _active_scope.set(cleanup_callbacks)
    try:
        yield lambda df: _write_to_scratch(df, outer_scope)
    finally:
        _active_scope.reset(token)
        for cleanup in cleanup_callbacks:
            cleanup()


def _write_to_scratch(df: DataFrame, scope: list[Callable] | None) -> DataFrame:
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    cleanup = partial(FileSystem(spark, folder).remove_own, folder)
    if scope is not None:
        scope.append(cleanup)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _cleanup_by_df[materialized_df] = cleanup
    return materialized_df
