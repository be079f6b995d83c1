"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyloom.session import is_local, setting
from skyloom.sources.folders import Folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyloom-"))
    return spark.sparkContext.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, scope: ExitStack | None) -> str:
    return Folder(spark, _get_shared_root(spark)).temporary_child("skyloom", scope).path


def _write_and_reread(df: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    path = f"{_create_temp_folder(spark, scope)}/rows"
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession) -> str:
    """Return a new, empty shared folder that is deleted when the enclosing scope or the application exits."""
    return _create_temp_folder(spark, _scope.get())


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    root = _get_shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files and read it back.

    The result survives executor loss. Unlike a checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics.
    """
    return _write_and_reread(df, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created inside the block on exit.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_scope = _scope.get()
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield lambda df: _write_and_reread(df, outer_scope)
