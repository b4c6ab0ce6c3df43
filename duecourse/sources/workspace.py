"""Intermediate tables and default outputs, kept in the folder named by ``spark.checkpoint.dir``.

Intermediate results are written as Parquet rather than cached. That cuts the lineage, survives
the loss of any executor, lets later steps read single columns, and tells the planner their size.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duecourse.errors import StorageError
from duecourse.sources.files import ClusterPath, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
#: String IDs account for most of a table's size, and Spark's default codec compresses them poorly.
PARQUET_CODEC = "zstd"

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized: weakref.WeakKeyDictionary[DataFrame, ScratchFolder] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> ClusterPath:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise StorageError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duecourse-"))
        folder = sc.getCheckpointDir()
    return ClusterPath(spark, folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> ClusterPath:
    """Return the given output path, defaulting to a new path under the shared folder."""
    if output is None:
        return _get_application_folder(spark) / f"output-{uuid.uuid4().hex}"
    return ClusterPath(spark, str(output))


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder, deleted when the enclosing :func:`scratch_scope` or application exits."""
    folder = ScratchFolder(_get_application_folder(spark))
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` if provided.

    A DataFrame that is already materialized is returned unchanged.
    """
    if rows in _materialized:
        return rows
    return _write_scratch_table(rows, create_scratch_folder(spark or rows.sparkSession))


def materialize_step(
    spark: SparkSession, step: Callable[..., DataFrame], *inputs
) -> DataFrame:
    """Materialize ``step(*inputs)`` and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_scratch_table(step(*inputs), folder)


def drop_scratch_table(df: DataFrame) -> None:
    """Delete a scratch table. The caller must own it and ensure it will not be read again."""
    _materialized.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables created within a ``with`` block and delete them on exit."""
    scratch_folders: list[ScratchFolder] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def _write_scratch_table(rows: DataFrame, folder: ScratchFolder) -> DataFrame:
    rows.write.parquet(folder.uri, mode="append", compression=PARQUET_CODEC)
    materialized_df = folder.spark.read.schema(rows.schema).parquet(folder.uri)
    _materialized[materialized_df] = folder
    return materialized_df


def _get_application_folder(spark: SparkSession) -> ClusterPath:
    return get_shared_folder(spark) / f"duecourse-{spark.sparkContext.applicationId}"
