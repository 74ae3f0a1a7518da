"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss. Scratch folders are always newly created, so deleting one never affects other data.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cardwarden.storage.files import TemporaryFolder
from cardwarden.storage.parquet import create_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwarden-"))
    return sc.getCheckpointDir()


def _create_scoped_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), label)
    if (scope := _current_scope.get()) is not None:
        scope.callback(folder.discard)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    return _create_scoped_folder(spark, label).path


def create_app_scoped_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is kept until the application exits, regardless of scope."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use this for work that writes its output to tables, so that a long-running application does not
    accumulate intermediate results from every day or batch.
    """
    with ExitStack() as stack:
        stack.callback(_current_scope.reset, _current_scope.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once, write them to scratch space and read them back.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, the copy is columnar and has
    a known size, so downstream joins broadcast it exactly when it is small enough.
    """
    return _write_and_read_back(rows, _create_scoped_folder(rows.sparkSession, label))


def materialize_measured(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute the aggregate `measure` in the same pass, returning both."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, measure.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate scratch data it created."""
    folder = _create_scoped_folder(spark, label)
    with scratch_scope():
        return _write_and_read_back(build_fn(), folder)


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again; ignore any others."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.discard()


def _write_and_read_back(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    create_writer(rows).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df
