"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` so that they outlive executors.

The library remembers the folders that it makes in this run, which end in a random name. It deletes nothing else.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from maskline.session import is_local
from maskline.sources.files import SharedPath

# Writers and readers buffer an entire row group in memory.
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# No _SUCCESS marker is needed, because a folder's path is only published after the write completes.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_own_folders: set[str] = set()


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Return a unique path under `parent` and register it as owned by this run, without creating the folder."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def move_owned_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Move a folder owned by this run and track it under its new path."""
    _own_folders.remove(folder)
    SharedPath(spark, folder).move_to(target)
    _own_folders.add(target)


def delete_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete `folder` if this run owns it. Return whether it was owned."""
    is_owned = folder in _own_folders
    if is_owned:
        SharedPath(spark, folder).remove()
        _own_folders.remove(folder)
    return is_owned


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate results. If unset, only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="maskline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the scratch root."""
    return allocate_owned_folder(
        f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}", prefix
    )


@contextmanager
def passing_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a path from `allocate_scratch_folder` and delete the folder when the context exits."""
    folder = allocate_scratch_folder(spark, prefix)
    try:
        yield folder
    finally:
        delete_owned_folder(spark, folder)


def stash(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and return a DataFrame backed by a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize `rows` like `stash`, but as Parquet, which enables column pruning and accurate size statistics.

    Iterative self-joins need this: a checkpoint inherits the size estimate of its plan, which would be squared
    on every iteration. The files are deleted at process exit.
    """
    folder = allocate_scratch_folder(rows.sparkSession, "stash")
    atexit.register(_remove_if_reachable, SharedPath(rows.sparkSession, folder))
    return _write_and_read_back(rows, folder, compression)


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `materialize_as_parquet`, but delete the files when the context exits."""
    with passing_folder(rows.sparkSession, "stash") as folder:
        yield _write_and_read_back(rows, folder, "snappy")


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Return `rows` materialized as Parquet and the number of rows matching `condition`, counted during the write."""
    observation = Observation()
    materialized_df = materialize_as_parquet(
        rows.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def _write_and_read_back(rows: DataFrame, folder: str, compression: str) -> DataFrame:
    writer = rows.write.options(**NO_SUCCESS_FILE).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _remove_if_reachable(path: SharedPath) -> None:
    """Delete `path` on a best-effort basis, since the JVM may already have shut down at process exit."""
    with suppress(Py4JError, OSError):
        path.remove()
