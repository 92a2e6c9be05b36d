"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet instead of being cached, so they outlive a lost executor, later steps read
only the columns they need, and joins see their true size.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from statmart.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)
_scratch_stores: set[str] = set()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's directory in the cluster's shared storage."""
    app_folder = f"{_get_shared_folder(spark).rstrip('/')}/statmart/{spark.sparkContext.applicationId}"
    return f"{app_folder}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_store(spark: SparkSession, purpose: str) -> str:
    """Return a scratch path for a temporary lake or warehouse, registered for use with `remove_from_store`."""
    _scratch_stores.add(folder := new_scratch_folder(spark, purpose))
    return folder


def remove_from_store(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete folders inside a store created by `new_scratch_store` in this run. Reject any other path."""
    for folder in folders:
        if ".." in folder.split("/") or not any(
            folder.startswith(f"{store}/") for store in tuple(_scratch_stores)
        ):
            raise ValueError(f"{folder} is not in a scratch store of this run")
        _delete_folder(spark, folder)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new scratch folder and read it back, truncating its lineage."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    if (staged_folders := _temporary_folders.get()) is not None:
        staged_folders.append(folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Track the folders that `stage` creates inside the block and delete them on exit.

    Intended for jobs that write out their results: DataFrames built in the block are unusable afterwards.
    """
    staged_folders: list[str] = []
    token = _temporary_folders.set(staged_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in staged_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="statmart-"))
    return context.getCheckpointDir()
