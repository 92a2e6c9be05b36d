"""Versioned datasets with atomic overwrites. An overwrite never deletes existing files."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from statmart.session import create_local_df
from statmart.sources.folders import children, exists

# Version directories use Hive-style partition names, so that one scan can read several versions.
VERSION_COLUMN = "table_version"
_VERSION_NAME_PATTERN = re.compile(
    VERSION_COLUMN + r"=(?P<number>\d{10})(?:_(?P<mark>-?\d+))?"
)


@dataclass(frozen=True)
class VersionedFolder:
    """A dataset that is overwritten by adding a new numbered version directory.

    The current version is the latest one with a ``_SUCCESS`` file. A failed write therefore has no
    effect, and a job can read the version that it is overwriting. Concurrent writers are not
    supported. `superseded` lists the directories eligible for cleanup.
    """

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the current version's directory, or None if there is none."""
        return next(self._finished(), None)

    def mark(self) -> int | None:
        """Return the progress marker that the current version was published with."""
        current_dir = self.current()
        mark = current_dir and _parse_version_name(current_dir)["mark"]
        return int(mark) if mark else None

    def publish(self, write_fn: Callable[[str], None], mark: int | None = None) -> str:
        """Write a new version with ``write_fn`` and return its directory.

        ``mark`` is a progress marker for the input, such as a batch ID. It is committed atomically
        with the rows, so a replayed step can detect that it has already been applied.
        """
        version_dirs = self._versions()
        number = (
            int(_parse_version_name(version_dirs[-1])["number"]) + 1
            if version_dirs
            else 1
        )
        output_dir = f"{self.path}/{VERSION_COLUMN}={number:010d}" + (
            "" if mark is None else f"_{mark}"
        )
        write_fn(output_dir)
        if not exists(self.spark, f"{output_dir}/_SUCCESS"):
            raise RuntimeError(
                f"{output_dir} has no _SUCCESS file; the output committer must write one"
            )
        return output_dir

    def superseded(self) -> list[str]:
        """List the version directories older than the current one, which new readers no longer use."""
        current_dir = self.current()
        version_dirs = self._versions()
        return version_dirs[: version_dirs.index(current_dir)] if current_dir else []

    def _versions(self) -> list[str]:
        names = filter(_VERSION_NAME_PATTERN.fullmatch, children(self.spark, self.path))
        return [f"{self.path}/{name}" for name in names]

    def _finished(self) -> Iterator[str]:
        """Iterate over the committed version directories, newest first."""
        return (
            path
            for path in reversed(self._versions())
            if exists(self.spark, f"{path}/_SUCCESS")
        )


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A Parquet table that is overwritten in full. It reads as empty until the first write.

    Its files are sorted by ``sort_by``, so that a filter on those columns skips most Parquet pages.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current version. Later overwrites don't affect the returned DataFrame."""
        current_dir = self.current()
        if current_dir is None:
            return create_local_df(self.spark, [], self.schema)
        return select_schema_columns(
            self.spark.read.schema(self.schema).parquet(current_dir), self.schema
        )

    def replace(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        self.publish(self._writer(df).parquet, mark)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows to the current version without modifying its existing files."""
        current_dir = self.current()
        if current_dir is None:
            self.publish(self._writer(df).parquet)
        else:
            self._writer(df).parquet(current_dir, mode="append")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_sorted_writer(
            select_schema_columns(df, self.schema), self.partition_by, self.sort_by
        )


def create_sorted_writer(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_by`` and sorts each file by ``sort_by``."""
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    return df.write.partitionBy(*partition_by)


def select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order."""
    # Quote the names because raw tables keep their source headers, which may contain dots.
    return (
        df
        if df.columns == schema.names
        else df.select(*(f"`{name}`" for name in schema.names))
    )


def _parse_version_name(version_dir: str) -> re.Match:
    return _VERSION_NAME_PATTERN.fullmatch(version_dir.rpartition("/")[2])
