"""Parquet tables with partition-level updates. Writes add new files and never modify existing ones.

Each write creates a new version directory, with one subdirectory for every partition that it has rows for.
A manifest then lists the directories that make up each partition. Readers scan only those, so a failed write
has no effect and read cost does not grow with the table's history. Concurrent writers are not supported.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.errors import MissingInputError
from statmart.scratch import stage, temporary_stages
from statmart.session import create_local_df
from statmart.sources.folders import children, exists
from statmart.sources.manifest import Manifest
from statmart.sources.tables import (
    VERSION_COLUMN,
    select_schema_columns,
    create_sorted_writer,
)

BUCKET_KEYS = 1 << 20
# A bucket spread over at least this many directories is compacted on the table's next insert or upsert.
_MOST_PIECES = 16


@dataclass(frozen=True)
class _TableVersion:
    """Manifest contents. ``pieces`` maps each partition value to the version numbers that hold its rows."""

    number: int = 0
    mark: int | None = None
    pieces: dict[str, list[int]] = field(default_factory=dict)
    labels: dict[str, object] = field(default_factory=dict)
    schema: dict | None = None


@dataclass(frozen=True)
class PartitionedTable:
    """A table with per-partition append, overwrite and drop. Partitions are identified by string value."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    sort_by: Sequence[str] = ()

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Later writes don't affect the returned DataFrame."""
        return select_schema_columns(self._scan(partition_values), self.schema)

    def current(self) -> str | None:
        """Return the directory of the last committed write, or None if there is none."""
        return self._folder(number) if (number := self._version().number) else None

    def mark(self) -> int | None:
        """Return the progress marker committed atomically with the last write."""
        return self._version().mark

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value to its data directories, oldest first."""
        return {
            value: [
                f"{self._folder(number)}/{self.partition}={value}"
                for number in versions
            ]
            for value, versions in self._version().pieces.items()
        }

    def written_in(self) -> dict[str, int]:
        """Map each partition value to the version number that last modified it."""
        return {
            value: versions[-1] for value, versions in self._version().pieces.items()
        }

    def labels(self) -> dict[str, object]:
        """Return the partition labels passed to `append`. Overwriting or dropping a partition clears its label."""
        return self._version().labels

    def append(
        self,
        rows: DataFrame,
        overwrite_partitions: Iterable[object] = (),
        mark: int | None = None,
        labels: Mapping[str, object] | None = None,
    ) -> None:
        """Append the rows, and drop the existing data of ``overwrite_partitions`` in the same commit.

        The rows are not shuffled by partition, so a very large partition is still written by many tasks.
        """
        self._commit(*self._write(rows), overwrite_partitions, mark, labels or {})

    def replace_partitions(
        self, rows: DataFrame, including: Iterable[object] = (), mark: int | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` or listed in ``including``."""
        number, written = self._write(rows)
        self._commit(number, written, [*written, *including], mark, {})

    def replace(self, rows: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        self.append(rows, self.partitions(), mark)
        return self.read()

    def drop(self, partition_values: Iterable[object], mark: int | None = None) -> None:
        """Drop partitions from the manifest. Their directories are then listed by `superseded`."""
        self._commit(self._version().number, [], partition_values, mark, {})

    def superseded(self) -> list[str]:
        """List the unreferenced partition directories, and older version directories with no partitions."""
        active = {path for paths in self.partitions().values() for path in paths}
        current = self.current()
        names = (
            name
            for name in children(self.spark, self.path)
            if name.startswith(f"{VERSION_COLUMN}=")
        )
        stale_dirs = []
        for version_dir in (f"{self.path}/{name}" for name in names):
            if current and version_dir <= current:
                subdirs = [
                    f"{version_dir}/{self.partition}={value}"
                    for value in self._values_in(version_dir)
                ]
                stale_dirs += [
                    path
                    for path in subdirs or [version_dir]
                    if path not in {current, *active}
                ]
        return stale_dirs

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return select_schema_columns(rows, self.schema)

    def _scan(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        partitions = self.partitions()
        selected = (
            partitions.keys()
            if partition_values is None
            else partitions.keys() & map(str, partition_values)
        )
        if not selected:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(path for value in sorted(selected) for path in partitions[value])
        )

    def _write(self, rows: DataFrame) -> tuple[int, list[str]]:
        """Write a new version, numbered after any failed writes. Return its number and partition values."""
        candidates = count(self._version().number + 1)
        number = next(
            number
            for number in candidates
            if not exists(self.spark, self._folder(number))
        )
        create_sorted_writer(
            self._laid_out(rows), [self.partition], self.sort_by
        ).parquet(self._folder(number))
        return number, self._values_in(self._folder(number))

    def _commit(
        self,
        number: int,
        written: list[str],
        to_drop: Iterable[object],
        mark: int | None,
        labels: Mapping,
    ) -> None:
        previous = self._version()
        dropped = set(map(str, to_drop))
        partition_versions = {
            value: versions
            for value, versions in previous.pieces.items()
            if value not in dropped
        }
        retained_labels = {
            value: label
            for value, label in previous.labels.items()
            if value in partition_versions
        }
        partition_versions |= {
            value: [*partition_versions.get(value, []), number] for value in written
        }
        version = _TableVersion(
            number,
            mark,
            partition_versions,
            retained_labels | dict(labels),
            self.schema.jsonValue(),
        )
        _get_manifest(self.spark, self.path).write(asdict(version))

    def _values_in(self, version_dir: str) -> list[str]:
        prefix = f"{self.partition}="
        names = children(self.spark, version_dir)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _version(self) -> _TableVersion:
        return _TableVersion(**_get_manifest(self.spark, self.path).read())

    def _folder(self, number: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={number:010d}"


@dataclass(frozen=True, kw_only=True)
class BucketedTable(PartitionedTable):
    """A table range-partitioned on a unique integer ``key``, with ``bucket_keys`` consecutive keys per bucket.

    The number of buckets grows with the table, so the cost of updating a row is independent of table size.
    """

    key: str
    partition: str = "bucket"
    bucket_keys: int = BUCKET_KEYS

    def insert(self, rows: DataFrame, mark: int | None = None) -> None:
        """Insert rows. Their keys must not already exist in the table."""
        self._merge(rows, set(), mark)

    def upsert(self, rows: DataFrame, mark: int | None = None) -> None:
        """Upsert rows by key. Only buckets that contain a matching key or need compaction are rewritten."""
        if not self.partitions():
            self.insert(rows, mark)
            return
        with temporary_stages(self.spark):
            updates_df = stage(rows, "changed-rows")
            # Only one row per matched bucket is collected to the driver.
            matched_df = (
                self._scan()
                .join(updates_df, self.key, "left_semi")
                .select(self.partition)
                .distinct()
            )
            self._merge(
                updates_df, {str(bucket) for (bucket,) in matched_df.collect()}, mark
            )

    def _merge(self, rows: DataFrame, matched: set[str], mark: int | None) -> None:
        to_compact = {
            bucket
            for bucket, paths in self.partitions().items()
            if len(paths) >= _MOST_PIECES
        }
        if matched or to_compact:
            unchanged_df = (
                self.read(matched)
                .join(rows, self.key, "left_anti")
                .unionByName(self.read(to_compact - matched))
            )
            rows = unchanged_df.unionByName(rows).repartition(F.expr(self._bucket))
        self.append(rows, matched | to_compact, mark)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return (
            super()
            ._laid_out(rows)
            .selectExpr("*", f"{self._bucket} AS {self.partition}")
        )

    @property
    def _bucket(self) -> str:
        return f"{self.key} DIV {self.bucket_keys}"


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema that the table was last written with."""
    if not (version := _get_manifest(spark, path).read()):
        raise MissingInputError(f"Nothing has been stored in {path}")
    return StructType.fromJson(version["schema"])


def _get_manifest(spark: SparkSession, path: str) -> Manifest:
    return Manifest(spark, f"{path}/_manifest")
