"""A log that assembles deliveries from partial batches, and a dataset backed up before each overwrite."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from statmart.functions.times import to_epoch_micros, format_file_timestamp
from statmart.operators.deliveries import new_rows
from statmart.session import create_local_df
from statmart.sources.partitions import PartitionedTable, read_stored_schema

RETENTION = timedelta(days=90)
_DELIVERY_COLUMN = "fetched_micros"


class DeliveryLog:
    """All rows received so far, partitioned by delivery. Each row is written once, when its batch arrives.

    A delivery's ID is its ``fetched_at`` in epoch microseconds. ``schema`` describes the rows and must
    include ``fetched_at`` and ``line_no``; omit it to use the stored schema of an existing log.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        id_field = StructField(_DELIVERY_COLUMN, LongType())
        table_schema = (
            read_stored_schema(spark, path)
            if schema is None
            else StructType([*schema.fields, id_field])
        )
        self.table = PartitionedTable(spark, path, table_schema, _DELIVERY_COLUMN)

    def add(self, batch_df: DataFrame) -> None:
        """Idempotently append rows from any deliveries, in any order. Only new rows are written.

        Deliveries at or before the discard watermark are treated as expired and skipped.
        """
        df, watermark = (
            batch_df.withColumn(_DELIVERY_COLUMN, F.unix_micros("fetched_at")),
            self.table.mark(),
        )
        if watermark is not None:
            df = df.filter(F.col(_DELIVERY_COLUMN) > watermark)
        if self.names():
            incoming_ids = [
                delivery_id
                for (delivery_id,) in df.select(_DELIVERY_COLUMN).distinct().collect()
            ]
            df = new_rows(self.table.read(incoming_ids), df)
        self.table.append(df, mark=watermark)

    def discard(self, through: int) -> None:
        """Permanently drop deliveries up to and including ``through``. Their folders are then safe to delete."""
        self.table.drop(
            (delivery_id for delivery_id in self.names() if delivery_id <= through),
            mark=through,
        )

    def names(self, first: int | None = None) -> list[int]:
        """Return the delivery IDs in ascending order, optionally starting at ``first``."""
        return sorted(
            micros
            for micros in map(int, self.table.partitions())
            if first is None or micros >= first
        )

    def last_changes(self) -> dict[int, int]:
        """Map each delivery ID to the number of the last commit that added rows to it."""
        return {
            int(delivery_id): commit_no
            for delivery_id, commit_no in self.table.written_in().items()
        }

    def folders(self, delivery_ids: list[int]) -> list[str]:
        """Return the data folders of the given deliveries."""
        partitions = self.table.partitions()
        return [
            folder
            for delivery_id in delivery_ids
            for folder in partitions[str(delivery_id)]
        ]

    def read(self, first: int | None = None, before: int | None = None) -> DataFrame:
        """Read all deliveries, or those with IDs in ``[first, before)``. Other partitions are pruned."""
        delivery_ids = [
            delivery_id
            for delivery_id in self.names(first)
            if before is None or delivery_id < before
        ]
        return self.table.read(delivery_ids).drop(_DELIVERY_COLUMN)

    def sequence(self, first: int | None = None) -> DataFrame:
        """Return each delivery's ``position``, ``fetched_at`` and ``version_ts`` (the next fetch time, or null)."""
        delivery_ids = self.names(first)
        rows = [
            (position, *pair)
            for position, pair in enumerate(
                zip_longest(delivery_ids, delivery_ids[1:]), 1
            )
        ]
        return create_local_df(
            self.table.spark, rows, "position bigint, own bigint, next bigint"
        ).selectExpr(
            "position",
            "timestamp_micros(own) AS fetched_at",
            "timestamp_micros(next) AS version_ts",
        )


@dataclass(frozen=True)
class LatestDelivery:
    """A view of a log's latest delivery. It reads the log's files directly, so no data is copied."""

    log: DeliveryLog

    def read(self) -> DataFrame:
        """Read all rows received so far for the latest delivery."""
        return self.log.read(first=max(self.log.names(), default=None))

    def folders(self) -> list[str]:
        """Return the latest delivery's data folders, which change only when its rows change."""
        return self.log.folders(self.log.names()[-1:])


class ArchivedDataset:
    """A dataset's ``current`` delivery, plus a ``history`` that retains the superseded ones.

    Deliveries are added to the history on arrival, so they are backed up before they can be replaced. Each
    backup is timestamped by the next delivery in ``fetched_at`` order, regardless of arrival order. It expires
    once that timestamp is more than ``retention`` before ``now``, which defaults to the latest fetch time.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ):
        self.history = DeliveryLog(spark, f"{root}/history", schema)
        self.current = LatestDelivery(self.history)

    def replace(self, batch_df: DataFrame) -> None:
        """Add full or partial deliveries. The latest becomes current in the same atomic commit."""
        self.history.add(batch_df)

    def kept_names(
        self, now: datetime | None = None, retention: timedelta = RETENTION
    ) -> list[int]:
        """Return the IDs of the unexpired backups and the current delivery."""
        ids = self.history.names()
        now_micros = to_epoch_micros(now) if now else max(ids, default=0)
        cutoff = now_micros - retention // timedelta(microseconds=1)
        return [
            delivery_id
            for delivery_id, next_id in zip_longest(ids, ids[1:])
            if next_id is None or next_id >= cutoff
        ]

    def expired_names(
        self, now: datetime | None = None, retention: timedelta = RETENTION
    ) -> list[int]:
        """Return the IDs of expired deliveries that have not been discarded yet."""
        return self.history.names()[: -len(self.kept_names(now, retention))]

    def retained(
        self, now: datetime | None = None, retention: timedelta = RETENTION
    ) -> DataFrame:
        """Read the unexpired backups, adding ``version_ts`` and ``version_label``."""
        retained_ids = self.kept_names(now, retention)
        df = self.history.read(
            min(retained_ids, default=None), before=max(retained_ids, default=None)
        )
        # Safe to broadcast: there is only one row per delivery.
        joined_df = df.join(F.broadcast(self.history.sequence()), "fetched_at")
        return joined_df.select(
            *df.columns,
            "version_ts",
            format_file_timestamp("version_ts").alias("version_label"),
        )

    def expired(
        self, now: datetime | None = None, retention: timedelta = RETENTION
    ) -> list[str]:
        """Return the folders of expired deliveries, which are safe to delete once discarded from the history."""
        return self.history.folders(self.expired_names(now, retention))
