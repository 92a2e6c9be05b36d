"""The data lake, laid out as ``<zone>/<domain>/<dataset>/`` with each dataset version partitioned by date.

The raw zone stores unmodified deliveries, the processed zone stores cleaned copies, and the curated
zone stores analysis-ready tables.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.functions.times import utc_date
from statmart.operators.deliveries import new_rows
from statmart.sources.partitions import PartitionedTable, read_stored_schema

ZONES = ("raw", "processed", "curated")
DOMAINS = ("migration", "demographics", "economic", "geographic")
DATE = "snapshot_date"


@dataclass(frozen=True)
class Lake:
    """A data lake stored under a single root folder."""

    spark: SparkSession
    root: str

    def path(self, zone: str, domain: str, dataset: str) -> str:
        """Return a dataset's path, validating each component to prevent path traversal."""
        if (
            zone not in ZONES
            or domain not in DOMAINS
            or not re.fullmatch(r"[A-Za-z0-9][\w-]*", dataset)
        ):
            raise ValueError(f"Not a lake dataset: {zone}/{domain}/{dataset}")
        return f"{self.root}/{zone}/{domain}/{dataset}"

    def dataset(
        self, zone: str, domain: str, dataset: str, schema: StructType | None = None
    ) -> PartitionedTable:
        """Open a date-partitioned dataset. If ``schema`` is omitted, the dataset must already exist."""
        path = self.path(zone, domain, dataset)
        return PartitionedTable(
            self.spark, path, schema or read_stored_schema(self.spark, path), DATE
        )

    def copy(
        self, df: DataFrame, domain: str, dataset: str, snapshot_date: date
    ) -> PartitionedTable:
        """Write a DataFrame to the raw zone, overwriting the partition for ``snapshot_date``."""
        dated_df = df.withColumn(DATE, F.lit(snapshot_date))
        raw = self.dataset("raw", domain, dataset, dated_df.schema)
        raw.replace_partitions(dated_df, including=[snapshot_date])
        return raw

    def land(
        self, deliveries_df: DataFrame | None, domain: str, dataset: str
    ) -> PartitionedTable | None:
        """Ingest deliveries, identified by ``fetched_at``, into the raw zone, partitioned by UTC date.

        Each partition keeps only its latest delivery, whether incoming or already stored. A delivery may
        arrive in several batches, which are merged on ``line_no``; only new rows are written. A missing
        input (``None``) is skipped.
        """
        if deliveries_df is None:
            return None
        dated_df = deliveries_df.withColumn(DATE, utc_date("fetched_at"))
        raw = self.dataset("raw", domain, dataset, dated_df.schema)
        # Only one row per date is collected. Each stored partition is labelled with its delivery's fetch time.
        fetched_micros = F.unix_micros("fetched_at")
        stored_times = raw.labels()
        incoming_times = {
            str(day): ts
            for day, ts in dated_df.groupBy(DATE).agg(F.max(fetched_micros)).collect()
        }
        if latest := {
            day: ts
            for day, ts in incoming_times.items()
            if ts >= stored_times.get(day, ts)
        }:
            append_dates = {
                day for day, ts in latest.items() if ts == stored_times.get(day)
            }
            latest_df = dated_df.filter(fetched_micros.isin(list(latest.values())))
            raw.append(
                new_rows(raw.read(append_dates), latest_df),
                latest.keys() - append_dates,
                labels=latest,
            )
        return raw

    def process(
        self,
        raw: PartitionedTable,
        clean: Callable[[DataFrame], DataFrame],
        dates: Sequence[date] | None = None,
    ) -> PartitionedTable:
        """Clean the raw partitions for ``dates`` (default: all) and overwrite them in the processed zone."""
        raw_df = (
            raw.read()
            if dates is None
            else raw.read().filter(F.col(DATE).isin(list(dates)))
        )
        cleaned_df = clean(raw_df)
        processed = self.dataset(
            "processed", *raw.path.split("/")[-2:], cleaned_df.schema
        )
        processed.replace_partitions(
            cleaned_df, including=raw.partitions() if dates is None else dates
        )
        return processed
