"""Publish the latest full snapshot, even when its files and older deliveries arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.times import utc_date
from statmart.operators.deliveries import latest_delivery_timestamp
from statmart.sources.lake import DATE, Lake
from statmart.sources.tables import VersionedTable
from statmart.streaming.draining import run_available_now


def refresh_on_arrival(
    stream_df: DataFrame,
    lake: Lake,
    domain: str = "migration",
    dataset: str = "deliveries",
) -> DataFrame:
    """Append new rows to the raw zone, publish the latest delivery to the curated zone and return it.

    Spark's file sink commits each batch exactly once. The delivery is selected from the lake after the
    stream stops, so it includes all of its files received so far, regardless of how they were batched.
    """
    dated_df = stream_df.withColumn(DATE, utc_date("fetched_at"))
    raw_path = lake.path("raw", domain, dataset)
    writer = (
        dated_df.writeStream.format("parquet")
        .partitionBy(DATE)
        .option("path", raw_path)
    )
    run_available_now(writer, f"{lake.root}/checkpoints/{domain}/{dataset}")

    curated_table = VersionedTable(
        lake.spark, lake.path("curated", domain, dataset), stream_df.schema
    )
    _publish_latest_delivery(
        lake.spark.read.schema(dated_df.schema).parquet(raw_path), curated_table
    )
    return curated_table.read()


def _publish_latest_delivery(raw_df: DataFrame, curated_table: VersionedTable) -> None:
    latest_micros = latest_delivery_timestamp(
        _prune_earlier_partitions(raw_df, curated_table.mark())
    )
    if latest_micros is None:
        return
    latest_df = _prune_earlier_partitions(raw_df, latest_micros).filter(
        f"fetched_at = timestamp_micros({latest_micros})"
    )
    # The raw zone is append-only, so a delivery with the same row count as before hasn't changed.
    if (
        latest_micros != curated_table.mark()
        or latest_df.count() != curated_table.read().count()
    ):
        curated_table.replace(latest_df, mark=latest_micros)


def _prune_earlier_partitions(df: DataFrame, delivery_micros: int | None) -> DataFrame:
    """Filter out the partitions before the delivery's UTC date, if a timestamp is given."""
    return (
        df
        if delivery_micros is None
        else df.filter(F.col(DATE) >= utc_date(f"timestamp_micros({delivery_micros})"))
    )
