"""Streaming queries that process all available files in a feed and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from statmart.operators.cleaning import MIGRATION_COLUMNS
from statmart.plans.serving import WarehouseAnswers
from statmart.queries.inputs import new_lake, new_warehouse
from statmart.scratch import new_scratch_folder
from statmart.sources.feeds import Feeds
from statmart.streaming.fetch_health import FetchHealth
from statmart.streaming.migration import MigrationStream
from statmart.streaming.snapshots import refresh_on_arrival


def stream_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed snapshots into the data lake and return the latest published snapshot."""
    latest_snapshot = refresh_on_arrival(
        Feeds(spark, data_dir).stream("snapshot_rows"), new_lake(spark)
    )
    return latest_snapshot.select("line_no", "fetched_at", *MIGRATION_COLUMNS)


def stream_migration_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the migration feed into the country dimension and the yearly rollup, and return the rollup."""
    feeds = Feeds(spark, data_dir)
    warehouse = new_warehouse(spark)
    MigrationStream(warehouse, feeds.lookup()).run(feeds.stream("migration_feed"))
    rollup = WarehouseAnswers(warehouse).yearly()
    return rollup.select(
        "country_name", "year", "region", "continent", "fact_rows", "total_arrivals"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of landed responses into monthly fetch and failure counts per source."""
    health = FetchHealth(spark, new_scratch_folder(spark, "fetch-health"))
    return health.run(Feeds(spark, data_dir).stream("feed_payloads"))
