"""Input readers and scratch store factories shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.operators.cleaning import series_points
from statmart.plans.load import WarehouseLoad
from statmart.scratch import new_scratch_store
from statmart.sources.feeds import Feeds, read_feed
from statmart.sources.lake import Lake
from statmart.sources.warehouse import Warehouse


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the annual arrivals feed."""
    return series_points(read_feed(spark, data_dir, "annual_arrivals"))


def read_source_payloads(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the stored response payloads for the given source."""
    return read_feed(spark, data_dir, "feed_payloads").filter(F.col("source") == source)


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a new scratch directory."""
    return Lake(spark, new_scratch_store(spark, "lake"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_store(spark, "warehouse"))


def new_load(spark: SparkSession, data_dir: str) -> WarehouseLoad:
    """Configure a load of the feeds in `data_dir` into a new warehouse. The load raises if a job fails."""
    return WarehouseLoad(new_warehouse(spark), Feeds(spark, data_dir), keep_going=False)


def load_migration(spark: SparkSession, data_dir: str) -> WarehouseLoad:
    """Load the country dimension and migration facts into a new warehouse and return the loader."""
    loader = new_load(spark, data_dir)
    loader.migration()
    return loader
