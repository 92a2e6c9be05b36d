"""Queries that parse, normalize and write fetched responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.operators import documents, envelopes, responses
from statmart.operators.cleaning import MIGRATION_COLUMNS
from statmart.operators.csv_payloads import (
    check_headers,
    csv_cells,
    csv_records,
    first_blocks,
    parse_csv,
)
from statmart.operators.maps import geojson_features, with_point_count
from statmart.plans.ingest import Ingest
from statmart.queries.inputs import read_source_payloads
from statmart.scratch import new_scratch_folder
from statmart.sources.csv_bundles import CsvBundles
from statmart.sources.feeds import read_feed
from statmart.sources.files import read_csv, read_json, write_csv, write_json


def ingest_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on all landed responses and return the status and record count of each."""
    ingest = Ingest(spark, new_scratch_folder(spark, "datasets"))
    return ingest.run(*_read_payloads_and_sources(spark, data_dir)).drop("fetched_at")


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that pass and fail ingest validation in each fetch run."""
    return responses.run_summary(
        responses.validate_responses(*_read_payloads_and_sources(spark, data_dir))
    )


def current_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the response selected as each source's current dataset."""
    ingest = Ingest(spark, new_scratch_folder(spark, "datasets"))
    ingest.run(*_read_payloads_and_sources(spark, data_dir))
    return ingest.datasets()


def save_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV responses using each source's configured columns and read back every cell."""
    bundles = CsvBundles(spark, new_scratch_folder(spark, "feed-csv"))
    bundles.save(responses.csv_outputs(*_read_payloads_and_sources(spark, data_dir)))
    return csv_cells(bundles.read())


def scan_csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV response using its own header and return one row per cell."""
    payloads_df = responses.filter_by_input_format(
        *_read_payloads_and_sources(spark, data_dir), "csv"
    )
    return csv_cells(csv_records(documents.distinct_blocks(parse_csv(payloads_df))))


def validate_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed migration file has records and a valid header, and report failure reasons."""
    first_blocks_df = first_blocks(
        parse_csv(read_source_payloads(spark, data_dir, "migration"))
    )
    validated_df = check_headers(first_blocks_df, MIGRATION_COLUMNS)
    return responses.distinct_payloads(
        validated_df.select("payload_id", "status", "missing_column")
    )


def parse_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON response's top-level type and member count, with the raw text if parsing fails."""
    metadata_df = documents.describe_documents(
        documents.validate_documents(_read_json_responses(spark, data_dir))
    )
    return responses.distinct_payloads(
        metadata_df.select("payload_id", "kind", "member_count", "raw_text")
    )


def unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from JSON responses with the default transform. JSON outputs are not unwrapped."""
    validated_df = documents.validate_documents(_read_json_responses(spark, data_dir))
    blocks_df = documents.record_blocks(
        documents.find_records(validated_df, unwrap="output_format != 'json'")
    )
    return documents.extract_typed_records(documents.distinct_blocks(blocks_df))


def normalize_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize age and sex responses to rows of age group, male, female and total."""
    return _reshape_source(spark, data_dir, "age_sex")


def normalize_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP responses as uniform rows of country, year, output and population."""
    return _reshape_source(spark, data_dir, "gdp")


def normalize_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize national indicator responses to rows of indicator, value and year."""
    return _reshape_source(spark, data_dir, "indicators")


def normalize_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flow responses to rows of year, arrivals, departures and net migration."""
    return _reshape_source(spark, data_dir, "flows")


def normalize_radar_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize radar responses to rows of category and value."""
    return _reshape_source(spark, data_dir, "radar")


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested category responses to rows of category, subcategory and value."""
    return _reshape_source(spark, data_dir, "treemap").drop("record_no")


def ingest_geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from the map documents, write them as JSON and read them back with point counts."""
    features_df = geojson_features(read_feed(spark, data_dir, "map_documents"))
    output_path = write_json(features_df, new_scratch_folder(spark, "features"))
    return with_point_count(read_json(spark, output_path, features_df.schema))


def export_migration_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the migration feed through CSV. Lossless except that empty strings become null."""
    feed_df = read_feed(spark, data_dir, "migration_feed")
    headers = ["line_no", *MIGRATION_COLUMNS]
    output_path = write_csv(
        feed_df, new_scratch_folder(spark, "export"), headers, allow_empty=True
    )
    return read_csv(spark, output_path).withColumn(
        "line_no", F.col("line_no").cast("bigint")
    )


def _read_payloads_and_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "feed_payloads"), read_feed(
        spark, data_dir, "feed_sources"
    )


def _read_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.filter_by_input_format(
        *_read_payloads_and_sources(spark, data_dir), "json"
    )


def _reshape_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    validated_df = documents.validate_documents(
        read_source_payloads(spark, data_dir, source)
    )
    blocks_df = envelopes.envelope_blocks(validated_df, envelopes.TRANSFORMS[source])
    return envelopes.reshape(
        documents.distinct_blocks(blocks_df), envelopes.TRANSFORMS[source]
    )
