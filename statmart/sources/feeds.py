"""Schemas, locations and readers for the input feeds."""

from collections.abc import Mapping
from contextvars import copy_context
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from statmart.errors import InputError, MissingInputError
from statmart.operators.seeds import default_lookup
from statmart.operators.shaping import (
    conform_to_schema,
    header_name,
    normalize_headers,
    require_columns,
)
from statmart.session import parse_schema
from statmart.sources.csv_files import scan_csv
from statmart.sources.files import read_csv, scan_documents, with_file_order
from statmart.sources.folders import exists


@dataclass(frozen=True)
class FeedSchema:
    """A feed's schema, its optional columns, and the header aliases used by publishers.

    If ``documents`` is set, each JSON file is read as one row; otherwise JSON input is read as JSON Lines.
    """

    schema: str
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    documents: bool = False


# Values stay strings, as published. line_no is unique and gives file order, the tiebreaker for duplicate keys.
FEED_SCHEMAS = {
    "migration_feed": FeedSchema(
        "line_no bigint, country string, year string, estimate string, visa string, citizenship string",
        optional=("visa", "citizenship"),
    ),
    "annual_arrivals": FeedSchema(
        "line_no bigint, country string, year string, estimate string"
    ),
    "snapshot_rows": FeedSchema(
        "line_no bigint, fetched_at timestamp, landed_at timestamp,"
        " country string, year string, estimate string",
        optional=("landed_at",),
    ),
    "age_sex_feed": FeedSchema(
        "direction string, age string, sex string, year string, estimate string"
    ),
    "gdp_feed": FeedSchema(
        "line_no bigint, entity string, year string, gdp string, population string",
        optional=("population",),
        aliases={"gdp (output, multiple price benchmarks)": "gdp"},
    ),
    "visa_feed": FeedSchema(
        "line_no bigint, visa string, country string, visa_sum string",
        aliases={"sum": "visa_sum"},
    ),
    "tree_nodes": FeedSchema(
        "line_no bigint, tree_id bigint, name string, parent string, value string"
    ),
    "map_documents": FeedSchema("document_id bigint, body string", documents=True),
    "feed_payloads": FeedSchema(
        "payload_id bigint, run_id bigint, source string, fetched_at timestamp, body string"
    ),
    "feed_sources": FeedSchema(
        "source string, enabled boolean, url string, output_file string, input_format string,"
        " output_format string, headers array<string>",
        optional=("headers",),
    ),
    "load_runs": FeedSchema(
        "log_id bigint, job_name string, source_file string, target_table string, records_processed bigint,"
        " records_inserted bigint, records_updated bigint, records_failed bigint, status string,"
        " error_message string, started_at timestamp, completed_at timestamp"
    ),
    "country_lookup": FeedSchema(
        "country string, region string, continent string, gdp_name string",
        optional=("gdp_name",),
    ),
}

_EXTENSIONS = ("parquet", "csv", "json", "geojson")


class Feeds:
    """A set of input feeds, each a file or folder named ``<feed>.parquet``, ``.csv`` or ``.json``.

    A keyword argument named after a feed overrides its source with a path, a DataFrame, or ``None`` to mark it
    as missing. Disable ``multiline_csv`` if no field contains a line break, to avoid a shuffle on CSV reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        multiline_csv: bool = True,
        **inputs: str | DataFrame | None,
    ):
        unknown_feeds = sorted(inputs.keys() - FEED_SCHEMAS.keys())
        if unknown_feeds:
            raise ValueError(f"Unknown feeds: {', '.join(unknown_feeds)}")
        self.spark = spark
        self._folder = folder
        self._multiline_csv = multiline_csv
        self._inputs = inputs
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in FEED_SCHEMAS}
        # Data staged while opening a feed must live as long as this object, not just the first job to read it.
        self._owner = copy_context()

    def only(self, *names: str) -> "Feeds":
        """Return a copy restricted to the given feeds, with all others treated as missing."""
        sources = {name: self._locate(name) for name in names}
        return Feeds(self.spark, multiline_csv=self._multiline_csv, **sources)

    def has(self, name: str) -> bool:
        """Return whether the feed is available."""
        return self._locate(name) is not None

    def file_name(self, name: str) -> str:
        """Return the source name for fact and log rows: the file name, or the feed name if it has no path."""
        source = self._locate(name)
        return (
            source.rstrip("/").rpartition("/")[2] if isinstance(source, str) else name
        )

    def raw(self, name: str) -> DataFrame:
        """Read the feed with its original headers. A missing ``line_no`` is generated once, on first read."""
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._owner.copy().run(
                    self._open, self._require(name), FEED_SCHEMAS[name]
                )
            return self._opened[name]

    def read(self, name: str) -> DataFrame:
        """Read the feed with its declared schema, matching columns by trimmed, lowercased header."""
        feed_schema = FEED_SCHEMAS[name]
        schema = parse_schema(feed_schema.schema)
        df = normalize_headers(self.raw(name), feed_schema.aliases)
        if "tree_id" in schema.names and "tree_id" not in df.columns:
            # CSV sources contain one tree per file.
            df = df.withColumnRenamed("file_id", "tree_id")
        require_columns(
            df,
            (column for column in schema.names if column not in feed_schema.optional),
        )
        return df if df.schema == schema else conform_to_schema(df, schema)

    def lookup(self) -> DataFrame:
        """Return the country lookup feed, falling back to the built-in lookup."""
        return (
            self.read("country_lookup")
            if self.has("country_lookup")
            else default_lookup(self.spark)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the feed's Parquet files in arrival order, using the declared schema."""
        source = self._require(name)
        if not isinstance(source, str) or _get_extension(source) in (
            "csv",
            "json",
            "geojson",
        ):
            raise InputError(
                f"The feed {name} must be landed as Parquet files to be streamed"
            )
        reader = self.spark.readStream.schema(FEED_SCHEMAS[name].schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source path must be a directory or a glob. Using a glob also supports single files.
        parent, separator, basename = source.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{basename}}}")

    def _require(self, name: str) -> str | DataFrame:
        source = self._locate(name)
        if source is None:
            raise MissingInputError(f"The feed {name} has not been delivered")
        return source

    def _locate(self, name: str) -> str | DataFrame | None:
        if name in self._inputs:
            override = self._inputs[name]
            return (
                None
                if isinstance(override, str) and not exists(self.spark, override)
                else override
            )
        paths = (
            [f"{self._folder}/{name}.{extension}" for extension in _EXTENSIONS]
            if self._folder
            else []
        )
        return next((path for path in paths if exists(self.spark, path)), None)

    def _open(self, source: str | DataFrame, feed_schema: FeedSchema) -> DataFrame:
        if not isinstance(source, str):
            return source
        df = self._scan(source, feed_schema)
        missing_cols = set(parse_schema(feed_schema.schema).names) - set(
            map(header_name, df.columns)
        )
        return with_file_order(df) if "line_no" in missing_cols else df

    def _scan(self, path: str, feed_schema: FeedSchema) -> DataFrame:
        if _get_extension(path) == "csv" and self._multiline_csv:
            return scan_csv(self.spark, path)
        if _get_extension(path) == "csv":
            return read_csv(self.spark, path, multiline=False)
        if _get_extension(path) not in ("json", "geojson"):
            return self.spark.read.parquet(path)
        if feed_schema.documents:
            return scan_documents(self.spark, path)
        return self.spark.read.json(path, primitivesAsString=True, mode="FAILFAST")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single feed from a folder; see `Feeds.read`."""
    return Feeds(spark, folder).read(name)


def _get_extension(path: str) -> str:
    return path.rstrip("/").rpartition(".")[2].lower()
