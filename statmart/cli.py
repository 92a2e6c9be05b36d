"""The command line: ``python -m statmart <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from statmart.domain import VISA_AXES
from statmart.errors import InputError
from statmart.operators.responses import run_summary
from statmart.operators.shaping import require_rows
from statmart.plans.charts import DATASETS, Charts
from statmart.plans.dashboard import REPORT_KEYS, Dashboard
from statmart.plans.ingest import Ingest
from statmart.plans.load import WarehouseLoad, region_lookup
from statmart.plans.quality import check_feeds
from statmart.plans.retention import Retention
from statmart.plans.serving import WarehouseAnswers
from statmart.plans.snapshots import refresh_lake, refresh_warehouse
from statmart.queries.catalog import all_queries
from statmart.scratch import temporary_stages
from statmart.session import create_local_df, start_session
from statmart.sources.archive import RETENTION
from statmart.sources.feeds import FEED_SCHEMAS, Feeds
from statmart.sources.files import scan_responses, write_csv, write_json
from statmart.sources.lake import Lake
from statmart.sources.tables import VersionedFolder
from statmart.sources.warehouse import Warehouse
from statmart.streaming.fetch_health import FetchHealth
from statmart.streaming.migration import MigrationStream
from statmart.streaming.snapshots import refresh_on_arrival

Arguments = argparse.Namespace

QUERIES = {
    "countries": WarehouseAnswers.countries,
    "migration": WarehouseAnswers.migration,
    "country-series": WarehouseAnswers.country_series,
    "year-ranking": WarehouseAnswers.year_ranking,
    "yearly-totals": WarehouseAnswers.yearly_totals,
    "top-countries": WarehouseAnswers.top_countries,
    "regions": WarehouseAnswers.regions,
    "demographics": WarehouseAnswers.demographics,
    "gdp": WarehouseAnswers.gdp,
    "exports": WarehouseAnswers.exports,
    "recent-runs": WarehouseAnswers.recent_runs,
    "job-health": WarehouseAnswers.job_health,
    "seeds": WarehouseAnswers.seeds,
    "table-counts": WarehouseAnswers.table_counts,
    "integrity": WarehouseAnswers.integrity,
}


class CommandError(Exception):
    """A command could not do all that it was asked to."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = start_session()
    try:
        with temporary_stages(spark):
            _output_result(arguments.run(spark, arguments), arguments)
    except (CommandError, InputError, PySparkException) as error:
        print(f"statmart: {error}", file=sys.stderr)
        return 1
    return 0


def init(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create the warehouse's tables, or reset them."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.initialize(_build_feeds(spark, arguments).lookup())
    return WarehouseAnswers(warehouse).table_counts()


def ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Turn landed responses into each source's current dataset."""
    feeds = _build_feeds(spark, arguments)
    job = Ingest(spark, arguments.datasets)
    payloads = (
        scan_responses(spark, arguments.landing)
        if arguments.landing
        else feeds.read("feed_payloads")
    )
    statuses = job.run(payloads, feeds.read("feed_sources"), arguments.sources or None)
    return run_summary(statuses).orderBy("run_id", ascending=False)


def load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the warehouse from the feeds; failed jobs are logged and give exit status 1."""
    feeds = _build_feeds(spark, arguments)
    if feeds.has("migration_feed") and not arguments.allow_empty:
        require_rows(feeds.raw("migration_feed"), "The migration feed")
    job = WarehouseLoad(
        Warehouse(spark, arguments.warehouse), feeds, arguments.run_time
    )
    job.run(Lake(spark, arguments.lake) if arguments.lake else None)
    if arguments.gdp:
        job.gdp()
    if arguments.quarantine:
        job.quarantine()
    if job.failures:
        raise CommandError(
            "; ".join(f"{name} failed: {error}" for name, error in job.failures.items())
        )
    return WarehouseAnswers(job.warehouse).table_counts()


def check(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the constraint violations in the feeds, without loading them."""
    return check_feeds(_build_feeds(spark, arguments))


def snapshots(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Land, clean and archive the deliveries, and merge their changes into the curated rollup."""
    return refresh_lake(
        Lake(spark, arguments.lake),
        _build_feeds(spark, arguments).read("snapshot_rows"),
    )


def refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Land and back up the deliveries, and reload the warehouse from the newest."""
    feeds = _build_feeds(spark, arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    pieces = feeds.read("snapshot_rows")
    lookup = region_lookup(warehouse, feeds)
    return refresh_warehouse(Lake(spark, arguments.lake), warehouse, pieces, lookup)


def expire(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Discard the expired backups of the deliveries, and list the folders that housekeeping may remove."""
    folders = _build_retention(spark, arguments).expire()
    return create_local_df(spark, [(folder,) for folder in folders], "folder string")


def restore(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read the yearly rollup of every kept version of the deliveries, or one version's rollup or rows."""
    retention = _build_retention(spark, arguments)
    if arguments.fetched_at is not None:
        version = retention.restore(arguments.fetched_at)
        return version.rows if arguments.rows else version.rollup
    if arguments.rows:
        raise CommandError("--rows needs the time of a delivery")
    return retention.rollups()


def charts(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compute the data of all charts, and publish it in the lake's curated zone."""
    published = Charts(Lake(spark, arguments.lake))
    published.publish(
        _build_feeds(spark, arguments), arguments.visa_labels or VISA_AXES
    )
    return published.contents()


def chart(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read a published chart dataset, or one year's, country's or tree's part of it."""
    key = DATASETS[arguments.dataset].keys[0]
    return Charts(Lake(spark, arguments.lake)).read(
        arguments.dataset, **{key: arguments.key}
    )


def ask(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Answer a standard question from a loaded warehouse."""
    answer = QUERIES[arguments.question]
    given = {name: getattr(arguments, name) for name in ("year", "country", "limit")}
    options = {name: value for name, value in given.items() if value is not None}
    if unsupported := sorted(
        options.keys() - inspect.signature(answer).parameters.keys()
    ):
        raise CommandError(
            f"{arguments.question} takes no --{' or --'.join(unsupported)}"
        )
    return answer(WarehouseAnswers(_require_warehouse(spark, arguments)), **options)


def sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Answer a SELECT over the warehouse's tables and views."""
    parameters = {name: _parse_param_value(value) for name, value in arguments.param}
    try:
        return _require_warehouse(spark, arguments).sql(arguments.statement, parameters)
    except ParseException as error:
        raise CommandError(f"Expected one well-formed query:{error}") from error


def superseded(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the folders of replaced table versions, which housekeeping may remove."""
    folders = _require_warehouse(spark, arguments).superseded()
    return create_local_df(spark, [(folder,) for folder in folders], "folder string")


def dashboard(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compute and publish all insight reports."""
    feeds = _build_feeds(spark, arguments)
    published = Dashboard(spark, arguments.reports)
    published.refresh(feeds.read("annual_arrivals"), feeds.read("tree_nodes"))
    return published.contents()


def panel(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read a published report, or one key's panel of it."""
    published = Dashboard(spark, arguments.reports)
    if not published.is_published():
        raise CommandError(
            f"There are no reports in {arguments.reports}; run dashboard first"
        )
    return published.read(arguments.report, arguments.key).orderBy(
        "key", "section_no", "row_no"
    )


def stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Process the files that have landed since the last run, then stop."""
    feeds = _build_feeds(spark, arguments)
    batch = arguments.files_per_batch
    if arguments.job == "snapshots":
        return refresh_on_arrival(
            feeds.stream("snapshot_rows", batch), Lake(spark, arguments.store)
        )
    if arguments.job == "fetch-health":
        return FetchHealth(spark, arguments.store).run(
            feeds.stream("feed_payloads", batch)
        )
    warehouse = Warehouse(spark, arguments.store)
    MigrationStream(warehouse, region_lookup(warehouse, feeds)).run(
        feeds.stream("migration_feed", batch)
    )
    return WarehouseAnswers(warehouse).yearly_totals()


def query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made query straight on a folder of feeds."""
    run = all_queries()[arguments.name]
    if arguments.visa_labels is None:
        return run(spark, arguments.feeds)
    if "axes" not in inspect.signature(run).parameters:
        raise CommandError(f"{arguments.name} takes no --visa-labels")
    return run(spark, arguments.feeds, axes=arguments.visa_labels)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "statmart", description="Migration statistics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *folders: str, feeds: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if feeds:
            sub.add_argument(
                "--feeds", metavar="FOLDER", help="holds <feed>.parquet, .csv or .json"
            )
            sub.add_argument(
                "--feed",
                type=_feed_path,
                action="append",
                default=[],
                metavar="NAME=PATH",
            )
            sub.add_argument(
                "--ingested",
                metavar="FOLDER",
                help="lets a PATH name a source ingested there",
            )
            sub.add_argument(
                "--split-csv",
                action="store_true",
                help="no CSV cell holds a line break",
            )
        sub.add_argument(
            "--output",
            metavar="FOLDER",
            help="save the whole result instead of showing it",
        )
        sub.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default 50)",
        )
        return sub

    def with_visa_labels(sub: argparse.ArgumentParser) -> None:
        explained = f"the visa feed's own names for {', '.join(VISA_AXES)}"
        sub.add_argument(
            "--visa-labels", nargs=len(VISA_AXES), metavar="LABEL", help=explained
        )

    def with_retention(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--keep-days", type=int, default=RETENTION.days, help="default: %(default)s"
        )
        sub.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="ISO time; default: the newest delivery",
        )
        return sub

    command(init, "warehouse")
    sub = command(ingest, "datasets")
    sub.add_argument("sources", nargs="*", help="default: all")
    sub.add_argument(
        "--landing",
        metavar="FOLDER",
        help="take responses from files in FOLDER/<source>/",
    )
    sub = command(load, "warehouse")
    sub.add_argument("--lake", metavar="FOLDER", help="also keep dated raw copies here")
    sub.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, in UTC unless it says",
    )
    sub.add_argument("--gdp", action="store_true", help="also load the GDP facts")
    sub.add_argument(
        "--quarantine", action="store_true", help="also store the rejected rows"
    )
    sub.add_argument(
        "--allow-empty",
        action="store_true",
        help="let an empty migration feed clear the facts",
    )
    command(check)
    command(snapshots, "lake")
    command(refresh, "lake", "warehouse")
    with_retention(command(expire, "lake", feeds=False))
    sub = with_retention(command(restore, "lake", feeds=False))
    sub.add_argument(
        "fetched_at",
        nargs="?",
        type=datetime.fromisoformat,
        help="ISO time; default: all",
    )
    sub.add_argument(
        "--rows",
        action="store_true",
        help="give the delivered rows instead of the rollup",
    )
    with_visa_labels(command(charts, "lake"))
    sub = command(chart, "lake", feeds=False)
    sub.add_argument("dataset", choices=DATASETS)
    sub.add_argument("key", nargs="?", help="a year, a country or a tree id")
    sub = command(ask, "warehouse", feeds=False)
    sub.add_argument("question", choices=QUERIES)
    sub.add_argument("--year", type=int)
    sub.add_argument("--country")
    sub.add_argument("--limit", type=int, help="negative for none")
    sub = command(sql, "warehouse", feeds=False)
    sub.add_argument("statement")
    sub.add_argument(
        "--param", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    command(superseded, "warehouse", feeds=False)
    command(dashboard, "reports")
    sub = command(panel, "reports", feeds=False)
    sub.add_argument("report", choices=REPORT_KEYS)
    sub.add_argument("key", nargs="?", help="a year, a country or a tree id")
    sub = command(stream, "store")
    sub.add_argument("job", choices=("migration", "snapshots", "fetch-health"))
    sub.add_argument("--files-per-batch", type=int)
    sub = command(query, "feeds", feeds=False)
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    with_visa_labels(sub)
    return parser


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output is None:
        result.show(arguments.show, truncate=False)
    elif arguments.format == "csv":
        print(write_csv(result, arguments.output, allow_empty=True))
    elif arguments.format == "json":
        print(write_json(result, arguments.output))
    else:
        print(
            VersionedFolder(result.sparkSession, arguments.output).publish(
                result.write.parquet
            )
        )


def _build_feeds(spark: SparkSession, arguments: Arguments) -> Feeds:
    ingested = (
        Ingest(spark, arguments.ingested).current_folders()
        if arguments.ingested
        else {}
    )
    places = {name: ingested.get(path, path) for name, path in arguments.feed}
    return Feeds(
        spark, arguments.feeds, multiline_csv=not arguments.split_csv, **places
    )


def _build_retention(spark: SparkSession, arguments: Arguments) -> Retention:
    return Retention(
        Lake(spark, arguments.lake), arguments.now, timedelta(days=arguments.keep_days)
    )


def _require_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.has("etl_log"):
        raise CommandError(
            f"There is no warehouse in {arguments.warehouse}; run init or load first"
        )
    return warehouse


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _feed_path(text: str) -> tuple[str, str]:
    name, path = _pair(text)
    if name not in FEED_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(FEED_SCHEMAS)}"
        )
    return name, path


def _parse_param_value(value: str) -> object:
    """A parameter as a number or a truth value if it reads as one, else as text."""
    try:
        return json.loads(value)
    except ValueError:
        return value
