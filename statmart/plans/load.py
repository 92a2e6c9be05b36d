"""Warehouse load jobs: raw lake copies, the country dimension, fact tables and rollups."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from statmart.functions.times import utc_or_now
from statmart.operators import cleaning, facts, rollups
from statmart.operators.dimensions import country_changes, feed_countries
from statmart.operators.numbering import LineIndex
from statmart.plans.run_log import Counters, Job, RunLog
from statmart.scratch import stage, temporary_stages
from statmart.session import run_concurrently
from statmart.sources.feeds import Feeds
from statmart.sources.lake import Lake
from statmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The lake's (domain, dataset) for the dated raw copy of each input.
LAKE_LOCATIONS = {
    "migration_feed": ("migration", "migration"),
    "age_sex_feed": ("demographics", "age_sex"),
    "gdp_feed": ("economic", "gdp"),
    "tree_nodes": ("economic", "exports"),
    "map_documents": ("geographic", "maps"),
}


class WarehouseLoad:
    """Loads a warehouse from a set of feeds. Call `run` for a full load, or call jobs individually.

    Every job writes a new version of its table and logs its status, so a failed or interrupted job leaves
    the last good version in place and any job can be rerun. With ``keep_going``, exceptions are collected
    in `failures` instead of being raised.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Feeds,
        run_time: datetime | None = None,
        *,
        keep_going: bool = True,
    ):
        self.warehouse = warehouse
        self.feeds = feeds
        self.run_time = utc_or_now(run_time)
        self.log = RunLog(warehouse)
        self.failures: dict[str, Exception] = {}
        self._keep_going = keep_going

    def run(self, lake: Lake | None = None, *, with_rollups: bool = True) -> None:
        """Load the countries, three fact tables and two rollups, and land the inputs in ``lake`` if given.

        Independent jobs run concurrently.
        """

        def load_migration_tables() -> None:
            self.migration()
            if with_rollups:
                self.yearly_rollup()
                self.country_rollup()

        write_seeds = partial(self.warehouse.write_missing_seeds, self.run_time)
        landing_steps = (
            [partial(self.land, lake, feed) for feed in LAKE_LOCATIONS] if lake else []
        )
        steps = [
            load_migration_tables,
            self.demographics,
            self.exports,
            write_seeds,
            *landing_steps,
        ]
        run_concurrently(self.warehouse.spark, steps)

    def land(self, lake: Lake, feed: str) -> None:
        """Copy a raw input to the lake under the run date. A missing input is skipped."""
        if not self.feeds.has(feed):
            return
        domain, dataset = LAKE_LOCATIONS[feed]
        with self._job(
            f"land_{feed}", feed, f"raw/{domain}/{dataset}", log_success=False
        ):
            lake.copy(self.feeds.raw(feed), domain, dataset, self.run_time.date())

    def countries(self) -> None:
        """Upsert the migration feed's countries into ``dim_country``. Counters track distinct names."""
        with temporary_stages(self.warehouse.spark):
            self._load_countries()

    def migration(self) -> None:
        """Load `countries` and index the feed's lines concurrently, then replace ``fact_migration``.

        A row with a country and a year counts as processed, even if the year is outside ``dim_time``.
        Any row that isn't inserted counts as failed.
        """

        def validate_and_index() -> tuple[DataFrame, LineIndex]:
            validated = cleaning.validate_migration(self.feeds.read("migration_feed"))
            return validated, facts.index_migration(validated)

        with self._job("etl_migration", "migration_feed", "fact_migration") as counters:
            members, (validated, index) = run_concurrently(
                self.warehouse.spark, [self._load_countries, validate_and_index]
            )
            # A stale dimension would drop facts for new countries and overwrite good data.
            self._require_success("etl_countries")
            dimensions = map(self._table, ("dim_country", "dim_time"))
            fact_df = facts.migration_facts(validated, index, members, *dimensions)
            counters.inserted = self._replace(
                "fact_migration", fact_df, "migration_feed"
            ).count()
            totals = index.totals()
            counters.processed = totals["well_formed"]
            counters.failed = totals["feed_rows"] - counters.inserted

    def demographics(self) -> None:
        """Replace ``fact_demographics`` if there is an age feed. Counters track (age, sex, year) groups."""
        if not self.feeds.has("age_sex_feed"):
            return
        with self._job(
            "etl_demographics", "age_sex_feed", "fact_demographics"
        ) as counters:
            aggregated = stage(
                cleaning.sum_demographics(self.feeds.read("age_sex_feed")),
                "demographics",
            )
            dimensions = map(self._table, ("dim_time", "dim_age_group", "dim_gender"))
            fact_df = facts.demographics_facts(aggregated, *dimensions)
            counters.inserted = self._replace(
                "fact_demographics", fact_df, "age_sex_feed"
            ).count()
            counters.processed = aggregated.count()

    def exports(self) -> None:
        """Replace ``fact_exports`` if there is a tree feed. Counters track nodes."""
        if not self.feeds.has("tree_nodes"):
            return
        with self._job("etl_exports", "tree_nodes", "fact_exports") as counters:
            nodes = self.feeds.read("tree_nodes")
            fact_df = facts.export_facts(
                cleaning.nodes_to_categories(nodes), self._table("dim_time")
            )
            counters.inserted = self._replace(
                "fact_exports", fact_df, "tree_nodes"
            ).count()
            counters.processed = nodes.count()

    def gdp(self) -> None:
        """Replace ``fact_gdp`` for countries in the dimension if there is a GDP feed. Counters track feed rows."""
        if not self.feeds.has("gdp_feed"):
            return
        with self._job("etl_gdp", "gdp_feed", "fact_gdp") as counters:
            feed = self.feeds.read("gdp_feed")
            lookup = region_lookup(self.warehouse, self.feeds)
            fact_df = facts.gdp_facts(
                feed, self._table("dim_country"), lookup, self._table("dim_time")
            )
            counters.inserted = self._replace("fact_gdp", fact_df, "gdp_feed").count()
            counters.processed = feed.count()

    def quarantine(self) -> None:
        """Replace ``rejected_rows`` with the invalid migration rows and their rejection reasons."""
        with self._job(
            "quarantine", "migration_feed", "rejected_rows", log_success=False
        ):
            rejected_df = cleaning.rejected_migration(self.feeds.read("migration_feed"))
            self._replace("rejected_rows", rejected_df, "migration_feed")

    def yearly_rollup(self) -> None:
        """Rebuild ``agg_migration_yearly`` from the stored facts."""
        with self._job(
            "yearly_rollup", None, "agg_migration_yearly", log_success=False
        ):
            rollup_df = rollups.yearly_rollup(
                self._table("fact_migration"), self._table("dim_time")
            )
            self._replace("agg_migration_yearly", rollup_df)

    def country_rollup(self) -> None:
        """Rebuild ``agg_migration_by_country`` from the yearly rollup to avoid rescanning the fact table."""
        with self._job(
            "country_rollup", None, "agg_migration_by_country", log_success=False
        ):
            self._require_success("yearly_rollup")
            rollup_df = rollups.country_rollup(self._table("agg_migration_yearly"))
            self._replace("agg_migration_by_country", rollup_df)

    def log_unchanged(self) -> None:
        """Log the migration jobs as successful with zero counts, for a feed unchanged since the last load."""
        for name, target in (
            ("etl_countries", "dim_country"),
            ("etl_migration", "fact_migration"),
        ):
            self.log.record(
                Job(name, self._source_file("migration_feed"), target),
                utc_or_now(),
                Counters(),
            )

    def _load_countries(self) -> DataFrame | None:
        """Run the `countries` job. On success, return the feed's countries, which remain staged."""
        with self._logged(
            "etl_countries", "migration_feed", "dim_country", log_success=True
        ) as counters:
            members = stage(
                feed_countries(self.feeds.read("migration_feed"), self.run_time),
                "countries",
            )
            lookup = region_lookup(self.warehouse, self.feeds)
            changes = country_changes(self._table("dim_country"), members, lookup)
            self.warehouse.upsert("dim_country", changes, self.run_time)
            counters.processed = counters.inserted = members.count()
            return members
        return None

    @contextmanager
    def _job(
        self, name: str, feed: str | None, target: str, log_success: bool = True
    ) -> Iterator[Counters]:
        """Run the block as a `_logged` job and clean up its staged data."""
        spark = self.warehouse.spark
        with self._logged(
            name, feed, target, log_success
        ) as counters, temporary_stages(spark):
            yield counters

    @contextmanager
    def _logged(
        self, name: str, feed: str | None, target: str, log_success: bool
    ) -> Iterator[Counters]:
        """Yield counters for a job to populate, then log its status. Success is logged only if ``log_success``."""
        job = Job(name, self._source_file(feed), target)
        started_at, counters = utc_or_now(), Counters()
        self.failures.pop(name, None)
        try:
            yield counters
        except Exception as error:
            logger.error("%s failed: %s", name, error)
            self.failures[name] = error
            self.log.record(job, started_at, Counters(), error)
            if not self._keep_going:
                raise
        else:
            if log_success:
                self.log.record(job, started_at, counters)

    def _require_success(self, job_name: str) -> None:
        if job_name in self.failures:
            raise self.failures[job_name]

    def _table(self, name: str) -> DataFrame:
        return self.warehouse.table(name)

    def _replace(self, name: str, df: DataFrame, feed: str | None = None) -> DataFrame:
        return self.warehouse.replace(
            name, df, self.run_time, source_file=self._source_file(feed)
        )

    def _source_file(self, feed: str | None) -> str | None:
        return None if feed is None else self.feeds.file_name(feed)


def region_lookup(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Return the country lookup from the feeds, falling back to the warehouse's seeded lookup."""
    return (
        feeds.read("country_lookup")
        if feeds.has("country_lookup")
        else warehouse.table("region_lookup")
    )
