"""Incremental loading of the migration feed as new files arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.times import utc_or_now
from statmart.operators import rollups
from statmart.operators.cleaning import IS_LOADABLE, IS_WELL_FORMED
from statmart.operators.shaping import filter_by_values
from statmart.plans.feed_sums import add_countries, aggregate_feed
from statmart.plans.run_log import Counters, Job, RunLog
from statmart.scratch import temporary_stages
from statmart.session import run_concurrently
from statmart.sources.warehouse import Warehouse, as_declared
from statmart.streaming.draining import run_available_now, is_replay

JOB_NAME = "stream_migration"
_YEARLY = "agg_migration_yearly"
_BY_COUNTRY = "agg_migration_by_country"


class MigrationStream:
    """Incrementally updates a warehouse's ``dim_country`` and both rollups from a stream of feed rows.

    The stored rollups are the only state, so there is no watermark and late rows are always counted. A batch
    writes its new countries, the affected year partitions and the affected buckets of the country rollup.
    The stream owns the rollups: it raises an error if they were built by a batch load.
    """

    def __init__(self, warehouse: Warehouse, lookup: DataFrame):
        self._warehouse = warehouse
        self._lookup = lookup
        self._log = RunLog(warehouse)

    def run(self, feed_df: DataFrame) -> None:
        """Load the files that have arrived since the last run."""
        writer = feed_df.writeStream.foreachBatch(self.load_batch)
        run_available_now(writer, f"{self._warehouse.root}/checkpoints/{JOB_NAME}")

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch and log its accepted and rejected row counts.

        Each step is idempotent: only new countries are inserted, each rollup is committed with its batch ID,
        and a replayed batch is logged only if it has no log entry yet.
        """
        is_applied = is_replay(self._warehouse.storage(_YEARLY), batch_id)
        job = Job(JOB_NAME, f"batch {batch_id}", _YEARLY)
        started_at = utc_or_now()
        with temporary_stages(batch_df.sparkSession):
            aggregated_df = aggregate_feed(batch_df)
            counters, years = _summarise_batch(aggregated_df)
            if not is_applied:
                self._apply(aggregated_df, years, batch_id, started_at)
        if self._warehouse.storage(_BY_COUNTRY).mark() != batch_id:
            # A previous attempt committed only the yearly rollup, so rebuild the country rollup from it.
            country_rollup_df = rollups.country_rollup(self._warehouse.table(_YEARLY))
            self._warehouse.replace(
                _BY_COUNTRY, country_rollup_df, started_at, mark=batch_id
            )
        if (
            not is_applied
            or filter_by_values(self._log.read(), source_file=job.source_file).isEmpty()
        ):
            self._log.record(job, started_at, counters)

    def _apply(
        self,
        aggregated_df: DataFrame,
        years: list[int],
        batch_id: int,
        run_time: datetime,
    ) -> None:
        warehouse = self._warehouse
        delta_df = add_countries(warehouse, aggregated_df, self._lookup, run_time)
        affected_years_df = warehouse.table(_YEARLY).filter(F.col("year").isin(years))

        def write_yearly_rollup() -> None:
            df = as_declared(
                _YEARLY,
                rollups.add_to_yearly_rollup(affected_years_df, delta_df),
                run_time,
            )
            warehouse.storage(_YEARLY).replace_partitions(df, mark=batch_id)

        def write_country_rollup() -> None:
            if not is_replay(warehouse.storage(_BY_COUNTRY), batch_id):
                df = rollups.add_to_country_rollup(
                    warehouse.table(_BY_COUNTRY), delta_df, affected_years_df
                )
                warehouse.upsert(_BY_COUNTRY, df, run_time, mark=batch_id)

        run_concurrently(warehouse.spark, [write_yearly_rollup, write_country_rollup])


def _summarise_batch(aggregated_df: DataFrame) -> tuple[Counters, list[int]]:
    """Return the batch's row counters and the distinct calendar years of its loadable rows."""
    conditions = {
        "processed": IS_WELL_FORMED,
        "inserted": IS_LOADABLE,
        "failed": f"NOT ({IS_LOADABLE})",
    }
    count_exprs = (
        f"ifnull(sum(if({condition}, fact_rows, 0)), 0)"
        for condition in conditions.values()
    )
    years, *totals = aggregated_df.selectExpr(
        f"collect_set(year) FILTER (WHERE {IS_LOADABLE})", *count_exprs
    ).first()
    return Counters(**dict(zip(conditions, totals))), years
