"""Append-only run log with one row per load job."""

from dataclasses import astuple, dataclass
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from statmart.domain import FAILED, SUCCESS
from statmart.functions.times import elapsed_seconds, utc_or_now, format_iso_timestamp
from statmart.operators.shaping import conform_to_schema
from statmart.session import create_local_df
from statmart.sources.feeds import FEED_SCHEMAS
from statmart.sources.warehouse import Warehouse

COUNTER_COLUMNS = (
    "records_processed",
    "records_inserted",
    "records_updated",
    "records_failed",
)


@dataclass(frozen=True)
class Job:
    """The job name, source and target of a log entry."""

    name: str
    source_file: str | None
    target_table: str


@dataclass
class Counters:
    """Record counts for a job run. Each job defines what counts as a record."""

    processed: int = 0
    inserted: int = 0
    updated: int = 0
    failed: int = 0


class RunLog:
    """Reads and appends to the warehouse's ``etl_log``. Concurrent jobs must share one instance."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.storage("etl_log")
        self._lock = Lock()
        self._last_id: int | None = None

    def read(self) -> DataFrame:
        """Return all entries with additional ISO-formatted timestamp columns."""
        iso_cols = {
            "started_iso": format_iso_timestamp("started_at"),
            "completed_iso": format_iso_timestamp("completed_at"),
        }
        return self._table.read().withColumns(iso_cols)

    def append(self, job_runs: DataFrame) -> None:
        """Append job runs that already have a ``log_id``. Missing counters and durations default to 0."""
        with self._lock:
            self._write(job_runs)
            self._last_id = None

    def record(
        self,
        job: Job,
        started_at: datetime,
        counters: Counters,
        error: Exception | None = None,
    ) -> None:
        """Append an entry with the next ``log_id`` for a job that has just finished."""
        status_fields = (
            (SUCCESS, None) if error is None else (FAILED, str(error) or repr(error))
        )
        values = (
            *astuple(job),
            *astuple(counters),
            *status_fields,
            started_at,
            utc_or_now(),
        )
        with self._lock:
            self._last_id = (
                self._stored_last_id() if self._last_id is None else self._last_id
            ) + 1
            entry = create_local_df(
                self._table.spark,
                [(self._last_id, *values)],
                FEED_SCHEMAS["load_runs"].schema,
            )
            self._write(entry)

    def _stored_last_id(self) -> int:
        if self._table.current() is None:
            return 0
        return self._table.read().selectExpr("ifnull(max(log_id), 0)").first()[0]

    def _write(self, job_runs: DataFrame) -> None:
        with_duration = job_runs.withColumn(
            "duration_seconds", elapsed_seconds("started_at", "completed_at")
        )
        entries = conform_to_schema(with_duration, self._table.schema).fillna(
            0, [*COUNTER_COLUMNS, "duration_seconds"]
        )
        self._table.append(entries)
