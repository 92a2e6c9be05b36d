"""Ingest job: parse landed responses into each source's current dataset and retain earlier versions."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from statmart.errors import InputError
from statmart.functions.times import format_file_timestamp, utc_or_now
from statmart.operators.documents import BLOCK_KEY, distinct_blocks
from statmart.operators.envelopes import TRANSFORMS, Transform
from statmart.operators.joins import fits_broadcast
from statmart.operators.responses import (
    OK,
    output_lines,
    response_blocks,
    response_statuses,
)
from statmart.operators.shaping import filter_by_values
from statmart.session import create_local_df, parse_schema
from statmart.sources.archive import RETENTION
from statmart.sources.folders import children
from statmart.sources.tables import VersionedFolder, VersionedTable

STATUS_COLUMNS = (
    "payload_id",
    "run_id",
    "source",
    "fetched_at",
    "status",
    "record_count",
)
RECORDS_PER_FILE = 1 << 19

_RESPONSE = "payload_id bigint, run_id bigint, source string, fetched_at timestamp, output_file string"
_OUTCOMES = (
    f"{_RESPONSE}, status string, record_count bigint, last_record int, attempt string"
)
_LINES = f"""{_RESPONSE}, output_format string, refusal string,
    header string, record_no int, part_no int, line string, attempt string"""


class Ingest:
    """Manages ingest outputs under one root folder. Responses must already be landed; nothing is fetched.

    The ``lines`` table has one row per output line, and ``outcomes`` has one status per response and
    attempt. Lines are committed only once their outcome is written. ``current`` holds each source's
    latest output as plain CSV or JSON Lines files, in ``source=<name>/output_file=<name>/``. Each file
    has up to ``records_per_file`` of the response's records, and each CSV file has its own header line.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transforms: Mapping[str, Transform] = TRANSFORMS,
        records_per_file: int = RECORDS_PER_FILE,
    ):
        self._spark = spark
        self._transforms = transforms
        self._records_per_file = records_per_file
        self._lines_folder = f"{root}/lines"
        self._outcomes = VersionedTable(
            spark, f"{root}/outcomes", parse_schema(_OUTCOMES), ["attempt"]
        )
        self._current = VersionedFolder(spark, f"{root}/current")

    def run(
        self,
        payloads: DataFrame,
        sources: DataFrame,
        source_names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Process the responses of all sources, or only ``source_names``, and return each response's status.

        A failed response only records a status and leaves its source's dataset unchanged. A rerun retries
        failed responses with the current settings and skips those already saved.
        """
        selected = (
            payloads
            if source_names is None
            else payloads.filter(F.col("source").isin(list(source_names)))
        )
        already_saved = self._saved()
        pending = selected.join(already_saved, "payload_id", "left_anti")
        blocks = distinct_blocks(response_blocks(pending, sources, self._transforms))
        if fits_broadcast(selected):
            # Spark coalesces partitions by compressed size, which would reduce a small run to one or two tasks.
            blocks = blocks.repartitionById(
                self._spark.sparkContext.defaultParallelism, F.hash(*BLOCK_KEY)
            )

        attempt_id = f"{utc_or_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        output_lines(blocks, self._transforms).write.parquet(
            self._folder_of(attempt_id)
        )
        last_record = F.expr(
            "ifnull(max(record_no) FILTER (WHERE line IS NOT NULL), 0) AS last_record"
        )
        outcomes = response_statuses(
            self._written_in([attempt_id]), "int(line IS NOT NULL)", last_record
        )
        self._outcomes.append(outcomes.withColumn("attempt", F.lit(attempt_id)))
        self._publish_latest()

        processed = filter_by_values(self._outcomes.read(), attempt=attempt_id)
        skipped = already_saved.join(
            selected.select("payload_id").distinct(), "payload_id", "left_semi"
        )
        return processed.unionByName(skipped).select(*STATUS_COLUMNS)

    def current_folders(self) -> dict[str, str]:
        """Map each source to its current folder, which is named after the output so it can be read as a feed."""
        current_path = self._current.current()
        return {
            unquote(
                source_dir.removeprefix("source=")
            ): f"{current_path}/{source_dir}/{output_dir}"
            for source_dir in (
                children(self._spark, current_path) if current_path else []
            )
            if source_dir.startswith("source=")
            for output_dir in children(self._spark, f"{current_path}/{source_dir}")
        }

    def datasets(self) -> DataFrame:
        """Return the current response and total saved version count for each source that has a dataset."""
        return self._latest().drop("last_record", "attempt")

    def versions(
        self,
        source: str | None = None,
        now: datetime | None = None,
        keep: timedelta = RETENTION,
    ) -> DataFrame:
        """Return saved outputs fetched at most ``keep`` before ``now``, each with a ``version_label``."""
        recent = filter_by_values(self._saved(), source=source).filter(
            F.col("fetched_at") >= utc_or_now(now) - keep
        )
        labelled = recent.withColumn(
            "version_label", format_file_timestamp("fetched_at")
        )
        return labelled.drop("status", "last_record", "attempt")

    def export(self, payload_id: int, path: str) -> None:
        """Write the files of one of the `versions` into a new folder, as they were when it was current."""
        outcomes = filter_by_values(self._saved(), payload_id=payload_id).head(1)
        if not outcomes:
            raise InputError(f"The response {payload_id} has not been saved")
        self._files(outcomes).select("text").write.option("maxRecordsPerFile", 0).text(
            path
        )

    def _saved(self) -> DataFrame:
        return filter_by_values(self._outcomes.read(), status=OK)

    def _latest(self) -> DataFrame:
        columns = (
            "fetched_at",
            "payload_id",
            "output_file",
            "record_count",
            "last_record",
            "attempt",
        )
        latest = F.max(F.struct(*columns)).alias("latest")
        by_source = (
            self._saved()
            .groupBy("source")
            .agg(latest, F.expr("count(*) AS saved_versions"))
        )
        return by_source.select("source", "latest.*", "saved_versions")

    def _publish_latest(self) -> None:
        # Collects only one row per configured source to the driver.
        writer = self._files(self._latest().collect()).write.option(
            "maxRecordsPerFile", 0
        )
        self._current.publish(writer.partitionBy("source", "output_file").text)

    def _files(self, outcomes: Sequence[Row]) -> DataFrame:
        """Return the sorted ``text`` of the given responses, with each one's n-th file in partition n."""
        lines = self._written_in({outcome.attempt for outcome in outcomes})
        # Filter on literal IDs so predicate pushdown can skip older lines.
        payload_lines = lines.filter(
            F.col("payload_id").isin([outcome.payload_id for outcome in outcomes])
        )
        keys = [f"{outcome.payload_id}/{outcome.attempt}" for outcome in outcomes]
        committed_lines = payload_lines.filter(
            F.concat_ws("/", "payload_id", "attempt").isin(keys)
        )

        chunk_size = self._records_per_file
        max_record_no = max([1, *(row.last_record for row in outcomes)])
        is_file_start = f"(record_no - 1) % {chunk_size} = 0 AND nvl(part_no, 0) = 0 AND record_no <= {max_record_no}"
        # An empty JSON output still produces a file.
        is_empty = F.col("payload_id").isin(
            [row.payload_id for row in outcomes if not row.last_record]
        )
        text_expr = rf"concat_ws('\n', if({is_file_start}, header, NULL), line) AS text"
        return (
            committed_lines.filter(
                F.isnotnull("line")
                | F.expr(is_file_start) & (F.isnotnull("header") | is_empty)
            )
            .selectExpr("source", "output_file", "record_no", "part_no", text_expr)
            .repartitionById(
                (max_record_no - 1) // chunk_size + 1,
                F.expr(f"int((record_no - 1) DIV {chunk_size})"),
            )
            .sortWithinPartitions("source", "output_file", "record_no", "part_no")
            .select("source", "output_file", "text")
        )

    def _written_in(self, attempt_ids: Iterable[str]) -> DataFrame:
        folders = list(map(self._folder_of, attempt_ids))
        if not folders:
            return create_local_df(self._spark, [], _LINES)
        return (
            self._spark.read.schema(_LINES)
            .option("basePath", self._lines_folder)
            .parquet(*folders)
        )

    def _folder_of(self, attempt_id: str) -> str:
        return f"{self._lines_folder}/attempt={attempt_id}"
