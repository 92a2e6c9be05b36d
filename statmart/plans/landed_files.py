"""Load the warehouse directly from landed CSV responses."""

from datetime import datetime

from pyspark.sql import DataFrame

from statmart.functions.times import utc_or_now
from statmart.operators.cleaning import MIGRATION_COLUMNS
from statmart.operators.csv_payloads import (
    extract_valid_records,
    check_headers,
    first_blocks,
    parse_csv,
)
from statmart.operators.documents import BLOCK_KEY, distinct_blocks
from statmart.operators.numbering import running_sum
from statmart.plans.load import WarehouseLoad
from statmart.scratch import stage, temporary_stages
from statmart.sources.feeds import Feeds
from statmart.sources.warehouse import Warehouse


def load_landed_files(
    warehouse: Warehouse, payloads: DataFrame, run_time: datetime | None = None
) -> None:
    """Load migration files, one per payload with a body, into the country dimension, facts and both rollups.

    Files with an invalid header are written to ``refused_files`` with the reason; the rest are loaded.
    Records in a large file are read and numbered in parallel.
    """
    spark = warehouse.spark
    run_time = utc_or_now(run_time)
    files = payloads.filter("body IS NOT NULL").select("payload_id", "body")
    with temporary_stages(spark):
        parsed = check_headers(distinct_blocks(parse_csv(files)), MIGRATION_COLUMNS)
        validated_blocks = stage(
            parsed.selectExpr("*", "array_size(lines) AS records"), "landed-files"
        )
        rejected_files = (
            first_blocks(validated_blocks)
            .filter("status != 'ok'")
            .withColumnRenamed("status", "reason")
        )
        warehouse.replace("refused_files", rejected_files, run_time)

        feed = stage(_numbered_records(validated_blocks), "landed-records")
        WarehouseLoad(
            warehouse, Feeds(spark, migration_feed=feed), run_time, keep_going=False
        ).run()


def _numbered_records(blocks: DataFrame) -> DataFrame:
    """Return the records of valid files with a global ``line_no``. Only per-block counts are sorted."""
    block_sizes = blocks.filter("status = 'ok'").select(*BLOCK_KEY, "records")
    block_ends = running_sum(block_sizes, BLOCK_KEY, "records", "last_line")
    offsets = block_ends.selectExpr(
        *BLOCK_KEY, "last_line - records - (first_record - 1) AS lines_before"
    )
    records = extract_valid_records(
        blocks.join(offsets, BLOCK_KEY), MIGRATION_COLUMNS, keys=["lines_before"]
    )
    return records.selectExpr("lines_before + record_no AS line_no", *MIGRATION_COLUMNS)
