"""I/O helpers for CSV files, JSON files and landed responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.functions.times import date_stamp, utc_date
from statmart.operators.joins import join_lookup
from statmart.operators.numbering import running_sum
from statmart.operators.shaping import require_rows
from statmart.scratch import stage
from statmart.session import create_local_df
from statmart.sources.folders import get_modification_time
from statmart.sources.tables import VersionedFolder

# Use standard CSV quoting and preserve whitespace in fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header row as string columns, treating empty fields as null.

    Mismatched headers fail the read instead of being resolved by position. ``multiline`` allows line
    breaks in quoted fields but limits parallelism to one task per file, which suits files written by Spark.
    Use `statmart.sources.csv_files.scan_csv` to split files of any size across tasks.
    """
    # By default, the parser uses NUL to escape the escape character and drops it from the data.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    return reader.csv(path, multiLine=multiline, enforceSchema=False)


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``file_id`` to a DataFrame read directly from files of any format.

    ``line_no`` numbers rows by path and position, and ``file_id`` is a hash of the path. Only the
    file splits are sorted, because monotonically increasing IDs are consecutive within a split.
    """
    split_expr = "struct(_metadata.file_path, _metadata.file_block_start) AS _split"
    id_exprs = (
        "xxhash64(_metadata.file_path) AS file_id",
        "monotonically_increasing_id() AS _row",
    )
    staged_df = stage(scan_df.selectExpr("*", split_expr, *id_exprs), "file-rows")
    splits_df = staged_df.groupBy("_split").agg(
        F.expr("count(*) AS count"), F.expr("max(_row) AS last_row")
    )
    totals_df = running_sum(splits_df, ["_split"], "count", "last_line")
    offsets_df = totals_df.selectExpr("_split", "last_line - last_row AS _shift")
    joined_df = join_lookup(
        staged_df, offsets_df, ["_split"], spread_by=["_row"], key_counts=totals_df
    )
    return joined_df.selectExpr(
        "* EXCEPT (_split, _row, _shift)", "_row + _shift AS line_no"
    )


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file as a single row with ``document_id`` (a hash of its path) and ``body``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS document_id", "value AS body"
    )


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read files at ``<folder>/<source>/<any name>`` into the columns of the ``feed_payloads`` feed.

    ``fetched_at`` is the file's modification time, and ``run_id`` is its UTC date as ``YYYYMMDD``.
    A zero-byte file represents a failed fetch and has a null body.
    """
    texts_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )
    payloads_df = texts_df.unionByName(
        _list_empty_files(spark, folder), allowMissingColumns=True
    ).selectExpr(
        "xxhash64(path, fetched_at) AS payload_id",
        "url_decode(replace(split_part(path, '/', -2), '+', '%2B')) AS source",
        "fetched_at",
        "body",
    )
    dated_df = payloads_df.withColumn("day", utc_date("fetched_at"))
    return dated_df.withColumn("run_id", date_stamp("day").cast("bigint")).drop("day")


def write_csv(
    df: DataFrame,
    path: str,
    headers: Sequence[str] | None = None,
    *,
    allow_empty: bool = False,
) -> str:
    """Overwrite the dataset at ``path`` with UTF-8 CSV files and return the output folder.

    ``headers`` lists the output columns in order: other columns are dropped and missing ones are left empty.
    Unless ``allow_empty`` is set, an empty DataFrame is rejected and the previous version stays current.
    """
    if not allow_empty:
        require_rows(df)
    if headers is not None:
        select_exprs = (
            f"`{name}`" if name in df.columns else f"string(NULL) AS `{name}`"
            for name in headers
        )
        df = df.selectExpr(*select_exprs)
    writer = df.write.options(**_CSV_OPTIONS, emptyValue="")
    return VersionedFolder(df.sparkSession, path).publish(writer.csv)


def write_json(df: DataFrame, path: str) -> str:
    """Overwrite the dataset at ``path`` with JSON Lines files, keeping null fields; return the output folder."""
    return VersionedFolder(df.sparkSession, path).publish(
        df.write.option("ignoreNullFields", False).json
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines files with a declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``fetched_at`` of zero-byte files, which Spark lists but never scans."""
    scan_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listing_df = create_local_df(
        spark, [(path,) for path in scan_df.inputFiles()], "path string"
    )
    join_condition = F.expr(
        "replace(path, ':///', ':/') = replace(file_path, ':///', ':/')"
    )
    empty_files_df = listing_df.join(
        scan_df.select("_metadata.file_path"), join_condition, "left_anti"
    )
    rows = (
        (row.path, get_modification_time(spark, row.path))
        for row in empty_files_df.collect()
    )
    return create_local_df(spark, rows, "path string, fetched_at timestamp")
