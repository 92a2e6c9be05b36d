"""Pack CSV responses of any count, size and schema into evenly sized CSV files."""

from pyspark.sql import DataFrame, SparkSession

from statmart.functions.csv_text import join_cells, join_lines
from statmart.operators.documents import BLOCK_KEY
from statmart.operators.numbering import running_sum
from statmart.scratch import stage, temporary_stages
from statmart.session import create_local_df
from statmart.sources.csv_files import scan_records
from statmart.sources.tables import VersionedFolder

BUNDLE_BYTES = 32 * 1024 * 1024

# A file is identified by its layout partition and the partition ID of the task that wrote it.
_FILE_KEYS = ["layout", "part"]
_INDEX_SCHEMA = "layout string, part int, first_line int, payload_id bigint, first_record int, records int"
_RECORDS_SCHEMA = (
    "payload_id bigint, record_no int, header array<string>, cells array<string>"
)


class CsvBundles:
    """A dataset of plain CSV files of up to about ``bundle_bytes`` each, partitioned by source and header.

    Each file has a header followed by records, limited to the configured columns. Within a partition, records
    are written in response order, so small responses share a file and a large one spans several.
    The Parquet table in ``index`` maps each response block to its file and starting record.
    """

    def __init__(
        self, spark: SparkSession, path: str, bundle_bytes: int = BUNDLE_BYTES
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._bundle_bytes = bundle_bytes

    def save(self, responses_df: DataFrame) -> str | None:
        """Overwrite the dataset with responses from `statmart.operators.responses.csv_outputs`.

        Responses without records are rejected. Return the output folder, or ``None`` if every
        response is rejected, in which case the previous version stays current.
        """
        header_expr = f"{join_cells('columns')} AS header"
        text_expr = f"{join_lines('rows')} AS text"
        texts = responses_df.selectExpr(
            "source", *BLOCK_KEY, "array_size(rows) AS records", header_expr, text_expr
        )
        metadata_exprs = (
            "md5(to_json(array(source, header))) AS layout",
            "octet_length(text) + 1 AS bytes",
        )
        with temporary_stages(self._spark):
            non_empty_df = stage(
                texts.selectExpr("*", *metadata_exprs), "csv-texts"
            ).filter("records > 0")
            index_df = stage(self._places(non_empty_df), "csv-places")
            max_part = index_df.selectExpr("max(part)").first()[0]
            return (
                None
                if max_part is None
                else self._write(non_empty_df, index_df, max_part + 1)
            )

    def read(self) -> DataFrame:
        """Read the saved records, each with its file's header. No task holds an entire file in memory."""
        spark = self._spark
        folder = self._folder.current()
        if folder is None:
            return create_local_df(spark, [], _RECORDS_SCHEMA)
        lines_df = scan_records(spark, f"{folder}/source=*/layout=*").selectExpr(
            "substring_index(split_part(path, '/', -2), '=', -1) AS layout",
            "int(split_part(split_part(path, '/', -1), '-', 2)) AS part",
            "record_no - 1 AS line",
            "cells",
        )
        headers_df = lines_df.filter("line = 0").selectExpr(
            *_FILE_KEYS, "cells AS header"
        )
        blocks_df = (
            spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{folder}/index")
            .join(headers_df, _FILE_KEYS)
        )
        line_index_df = blocks_df.selectExpr(
            "*", "explode(sequence(first_line, first_line + records - 1)) AS line"
        )
        # Force a sort-merge join: Spark estimates the index at its pre-explode size and would broadcast it.
        joined_df = lines_df.join(line_index_df.hint("merge"), [*_FILE_KEYS, "line"])
        record_no_expr = "int(first_record + line - first_line) AS record_no"
        return joined_df.selectExpr("payload_id", record_no_expr, "header", "cells")

    def _places(self, texts: DataFrame) -> DataFrame:
        """Build the index, assigning blocks to files by starting byte offset. Only block metadata is sorted."""
        sort_keys = ["layout", *BLOCK_KEY]
        offsets_df = running_sum(
            texts.select(*sort_keys, "records", "bytes"), sort_keys, "bytes", "end"
        )
        assigned_df = offsets_df.selectExpr(
            "*", f"int((end - bytes) DIV {self._bundle_bytes}) AS part"
        )
        first_line_expr = "int(sum(records) OVER (PARTITION BY layout, part ORDER BY end)) - records + 1"
        return assigned_df.selectExpr(
            *_FILE_KEYS, f"{first_line_expr} AS first_line", *BLOCK_KEY, "records"
        )

    def _write(self, texts: DataFrame, index_df: DataFrame, num_partitions: int) -> str:
        assigned_df = texts.join(index_df.select(*BLOCK_KEY, "part"), BLOCK_KEY)
        headers_df = assigned_df.selectExpr(
            "source", *_FILE_KEYS, "header AS text"
        ).distinct()
        # Header rows have a null payload ID, so they sort first.
        lines_df = (
            assigned_df.unionByName(headers_df, allowMissingColumns=True)
            .repartitionById(num_partitions, "part")
            .sortWithinPartitions("source", "layout", *BLOCK_KEY)
            .select("source", "layout", "text")
        )

        def write_version(folder: str) -> None:
            index_df.write.parquet(f"{folder}/index")
            writer = lines_df.write.mode("append").option("maxRecordsPerFile", 0)
            writer.partitionBy("source", "layout").text(folder)

        return self._folder.publish(write_version)
