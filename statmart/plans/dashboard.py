"""Dashboard job: compute all five insight reports for every key and publish them as one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.operators import reports
from statmart.operators.cleaning import MIGRATION_COLUMNS, series_points
from statmart.operators.panels import LINE_COLUMNS
from statmart.operators.shaping import filter_by_values, require_columns, union_all
from statmart.scratch import stage, temporary_stages
from statmart.session import create_local_df, parse_schema
from statmart.sources.tables import VersionedTable

# The SQL expression for each report's key.
REPORT_KEYS = {
    "year": "year",
    "series": "country",
    "position": "country",
    "segment": "tree_id",
    "summary": "'all'",
}

_COLUMNS = (
    "report string, key string, section_no int, row_no int,"
    " title string, heading string, label string, value string"
)


class Dashboard:
    """The published reports in one folder. All are replaced atomically, so readers never see mixed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._table = VersionedTable(
            spark,
            root,
            parse_schema(_COLUMNS),
            partition_by=["report"],
            sort_by=["key"],
        )

    def refresh(self, arrivals: DataFrame, nodes: DataFrame) -> None:
        """Compute and publish all reports from a single read of the yearly arrivals and the tree nodes."""
        with temporary_stages(self._spark):
            points = stage(
                series_points(require_columns(arrivals, MIGRATION_COLUMNS)),
                "series-points",
            )
            report_dfs = {
                "year": reports.year_report(points),
                "series": reports.series_report(points),
                "position": reports.position_report(points),
                "segment": reports.segment_report(nodes),
                "summary": reports.summary_report(points),
            }
            report_lines = union_all(
                report_dfs[name].selectExpr(
                    f"'{name}' AS report", f"string({key}) AS key", *LINE_COLUMNS
                )
                for name, key in REPORT_KEYS.items()
            )
            self._table.replace(report_lines)

    def is_published(self) -> bool:
        """Return whether a refresh has completed in this folder."""
        return self._table.current() is not None

    def read(
        self, report: str | None = None, key: str | int | None = None
    ) -> DataFrame:
        """Read the published report lines, optionally filtered by ``report`` and panel ``key``."""
        return filter_by_values(
            self._table.read(), report=report, key=None if key is None else str(key)
        )

    def contents(self) -> DataFrame:
        """Return the key count and row count of each published report."""
        by_report = self.read().groupBy("report")
        counts = by_report.agg(
            F.expr("count_if(section_no = 1 AND row_no = 1) AS key_count"),
            F.expr("count(*) AS row_count"),
        )
        report_names = create_local_df(
            self._spark, [(name,) for name in REPORT_KEYS], "report string"
        )
        return report_names.join(counts, "report", "left").fillna(0)
