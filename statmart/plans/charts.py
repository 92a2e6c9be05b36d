"""Chart job: build the datasets for the map, its tooltips and the line, scatter, radar and treemap charts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from statmart.domain import VISA_AXES
from statmart.errors import MissingInputError
from statmart.functions.cells import has_text, leading_integer, parse_leading_year
from statmart.operators import gdp, maps
from statmart.operators.marts import table_counts
from statmart.operators.shaping import filter_by_values
from statmart.operators.trees import Forest, treemap_tiles
from statmart.operators.visas import scaled_visa_profiles
from statmart.scratch import stage, temporary_stages
from statmart.session import run_concurrently
from statmart.sources.feeds import Feeds
from statmart.sources.lake import Lake
from statmart.sources.tables import VersionedFolder


class DatasetLayout(NamedTuple):
    """A dataset's lake domain and its key columns, which identify one chart and set the file sort order."""

    domain: str
    keys: tuple[str, ...]


CHARTS = {
    "map": DatasetLayout("geographic", ("year", "document_id")),
    "tooltips": DatasetLayout("geographic", ("year", "name")),
    "line": DatasetLayout("migration", ("country",)),
    "scatter": DatasetLayout("economic", ("country",)),
    "radar": DatasetLayout("migration", ("country",)),
    "treemap": DatasetLayout("demographics", ("tree_id",)),
}
# The report of invalid trees excluded from the treemap is stored alongside the chart datasets.
DATASETS = CHARTS | {"invalid_trees": CHARTS["treemap"]}


@dataclass(frozen=True)
class Charts:
    """The chart datasets in a lake's curated zone. Each dataset is replaced atomically."""

    lake: Lake

    def publish(self, feeds: Feeds, axes: Sequence[str] = VISA_AXES) -> None:
        """Build and replace all chart datasets concurrently.

        ``axes`` are the visa feed's labels. Invalid trees are excluded and listed in ``invalid_trees``.
        """
        spark = self.lake.spark
        arrivals = feeds.read("annual_arrivals")
        gdp_inputs = (arrivals, feeds.read("gdp_feed"), feeds.lookup())

        def write(**datasets: DataFrame) -> None:
            run_concurrently(
                spark, [partial(self._write, *dataset) for dataset in datasets.items()]
            )

        def publish_maps() -> None:
            features = stage(
                maps.feature_names(feeds.read("map_documents")), "map-features"
            )
            write(
                map=maps.map_layer(features, arrivals),
                tooltips=maps.map_tooltips(features, *gdp_inputs),
            )

        def publish_trees() -> None:
            forest = Forest(feeds.read("tree_nodes"))
            write(
                treemap=treemap_tiles(forest.leaves()),
                invalid_trees=forest.invalid_trees,
            )

        def publish_series() -> None:
            write(
                line=_line_points(arrivals),
                scatter=gdp.scatter_points(gdp.join_migration_gdp(*gdp_inputs)),
                radar=scaled_visa_profiles(feeds.read("visa_feed"), axes),
            )

        with temporary_stages(spark):
            run_concurrently(spark, [publish_maps, publish_trees, publish_series])

    def read(self, dataset: str, **keys: object) -> DataFrame:
        """Read a published dataset, optionally filtered to one chart, as in ``read("map", year=2020)``."""
        if (folder := self._folder(dataset).current()) is None:
            raise MissingInputError(
                f"The dataset {dataset} has not been published in {self.lake.root}"
            )
        return filter_by_values(self.lake.spark.read.parquet(folder), **keys)

    def contents(self) -> DataFrame:
        """Return the ``row_count`` of each chart ``dataset``."""
        counts = table_counts({name: self.read(name) for name in CHARTS})
        return counts.withColumnRenamed("table_name", "dataset")

    def _write(self, dataset: str, df: DataFrame) -> None:
        # Sorting by key lets the filter for a single chart skip nearly all Parquet pages.
        self._folder(dataset).publish(
            df.sortWithinPartitions(*DATASETS[dataset].keys).write.parquet
        )

    def _folder(self, dataset: str) -> VersionedFolder:
        path = self.lake.path("curated", DATASETS[dataset].domain, f"chart_{dataset}")
        return VersionedFolder(self.lake.spark, path)


def _line_points(arrivals: DataFrame) -> DataFrame:
    """Parse ``year`` and ``estimate`` for rows that have a country. Unparseable values become null."""
    parsed_columns = {
        "year": parse_leading_year("year"),
        "estimate": leading_integer("estimate"),
    }
    return arrivals.filter(has_text("country")).withColumns(parsed_columns)
