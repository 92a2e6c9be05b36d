"""Shared fixtures for the Spark session and test feeds."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from statmart.session import create_local_df, parse_schema, start_session
from statmart.sources.feeds import FEED_SCHEMAS
from statmart.sources.lake import Lake
from statmart.sources.warehouse import Warehouse
from tests.awkward_feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = start_session(
        "statmart-tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("empty"), {name: [] for name in FEED_SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case feed directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def feed(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a feed DataFrame factory that generates ``line_no`` and pads short rows with nulls."""

    def create_feed_df(name: str, *rows: tuple) -> DataFrame:
        schema = parse_schema(FEED_SCHEMAS[name].schema)
        if schema.names[0] == "line_no":
            rows = [(line_no, *row) for line_no, row in enumerate(rows, 1)]
        return create_local_df(
            spark, [row + (None,) * (len(schema) - len(row)) for row in rows], schema
        )

    return create_feed_df


@pytest.fixture(scope="session")
def evaluate(spark: SparkSession) -> Callable[..., list]:
    """Return a function that evaluates an expression over a column ``x`` holding the given values."""

    def evaluate_expression(
        expression: Column, values: list, dtype: str = "string"
    ) -> list:
        df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs run like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
