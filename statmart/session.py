"""Spark session setup and session utilities shared by all jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Jobs run in any session; these settings apply to the session started by the CLI.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE skip the sort and use a shuffled hash join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(
    name: str = "statmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or start a new one. The master and resources come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(name)
        .config(map=STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        set_default(spark, key, value)
    return spark


def set_default(spark: SparkSession, key: str, value: str) -> bool:
    """Set a session config value if it is unset, and return whether it was applied."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    return is_unset


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string into a ``StructType``. The result is cached and shared, so do not mutate it."""
    return StructType.fromDDL(ddl)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation. The optimizer knows its size, and it is written as one file."""
    struct = parse_schema(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    All actions run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        with_job_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_job_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
