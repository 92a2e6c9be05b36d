"""Monthly fetch and failure counts per source, updated incrementally as responses arrive."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.times import utc_date
from statmart.session import parse_schema, set_default
from statmart.sources.tables import VersionedTable
from statmart.streaming.draining import run_available_now, is_replay

_COUNTERS = ("fetches", "failed", "empty_bodies", "body_bytes")
_HEALTH_SCHEMA = (
    "source string, month date, fetches bigint, failed bigint, empty_bodies bigint, body_bytes bigint,"
    " last_fetched_at timestamp"
)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class FetchHealth:
    """Tracks fetches, failures, empty bodies and bytes per source and UTC month under one root directory.

    Each response is counted once, in the month it was fetched, however late it or a duplicate arrives. The
    stream therefore has no watermark, and its state retains a few dozen bytes for every response.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._checkpoint = f"{root}/checkpoints/fetch_health"
        self._table = VersionedTable(
            spark, f"{root}/fetch_health", parse_schema(_HEALTH_SCHEMA)
        )

    def run(self, payloads_df: DataFrame) -> DataFrame:
        """Process the responses that have arrived since the last run and return the updated counts."""
        writer = (
            _deduplicate_responses(payloads_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._add_batch)
        )
        with _use_rocksdb_state_store(self._spark):
            run_available_now(writer, self._checkpoint)
        return self._table.read()

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_replay(self._table, batch_id):
            # The counts are already committed, but the state store advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        metrics_df = batch_df.withColumn(
            "month", F.trunc(utc_date("fetched_at"), "month")
        ).selectExpr(
            "source",
            "month",
            "1L AS fetches",
            "bigint(bytes IS NULL) AS failed",
            "bigint(bytes <=> 0) AS empty_bodies",
            "ifnull(bytes, 0L) AS body_bytes",
            "fetched_at AS last_fetched_at",
        )
        grouped = metrics_df.unionByName(self._table.read()).groupBy("source", "month")
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _COUNTERS]
        self._table.replace(
            grouped.agg(*sum_exprs, F.expr("max(last_fetched_at) AS last_fetched_at")),
            batch_id,
        )


def _deduplicate_responses(payloads_df: DataFrame) -> DataFrame:
    """Emit each response once, in the first batch that contains it, with its body size as ``bytes``.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated response can't cause skew. In a stream, ``current_timestamp`` is the micro-batch timestamp.
    """
    sizes_df = payloads_df.selectExpr(
        "payload_id", "source", "fetched_at", "octet_length(body) AS bytes"
    )
    grouped = sizes_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *sizes_df.columns
    )
    return grouped.agg(F.expr("min(seen_at) = max(seen_at) AS is_new")).filter("is_new")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state in RocksDB instead of on the executor heap, unless the session already sets a provider."""
    default_applied = set_default(spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if default_applied:
            spark.conf.unset(_STATE_STORE_SETTING)
