"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.sql_text import comma_separated
from statmart.scratch import stage
from statmart.session import create_local_df

# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
_SALTS_PER_PARTITION = 8
# Per-row overhead in a broadcast hash table, added to the row's JSON size.
_ENTRY_BYTES = 64


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    costly: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup with unique keys, distributing hot keys across tasks.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, keys are counted and
    hot keys are salted: their rows are distributed by a hash of ``spread_by``, which should distinguish
    them, and their lookup rows are replicated once per salt. Salts are deterministic, so task retries
    are safe. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Set ``costly`` to stage rows
    that are expensive to compute before counting them. To skip the counting pass, supply precomputed
    ``key_counts``: the join keys and their row counts in a ``count`` column.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)

    if key_counts is None:
        rows = stage(rows, "lookup-rows") if costly else rows
        salt_counts = _salt_counts(
            rows.groupBy(F.xxhash64(*on).alias("key_hash")).count()
        )
    else:
        salt_counts = _salt_counts(
            key_counts.select(F.xxhash64(*on).alias("key_hash"), "count")
        )
    if not salt_counts:
        return rows.join(lookup, list(on), how)
    hot_keys = F.broadcast(
        create_local_df(
            rows.sparkSession, salt_counts, "_key_hash bigint, _salts bigint"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(
            hot_keys, F.expr(f"xxhash64({comma_separated(on)}) = _key_hash"), "left"
        )
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_key_hash", "_salts")

    salted_rows = add_salt(
        rows,
        f"if(_salts IS NULL, 0L, pmod(xxhash64({comma_separated(spread_by)}), _salts))",
    )
    salted_lookup = add_salt(lookup, "explode(sequence(0L, ifnull(_salts, 1) - 1))")
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    key_counts: DataFrame,
) -> DataFrame:
    """Run an inner `join_lookup` without shuffling the rows of hot keys, regardless of lookup size.

    A key is *hot* if its share of the rows is at least its lookup row's share of the broadcast threshold.
    Row shares sum to one, so the lookup rows for all hot keys fit the threshold and can be broadcast.
    Only the remaining rows are shuffled. The input is scanned twice: once for hot keys and once for the rest.
    """
    on, threshold = list(on), _broadcast_limit(rows)
    if threshold > 0 and not fits_broadcast(lookup):
        row_bytes = F.octet_length(F.to_json(F.struct(*lookup.columns))) + _ENTRY_BYTES
        row_share = F.col("count") / key_counts.select(F.sum("count")).scalar()
        lookup_with_counts = lookup.join(key_counts.select(*on, "count"), on)
        hot_lookup = stage(
            lookup_with_counts.filter(row_share * threshold >= row_bytes).drop("count"),
            "heavy-keys",
        )
        if not hot_lookup.isEmpty():
            cold_rows, cold_counts = (
                df.join(F.broadcast(hot_lookup), on, "left_anti")
                for df in (rows, key_counts)
            )
            cold_joined = join_lookup(
                cold_rows,
                lookup,
                on,
                spread_by=spread_by,
                how="inner",
                key_counts=cold_counts,
            )
            return rows.join(F.broadcast(hot_lookup), on).unionByName(cold_joined)
    return join_lookup(
        rows, lookup, on, spread_by=spread_by, how="inner", key_counts=key_counts
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _salt_counts(key_counts: DataFrame) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key that fills more than half an average shuffle partition.

    The result is bounded: there are always fewer such keys than twice the number of shuffle partitions.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_share = F.col("count") / key_counts.select(F.sum("count")).scalar()
    buckets = key_counts.select(
        "key_hash",
        F.ceil(row_share * num_partitions * _SALTS_PER_PARTITION).alias("pieces"),
    )
    return [
        tuple(row)
        for row in buckets.filter(f"pieces > {_SALTS_PER_PARTITION // 2}").collect()
    ]
