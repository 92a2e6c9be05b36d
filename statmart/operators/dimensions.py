"""Build the country dimension: extract members, look up regions and assign stable surrogate keys."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import FALLBACK_REGION
from statmart.functions.cells import has_text, trim_whitespace
from statmart.functions.sql_text import comma_separated
from statmart.operators.numbering import number_rows, number_stored
from statmart.scratch import stage
from statmart.session import run_concurrently

# The country dimension's natural key, surrogate key, and sort order for assigning new surrogate keys.
_COUNTRY_KEYS = ("country_name", "country_id", ("created_at", "first_line"))


def with_region(
    df: DataFrame, lookup: DataFrame, join_key: str = "country_name"
) -> DataFrame:
    """Add ``region`` and ``continent`` to rows that are already aggregated by country."""
    regions = lookup.selectExpr(f"country AS {join_key}", "region", "continent")
    return df.join(regions, join_key, "left").fillna(
        FALLBACK_REGION, ["region", "continent"]
    )


def feed_countries(feed: DataFrame, seen_at: datetime) -> DataFrame:
    """Return a feed's distinct trimmed country names, each with its ``first_line`` and row ``count``."""
    return _aggregate_countries(feed).withColumns(
        dict.fromkeys(("created_at", "updated_at"), F.lit(seen_at))
    )


def delivered_countries(deliveries: DataFrame) -> DataFrame:
    """Like `feed_countries`, but across deliveries, with each name's first-seen and last-seen timestamps."""
    return (
        _aggregate_countries(deliveries, "fetched_at")
        .groupBy("country_name")
        .agg(
            F.expr("min_by(first_line, fetched_at) AS first_line"),
            F.expr("min(fetched_at) AS created_at"),
            F.expr("max(fetched_at) AS updated_at"),
        )
    )


def country_changes(
    current: DataFrame, members: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the `dimension_changes` for members from `feed_countries` or `delivered_countries`."""
    return dimension_changes(current, with_region(members, lookup), *_COUNTRY_KEYS)


def new_countries(
    current: DataFrame, members: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return only the rows that `country_changes` would insert."""
    return _new_members(current, with_region(members, lookup), *_COUNTRY_KEYS)


def dimension_changes(
    current: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    surrogate_key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert into a dimension, given incoming members that are unique on ``natural_key``.

    Existing members take the incoming attributes (SCD Type 1) but keep their surrogate key and ``created_at``.
    New members get the next surrogate keys in ``order_by`` order, and absent members are not deleted.
    The merge is idempotent: merging the same members again returns no rows.
    """

    def build_merge_expr(name: str) -> str:
        if name in (natural_key, "created_at") or name not in incoming.columns:
            return f"old.{name}"
        if name == "updated_at":
            return "greatest(old.updated_at, new.updated_at) AS updated_at"
        return f"if(new.{natural_key} IS NULL, old.{name}, new.{name}) AS {name}"

    matched = current.alias("old").join(
        incoming.alias("new"), F.expr(f"old.{natural_key} = new.{natural_key}")
    )
    after_expr = (
        f"struct({comma_separated(map(build_merge_expr, current.columns))}) AS after"
    )
    before_after = matched.selectExpr("struct(old.*) AS before", after_expr)
    updates = before_after.filter("before IS DISTINCT FROM after").select("after.*")
    inserts = _new_members(current, incoming, natural_key, surrogate_key, order_by)
    return updates.unionByName(inserts, allowMissingColumns=True).select(
        *current.columns
    )


def with_country_keys(members: DataFrame, current: DataFrame) -> DataFrame:
    """Stage members that are unique on ``country_name`` and add their existing or newly assigned ``country_id``.

    New members are flagged ``is_new`` and assigned keys in ``first_line`` order.
    """
    joined = members.join(
        current.select("country_name", "country_id"), "country_name", "left"
    )
    stage_members = partial(
        stage, joined.selectExpr("*", "country_id IS NULL AS is_new"), "members"
    )
    get_max_key = current.selectExpr("ifnull(max(country_id), 0)").first
    staged, (max_key,) = run_concurrently(
        members.sparkSession, [stage_members, get_max_key]
    )
    numbered = number_stored(staged, [F.desc("is_new"), "first_line"])
    key_expr = f"ifnull(country_id, {max_key} + position) AS country_id"
    return numbered.selectExpr("* EXCEPT (country_id, position)", key_expr)


def _new_members(
    current: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    surrogate_key: str,
    order_by: Sequence[str],
) -> DataFrame:
    max_key = current.selectExpr(f"ifnull(max({surrogate_key}), 0)").scalar()
    numbered = number_rows(
        incoming.join(current, natural_key, "left_anti"), order_by, surrogate_key
    )
    return numbered.withColumn(surrogate_key, max_key + F.col(surrogate_key))


def _aggregate_countries(df: DataFrame, *group_cols: str) -> DataFrame:
    trimmed = df.filter(has_text("country")).withColumn(
        "country_name", trim_whitespace("country")
    )
    aggs = F.expr("min(line_no) AS first_line"), F.expr("count(*) AS count")
    return trimmed.groupBy("country_name", *group_cols).agg(*aggs)
