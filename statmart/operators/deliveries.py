"""Change data capture and merging for deliveries, each a full snapshot identified by ``fetched_at``.

Any number of deliveries is processed in one query plan, with the same result as applying them sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import CALENDAR_YEARS
from statmart.functions.sql_text import comma_separated
from statmart.operators.cleaning import clean_migration
from statmart.operators.joins import join_lookup
from statmart.operators.numbering import number_rows, top_per_group

_KEY = ("country_name", "year")
_ROW_KEY = ["fetched_at", "line_no"]
_YEAR_COLUMNS = {year: f"in_{year}" for year in CALENDAR_YEARS.years}


def latest_delivery_timestamp(deliveries: DataFrame) -> int | None:
    """Return the latest ``fetched_at`` in epoch microseconds, or None if there are no rows."""
    return deliveries.selectExpr("unix_micros(max(fetched_at))").first()[0]


def new_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are not stored yet.

    Rows are matched on ``fetched_at`` and ``line_no``, so replaying input is safe. A replayed row with
    different values fails the job, because the line numbers are then unreliable.
    """
    cells = F.struct(
        *(
            f"`{name}`"
            for name in incoming.columns
            if name not in (*_ROW_KEY, "landed_at")
        )
    )
    existing = stored.select(*_ROW_KEY, cells.alias("_cells"))
    stored_cells = F.col("_cells")
    error_msg = F.expr(
        "'Line ' || line_no || ' of the delivery of ' || fetched_at || ' has changed'"
    )
    is_unchanged = stored_cells.eqNullSafe(cells)
    is_new = (
        F.when(stored_cells.isNull(), True)
        .when(is_unchanged, False)
        .otherwise(F.raise_error(error_msg))
    )
    return incoming.join(existing, _ROW_KEY, "left").filter(is_new).drop("_cells")


def delivery_sequence(df: DataFrame) -> DataFrame:
    """Return each delivery's ``position``, ``fetched_at`` and ``replaced_at`` (next ``fetched_at``, or null)."""
    numbered = number_rows(df.select("fetched_at").distinct(), ["fetched_at"])
    # Emit each timestamp for its own position and the previous one. Unlike lead, this avoids a global window.
    exploded = numbered.selectExpr("*", "explode(array(0, 1)) AS step").filter(
        "position > step"
    )
    return exploded.groupBy(F.expr("position - step AS position")).agg(
        F.expr("min(fetched_at) AS fetched_at"),
        F.expr("max(fetched_at) FILTER (WHERE step = 1) AS replaced_at"),
    )


def delivery_changes(
    deliveries: DataFrame,
    baseline: DataFrame | None = None,
    *,
    from_empty: bool = False,
) -> DataFrame:
    """Return the totals each delivery added, removed or revised, keyed by ``country_name`` and ``year``.

    The earliest delivery is compared with ``baseline``, a rollup with ``total_arrivals``. Without a baseline
    it serves as the initial snapshot and produces no changes. With ``from_empty``, the baseline rows are
    also reported, as added at their ``last_updated``.
    """
    sequence = delivery_sequence(deliveries)
    snapshots = join_lookup(
        _pivot_yearly_totals(deliveries),
        sequence,
        ["fetched_at"],
        spread_by=["country_name"],
    )
    if baseline is not None:
        earliest = sequence.filter("position = 1").select("fetched_at").scalar()
        added_at = "last_updated AS fetched_at" if from_empty else "NULL AS fetched_at"
        initial = baseline.selectExpr(
            *_KEY, "total_arrivals", "0L AS position", added_at
        )
        snapshots = snapshots.unionByName(
            initial.withColumn("replaced_at", earliest), allowMissingColumns=True
        )
    # One total per key and delivery keeps window partitions small. Duplicate baseline keys use the largest total.
    window = "OVER (PARTITION BY country_name, year ORDER BY position, total)"
    with_previous = _unpivot_years(snapshots.repartition("country_name")).selectExpr(
        "*",
        f"if(lag(position) {window} = position - 1, lag(total) {window}, NULL) AS previous",
        f"if(lead(position) {window} <= position + 1, NULL, replaced_at) AS removed_at",
    )
    # Each total emits an upsert for its own delivery, and a delete if the next delivery lacks its key.
    upserted_at = (
        "if(position > 1, fetched_at, NULL)" if baseline is None else "fetched_at"
    )
    stack_expr = f"stack(2, {upserted_at}, previous, total, removed_at, total, NULL)"
    events = with_previous.selectExpr(
        *_KEY, f"{stack_expr} AS (fetched_at, old_estimate, new_estimate)"
    )
    return events.filter(
        "fetched_at IS NOT NULL AND old_estimate IS DISTINCT FROM new_estimate"
    ).selectExpr(
        "fetched_at",
        *_KEY,
        """CASE WHEN old_estimate IS NULL THEN 'added' WHEN new_estimate IS NULL THEN 'removed'
                ELSE 'revised'
           END AS change""",
        "old_estimate",
        "new_estimate",
    )


def apply_changes(rollup: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from `delivery_changes` to the rollup.

    The latest change per key determines its row and ``last_updated``. Keys without changes are left as is.
    """
    updates = changes.selectExpr(
        *_KEY, "new_estimate AS total_arrivals", "fetched_at AS last_updated"
    )
    # This runs in the same task as change detection, and one sort uses less memory than an aggregation's
    # two hash tables.
    latest = top_per_group(
        rollup.unionByName(updates), _KEY, [F.desc("last_updated")], 1
    )
    return latest.filter(
        "total_arrivals IS NOT NULL AND last_updated IS NOT NULL"
    ).select(*updates.columns)


def merge_deliveries(rollup: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into the rollup. Every delivery must be complete and newer than the rollup."""
    # Change detection already co-partitions the rollup rows with their changes. Reusing those rows as the
    # initial inserts into an empty rollup avoids another scan and shuffle.
    return apply_changes(
        rollup.limit(0), delivery_changes(deliveries, baseline=rollup, from_empty=True)
    )


def rollup_history(
    deliveries: DataFrame, sequence: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return the `merge_deliveries` result as of each delivery, computed in a single query plan.

    ``sequence`` has one row per delivery, including empty ones, with its ``fetched_at`` and its 1-based
    ``position`` after the baseline. Its columns are included in the output.
    """
    snapshots = _pivot_yearly_totals(deliveries).join(
        F.broadcast(sequence), "fetched_at"
    )
    initial = baseline.selectExpr(
        *_KEY, "total_arrivals", "0L AS position", "last_updated AS fetched_at"
    )
    totals = _unpivot_years(
        snapshots.unionByName(initial, allowMissingColumns=True).repartition(
            "country_name"
        )
    )
    # Each key has at most one row per delivery here, so window partitions stay small.
    window = "OVER (PARTITION BY country_name, year ORDER BY position)"
    is_unchanged = (
        f"lag(position) {window} = position - 1 AND lag(total) {window} = total"
    )
    changes = totals.withColumn(
        "changed_at", F.expr(f"if({is_unchanged}, NULL, fetched_at)")
    )
    return changes.selectExpr(
        "fetched_at",
        *_KEY,
        *sequence.drop("fetched_at").columns,
        "total AS total_arrivals",
        f"max(changed_at) {window} AS last_updated",
    ).filter("position > 0")


def _pivot_yearly_totals(deliveries: DataFrame) -> DataFrame:
    """Pivot to one row per delivery and country, with a total column per year (null if the year has no rows).

    The wide format shuffles each country name and delivery timestamp once, rather than once per year.
    """
    # Spark's built-in pivot would first shuffle one row per year.
    aggs = (
        f"sum(arrivals) FILTER (WHERE year = {year}) AS {name}"
        for year, name in _YEAR_COLUMNS.items()
    )
    return (
        clean_migration(deliveries)
        .groupBy("fetched_at", "country_name")
        .agg(*map(F.expr, aggs))
    )


def _unpivot_years(pivoted: DataFrame) -> DataFrame:
    """Unpivot `_pivot_yearly_totals` output, and any rollup rows unioned with it, to ``year`` and ``total``."""
    total_cols = _YEAR_COLUMNS | (
        {"year": "total_arrivals"} if "year" in pivoted.columns else {}
    )
    stack_args = comma_separated(
        f"{year}, {column}" for year, column in total_cols.items()
    )
    id_cols = pivoted.drop("year", *total_cols.values()).columns
    unpivoted = pivoted.select(
        *id_cols, F.expr(f"stack({len(total_cols)}, {stack_args}) AS (year, total)")
    )
    return unpivoted.filter("total IS NOT NULL")
