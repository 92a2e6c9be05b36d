"""Distributed row numbering and top-k queries that avoid moving a large table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.sql_text import comma_separated
from statmart.operators.joins import fits_broadcast, join_lookup
from statmart.scratch import stage

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_INDEX_LIMIT = 2**33
# Maximum k for which a global top-k is merged in a single task.
_MERGED_TOP_LIMIT = 10_000


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive bigint row number starting at 1. The sort order must have no ties."""
    partitioned = _range_partition_and_sort(rows, order_by)
    position = f"{_range_offset_expr(partitioned, '1')} + _index + 1"
    return partitioned.selectExpr(
        "* EXCEPT (_range, _index)", f"{position} AS {output_col}"
    )


def number_stored(
    rows: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Number rows of known size like `number_rows`, sorting in one task if they are small enough to broadcast."""
    if not fits_broadcast(rows):
        return number_rows(rows, order_by, output_col)
    return index_in_partitions(rows.coalesce(1), order_by, output_col).withColumn(
        output_col, F.col(output_col) + 1
    )


def running_sum(
    rows: DataFrame, order_by: Order, value_expr: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer expression. The sort order must have no ties."""
    partitioned = _range_partition_and_sort(rows, order_by)
    local_sum = f"sum({value_expr}) OVER (PARTITION BY _range ORDER BY _index)"
    global_sum = f"{_range_offset_expr(partitioned, value_expr)} + {local_sum}"
    return partitioned.selectExpr(
        "* EXCEPT (_range, _index)", f"{global_sum} AS {output_col}"
    )


def number_rows_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Number rows like `number_rows`, restarting at 1 in each group. Large groups span multiple tasks."""
    # Wrap the group keys in a struct to make the join null-safe.
    numbered = number_rows(rows, [*group_by, *order_by], output_col).withColumn(
        "_group", F.struct(*group_by)
    )
    # Without staging, Spark estimates the aggregate to be as large as its input and never broadcasts it.
    group_stats = numbered.groupBy("_group").agg(
        F.expr(f"min({output_col}) AS _start"), F.expr("count(*) AS count")
    )
    offsets = stage(group_stats, "group-starts")
    joined = join_lookup(
        numbered,
        offsets.drop("count"),
        ["_group"],
        spread_by=[output_col],
        key_counts=offsets,
    )
    return joined.selectExpr(
        *rows.columns, f"{output_col} - _start + 1 AS {output_col}"
    )


class LineIndex:
    """Bitmap index that numbers matching rows by their unique ``line_no``, without sorting or staging them.

    A single pass sets a bit for each line matching the predicate, packing 64 consecutive lines per word. Only
    the words are sorted, to compute a prefix sum of set bits. Row numbers then come from a skew-free join.
    The same pass computes ``measures``, the named additive aggregates returned by `totals`.
    """

    def __init__(self, rows: DataFrame, predicate: str, /, **measures: str):
        self._measures = list(measures)
        bitmap = rows.groupBy(F.expr("line_no >> 6 AS _word")).agg(
            F.expr(f"bit_or(if({predicate}, 1L << int(line_no & 63), 0L)) AS _bits"),
            *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in measures.items()),
        )
        self._words = running_sum(bitmap, ["_word"], "bit_count(_bits)", "_last_number")

    def number(self, matching_rows: DataFrame, output_col: str) -> DataFrame:
        """Add a consecutive bigint row number, starting at 1, to rows that match the predicate."""
        bitmap = self._words.select("_word", "_bits", "_last_number")
        joined = matching_rows.join(bitmap, F.expr("line_no >> 6 = _word"))
        position = "_last_number + 1 - bit_count(_bits >>> int(line_no & 63))"
        return joined.selectExpr(
            "* EXCEPT (_word, _bits, _last_number)", f"{position} AS {output_col}"
        )

    def totals(self) -> dict[str, int]:
        """Return each measure's total over all rows, including those that do not match the predicate."""
        sum_exprs = (f"ifnull(sum({name}), 0) AS {name}" for name in self._measures)
        return self._words.selectExpr(*sum_exprs).first().asDict()


def top_rows(
    rows: DataFrame, order_by: Order, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows in sort order with an int position, or all rows if ``k`` is negative."""
    if 0 <= k <= _MERGED_TOP_LIMIT:
        # Each task keeps only its local top k, and the window receives at most k rows.
        return (
            rows.orderBy(*order_by)
            .limit(k)
            .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
        )
    return _filter_top_k(number_rows(rows, order_by, output_col), k, output_col)


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group with an int position.

    For ``k`` up to a threshold (1000 by default), Spark also applies the limit before the shuffle, so each task
    emits at most ``k`` rows per group. Above the threshold, groups are range-partitioned instead.
    """
    if (
        not 0
        <= k
        <= int(
            rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    ):
        return _filter_top_k(
            number_rows_per_group(rows, group_by, order_by, output_col), k, output_col
        )
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(output_col, position).filter(f"{output_col} <= {k}")


def index_in_partitions(rows: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Sort each partition and add a zero-based row index within it, without a shuffle."""
    index_expr = f"monotonically_increasing_id() % {_INDEX_LIMIT} AS {output_col}"
    return rows.sortWithinPartitions(*order_by).selectExpr("*", index_expr)


def _filter_top_k(numbered: DataFrame, k: int, position_col: str) -> DataFrame:
    top_k = numbered if k < 0 else numbered.filter(f"{position_col} <= {k}")
    return top_k.withColumn(position_col, F.col(position_col).cast("int"))


def _range_partition_and_sort(rows: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID (``_range``) and local row index (``_index``).

    The result is staged because Spark resamples the range boundaries on every action.
    """
    partitioned = index_in_partitions(
        rows.repartitionByRange(*order_by), order_by, "_index"
    )
    return stage(
        partitioned.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )


def _range_offset_expr(partitioned: DataFrame, value_expr: str) -> str:
    """Build SQL for the sum of ``value_expr`` over preceding partitions. Collects one value per partition."""
    if len(partitioned.inputFiles()) == 1:
        return "0L"
    sums = dict(
        partitioned.groupBy("_range").agg(F.expr(f"sum({value_expr})")).collect()
    )
    offsets = accumulate(
        (sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))),
        initial=0,
    )
    return f"array({comma_separated(f'{offset}L' for offset in offsets)})[_range]"
