"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot know whether it starts inside quotes. It therefore evaluates both initial
quote states in one pass, tracking for each which lines are inside quotes and how many records have started.
One summary row per split then propagates the actual state and the counts through each file. Only the lines
of multiline records are shuffled again, to be concatenated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.errors import InputError
from statmart.functions.csv_text import ends_within_quotes, split_cells
from statmart.operators.joins import join_lookup
from statmart.operators.numbering import running_sum
from statmart.operators.shaping import header_name, with_parsed
from statmart.scratch import stage

_SPLIT_KEYS = ["path", "start"]
_SPLIT_WINDOW = "PARTITION BY path, start ORDER BY place"
_FILE_WINDOW = "PARTITION BY path ORDER BY start"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row as string columns, and add ``file_id`` and ``line_no``.

    ``file_id`` is a hash of the path and ``line_no`` numbers records by path and position; existing columns with
    these names take precedence. Empty lines are skipped, empty and missing fields become null, and extra fields
    are dropped. Mismatched headers raise `InputError`. Each record must fit in a single task's memory.
    """
    lines_df = _read_numbered_lines(spark, path)
    headers = (
        _parse_records(lines_df.filter("record_no = 1"))
        .select("cells")
        .distinct()
        .head(2)
    )
    if len(headers) > 1:
        raise InputError(
            f"The files in {path} have different headers: {headers[0][0]} and {headers[1][0]}"
        )
    names = [
        name or f"_c{index}"
        for index, name in enumerate(headers[0].cells if headers else [])
    ]
    data_cols = (
        F.expr(f"nullif(get(cells, {index}), '')").alias(name)
        for index, name in enumerate(names)
    )
    metadata_cols = {"file_id": F.xxhash64("path"), "line_no": F.col("line_no")}
    missing_cols = (
        col.alias(name)
        for name, col in metadata_cols.items()
        if name not in map(header_name, names)
    )
    return _parse_records(lines_df.filter("record_no > 1")).select(
        *data_cols, *missing_cols
    )


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``path``, ``record_no`` and ``cells``. The header is record 1 and may vary by file."""
    return _parse_records(_read_numbered_lines(spark, path)).drop("line_no")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read physical lines with their record's per-file ``record_no`` and global ``line_no`` (excluding headers)."""
    lines_df = stage(_read_lines_with_quote_states(spark, path), "csv-lines")
    end_state_expr = "struct(array(ends_in[int(starts_in[0])], ends_in[int(starts_in[1])]) AS ends_in, begun)"
    aggregations = F.expr(f"max_by({end_state_expr}, place) AS last"), F.expr(
        "count(*) AS count"
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(*aggregations)
    # Each file has only one row per split here, so the window partitions stay small.
    states_df = _with_start_quote_state(
        splits_df.select(*_SPLIT_KEYS, "count", "last.*"), _FILE_WINDOW
    )
    counts_df = states_df.selectExpr(
        *_SPLIT_KEYS, "count", "int(starts_in[0]) AS way", "begun[way] AS own"
    )
    offsets_df = counts_df.selectExpr(
        "*",
        f"ifnull(sum(own) OVER ({_FILE_WINDOW} {_PRECEDING_ROWS_FRAME}), 0) AS earlier",
    )
    totals_df = running_sum(
        offsets_df, _SPLIT_KEYS, "own - int(earlier = 0 AND own > 0)", "total"
    )
    joined_df = join_lookup(
        lines_df,
        totals_df,
        _SPLIT_KEYS,
        spread_by=["place"],
        how="inner",
        key_counts=totals_df,
    )
    return joined_df.filter("starts_in[way] OR NOT is_empty").selectExpr(
        *_SPLIT_KEYS,
        "place",
        "line",
        "earlier + begun[way] AS record_no",
        "total - own + begun[way] AS line_no",
        "NOT starts_in[way] AND NOT ends_in[0] AS is_alone",
    )


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its terminator. ``begun`` is the running count of records started in its split.

    ``begun`` and ``starts_in`` have one element per initial state of the split: outside, then inside quotes.
    """
    # The reader splits on LF only, to preserve CRs inside fields. A bare CR also terminates a line.
    split_on_cr = r"split(value || '\n', r'(?<=\r)(?!\n)')"
    lines_expr = rf"if(instr(value, '\r') IN (0, length(value)), array(value || '\n'), {split_on_cr})"
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        f"explode_outer({lines_expr}) AS line",
    )
    lines_df = raw_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS place",
        r"line IN ('\n', '\r\n', '\r') AS is_empty",
        f"array({ends_within_quotes('line', False)}, {ends_within_quotes('line', True)}) AS ends_in",
    )
    count_exprs = (
        f"count_if(NOT starts_in[{state}] AND NOT is_empty) OVER ({_SPLIT_WINDOW})"
        for state in (0, 1)
    )
    return _with_start_quote_state(lines_df, _SPLIT_WINDOW).withColumn(
        "begun", F.array(*map(F.expr, count_exprs))
    )


def _with_start_quote_state(segments_df: DataFrame, window: str) -> DataFrame:
    """Add ``starts_in``: whether a segment starts inside quotes, for a window starting outside and inside them.

    ``ends_in`` likewise gives a segment's end state for each of its own start states, so a segment preserves,
    toggles or resets the state. The current state is the last reset value, inverted once per toggle since.
    """
    over_clause = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    parity_df = segments_df.selectExpr(
        "*", f"count_if(ends_in[0] AND NOT ends_in[1]) {over_clause} % 2 = 1 AS is_odd"
    )
    last_reset_expr = f"last(if(ends_in[0] = ends_in[1], ends_in[0] != is_odd, NULL), true) {over_clause} AS settled"
    starts_in_expr = "array(ifnull(settled, false) != is_odd, ifnull(settled, true) != is_odd) AS starts_in"
    return parity_df.selectExpr("*", last_reset_expr).selectExpr(
        *segments_df.columns, starts_in_expr
    )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records and return their ``path``, ``record_no``, ``line_no`` and parsed ``cells``."""
    concat_lines = F.expr(
        "array_join(sort_array(collect_list(struct(start, place, line))).line, '') AS line"
    )
    multiline_df = (
        lines_df.filter("NOT is_alone")
        .groupBy("path", "record_no", "line_no")
        .agg(concat_lines)
    )
    records_df = (
        lines_df.filter("is_alone").select(*multiline_df.columns).union(multiline_df)
    )
    trimmed_df = records_df.selectExpr(
        "* EXCEPT (line)", r"rtrim('\r\n', line) AS line"
    )
    # Block predicate pushdown: downstream filters on the cells must not run before the header is removed.
    return with_parsed(trimmed_df, cells=F.expr(split_cells("line"))).drop("line")
