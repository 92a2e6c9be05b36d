"""Convert landed responses to outputs, parsing and serializing each body according to its source's settings."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.cells import is_blank
from statmart.functions.csv_text import (
    block_lines,
    join_cells,
    line_blocks,
    split_cells,
)
from statmart.functions.json_text import (
    block_elements,
    member_texts,
    to_cell_text,
    member_cell_texts,
)
from statmart.functions.sql_text import let_binding, quoted, text_array
from statmart.operators.csv_payloads import (
    SELECTED_CELLS,
    parse_csv,
    with_selected_cells,
    with_column_indices,
)
from statmart.operators.documents import (
    BLOCK_RECORDS,
    validate_documents,
    distinct_blocks,
    find_records,
    record_blocks,
)
from statmart.operators.envelopes import TRANSFORMS, Transform
from statmart.operators.joins import join_lookup
from statmart.operators.shaping import filter_by_values

OK = "ok"
# Metadata columns included in every row derived from a response.
RESPONSE = (
    "payload_id",
    "run_id",
    "source",
    "fetched_at",
    "output_file",
    "output_format",
    "refusal",
)

_IS_CSV = "input_format = 'csv'"
# The header line of a CSV body counts as its first record.
_RECORDS = f"if({_IS_CSV}, {block_lines('block')}, {BLOCK_RECORDS})"


def distinct_payloads(df: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``, since a response can be stored more than once as identical rows.

    This triggers a shuffle, so call it where the rows are smallest: before or after their bodies are parsed.
    """
    return df.dropDuplicates(["payload_id"])


def with_source_settings(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the source settings and add ``refusal``, the rejection reason due to settings or a failed fetch."""
    rejection_reason = """
        CASE WHEN enabled IS NULL THEN 'unknown_source'
             WHEN NOT enabled THEN 'disabled'
             WHEN lacks_url THEN 'no_url'
             WHEN body IS NULL THEN 'fetch_failed'
             WHEN output_format NOT IN ('csv', 'json') THEN 'bad_format'
        END"""
    settings = sources.withColumn("lacks_url", is_blank("url"))
    joined = join_lookup(payloads, settings, ["source"], spread_by=["payload_id"])
    return joined.selectExpr("*", f"{rejection_reason} AS refusal")


def filter_by_input_format(
    payloads: DataFrame, sources: DataFrame, input_format: str
) -> DataFrame:
    """Return payloads with a non-null body from sources using the given format, adding ``output_format``."""
    matching_sources = filter_by_values(sources, input_format=input_format).select(
        "source", "output_format"
    )
    fetched = payloads.filter("body IS NOT NULL")
    return join_lookup(
        fetched, matching_sources, ["source"], spread_by=["payload_id"], how="inner"
    )


def csv_outputs(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Parse accepted CSV-to-CSV responses into blocks of ``rows``, projected to each source's ``columns``."""
    accepted = with_source_settings(payloads, sources).filter(
        "refusal IS NULL AND input_format = 'csv' AND output_format = 'csv'"
    )
    parsed = distinct_blocks(parse_csv(accepted))
    projected = with_selected_cells(parsed, "ifnull(headers, array_distinct(header))")
    return projected.select("source", "payload_id", "first_record", "columns", "rows")


def response_blocks(
    payloads: DataFrame,
    sources: DataFrame,
    transforms: Mapping[str, Transform] = TRANSFORMS,
) -> DataFrame:
    """Split accepted CSV and JSON responses into `record_blocks`. Rejected responses keep a placeholder row.

    Each block includes its source settings, an ``in_envelope`` flag and the body's column names as ``header``.
    The names come from the CSV header line, the transform, or the sorted keys of the first record.
    """
    with_settings = with_source_settings(payloads, sources)
    validated = validate_documents(
        with_settings, f"if(refusal IS NULL AND NOT {_IS_CSV}, body, NULL)"
    )
    envelope_key = f"string({_dispatch_by_source(transforms, lambda transform: quoted(transform.key))})"
    csv_blocks = f"struct(string(NULL) AS property, false AS is_whole, {line_blocks('body')} AS blocks)"
    blocks_expr = F.expr(
        f"CASE WHEN refusal IS NOT NULL THEN NULL WHEN {_IS_CSV} THEN {csv_blocks} ELSE found END"
    )
    extracted = find_records(
        validated, envelope_key, unwrap="output_format = 'csv'"
    ).withColumn("found", blocks_expr)

    def split_block(block: str) -> str:
        return f"if({_IS_CSV}, {block_lines(block)}, {block_elements(block)})"

    first_block = "get(found.blocks, 0)"
    header_expr = f"""
        CASE WHEN {_IS_CSV} THEN {split_cells("element")}
             WHEN output_format != 'csv' THEN NULL
             WHEN found.property = {envelope_key}
             THEN {_dispatch_by_source(transforms, lambda transform: text_array(transform.columns))}
             ELSE ifnull(if(is_json, sort_array(map_keys({member_texts("element")})), NULL), array('value'))
        END"""
    first_record = (
        f"if(found.is_whole, {first_block}, get({split_block(first_block)}, 0))"
    )
    blocks = record_blocks(
        extracted, split_block, header=let_binding(first_record, "element", header_expr)
    )
    return blocks.selectExpr("*", f"(property = {envelope_key}) IS TRUE AS in_envelope")


def validate_responses(
    payloads: DataFrame,
    sources: DataFrame,
    transforms: Mapping[str, Transform] = TRANSFORMS,
) -> DataFrame:
    """Compute `response_statuses` without building outputs or shuffling response bodies."""

    def build_count_sql(transform: Transform) -> str:
        return f"aggregate(records, 0, (total, element) -> total + {transform.count})"

    count_expr = f"""
        CASE WHEN {_IS_CSV} THEN array_size(records) - int(first_record = 1)
             WHEN in_envelope THEN {_dispatch_by_source(transforms, build_count_sql)}
             ELSE array_size(records)
        END"""
    blocks = response_blocks(payloads, sources, transforms).selectExpr(
        "*", f"{_RECORDS} AS records"
    )
    return response_statuses(
        blocks.selectExpr(
            *RESPONSE, "first_record", f"{count_expr} AS records"
        ).distinct(),
        "records",
    )


def output_lines(
    blocks: DataFrame, transforms: Mapping[str, Transform] = TRANSFORMS
) -> DataFrame:
    """Return one row per CSV or JSON output ``line``, with ``record_no`` and ``part_no`` as the sort keys.

    For CSV, ``header`` uses the source's configured headers, falling back to the body's. Non-object records
    go in the ``value`` column. JSON output has one line per record of a CSV body or envelope; other bodies
    pass through unchanged. A response or record that produces no output keeps a row with a null ``line``.
    """
    columns_expr = (
        "ifnull(if(output_format = 'csv', headers, NULL), array_distinct(header))"
    )
    indexed = with_column_indices(blocks, columns_expr).withColumn(
        "header", F.expr(f"if(output_format = 'csv', {join_cells('columns')}, NULL)")
    )
    records = indexed.selectExpr(
        "* EXCEPT (block)", f"posexplode_outer({_RECORDS}) AS (place, element)"
    )
    should_parse_json = "is_json AND (in_envelope OR output_format = 'csv')"
    parsed = records.selectExpr(
        "*",
        "ifnull(first_record + place, 1) AS record_no",
        f"if({should_parse_json}, {member_cell_texts('element')}, NULL) AS fields",
        f"if({_IS_CSV}, {let_binding(split_cells('element'), 'cells', SELECTED_CELLS)}, NULL) AS cells",
    )
    parsed, transforms = _with_transform_records(parsed, transforms)
    default_objects = f"array(ifnull(fields, map('value', if(is_json, {to_cell_text('element')}, element))))"
    objects_expr = f"if(in_envelope, {_dispatch_by_source(transforms, Transform.as_cells)}, {default_objects})"
    lines_expr = f"""
        CASE WHEN element IS NULL OR {_IS_CSV} AND record_no = 1 THEN NULL
             WHEN {_IS_CSV} AND output_format = 'csv' THEN array({join_cells("cells")})
             WHEN {_IS_CSV} THEN array(to_json(map_from_arrays(columns, cells)))
             WHEN output_format = 'csv'
             THEN transform({objects_expr}, object -> {join_cells("transform(columns, name -> object[name])")})
             WHEN in_envelope THEN {_dispatch_by_source(transforms, Transform.as_json)}
             ELSE array(element)
        END"""
    return parsed.selectExpr(
        *RESPONSE,
        "header",
        "record_no",
        f"posexplode_outer({lines_expr}) AS (part_no, line)",
    )


def response_statuses(df: DataFrame, count_expr: str, *measures: Column) -> DataFrame:
    """Sum ``count_expr`` per response to derive its ``status`` and, if successful, its ``record_count``."""
    totals = df.groupBy(*RESPONSE).agg(
        F.expr(f"ifnull(sum({count_expr}), 0) AS records"), *measures
    )
    record_count = "if(output_format = 'json', 1L, records)"
    statuses = totals.selectExpr(
        "*", f"ifnull(refusal, if({record_count} = 0, 'no_records', '{OK}')) AS status"
    )
    return statuses.selectExpr(
        "*", f"if(status = '{OK}', {record_count}, NULL) AS record_count"
    )


def run_summary(statuses: DataFrame) -> DataFrame:
    """Return each run's start time and its counts of successful, failed and total responses."""
    return statuses.groupBy("run_id").agg(
        F.expr("min(fetched_at) AS started_at"),
        F.expr(f"count_if(status = '{OK}') AS succeeded"),
        F.expr(f"count_if(status != '{OK}') AS failed"),
        F.expr("count(*) AS total"),
    )


def _with_transform_records(
    elements: DataFrame, transforms: Mapping[str, Transform]
) -> tuple[DataFrame, dict[str, Transform]]:
    """Add a records column per transform, and return the result with transforms that reference those columns.

    Each expression then appears only once in the query plan, however many output formats use it.
    """
    record_exprs, updated_transforms = [], {}
    for index, (source, transform) in enumerate(transforms.items()):
        transform_applies = f"in_envelope AND source = {quoted(source)}"
        record_exprs.append(
            f"if({transform_applies}, {transform.records}, NULL) AS records_{index}"
        )
        updated_transforms[source] = replace(transform, records=f"records_{index}")
    return elements.selectExpr("*", *record_exprs), updated_transforms


def _dispatch_by_source(
    transforms: Mapping[str, Transform], build_sql: Callable[[Transform], str]
) -> str:
    """Build SQL that applies the transform for each row's source, or yields null if it has none."""
    cases = [
        f"WHEN {quoted(source)} THEN {build_sql(transform)}"
        for source, transform in transforms.items()
    ]
    return f"CASE source {' '.join(cases)} END" if cases else "NULL"
