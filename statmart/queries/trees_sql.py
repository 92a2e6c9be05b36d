"""DuckDB SQL for `statmart.queries.trees`. A recursive CTE traverses each tree breadth-first."""

from statmart.queries.inputs_sql import (
    parse_leading_integer,
    percent,
    parse_number_or_zero,
)

_TREE_CTES = """
names AS (
    SELECT tree_id, name AS parent, count(*) AS matches, min(line_no) AS up FROM tree_nodes GROUP BY 1, 2),
links AS (
    SELECT tree_nodes.*, coalesce(tree_nodes.parent, '') = '' AS is_root, coalesce(matches, 0) AS matches,
           if(matches = 1 AND NOT is_root, up, NULL) AS parent_line
    FROM tree_nodes LEFT JOIN names USING (tree_id, parent)),
walk AS (
    SELECT line_no, 0 AS depth, coalesce(name, '') AS path, [line_no] AS lineage
    FROM links WHERE parent_line IS NULL
    UNION ALL
    SELECT links.line_no, depth + 1, path || ' > ' || coalesce(name, ''), list_append(lineage, links.line_no)
    FROM links JOIN walk ON parent_line = walk.line_no),
verdicts AS (
    SELECT tree_id, count(*) AS node_count, count(*) FILTER (is_root) AS root_count,
           count(*) FILTER (NOT is_root AND matches = 0) AS missing_parents,
           count(*) FILTER (NOT is_root AND matches > 1) AS ambiguous_parents,
           count(*) - count(depth) AS cycle_rows,
           root_count = 1 AND missing_parents + ambiguous_parents + cycle_rows = 0 AS is_valid
    FROM links LEFT JOIN walk USING (line_no) GROUP BY tree_id),
sound AS (
    SELECT *, line_no NOT IN (SELECT parent_line FROM links WHERE parent_line IS NOT NULL) AS is_leaf
    FROM links JOIN walk USING (line_no) WHERE tree_id IN (SELECT tree_id FROM verdicts WHERE is_valid))"""

_COLOUR_THRESHOLDS = (10, 50, 200, 1000, 2000, 4000, 5000, 10000)
COLOUR_CLASS = " + ".join(
    f"(value >= {threshold})::INTEGER" for threshold in _COLOUR_THRESHOLDS
)

TREE_VALIDATION = f"WITH RECURSIVE {_TREE_CTES} SELECT * FROM verdicts"

TREE_PATHS = f"""
WITH RECURSIVE {_TREE_CTES}
SELECT line_no, tree_id, name, parent, depth, path, is_leaf FROM sound"""

TREE_TOTALS = f"""
WITH RECURSIVE {_TREE_CTES},
valued AS (SELECT *, coalesce({parse_number_or_zero("value")}, 0) AS own_value FROM sound),
sums AS (
    SELECT line_no, sum(own_value) AS total, count(*) - 1 AS descendants
    FROM (SELECT unnest(lineage) AS line_no, own_value FROM valued) GROUP BY line_no)
SELECT line_no, tree_id, name, own_value, total, descendants FROM valued JOIN sums USING (line_no)"""

TREEMAP_LEAVES = f"""
WITH RECURSIVE {_TREE_CTES}
SELECT *, {COLOUR_CLASS} AS colour_class, 0.5 + 0.5 * (value / 10 - 1000) / 99000 AS opacity
FROM (SELECT line_no, tree_id, name, {parse_number_or_zero("value")} AS value FROM sound WHERE is_leaf)"""

TOP_SEGMENTS = f"""
WITH children AS (SELECT * REPLACE ({parse_leading_integer("value")} AS value) FROM tree_nodes WHERE parent != '')
SELECT tree_id, parent,
       row_number() OVER (
           PARTITION BY tree_id, parent ORDER BY value DESC, name NULLS FIRST, line_no)::INTEGER AS position,
       name, value, {percent("value", "sum(value) OVER (PARTITION BY tree_id, parent)")} AS share
FROM children WHERE value IS NOT NULL QUALIFY position <= 5"""

SEGMENT_SHARES = f"""
WITH bands AS (SELECT tree_id, name, {parse_leading_integer("value")} AS people FROM tree_nodes WHERE parent = 'age')
SELECT tree_id, sum(people)::BIGINT AS total,
       coalesce(sum(people) FILTER (regexp_matches(name, '20-29|30-39|40-49')), 0)::BIGINT AS working_age,
       coalesce(sum(people) FILTER (regexp_matches(name, '20-29|30-39')), 0)::BIGINT AS young_adults,
       {percent("working_age", "total")} AS working_age_share,
       {percent("young_adults", "total")} AS young_adult_share
FROM bands WHERE people IS NOT NULL GROUP BY tree_id"""
