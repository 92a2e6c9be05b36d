"""DuckDB SQL for `statmart.queries.reports`, built on the SQL for the underlying metrics."""

from statmart.queries import insights_sql, trees_sql
from statmart.queries.inputs_sql import amount, format_percent

_REPORT_LINES_ALIAS = "lines({key}section_no, row_no, heading, label, value)"
_SOURCE_SHARE = f"if(year_total > 0, {format_percent('share')}, '0%')"

YEAR_REPORT = f"""
WITH tops AS ({insights_sql.TOP_SOURCES_BY_YEAR}),
years AS (
    SELECT * FROM ({insights_sql.YEARLY_CONCENTRATION})
    JOIN ({insights_sql.YEAR_OVER_YEAR}) USING (year, year_total)),
{_REPORT_LINES_ALIAS.format(key="year, ")} AS (
    SELECT year, 1, 1, 'Overview', 'Arrivals', {amount("year_total")} FROM years
    UNION ALL SELECT year, 1, 2, 'Overview', 'Source countries', source_count::VARCHAR FROM years
    UNION ALL SELECT year, 1, 3, 'Overview', 'Change on the year before',
        {format_percent("change", undefined="N/A%")} FROM years
    UNION ALL SELECT year, 2, position, 'Largest sources', position || '. ' || country,
        {amount("estimate")} || ' (' || {_SOURCE_SHARE} || ')' FROM tops
    UNION ALL SELECT year, 3, 1, 'Concentration', 'Held by the top 5',
        {format_percent("concentration", undefined="N/A%")} || ' of year total' FROM years
    UNION ALL SELECT year, 3, 2, 'Concentration', 'Leading source',
        country || ' leads with ' || {_SOURCE_SHARE} FROM tops WHERE position = 1)
SELECT year, section_no, row_no, 'Arrivals in ' || year AS title, heading, label, value FROM lines"""

SERIES_REPORT = f"""
WITH figures AS (
    SELECT *, 'Period ' || first_year || '-' || last_year AS period
    FROM ({insights_sql.SERIES_STATS}) JOIN ({insights_sql.SERIES_TRENDS}) USING (country)
    JOIN ({insights_sql.LINE_CHART_EXTENTS}) USING (country)),
{_REPORT_LINES_ALIAS.format(key="country, ")} AS (
    SELECT country, 1, 1, period, 'Arrivals', {amount("total")} FROM figures
    UNION ALL SELECT country, 1, 2, period, 'Yearly average', {amount("average")} FROM figures
    UNION ALL SELECT country, 1, 3, period, 'Change over the period', {format_percent("overall_change")}
        FROM figures
    UNION ALL SELECT country, 2, 1, 'Peak and low', 'Peak year',
        peak_year || ' - ' || {amount("max_estimate")} FROM figures
    UNION ALL SELECT country, 2, 2, 'Peak and low', 'Lowest year',
        low_year || ' - ' || {amount("min_estimate")} FROM figures
    UNION ALL SELECT country, 2, 3, 'Peak and low', 'Range', {amount("spread")} FROM figures
    UNION ALL SELECT country, 3, 1, 'Trends', 'Last 3 figures',
        trend || ' (' || {format_percent("recent_change")} || ')' FROM figures
    UNION ALL SELECT country, 3, 2, 'Trends', 'Change from 2019 to 2020', {format_percent("impact_change")}
        FROM figures
    UNION ALL SELECT country, 3, 3, 'Trends', 'First figure (' || first_year || ')',
        {amount("first_estimate")} FROM figures
    UNION ALL SELECT country, 3, 4, 'Trends', 'Latest figure (' || last_year || ')', {amount("last_estimate")}
        FROM figures)
SELECT country, section_no, row_no, 'Arrivals from ' || country AS title, heading, label, value FROM lines"""

POSITION_REPORT = f"""
WITH figures AS (
    SELECT * FROM ({insights_sql.RANK_AND_SHARE}) JOIN ({insights_sql.SERIES_VOLATILITY}) USING (country)),
{_REPORT_LINES_ALIAS.format(key="country, ")} AS (
    SELECT country, 1, 1, 'Standing', 'Rank', '#' || position || ' of ' || ranked || ' countries' FROM figures
    UNION ALL SELECT country, 1, 2, 'Standing', 'Share of all arrivals', {format_percent("share", 2)}
        FROM figures
    UNION ALL SELECT country, 1, 3, 'Standing', 'Arrivals', {amount("total")} FROM figures
    UNION ALL SELECT country, 2, 1, 'Pattern', 'Yearly average', {amount("average")} FROM figures
    UNION ALL SELECT country, 2, 2, 'Pattern', 'Stability', stability FROM figures
    UNION ALL SELECT country, 2, 3, 'Pattern', 'Coefficient of variation', {format_percent("cv")} FROM figures)
SELECT country, section_no, row_no, 'Position of ' || country AS title, heading, label, value FROM lines"""

SEGMENT_REPORT = f"""
WITH tops AS (SELECT * FROM ({trees_sql.TOP_SEGMENTS}) WHERE parent = 'age'),
trees AS ({trees_sql.SEGMENT_SHARES}),
{_REPORT_LINES_ALIAS.format(key="tree_id, ")} AS (
    SELECT tree_id, 1, position, 'Largest bands', coalesce(name, ''),
        {amount("value")} || ' (' || {format_percent("share")} || ')' FROM tops
    UNION ALL SELECT tree_id, 2, 1, 'Segments', 'All ages', {amount("total")} FROM trees
    UNION ALL SELECT tree_id, 2, 2, 'Segments', 'Working age (20-49)', {format_percent("working_age_share")}
        FROM trees
    UNION ALL SELECT tree_id, 2, 3, 'Segments', 'Young adults (20-39)', {format_percent("young_adult_share")}
        FROM trees
    UNION ALL SELECT tree_id, 3, 1, 'Leading band', 'Band', coalesce(name, '') FROM tops WHERE position = 1
    UNION ALL SELECT tree_id, 3, 2, 'Leading band', 'Share', {format_percent("share")} || ' of total'
        FROM tops WHERE position = 1)
SELECT tree_id, section_no, row_no, 'Age distribution' AS title, heading, label, value FROM lines"""

SUMMARY_REPORT = f"""
WITH tops AS (SELECT * FROM ({insights_sql.TOP_SOURCES_OVERALL}) WHERE scope = 'all_labels'),
overall AS (
    SELECT *, (SELECT min(first_year) || '-' || max(last_year)
               FROM ({insights_sql.LINE_CHART_EXTENTS})) AS period
    FROM ({insights_sql.DATASET_OVERVIEW})),
{_REPORT_LINES_ALIAS.format(key="")} AS (
    SELECT 1, 1, 'Totals', 'Arrivals ' || period, {amount("grand_total")} FROM overall
    UNION ALL SELECT 1, 2, 'Totals', 'Years covered', years::VARCHAR FROM overall
    UNION ALL SELECT 1, 3, 'Totals', 'Source countries', countries::VARCHAR FROM overall
    UNION ALL SELECT 1, 4, 'Totals', 'Yearly average', {amount("average_per_year")} FROM overall
    UNION ALL SELECT 2, position, 'Largest sources', position || '. ' || country,
        {amount("total")} || ' (' || {format_percent("share")} || ')' FROM tops
    UNION ALL SELECT 3, 1, 'Over the years', 'Peak year', peak_year || ' - ' || {amount("peak_total")}
        FROM overall
    UNION ALL SELECT 3, 2, 'Over the years', 'Lowest year', low_year || ' - ' || {amount("low_total")}
        FROM overall
    UNION ALL SELECT 3, 3, 'Over the years', 'Growth ' || period, {format_percent("growth")} FROM overall
    UNION ALL SELECT 3, 4, 'Over the years', 'Held by the top 5',
        {format_percent("concentration")} || ' of total' FROM tops WHERE position = 1
    UNION ALL SELECT 4, 1, 'Assessment', 'Leading source', country FROM tops WHERE position = 1
    UNION ALL SELECT 4, 2, 'Assessment', 'Growth trend', growth_trend FROM overall
    UNION ALL SELECT 4, 3, 'Assessment', 'Concentration risk', risk FROM tops WHERE position = 1)
SELECT section_no, row_no, 'Migration at a glance' AS title, heading, label, value FROM lines"""

DASHBOARD_REFRESH = f"""
SELECT 'year' AS report, count(*) AS key_count,
       coalesce(sum(5 + least(source_count, 5)), 0)::BIGINT AS row_count
FROM ({insights_sql.YEARLY_CONCENTRATION})
UNION ALL SELECT 'series', count(*), 10 * count(*) FROM ({insights_sql.SERIES_STATS})
UNION ALL SELECT 'position', count(*), 6 * count(*) FROM ({insights_sql.SERIES_STATS})
UNION ALL SELECT 'segment', count(DISTINCT tree_id), 5 * count(DISTINCT tree_id) + count(*)
    FROM ({trees_sql.TOP_SEGMENTS}) WHERE parent = 'age'
UNION ALL SELECT 'summary', least(count(*), 1), 11 * least(count(*), 1) + least(count(*), 5)
    FROM ({insights_sql.SERIES_STATS})"""
