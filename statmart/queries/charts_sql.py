"""DuckDB SQL for `statmart.queries.charts`."""

from statmart.queries.inputs_sql import (
    FEATURES,
    REGION_COLUMNS,
    POINTS,
    format_fixed,
    format_thousands,
    parse_leading_integer,
    parse_leading_number,
    parse_number_or_null,
    text,
    parse_number_or_zero,
)
from statmart.queries.trees_sql import COLOUR_CLASS, TREEMAP_LEAVES

_YEARS = "unnest(range(2013, 2024))::INTEGER AS year"

_MAP_VALUES = f"""
map_values AS (
    SELECT country AS name, {parse_leading_integer("year", "INTEGER")} AS year,
           last({parse_leading_number("estimate")} ORDER BY line_no) AS value
    FROM annual_arrivals GROUP BY 1, 2)"""

_GDP_OUTPUT = f"""
output AS (
    SELECT entity, {parse_number_or_zero("year")} AS gdp_year, first(gdp ORDER BY line_no) AS gdp_cell,
           {parse_number_or_zero("gdp_cell")} AS dollars
    FROM gdp_feed GROUP BY 1, 2)"""

_MIGRATION_GDP_PAIRS = f"""{_GDP_OUTPUT},
firsts AS (
    SELECT country, {parse_number_or_zero("year")} AS y, first(estimate ORDER BY line_no) AS estimate
    FROM annual_arrivals WHERE {text("country")} IS NOT NULL GROUP BY 1, 2),
pairs AS (
    SELECT country, y::INTEGER AS year, estimate, gdp_cell, dollars
    FROM firsts LEFT JOIN country_lookup USING (country)
    JOIN output ON entity = coalesce(gdp_name, country) AND gdp_year = y
    WHERE y IN (FROM range(2013, 2024)))"""

_VISAS = f"""
latest AS (
    SELECT country, visa, last({parse_leading_integer("visa_sum")} ORDER BY line_no) AS people
    FROM visa_feed WHERE {text("country")} IS NOT NULL GROUP BY ALL),
axes AS (
    SELECT country, unnest([1, 2, 3, 4, 5, 6]) AS axis_no,
           unnest(['Citizens', 'Visitor', 'Work', 'Student', 'Resident', 'Other']) AS visa
    FROM (SELECT DISTINCT country FROM latest)),
profiles AS (SELECT *, coalesce(people, 0) AS value FROM axes LEFT JOIN latest USING (country, visa))"""

MAP_LAYER = f"""
WITH {FEATURES}, {_MAP_VALUES}
SELECT document_id, feature_no::INTEGER AS feature_no, year, name, value, {COLOUR_CLASS} AS colour_class
FROM (SELECT *, {_YEARS} FROM features) LEFT JOIN map_values USING (name, year)"""

MAP_TOOLTIPS = f"""
WITH {FEATURES}, {_MAP_VALUES}, {_GDP_OUTPUT},
names AS (
    SELECT DISTINCT name, coalesce(gdp_name, name) AS gdp_name
    FROM features LEFT JOIN country_lookup ON country = name WHERE name IS NOT NULL)
SELECT name, year, gdp_name, coalesce({format_thousands("nullif(value, 0)")}, 'No data') AS migration_text,
       coalesce('$' || CASE WHEN dollars >= 1e12 THEN {format_fixed("dollars / 1e12", 2)} || ' trillion'
                            WHEN dollars >= 1e9 THEN {format_fixed("dollars / 1e9", 2)} || ' billion'
                            WHEN dollars >= 1e6 THEN {format_fixed("dollars / 1e6", 2)} || ' million'
                            ELSE {format_thousands("dollars")} END, 'No data') AS gdp_text
FROM (SELECT *, {_YEARS} FROM names) LEFT JOIN map_values USING (name, year)
LEFT JOIN output ON entity = gdp_name AND gdp_year = year"""

MIGRATION_VS_GDP = f"""
WITH {_MIGRATION_GDP_PAIRS}
SELECT country, year, row_number() OVER (PARTITION BY country ORDER BY year)::INTEGER AS point_no,
       {parse_number_or_zero("estimate")} AS migration, dollars AS gdp
FROM pairs WHERE estimate != ''"""

SCATTER_EXTENTS = f"""
WITH ranges AS (
    SELECT country, min(gdp) * 0.95 AS gdp_low, max(gdp) * 1.05 AS gdp_high,
           min(migration) * 0.9 AS migration_low, max(migration) * 1.1 AS migration_high
    FROM ({MIGRATION_VS_GDP}) GROUP BY country)
SELECT *, '$' || CASE WHEN gdp_high >= 1e12 THEN {format_fixed("gdp_high / 1e12", 1)} || 'T'
                      WHEN gdp_high >= 1e9 THEN {format_fixed("gdp_high / 1e9", 0)} || 'B'
                      ELSE {format_fixed("gdp_high / 1e6", 0)} || 'M' END AS gdp_label,
       CASE WHEN migration_high >= 1e3 THEN {format_fixed("migration_high / 1e3", 1)} || 'k'
            ELSE {format_fixed("migration_high", 0)} END AS migration_label
FROM ranges"""

MIGRATION_GDP_FIT = f"""
WITH {_MIGRATION_GDP_PAIRS},
numbers AS (SELECT country, {parse_number_or_null("estimate")} AS y, {parse_number_or_null("gdp_cell")} / 1e9 AS x FROM pairs)
SELECT country, count(*)::INTEGER AS points, avg(x) AS mean_gdp_billions, avg(y) AS mean_migration,
       if(count(DISTINCT y) > 1, regr_slope(y, x), 0) AS slope,
       if(count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM numbers WHERE x + y IS NOT NULL GROUP BY country HAVING count(*) >= 3 AND count(DISTINCT x) > 1"""

VISA_PROFILES = f"""
WITH {_VISAS}
SELECT country, v[1] AS citizens, v[2] AS visitor, v[3] AS work, v[4] AS student,
       v[5] AS resident, v[6] AS other
FROM (SELECT country, list(value ORDER BY axis_no) AS v FROM profiles GROUP BY country)"""

VISA_PROFILES_SCALED = f"""
WITH {_VISAS}
SELECT country, axis_no, visa AS axis, value,
       value / greatest(0.5::DOUBLE, max(value) OVER (PARTITION BY country)) AS scaled
FROM profiles"""

RECONCILE_VISA_TOTALS = f"""
WITH {_VISAS},
sums AS (
    SELECT country, count(people)::INTEGER AS axes_present, sum(value)::BIGINT AS axes_total
    FROM profiles GROUP BY country)
SELECT *, published_total - axes_total AS difference,
       CASE WHEN difference = 0 THEN 'equal' WHEN difference != 0 THEN 'differs' ELSE 'no_total' END AS status
FROM sums
LEFT JOIN (SELECT country, people AS published_total FROM latest WHERE visa = 'TOTAL') USING (country)"""

COUNTRY_SCORECARD = f"""
WITH {POINTS}, {_VISAS}, {_GDP_OUTPUT},
totals AS (
    SELECT country, sum(estimate)::BIGINT AS total, max(year) AS last_year FROM points GROUP BY country),
mains AS (
    SELECT country, first(visa ORDER BY value DESC, axis_no) AS main_visa
    FROM profiles WHERE value > 0 GROUP BY country)
SELECT country, {REGION_COLUMNS}, total, row_number() OVER (ORDER BY total DESC, country) AS position, last_year,
       main_visa, dollars AS gdp
FROM totals LEFT JOIN country_lookup USING (country) LEFT JOIN mains USING (country)
LEFT JOIN output ON entity = coalesce(gdp_name, country) AND gdp_year = last_year"""

NAME_MATCH_AUDIT = f"""
WITH {FEATURES},
names AS (
    SELECT name, coalesce(gdp_name, name) AS gdp_name
    FROM (SELECT name FROM features UNION SELECT country FROM annual_arrivals)
    LEFT JOIN country_lookup ON country = name WHERE {text("name")} IS NOT NULL),
counted AS (
    SELECT *, (SELECT count(*) FROM features WHERE features.name = names.name) AS feature_count,
           (SELECT count(*) FROM annual_arrivals WHERE country = name) AS arrival_rows,
           (SELECT count(*) FROM gdp_feed WHERE entity = gdp_name) AS gdp_rows
    FROM names)
SELECT *, feature_count > 0 AND arrival_rows > 0 AND gdp_rows > 0 AS fully_matched FROM counted"""

NUMERIC_CELL_AUDIT = f"""
SELECT estimate, count(*) AS row_count, {parse_leading_integer("estimate")} AS leading_integer,
       {parse_leading_number("estimate")} AS leading_number, {parse_number_or_zero("estimate")} AS whole_number,
       coalesce(leading_integer = leading_number AND leading_number = whole_number, false) AS agree
FROM migration_feed WHERE estimate IS NOT NULL GROUP BY estimate"""

PUBLISH_CHART_DATA = f"""
SELECT 'map' AS dataset, count(*) AS row_count FROM ({MAP_LAYER})
UNION ALL SELECT 'tooltips', count(*) FROM ({MAP_TOOLTIPS})
UNION ALL SELECT 'line', count({text("country")}) FROM annual_arrivals
UNION ALL SELECT 'scatter', count(*) FROM ({MIGRATION_VS_GDP})
UNION ALL SELECT 'radar', count(*) FROM ({VISA_PROFILES_SCALED})
UNION ALL SELECT 'treemap', count(*) FROM ({TREEMAP_LEAVES})"""
