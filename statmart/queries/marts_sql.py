"""DuckDB SQL for `statmart.queries.marts`."""

from statmart.queries.inputs_sql import (
    CATEGORIES,
    DEMOGRAPHICS,
    FACTS,
    FACTS_WITH_REGION,
    SECONDS,
    YEAR,
    parse_leading_integer,
    percent,
    text,
    utc,
)
from statmart.queries.loads_sql import BUILD_DIM_TIME, WAREHOUSE_INIT

TOP_COUNTRIES = f"""
WITH {FACTS}
SELECT row_number() OVER (ORDER BY sum(arrivals) DESC, country_name)::INTEGER AS position, country_name,
       sum(arrivals)::BIGINT AS total_arrivals, sum(arrivals)::BIGINT AS total_net_migration
FROM facts GROUP BY country_name QUALIFY position <= 10"""

YEARLY_TOTALS = f"""
WITH {FACTS}
SELECT year, sum(arrivals)::BIGINT AS total_arrivals, sum(arrivals)::BIGINT AS total_net_migration,
       count(DISTINCT country_name) AS countries_count
FROM facts GROUP BY year"""

QUERY_MIGRATION = f"""
WITH {FACTS_WITH_REGION}
SELECT row_number() OVER (ORDER BY year DESC, arrivals DESC, country_name)::INTEGER AS position,
       country_name, region, continent, year, arrivals, arrivals AS net_migration
FROM placed QUALIFY position <= 1000"""

COUNTRY_SERIES = f"WITH {FACTS} SELECT country_name, year, arrivals, arrivals AS net_migration FROM yearly"

YEAR_RANKING = f"""
WITH {FACTS_WITH_REGION}
SELECT year, country_name,
       row_number() OVER (PARTITION BY year ORDER BY arrivals DESC, country_name) AS position,
       region, continent, arrivals, arrivals AS net_migration
FROM placed"""

REGION_ROLLUP = f"""
WITH {FACTS_WITH_REGION},
levels AS (
    SELECT 'region' AS level, * FROM placed
    UNION ALL SELECT 'continent', * REPLACE ('ALL' AS region) FROM placed
    UNION ALL SELECT 'world', * REPLACE ('ALL' AS region, 'ALL' AS continent) FROM placed)
SELECT year, level, continent, region, sum(arrivals)::BIGINT AS arrivals,
       count(DISTINCT country_name) AS countries
FROM levels GROUP BY ALL"""

MIGRATION_BY_VISA = f"""
WITH {FACTS},
visas AS (
    SELECT code, name, category FROM ({WAREHOUSE_INIT}) WHERE seed_table = 'dim_visa_type'
    UNION ALL VALUES ('CITIZENS', 'Citizens', 'No visa'), ('TOTAL', 'Published total', 'Subtotal')),
sums AS (
    SELECT facts.year, coalesce(code, 'UNCLASSIFIED') AS visa_code,
           coalesce(name, 'Unclassified') AS visa_name, coalesce(category, 'Unknown') AS visa_category,
           count(*) AS fact_rows, sum(arrivals)::BIGINT AS arrivals
    FROM facts JOIN migration_feed USING (line_no) LEFT JOIN visas ON code = upper({text("visa")})
    GROUP BY ALL)
SELECT *, {percent("arrivals", "sum(arrivals) OVER (PARTITION BY year)")} AS share FROM sums"""

MIGRATION_BY_MONTH = f"""
WITH {FACTS},
periods AS (
    SELECT facts.year, arrivals, string_split(migration_feed.year, '-') AS parts,
           regexp_extract(parts[2], '^[0-9]+') AS digits
    FROM facts JOIN migration_feed USING (line_no)),
sums AS (
    SELECT year, TRY_CAST(digits AS INTEGER) AS month, count(*) AS n, sum(arrivals) AS people
    FROM periods WHERE length(digits) = 2 AND parts[1][-1] BETWEEN '0' AND '9' GROUP BY ALL)
SELECT time_id, year, month, fiscal_year, coalesce(n, 0) AS fact_rows,
       coalesce(people, 0)::BIGINT AS arrivals,
       sum(arrivals) OVER (PARTITION BY fiscal_year ORDER BY time_id)::BIGINT AS fiscal_year_to_date
FROM ({BUILD_DIM_TIME}) LEFT JOIN sums USING (year, month)"""

MIGRATION_SUMMARY_VIEW = f"""
WITH {FACTS_WITH_REGION}
SELECT country_name, year, 1 AS month, region, continent, arrivals AS total_arrivals,
       0::BIGINT AS total_departures, arrivals AS net_migration
FROM placed"""

ADHOC_SQL = f"""
SELECT country_name, region, continent, year, month, total_arrivals, total_departures, net_migration
FROM ({MIGRATION_SUMMARY_VIEW}) WHERE year = 2023"""

DEMOGRAPHICS_SUMMARY_VIEW = f"""
WITH {DEMOGRAPHICS}
SELECT year, band || ' years' AS age_group_name, gender_name, sum(people)::BIGINT AS total_population,
       NULL::DOUBLE AS avg_percentage
FROM age_facts GROUP BY year, band, gender_name"""

DEMOGRAPHICS_BREAKDOWN = f"""
WITH {DEMOGRAPHICS}
SELECT band || ' years' AS age_group_name, gender_name, sum(people)::BIGINT AS population,
       row_number() OVER (ORDER BY band_id, gender_name)::INTEGER AS position
FROM age_facts GROUP BY band_id, band, gender_name"""

NET_MIGRATION_BY_AGE = f"""
WITH {DEMOGRAPHICS},
moves AS (
    SELECT direction, {text("age")} AS age, {text("sex")} AS sex, {YEAR} AS year,
           coalesce({parse_leading_integer("estimate")}, 0) AS people
    FROM age_sex_feed WHERE direction IN ('Arrivals', 'Departures', 'Net'))
SELECT year, band || ' years' AS age_group_name, if(sex IN ('Male', 'Female'), sex, 'Other') AS gender_name,
       sum(if(direction = 'Arrivals', people, 0))::BIGINT AS arrivals,
       sum(if(direction = 'Departures', people, 0))::BIGINT AS departures,
       arrivals - departures AS net_migration, sum(people) FILTER (direction = 'Net')::BIGINT AS published_net
FROM moves JOIN age_labels USING (age) JOIN bands USING (band_id)
WHERE sex IS NOT NULL AND year BETWEEN 2013 AND 2026 GROUP BY 1, 2, 3"""

LIST_EXPORTS = f"""
WITH {CATEGORIES}
SELECT row_number() OVER (ORDER BY value DESC NULLS LAST, name, line_no) AS position, * FROM categories"""

RECENT_RUNS = f"""
SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, job_name, log_id)::INTEGER AS position,
       * REPLACE ({utc("started_at")} AS started_at, {utc("completed_at")} AS completed_at)
FROM load_runs QUALIFY position <= 50"""

LOAD_JOB_HEALTH = f"""
SELECT job_name, date_trunc('month', {utc("started_at")})::DATE AS month, count(*) AS runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       coalesce(sum(records_inserted), 0)::BIGINT AS records_inserted,
       coalesce(sum(records_failed), 0)::BIGINT AS records_failed,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (SELECT *, if(completed_at >= started_at, {SECONDS}, NULL) AS seconds FROM load_runs) GROUP BY 1, 2"""

COUNTRY_SERIES_WITH_FALLBACK = f"""
WITH {FACTS}
SELECT 'raw' AS origin, country, {YEAR} AS x, {parse_leading_integer("estimate")} AS y
FROM migration_feed WHERE {text("country")} IS NOT NULL
UNION ALL SELECT 'warehouse', country_name, year, arrivals FROM yearly"""

YEAR_SLICE_WITH_FALLBACK = f"""
WITH {FACTS}
SELECT 'raw' AS origin, country AS country_name, {parse_leading_integer("estimate")} AS arrivals
FROM migration_feed WHERE {YEAR} = 2023
UNION ALL SELECT 'warehouse', country_name, arrivals FROM yearly WHERE year = 2023"""
