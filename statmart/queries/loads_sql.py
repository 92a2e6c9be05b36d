"""DuckDB SQL for `statmart.queries.loads`."""

from statmart.queries.inputs_sql import (
    CATEGORIES,
    DEMOGRAPHICS,
    FACTS,
    REGION_COLUMNS,
    SECONDS,
    YEAR,
    parse_number_or_null,
    text,
    utc,
)

_COUNTS = f"""{FACTS}, {DEMOGRAPHICS}, {CATEGORIES},
counts AS (
    SELECT 'dim_country' AS table_name, count(*) AS row_count FROM countries
    UNION ALL SELECT 'fact_migration', count(*) FROM facts
    UNION ALL SELECT 'fact_demographics', count(*) FROM age_facts
    UNION ALL SELECT 'fact_exports', count(*) FROM categories)"""

WAREHOUSE_INIT = """
SELECT * FROM (VALUES
    ('dim_gender', 'M', 1::BIGINT, 'Male', NULL, NULL, NULL),
    ('dim_gender', 'F', 2, 'Female', NULL, NULL, NULL),
    ('dim_gender', 'O', 3, 'Other', NULL, NULL, NULL),
    ('dim_gender', 'U', 4, 'Unknown', NULL, NULL, NULL),
    ('dim_age_group', '0-9', 1, '0-9 years', 'Gen Alpha', 0, 9),
    ('dim_age_group', '10-19', 2, '10-19 years', 'Gen Z', 10, 19),
    ('dim_age_group', '20-29', 3, '20-29 years', 'Gen Z/Millennial', 20, 29),
    ('dim_age_group', '30-39', 4, '30-39 years', 'Millennial', 30, 39),
    ('dim_age_group', '40-49', 5, '40-49 years', 'Gen X', 40, 49),
    ('dim_age_group', '50-59', 6, '50-59 years', 'Gen X', 50, 59),
    ('dim_age_group', '60-69', 7, '60-69 years', 'Baby Boomer', 60, 69),
    ('dim_age_group', '70+', 8, '70+ years', 'Silent/Greatest', 70, 120),
    ('dim_visa_type', 'WORK', 1, 'Work Visa', 'Temporary', NULL, NULL),
    ('dim_visa_type', 'STUDENT', 2, 'Student Visa', 'Temporary', NULL, NULL),
    ('dim_visa_type', 'RESIDENT', 3, 'Resident Visa', 'Permanent', NULL, NULL),
    ('dim_visa_type', 'VISITOR', 4, 'Visitor Visa', 'Temporary', NULL, NULL),
    ('dim_visa_type', 'FAMILY', 5, 'Family Visa', 'Permanent', NULL, NULL),
    ('dim_visa_type', 'BUSINESS', 6, 'Business Visa', 'Temporary', NULL, NULL),
    ('dim_visa_type', 'SKILLED', 7, 'Skilled Migrant', 'Permanent', NULL, NULL),
    ('dim_visa_type', 'OTHER', 8, 'Other', 'Other', NULL, NULL)
) AS seeds(seed_table, code, member_id, name, category, min_age, max_age)
UNION ALL
SELECT 'region_lookup', country, NULL, region, continent, NULL, NULL
FROM country_lookup WHERE region IS NOT NULL"""

# Run log for the full load. Durations are excluded because they vary between runs.
FULL_LOAD_COUNTERS = f"""
WITH {_COUNTS},
jobs(job_name, table_name, processed) AS (
    SELECT 'etl_countries', 'dim_country', count(*) FROM countries
    UNION ALL SELECT 'etl_migration', 'fact_migration', count(country_name || year) FROM typed
    UNION ALL SELECT 'etl_demographics', 'fact_demographics', count(*) FROM age_sums
    UNION ALL SELECT 'etl_exports', 'fact_exports', count(*) FROM tree_nodes)
SELECT job_name, table_name AS target_table, 'SUCCESS' AS status, processed AS records_processed,
       row_count AS records_inserted, 0::BIGINT AS records_updated,
       if(job_name = 'etl_migration', (SELECT count(*) FROM typed) - row_count, 0) AS records_failed
FROM jobs JOIN counts USING (table_name)"""

WAREHOUSE_LOAD_WITH_FAILURES = f"""
WITH {_COUNTS}
SELECT table_name AS target_table, if(table_name = 'fact_demographics', 1, 2)::BIGINT AS log_rows,
       if(table_name IN ('dim_country', 'fact_migration'), 'FAILED', 'SUCCESS') AS last_status, row_count
FROM counts"""

WAREHOUSE_LOAD_RESTART = f"""
WITH {FACTS}, total AS (SELECT coalesce(sum(arrivals), 0)::BIGINT FROM facts)
SELECT 'dim_country' AS table_name, count(*) AS row_count, NULL::BIGINT AS total_arrivals FROM countries
UNION ALL SELECT 'fact_migration', count(*), (FROM total) FROM facts
UNION ALL SELECT 'agg_migration_yearly', count(*), (FROM total) FROM yearly
UNION ALL SELECT 'agg_migration_by_country', count(DISTINCT country_name), (FROM total) FROM facts"""

TABLE_COUNTS = f"""
WITH {_COUNTS}
SELECT * FROM counts UNION ALL VALUES ('dim_time', 168), ('dim_age_group', 8), ('dim_visa_type', 8)"""

BUILD_DIM_TIME = f"""
WITH {FACTS},
months AS (SELECT d::DATE AS d FROM range(DATE '2013-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) AS t(d))
SELECT (year(d) - 2013) * 12 + month(d) AS time_id, d AS full_date, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
       year(d + INTERVAL 6 MONTH)::INTEGER AS fiscal_year, coalesce(n, 0) AS fact_rows
FROM months LEFT JOIN (SELECT make_date(year, 1, 1) AS d, count(*) AS n FROM facts GROUP BY year) USING (d)"""

LOAD_DIM_COUNTRY = f"""
WITH {FACTS}
SELECT country_name, country_id, {REGION_COLUMNS}, row_number() OVER (ORDER BY country_name) AS position
FROM countries LEFT JOIN country_lookup ON country = country_name"""

LOAD_FACT_MIGRATION = f"""
WITH {FACTS}
SELECT row_number() OVER (ORDER BY line_no) AS migration_id, country_id,
       ((year - 2013) * 12 + 1)::BIGINT AS time_id,
       arrivals AS arrival_count, 0::BIGINT AS departure_count, arrivals AS net_migration
FROM facts JOIN countries USING (country_name)"""

LOAD_FACT_DEMOGRAPHICS = f"""
WITH {DEMOGRAPHICS}
SELECT age AS source_age, sex AS source_sex, ((year - 2013) * 12 + 1)::BIGINT AS time_id,
       band_id AS age_group_id, list_position(['Male', 'Female', 'Other'], gender_name)::BIGINT AS gender_id,
       people AS population_count
FROM age_facts"""

LOAD_FACT_EXPORTS = f"""
WITH {CATEGORIES}
SELECT line_no, 121::BIGINT AS time_id, coalesce(parent, name) AS category,
       if(parent IS NOT NULL, name, NULL) AS subcategory, parent AS parent_category, value AS export_value
FROM categories"""

LOAD_FACT_GDP = f"""
WITH {FACTS},
output AS (
    SELECT entity, {parse_number_or_null("year")} AS y, {parse_number_or_null("gdp", "DECIMAL(20, 2)")} AS gdp_value,
           {parse_number_or_null("population", "DECIMAL(15, 0)")} AS people, (gdp_value * 100)::HUGEINT AS cents
    FROM gdp_feed QUALIFY row_number() OVER (PARTITION BY entity, y ORDER BY line_no) = 1),
hundredths AS (
    SELECT country_name, this.y::INTEGER AS year, this.gdp_value, this.people AS population,
           if(this.people > 0, sign(this.cents)
              * ((2 * abs(this.cents) + this.people::HUGEINT) // (2 * this.people::HUGEINT)),
              NULL) AS per_head,
           if(before.cents > 0, sign(this.cents - before.cents)
              * ((20000 * abs(this.cents - before.cents) + before.cents) // (2 * before.cents)),
              NULL) AS growth
    FROM countries LEFT JOIN country_lookup ON country = country_name
    JOIN output AS this ON this.entity = coalesce(gdp_name, country_name)
    LEFT JOIN output AS before ON before.entity = this.entity AND before.y = this.y - 1
    WHERE this.y IN (FROM range(2013, 2027)))
SELECT country_name, year, gdp_value, population,
       TRY_CAST(per_head::DECIMAL(30, 0) * 0.01 AS DECIMAL(15, 2)) AS gdp_per_capita,
       TRY_CAST(growth::DECIMAL(30, 0) * 0.01 AS DECIMAL(5, 2)) AS gdp_growth_rate
FROM hundredths"""

BUILD_YEARLY_ROLLUP = f"""
WITH {FACTS}
SELECT country_name, year, arrivals AS total_arrivals, 0::BIGINT AS total_departures,
       arrivals AS total_net_migration
FROM yearly"""

BUILD_COUNTRY_ROLLUP = f"""
WITH {FACTS}
SELECT country_name, sum(arrivals)::BIGINT AS total_arrivals, 0::BIGINT AS total_departures,
       sum(arrivals)::BIGINT AS total_net_migration, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS years_count
FROM facts GROUP BY country_name"""

MIGRATION_REJECTS = f"""
SELECT line_no, country, year, estimate,
       CASE WHEN {text("country")} IS NULL THEN 'blank_country' WHEN {YEAR} IS NULL THEN 'bad_year'
            WHEN {YEAR} NOT BETWEEN 2013 AND 2026 THEN 'year_outside_calendar' END AS reason
FROM migration_feed WHERE reason IS NOT NULL"""

CHECK_CONSTRAINTS = f"""
WITH migration AS (
    SELECT {text("country")} AS country, {YEAR} AS y, upper({text("visa")}) AS visa FROM migration_feed),
output AS (SELECT {text("entity")} AS country, {YEAR} AS y FROM gdp_feed),
pairs AS (SELECT {text("country")} AS country, {YEAR} AS y, count(*) AS n FROM annual_arrivals GROUP BY 1, 2)
SELECT 'fact_migration' AS table_name, 'country_not_null' AS rule, count(*) - count(country) AS violations
FROM migration
UNION ALL SELECT 'fact_migration', 'time_not_null', count(*) - count(y) FROM migration
UNION ALL SELECT 'fact_migration', 'time_foreign_key', count(*) FROM migration WHERE y < 2013 OR y > 2026
UNION ALL SELECT 'fact_migration', 'visa_foreign_key', count(*) FROM migration
    WHERE visa NOT IN ('WORK', 'STUDENT', 'RESIDENT', 'VISITOR', 'FAMILY', 'BUSINESS', 'SKILLED', 'OTHER')
UNION ALL SELECT 'fact_gdp', 'country_not_null', count(*) - count(country) FROM output
UNION ALL SELECT 'fact_gdp', 'time_not_null', count(*) - count(y) FROM output
UNION ALL SELECT 'fact_gdp', 'time_foreign_key', count(*) FROM output WHERE y < 2013 OR y > 2026
UNION ALL SELECT 'fact_gdp', 'country_foreign_key', count(country)
    FROM output ANTI JOIN migration USING (country)
UNION ALL SELECT 'agg_migration_yearly', 'country_year_unique', count(country || y) FROM pairs WHERE n > 1"""

APPEND_RUN_LOG = f"""
SELECT log_id, job_name, status, error_message, coalesce(records_processed, 0) AS records_processed,
       coalesce(records_inserted, 0) AS records_inserted, coalesce(records_updated, 0) AS records_updated,
       coalesce(records_failed, 0) AS records_failed,
       strftime({utc("started_at")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS started_iso,
       strftime({utc("completed_at")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS completed_iso,
       coalesce({SECONDS}, 0) AS duration_seconds
FROM load_runs"""
