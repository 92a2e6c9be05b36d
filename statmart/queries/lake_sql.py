"""DuckDB SQL for `statmart.queries.lake`."""

from statmart.queries.inputs_sql import (
    REGION_COLUMNS,
    YEAR,
    parse_leading_integer,
    text,
    utc,
)

_RAW_ZONE = f"""
raw_zone AS (
    SELECT *, {utc("fetched_at")}::DATE AS snapshot_date FROM snapshot_rows
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY snapshot_date))"""

_DELIVERY_DIFFS = f"""
deliveries AS (
    SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS n FROM snapshot_rows GROUP BY fetched_at),
sums AS (
    SELECT n, {text("country")} AS country_name, {YEAR} AS year,
           sum(coalesce({parse_leading_integer("estimate")}, 0))::BIGINT AS total
    FROM snapshot_rows JOIN deliveries USING (fetched_at)
    WHERE {text("country")} IS NOT NULL AND {YEAR} BETWEEN 2013 AND 2026 GROUP BY 1, 2, 3),
compared AS (
    SELECT n, {utc("fetched_at")} AS fetched_at, country_name, year, old_estimate, total AS new_estimate
    FROM sums
    FULL JOIN (SELECT n + 1 AS n, country_name, year, total AS old_estimate FROM sums)
        USING (n, country_name, year)
    JOIN deliveries USING (n))"""

MONTHLY_REFRESH = f"""
WITH runs AS (SELECT unnest([1, 2, 3]) AS run_no),
cut AS (SELECT first(landed_at ORDER BY fetched_at DESC, landed_at) AS first_piece FROM snapshot_rows),
seen AS (
    SELECT run_no, fetched_at, {text("country")} AS name, {YEAR} AS year_no,
           coalesce({parse_leading_integer("estimate")}, 0) AS arrivals,
           fetched_at = max(fetched_at) OVER (PARTITION BY run_no, {utc("fetched_at")}::DATE) AS is_landed,
           fetched_at = max(fetched_at) OVER (PARTITION BY run_no) AS is_current,
           is_current AND coalesce(name IS NOT NULL AND year_no BETWEEN 2013 AND 2026, false) AS is_fact
    FROM snapshot_rows, cut, runs WHERE [landed_at < first_piece, landed_at <= first_piece, true][run_no])
SELECT run_no, {utc("max(fetched_at)")} AS current_fetched_at, count(*) FILTER (is_landed) AS lake_rows,
       (SELECT count(DISTINCT name) FROM seen s WHERE is_current AND s.run_no <= runs.run_no) AS countries,
       count(*) FILTER (is_fact) AS fact_rows, count(*) FILTER (is_current AND NOT is_fact) AS rejected_rows,
       count(DISTINCT (name, year_no)) FILTER (is_fact) AS yearly_rows,
       coalesce(sum(arrivals) FILTER (is_fact), 0)::BIGINT AS total_arrivals
FROM runs LEFT JOIN seen USING (run_no) GROUP BY runs.run_no"""

LAND_LAKE_SNAPSHOTS = f"""
WITH {_RAW_ZONE}
SELECT line_no, snapshot_date, strftime(snapshot_date, '%Y%m%d') AS date_stamp, country, year, estimate
FROM raw_zone"""

WRITE_PROCESSED_ZONE = f"""
WITH {_RAW_ZONE}
SELECT line_no, snapshot_date, {text("country")} AS country, {YEAR} AS year,
       coalesce({parse_leading_integer("estimate")}, 0) AS estimate
FROM raw_zone WHERE {text("country")} IS NOT NULL AND {YEAR} IS NOT NULL"""

ARCHIVE_AND_EXPIRE_VERSIONS = f"""
WITH versions AS (
    SELECT fetched_at, lead({utc("fetched_at")}) OVER (ORDER BY fetched_at) AS version_ts,
           max({utc("fetched_at")}) OVER () AS newest
    FROM snapshot_rows GROUP BY fetched_at)
SELECT line_no, version_ts, strftime(version_ts, '%Y-%m-%dT%H-%M-%S-%gZ') AS version_label,
       {utc("fetched_at")} AS fetched_at, country, year, estimate
FROM snapshot_rows JOIN versions USING (fetched_at) WHERE version_ts >= newest - INTERVAL 90 DAY"""

# Skip a late-arriving row if its delivery is no newer than one that was discarded before the row landed.
EXPIRE_AND_RESTORE_BACKUPS = f"""
WITH timed AS (
    SELECT * REPLACE ({utc("fetched_at")} AS fetched_at), max({utc("fetched_at")}) OVER () AS newest,
           landed_at > first(landed_at) OVER (ORDER BY fetched_at DESC, landed_at DESC) AS is_late
    FROM snapshot_rows),
discarded AS (
    SELECT fetched_at AS gone FROM timed WHERE NOT is_late GROUP BY fetched_at, newest
    QUALIFY lead(fetched_at) OVER (ORDER BY fetched_at) < newest - INTERVAL 90 DAY),
taken AS (
    SELECT * FROM timed WHERE NOT is_late OR NOT EXISTS (SELECT 1 FROM discarded WHERE fetched_at <= gone)),
deliveries AS (
    SELECT fetched_at, newest, row_number() OVER (ORDER BY fetched_at) AS n,
           lead(fetched_at) OVER (ORDER BY fetched_at) AS version_ts
    FROM taken GROUP BY fetched_at, newest),
sums AS (
    SELECT fetched_at, {text("country")} AS country_name, {YEAR} AS year,
           sum(coalesce({parse_leading_integer("estimate")}, 0))::BIGINT AS total_arrivals
    FROM taken WHERE {text("country")} IS NOT NULL AND {YEAR} BETWEEN 2013 AND 2026 GROUP BY 1, 2, 3),
streaks AS (
    SELECT *, n - row_number() OVER (PARTITION BY country_name, year, total_arrivals ORDER BY n) AS streak
    FROM sums JOIN deliveries USING (fetched_at))
SELECT fetched_at, country_name, year, version_ts, total_arrivals,
       min(fetched_at) OVER (PARTITION BY country_name, year, total_arrivals, streak) AS last_updated
FROM streaks QUALIFY version_ts IS NULL OR version_ts >= newest - INTERVAL 90 DAY"""

SNAPSHOT_REVISIONS = f"""
WITH {_DELIVERY_DIFFS}
SELECT fetched_at, country_name, year,
       CASE WHEN old_estimate IS NULL THEN 'added' WHEN new_estimate IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       old_estimate, new_estimate
FROM compared WHERE n > 1 AND old_estimate IS DISTINCT FROM new_estimate"""

MERGE_YEARLY_ROLLUP = f"""
WITH {_DELIVERY_DIFFS}
SELECT country_name, year, new_estimate AS total_arrivals,
       max(fetched_at) FILTER (old_estimate IS DISTINCT FROM new_estimate)
           OVER (PARTITION BY country_name, year) AS last_updated
FROM compared QUALIFY n = (SELECT max(n) FROM deliveries) AND new_estimate IS NOT NULL"""

UPSERT_DIM_COUNTRY = f"""
WITH members AS (
    SELECT {text("country")} AS country_name, first(line_no ORDER BY fetched_at, line_no) AS first_line,
           min({utc("fetched_at")}) AS created_at, max({utc("fetched_at")}) AS updated_at
    FROM snapshot_rows WHERE {text("country")} IS NOT NULL GROUP BY 1)
SELECT country_name, row_number() OVER (ORDER BY created_at, first_line) AS country_id, {REGION_COLUMNS},
       created_at, updated_at
FROM members LEFT JOIN country_lookup ON country = country_name"""
