"""DuckDB SQL for `statmart.queries.streams`: equivalent batch queries over the full input."""

from statmart.queries.inputs_sql import FACTS_WITH_REGION, utc

STREAM_REFRESH_ON_ARRIVAL = f"""
SELECT line_no, {utc("fetched_at")} AS fetched_at, country, year, estimate
FROM snapshot_rows WHERE fetched_at = (SELECT max(fetched_at) FROM snapshot_rows)"""

STREAM_MIGRATION_LOAD = f"""
WITH {FACTS_WITH_REGION}
SELECT country_name, year, region, continent, fact_rows, arrivals AS total_arrivals FROM placed"""

STREAM_FETCH_HEALTH = f"""
SELECT source, date_trunc('month', {utc("fetched_at")})::DATE AS month, count(*) AS fetches,
       count(*) - count(body) AS failed, count(*) FILTER (body = '') AS empty_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max({utc("fetched_at")}) AS last_fetched_at
FROM (SELECT DISTINCT * FROM feed_payloads) GROUP BY 1, 2"""
