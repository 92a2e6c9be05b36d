"""DuckDB SQL for `statmart.queries.insights`."""

from statmart.queries.inputs_sql import (
    IS_SOURCE,
    POINTS,
    SUBTOTAL_WORDS,
    format_fixed,
    percent,
    text,
)

_STRICT_SUBTOTAL_LABELS = f"""
    SELECT unnest(string_split('{SUBTOTAL_WORDS}', '|')) AS word
    UNION SELECT lower(region) FROM country_lookup UNION SELECT lower(continent) FROM country_lookup"""


def _ranked_sources(source_predicate: str) -> str:
    return f"""{POINTS},
year_totals AS (
    SELECT year, coalesce(arg_min(estimate, line_no) FILTER (upper(country) = 'TOTAL'), 0) AS year_total
    FROM points GROUP BY year),
ranked_sources AS (
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY estimate DESC, country, line_no)::INTEGER
               AS position,
           country, estimate, year_total, if(year_total > 0, {percent("estimate", "year_total")}, 0) AS share
    FROM points JOIN year_totals USING (year) WHERE {source_predicate})"""


_YEAR_TOTALS = _ranked_sources(IS_SOURCE)

SERIES_STATS = f"""
WITH {POINTS}
SELECT country, count(*) AS points, sum(estimate)::BIGINT AS total,
       floor(avg(estimate) + 0.5)::BIGINT AS average,
       max(estimate) AS max_estimate, min(estimate) AS min_estimate, max(estimate) - min(estimate) AS spread,
       first(year ORDER BY estimate DESC, year) AS peak_year, first(year ORDER BY estimate, year) AS low_year
FROM points GROUP BY country"""

SERIES_VOLATILITY = f"""
WITH {POINTS},
centred AS (SELECT *, floor(avg(estimate) OVER (PARTITION BY country) + 0.5)::BIGINT AS average FROM points),
spreads AS (
    SELECT country, average,
           sum((estimate - average)::HUGEINT * (estimate - average))::DOUBLE / count(*) AS variance
    FROM centred GROUP BY ALL),
relative AS (SELECT *, {percent("sqrt(variance)", "average")} AS cv FROM spreads)
SELECT *, CASE WHEN {format_fixed("cv", 1)}::DOUBLE < 30 THEN 'High' WHEN {format_fixed("cv", 1)}::DOUBLE < 60 THEN 'Medium'
               ELSE 'Low' END AS stability
FROM relative"""

SERIES_TRENDS = f"""
WITH {POINTS},
series AS (
    SELECT country, list(estimate ORDER BY year, line_no) AS v,
           arg_min(estimate, line_no) FILTER (year = 2019) AS before,
           arg_min(estimate, line_no) FILTER (year = 2020) AS after
    FROM points GROUP BY country)
SELECT country, v[1] AS first_estimate, v[-1] AS last_estimate,
       {percent("v[-1] - v[1]", "v[1]")} AS overall_change,
       {percent("after - before", "before")} AS impact_change,
       {percent("v[-1] - v[-3]", "v[-3]")} AS recent_change,
       CASE WHEN v[-1] > v[-3] THEN 'Increasing' ELSE 'Decreasing' END AS trend
FROM series"""

LINE_CHART_EXTENTS = f"""
WITH {POINTS}
SELECT country, min(year) AS first_year, max(year) AS last_year, 0::BIGINT AS arrivals_low,
       max(estimate) AS arrivals_high
FROM points GROUP BY country"""

RANK_AND_SHARE = f"""
WITH {POINTS}, totals AS (SELECT country, sum(estimate)::BIGINT AS total FROM points GROUP BY country)
SELECT *, row_number() OVER (ORDER BY total DESC, country) AS position, count(*) OVER () AS ranked,
       {percent("total", "sum(total) OVER ()")} AS share
FROM totals"""

RESOLVE_REPEATED_YEARS = f"""
WITH {POINTS}
SELECT country, year, count(*) AS row_count, first(estimate ORDER BY line_no) AS first_estimate,
       last(estimate ORDER BY line_no) AS last_estimate,
       first_estimate IS DISTINCT FROM last_estimate AS differs
FROM dated GROUP BY country, year"""

SUBTOTAL_LABELS = f"""
WITH words AS ({_STRICT_SUBTOTAL_LABELS}),
labels AS (
    SELECT country, count(*) AS row_count FROM annual_arrivals WHERE {text("country")} IS NOT NULL GROUP BY 1)
SELECT country, row_count, NOT {IS_SOURCE} AS dropped_by_substring, word IS NOT NULL AS dropped_by_exact
FROM labels LEFT JOIN words ON word = lower({text("country")})"""

YEAR_OVER_YEAR = f"""
WITH {_YEAR_TOTALS}
SELECT this.year, this.year_total, coalesce(before.year_total, 0) AS previous_total,
       if(previous_total > 0, {percent("this.year_total - previous_total", "previous_total")}, NULL) AS change
FROM year_totals AS this LEFT JOIN year_totals AS before ON before.year = this.year::BIGINT - 1"""

TOP_SOURCES_BY_YEAR = (
    f"WITH {_YEAR_TOTALS} SELECT * FROM ranked_sources WHERE position <= 5"
)

TOP_SOURCES_BY_YEAR_STRICT = f"""
WITH {_ranked_sources(f"lower({text('country')}) NOT IN (FROM ({_STRICT_SUBTOTAL_LABELS}) WHERE word IS NOT NULL)")}
SELECT * FROM ranked_sources WHERE position <= 5"""

YEARLY_CONCENTRATION = f"""
WITH {_YEAR_TOTALS}
SELECT year, year_total, count(*) AS source_count, sum(estimate) FILTER (position <= 5)::BIGINT AS top_total,
       if(year_total > 0, {percent("top_total", "year_total")}, NULL) AS concentration,
       arg_min(country, position) AS leader, arg_min(share, position) AS leader_share
FROM ranked_sources GROUP BY year, year_total"""

TOP_SOURCES_OVERALL = f"""
WITH {POINTS},
scoped AS (
    SELECT 'all_labels' AS scope, * FROM points
    UNION ALL SELECT 'sources', * FROM points WHERE {IS_SOURCE}),
leaders AS (
    SELECT scope, country, sum(estimate)::BIGINT AS total,
           sum(sum(estimate)) OVER (PARTITION BY scope) AS grand,
           row_number() OVER (PARTITION BY scope ORDER BY sum(estimate) DESC, country)::INTEGER AS position
    FROM scoped GROUP BY scope, country QUALIFY position <= 5)
SELECT scope, position, country, total, {percent("total", "grand")} AS share,
       {percent("sum(total) OVER (PARTITION BY scope)", "grand")} AS concentration,
       CASE WHEN concentration > 50 THEN 'High' ELSE 'Moderate' END AS risk
FROM leaders"""

DATASET_OVERVIEW = f"""
WITH {POINTS},
sums AS (SELECT year, sum(estimate)::BIGINT AS total FROM points GROUP BY year),
overview AS (
    SELECT sum(total)::BIGINT AS grand_total, count(*) AS years,
           (SELECT count(DISTINCT country) FROM points) AS countries,
           floor(avg(total) + 0.5)::BIGINT AS average_per_year,
           first(year ORDER BY total DESC, year) AS peak_year, max(total) AS peak_total,
           first(year ORDER BY total, year DESC) AS low_year, min(total) AS low_total,
           {percent("arg_max(total, year) - arg_min(total, year)", "arg_min(total, year)")} AS growth
    FROM sums HAVING count(*) > 0)
SELECT *, CASE WHEN {format_fixed("growth", 1)}::DOUBLE > 0 THEN 'Positive' ELSE 'Negative' END AS growth_trend
FROM overview"""

ARRIVALS_TREND_FORECAST = f"""
WITH {POINTS},
observed AS (
    SELECT country, year, arg_min(estimate, line_no) AS estimate
    FROM points WHERE year BETWEEN 2013 AND 2023 GROUP BY ALL),
lines AS (
    SELECT country, count(*)::INTEGER AS points, regr_slope(estimate, year) AS b,
           regr_intercept(estimate, year - 2023) AS a
    FROM observed GROUP BY country HAVING count(*) >= 3)
SELECT country, 2023 + ahead AS year, points, if(abs(b) < 1e-6, 0, b) AS slope,
       if(a + b * ahead < 1e-6, 0, a + b * ahead) AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)"""
