"""Shared DuckDB fragments for the reference SQL: parsing and formatting expressions, and cleaned feed CTEs."""

_SPACE = r"[\s\x0B\p{Z}\x{FEFF}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def text(expr: str) -> str:
    """Return SQL that trims whitespace and converts blank strings to null."""
    return f"nullif(regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def parse_leading_integer(expr: str, dtype: str = "BIGINT") -> str:
    """Return SQL that parses the leading integer of a string."""
    return f"TRY_CAST(regexp_extract({text(expr)}, '^[+-]?[0-9]+') AS {dtype})"


def parse_leading_number(expr: str, dtype: str = "DOUBLE") -> str:
    """Return SQL that parses the leading number of a string."""
    return _cast_if_finite(f"regexp_extract({text(expr)}, '{_NUMBER}')", dtype)


def parse_number_or_null(expr: str, dtype: str = "DOUBLE") -> str:
    """Return SQL that parses an entire string as a number, giving null if blank or invalid."""
    return _cast_if_finite(f"regexp_extract({text(expr)}, '{_NUMBER}$')", dtype)


def parse_number_or_zero(expr: str) -> str:
    """Return SQL that parses an entire string as a number, giving 0 if blank or null, and null if invalid."""
    return (
        f"(CASE WHEN {text(expr)} IS NULL THEN 0 ELSE {parse_number_or_null(expr)} END)"
    )


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def percent(part: str, total: str) -> str:
    """Return SQL that computes `part` as a percentage of `total`, giving null if the total is 0."""
    return f"(({part})::DOUBLE / nullif({total}, 0)::DOUBLE * 100)"


def format_fixed(number: str, decimal_places: int, thousands_sep: str = "") -> str:
    """Return SQL that formats a double's exact value as fixed-point, rounding half away from zero."""
    abs_value = f"abs(({number})::DOUBLE)"
    tie_adjusted = f"if(fmod({abs_value} * {2 ** (decimal_places + 1)}, 2) = 1, nextafter({abs_value}, 1e308), {abs_value})"
    return f"(CASE WHEN {number} < 0 THEN '-' ELSE '' END || printf('%{thousands_sep}.{decimal_places}f', {tie_adjusted}))"


def format_thousands(number: str) -> str:
    """Return SQL that formats a number with thousands separators and up to three decimal places."""
    return f"rtrim(rtrim({format_fixed(number, 3, ',')}, '0'), '.')"


def amount(number: str) -> str:
    """Return SQL that formats a count, abbreviating thousands as K and millions as M."""
    return f"""(CASE WHEN {number} >= 1e6 THEN {format_fixed(f"{number} / 1e6", 2)} || 'M'
        WHEN {number} >= 1e3 THEN {format_fixed(f"{number} / 1e3", 1)} || 'K' ELSE {format_thousands(number)} END)"""


def format_percent(number: str, decimal_places: int = 1, undefined: str = "N/A") -> str:
    """Return SQL that formats a percentage, falling back to `undefined` for null."""
    return f"coalesce({format_fixed(number, decimal_places)} || '%', '{undefined}')"


def _cast_if_finite(expr: str, dtype: str) -> str:
    return f"(CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS {dtype}) END)"


YEAR = parse_leading_integer("year", "INTEGER")
SECONDS = "floor((epoch_us(completed_at) // 1000 - epoch_us(started_at) // 1000) / 1000 + 0.5)::BIGINT"
REGION_COLUMNS = (
    "coalesce(region, 'Other') AS region, coalesce(continent, 'Other') AS continent"
)
SUBTOTAL_WORDS = (
    "asia|europe|americas|africa|oceania|middle east|not stated|total|all|other"
)
IS_SOURCE = f"NOT regexp_matches(lower(country), '{SUBTOTAL_WORDS}')"

FACTS = f"""
typed AS (
    SELECT line_no, {text("country")} AS country_name, {YEAR} AS year,
           coalesce({parse_leading_integer("estimate")}, 0) AS arrivals
    FROM migration_feed),
facts AS (SELECT * FROM typed WHERE country_name IS NOT NULL AND year BETWEEN 2013 AND 2026),
countries AS (
    SELECT country_name, row_number() OVER (ORDER BY min(line_no)) AS country_id
    FROM typed WHERE country_name IS NOT NULL GROUP BY country_name),
yearly AS (
    SELECT country_name, year, count(*) AS fact_rows, sum(arrivals)::BIGINT AS arrivals
    FROM facts GROUP BY ALL)"""

FACTS_WITH_REGION = f"""{FACTS},
placed AS (SELECT yearly.*, {REGION_COLUMNS} FROM yearly LEFT JOIN country_lookup ON country = country_name)"""

DEMOGRAPHICS = f"""
age_sums AS (
    SELECT * FROM (
        SELECT {text("age")} AS age, {text("sex")} AS sex, {YEAR} AS year,
               sum(coalesce({parse_leading_integer("estimate")}, 0))::BIGINT AS people
        FROM age_sex_feed WHERE direction = 'Arrivals' GROUP BY 1, 2, 3)
    WHERE age IS NOT NULL AND sex IS NOT NULL AND year IS NOT NULL),
bands AS (
    SELECT i + 1 AS band_id, if(i = 7, '70+', (i * 10) || '-' || (i * 10 + 9)) AS band FROM range(8) AS t(i)),
age_labels AS (
    SELECT i || '-' || (i + 4) || ' years' AS age, i // 10 + 1 AS band_id FROM range(0, 75, 5) AS t(i)
    UNION ALL SELECT unnest(['65+ years', '75+ years']), 8
    UNION ALL SELECT band, band_id FROM bands),
age_facts AS (
    SELECT *, if(sex IN ('Male', 'Female'), sex, 'Other') AS gender_name
    FROM age_sums JOIN age_labels USING (age) JOIN bands USING (band_id) WHERE year BETWEEN 2013 AND 2026)"""

CATEGORIES = f"""
categories AS (
    SELECT line_no, {text("name")} AS name, {text("parent")} AS parent,
           if({parse_leading_number("value")} IS NULL, 0, {parse_leading_number("value", "DECIMAL(20, 2)")})::DECIMAL(20, 2) AS value
    FROM tree_nodes WHERE {text("name")} IS NOT NULL)"""

POINTS = f"""
dated AS (
    SELECT line_no, country, {YEAR} AS year, {parse_leading_integer("estimate")} AS estimate
    FROM annual_arrivals WHERE {text("country")} IS NOT NULL AND {YEAR} IS NOT NULL),
points AS (SELECT * FROM dated WHERE estimate IS NOT NULL)"""

FEATURES = """
feature_lists AS (
    SELECT document_id, json_extract(if(json_valid(body), body, NULL), '$.features[*]') AS list
    FROM map_documents),
features AS (
    SELECT document_id, generate_subscripts(list, 1) AS feature_no,
           json_extract_string(unnest(list), '$.properties.name') AS name
    FROM feature_lists)"""
