"""DuckDB SQL for `statmart.queries.ingest`. The parsing queries are checked against Python's own parsers."""

EXPORT_MIGRATION_CSV = """
SELECT line_no, nullif(country, '') AS country, nullif(year, '') AS year, nullif(estimate, '') AS estimate
FROM migration_feed"""
