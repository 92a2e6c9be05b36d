"""Date, timestamp and duration helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch; naive datetimes are treated as UTC."""
    return (utc_or_now(dt) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(
        microseconds=1
    )


def utc_or_now(dt: datetime | None = None) -> datetime:
    """Return ``dt`` as a timezone-aware UTC datetime, defaulting to the current time."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.expr(f"date({_utc_timestamp_ntz_sql(timestamp)})")


def date_stamp(date: str) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.expr(f"replace(string({date}), '-', '')")


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 with millisecond precision, like ``2024-03-01T06:30:00.250Z``."""
    # date_format would convert through the session time zone and shift times in a daylight-saving gap.
    seconds = (
        f"replace(left(string({_utc_timestamp_ntz_sql(timestamp)}), 19), ' ', 'T')"
    )
    return F.expr(
        f"{seconds} || '.' || lpad(string(pmod(unix_millis({timestamp}), 1000)), 3, '0') || 'Z'"
    )


def format_file_timestamp(timestamp: str) -> Column:
    """Format a timestamp for safe use in a file name, like ``2024-03-01T06-30-00-250Z``."""
    return F.translate(format_iso_timestamp(timestamp), ":.", "--")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the whole seconds between two timestamps truncated to milliseconds, rounding half up."""
    return F.expr(f"floor((unix_millis({end}) - unix_millis({start}) + 500) / 1000)")


def _utc_timestamp_ntz_sql(timestamp: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
