"""Event time helpers. Times are serialized as ISO-8601 strings and compared as timestamps.

Nothing here depends on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_time_sql(text: str) -> str:
    """Return ``parse_time`` as SQL, for use inside larger expressions."""
    # Spark cannot parse offsets beyond 18 hours, so the offset is subtracted as an interval.
    local_as_utc = (
        f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS TIMESTAMP)"
    )
    offset_minutes = f"bigint(try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE))"
    return rf"""CASE
        WHEN {text} RLIKE r'\A{_DATETIME_PATTERN}Z\z' THEN try_cast({text} AS TIMESTAMP)
        WHEN {text} RLIKE r'\A{_DATETIME_PATTERN}{_OFFSET_PATTERN}\z'
        THEN timestamp_micros(unix_micros({local_as_utc}) - 60000000 * {offset_minutes}) END"""


def parse_time(column: str) -> Column:
    """Parse a full ISO-8601 timestamp with a UTC offset under 24 hours. Anything else gives null."""
    return F.expr(parse_time_sql(column))


def _to_utc_ntz(instant: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def format_time(instant: Column) -> Column:
    """Format a timestamp as an ISO-8601 UTC string."""
    return F.concat(
        F.translate(_to_utc_ntz(instant).cast("string"), " ", "T"), F.lit("Z")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def current_time() -> str:
    """Return the current time as an ISO-8601 UTC string."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
