"""Date parsing and UTC calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

# The feed uses two date formats: 2031-04-09T17:00:00Z and 4/9/2031 5:00:00 PM.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
US_DATE_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def parse_date(text: Column) -> Column:
    """Parse a date in either feed format. Return null for other formats and for invalid dates or times."""
    date_str = when(text.rlike(ISO_DATE_PATTERN), substring(text, 1, 10)).when(
        text.rlike(US_DATE_PATTERN), regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2")
    )
    return date_str.try_cast("date")


def epoch_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(epoch_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(epoch_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)
