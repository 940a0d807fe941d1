"""Timestamp and date expressions, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Patterns for the format nearly all servers send and for more general ISO-8601 timestamps.
_STANDARD_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_created_at(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; return null for other input.

    The format is validated first because a plain cast would accept `2025` or `10:00` and fill in
    the missing parts from the system clock.
    """
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00."))
    with_zone = F.regexp_replace(with_seconds, r"(\.\d*)\z", "$1Z")
    return F.try_to_timestamp(
        F.when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text).when(
            text.rlike(_ISO_TIMESTAMP_PATTERN), with_zone
        )
    )


def event_timestamp(created_at: Column, arrived_at: Column) -> Column:
    """Return a post's creation time, falling back to its arrival time if missing or invalid."""
    return F.coalesce(parse_created_at(created_at), arrived_at)


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_bucket(instant, HOUR) * HOUR)


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def date_parts(date: Column) -> list[Column]:
    """Return the `year`, `month` and `day` columns for a date."""
    return [
        F.year(date).cast("long").alias("year"),
        F.month(date).cast("long").alias("month"),
        F.dayofmonth(date).cast("long").alias("day"),
    ]


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
