"""Time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

No value is converted to a zoned timestamp, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    rpad,
    translate,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EXACT_SECONDS = "decimal(18, 6)"

_TIME_PATTERN = r"\d\d(?::\d\d(?::[0-5]\d(?:[.,]\d+)?)?|\d\d(?:[0-5]\d(?:[.,]\d+)?)?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_8601_PATTERN = rf"\A(?:\d{{4}}-\d\d-\d\d|\d{{8}})(?:[T ]{_TIME_PATTERN}(?:{_UTC_OFFSET_PATTERN})?)?\z"
_SIMPLE_UTC_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:[0-5]\d(?:\.\d+)?Z?)?\z"
_LOCAL_PARTS_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ]?(\d\d)?:?(\d\d)?:?(\d\d)?[.,]?(\d*).*"
)


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"INTERVAL {hours:d} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return (end - start).cast(_EXACT_SECONDS).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end`` as a double."""
    return seconds_between(start, end) / 3_600


def epoch_seconds(col_name: str) -> Column:
    """Convert a timestamp column to seconds since the Unix epoch, rounded down."""
    return expr(f"bigint(floor({_seconds_since_epoch_sql(col_name)}))")


def epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(f"bigint({_seconds_since_epoch_sql(col_name)} * {MICROS_PER_SECOND})")


def to_calendar_date(col_name: str) -> Column:
    """Extract the date from a timestamp column."""
    return expr(f"date({col_name})")


def truncate_to_week(col_name: str) -> Column:
    """Truncate a timestamp or date column to the Monday that starts its week."""
    return expr(f"date_sub(date({col_name}), weekday(date({col_name})))")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return expr(
        f"cast(date({col_name}) AS timestamp_ntz) + make_dt_interval(0, hour({col_name}))"
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or date-time to UTC, returning null for any other input.

    Values without an offset are treated as UTC, and date-only values resolve to midnight.
    """
    normalised = regexp_replace(text, _LOCAL_PARTS_PATTERN, "$1-$2-$3 $4:$5:$6.$7")
    local_ts = regexp_replace(normalised, r"[ :.]+\z", "").try_cast("timestamp_ntz")
    fast_path = when(text.rlike(_SIMPLE_UTC_PATTERN), text.try_cast("timestamp_ntz"))
    return fast_path.when(text.rlike(_ISO_8601_PATTERN), local_ts - _utc_offset(text))


def _utc_offset(text: Column) -> Column:
    offset = translate(regexp_extract(text, r"[T ].*([+-][\d:]+)", 1), ":", "")
    signed_hhmm = rpad(offset, 5, "0").try_cast("int")
    return make_dt_interval(
        hours=(signed_hhmm / 100).cast("int"), mins=signed_hhmm % 100
    )


def _seconds_since_epoch_sql(col_name: str) -> str:
    return f"cast({col_name} - TIMESTAMP_NTZ '1970-01-01' AS {_EXACT_SECONDS})"
