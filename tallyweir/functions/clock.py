"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    reflect,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    unix_micros,
    unix_seconds,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Return `duration` in microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval for `window`, `session_window` and `withWatermark`."""
    return f"{micros(duration)} microseconds"


def from_micros(microseconds: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal, or null for None."""
    return timestamp_micros(lit(microseconds).cast("bigint"))


def wall_clock() -> Column:
    """Return each row's processing time, unlike `current_timestamp`, which is fixed per query."""
    now = reflect(lit("java.lang.System"), lit("currentTimeMillis"))
    return timestamp_millis(now.cast("bigint"))


def _floor_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Floor-divide by `unit`, rounding toward negative infinity."""
    unit_micros = lit(micros(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def window_start(timestamp: Column | str, size: timedelta) -> Column:
    """Return the start of the half-open, epoch-aligned window of `size` containing `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(size))))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a fixed `offset` to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return `end` minus `start` in whole units, rounded down."""
    return _floor_to_units(micros_between(start, end), unit)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(_floor_to_units(unix_micros(timestamp), DAY).cast("int"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC as `2025-03-04T08:15:07`, omitting fractions and `:00` seconds."""
    utc_timestamp = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return regexp_replace(translate(utc_timestamp.cast("string"), " ", "T"), ":00$", "")
