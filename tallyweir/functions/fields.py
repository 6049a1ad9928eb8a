"""Strict parsers for the fields of a text line. Each returns null for malformed input.

Spark's built-in casts trim whitespace and accept fractions and exponents, so each field's format
is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    substring,
    timestamp_millis,
    when,
)

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_EPOCH_MILLIS_PATTERN = "[0-9]{1,13}"
_TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_iso_date_string(text: Column, separator: str) -> Column:
    """Reformat a day-month-year string as `yyyy-MM-dd`. The year must be 0001 or later."""
    pattern = separator.join(["[0-9]{2}", "[0-9]{2}", "(?!0000)[0-9]{4}"])
    parts = [substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)]
    return when(_matches_pattern(text, pattern), concat_ws("-", *parts))


def verbatim(text: Column) -> Column:
    """Return the text unchanged, even if it is empty."""
    return text


def non_empty(text: Column) -> Column:
    """Return the text, or null if it is empty."""
    return when(text != "", text)


def int32(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("int"))


def int64(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Parse a number with an optional fractional part and no exponent as a double."""
    return when(_matches_pattern(text, _DECIMAL_PATTERN), text.try_cast("double"))


def epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds (at most 13 digits) as a timestamp."""
    return when(
        _matches_pattern(text, _EPOCH_MILLIS_PATTERN),
        timestamp_millis(text.try_cast("bigint")),
    )


def dashed_date(text: Column) -> Column:
    """Parse a valid calendar date in `dd-MM-yyyy` format."""
    return _to_iso_date_string(text, "-").try_cast("date")


def utc_date_and_time(date: Column, time: Column) -> Column:
    """Parse a `dd/MM/yyyy` date and an `HH:mm:ss` time as a single UTC timestamp."""
    iso_timestamp = concat(_to_iso_date_string(date, "/"), lit("T"), time, lit("Z"))
    return when(
        _matches_pattern(time, _TIME_OF_DAY_PATTERN),
        iso_timestamp.try_cast("timestamp"),
    )
