"""Percent changes between two readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit, try_divide, when


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return `(new - old) / old * 100` as a double, or null if `old` is null or zero."""
    base = _as_double(old)
    return try_divide(_as_double(new) - base, base) * 100


def percent_change_or_zero(new: Column | str, old: Column | str) -> Column:
    """Like `percent_change`, but return 0 if `old` is null, as it is for a first reading."""
    return when(isnull(old), 0.0).otherwise(percent_change(new, old))


def exceeds_threshold(change: Column | str, threshold: float) -> Column:
    """Return whether `abs(change) > threshold`. False if `change` is null or NaN."""
    return coalesce((F.abs(change) > threshold) & ~isnan(change), lit(False))
