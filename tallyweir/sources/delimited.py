"""Parse comma-separated lines into typed columns using a declared layout.

Every comma is a delimiter; there is no header, quoting or trimming. A malformed line never fails
a job: its `status` column records the rejection reason.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from tallyweir.functions.fields import verbatim

STATUS_OK = "ok"


@dataclass(frozen=True)
class Field:
    """A typed column that `parser` builds from the next `width` fields of a line."""

    name: str
    parser: Callable[..., Column] = verbatim
    width: int = 1


@dataclass(frozen=True)
class Layout:
    """The record format of a feed. A layout without fields accepts every line.

    Attributes:
        fields: The fields, in the order they appear in a line.
        reasons: The rejection status for each field that fails to parse, in order of precedence.
            Unlisted fields are checked last and reported as `bad_<name>`.
        tags: String columns that the receiver stores alongside the line, each mapped to the
            default value that replaces null.
        allow_extra: Whether to ignore extra trailing fields instead of rejecting a line as `long`.
    """

    fields: Sequence[Field] = ()
    reasons: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    allow_extra: bool = True

    @property
    def names(self) -> list[str]:
        """The names of the typed columns."""
        return [spec.name for spec in self.fields]

    @property
    def width(self) -> int:
        """The number of comma-separated fields required per line."""
        return sum(spec.width for spec in self.fields)


def _parse_fields(layout: Layout, parts: Column) -> list[Column]:
    raw_values = (get(parts, index) for index in range(layout.width))
    return [
        spec.parser(*(next(raw_values) for _ in range(spec.width))).alias(spec.name)
        for spec in layout.fields
    ]


def _status(layout: Layout, field_count: Column) -> Column:
    status = when(field_count.isNull() | (field_count < layout.width), "short")
    if not layout.allow_extra:
        status = status.when(field_count > layout.width, "long")
    default_reasons = {
        name: f"bad_{name}" for name in layout.names if name not in layout.reasons
    }
    for name, reason in {**layout.reasons, **default_reasons}.items():
        status = status.when(isnull(name), reason)
    return status.otherwise(STATUS_OK)


def parse(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add `status` and the typed fields of `line`; the fields are null unless the status is ok."""
    tagged_df = lines_df.fillna(dict(layout.tags)) if layout.tags else lines_df
    if not layout.fields:
        return tagged_df.withColumn("status", lit(STATUS_OK))
    parts = col("_parts")
    record = struct(size(parts).alias("_found"), *_parse_fields(layout, parts))
    is_valid = col("status") == STATUS_OK
    return (
        tagged_df.withColumn("_parts", split("line", ",", layout.width + 1))
        # The generator blocks predicate pushdown. With a plain projection, filters would be pushed
        # down, and every field reference in them would split and parse the line again.
        .select(*lines_df.columns, inline(array(record)))
        .withColumn("status", _status(layout, col("_found")))
        .select(
            *lines_df.columns,
            "status",
            *(when(is_valid, col(name)).alias(name) for name in layout.names),
        )
    )


def clear_parsed_lines(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Set the raw line to null in rows that `parse` successfully converted to typed fields."""
    if not layout.fields:
        return parsed_df
    return parsed_df.withColumn("line", when(col("status") != STATUS_OK, col("line")))


def drop_parse_columns(valid_df: DataFrame, layout: Layout) -> DataFrame:
    """Drop `status` from valid rows, along with the raw line if the layout has fields."""
    return valid_df.drop("status", "line") if layout.fields else valid_df.drop("status")


def get_valid_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid rows from the output of `parse`."""
    return drop_parse_columns(parsed_df.filter(col("status") == STATUS_OK), layout)


def get_rejected_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the rejected rows from the output of `parse`, with their raw line and status."""
    return parsed_df.filter(col("status") != STATUS_OK).drop(*layout.names)


def records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse `lines_df` and return the valid records."""
    return get_valid_rows(parse(lines_df, layout), layout)
