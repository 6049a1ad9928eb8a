"""Per-feed progress that an ordered job persists between micro-batches."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Row

from tallyweir.functions.clock import SECOND, micros
from tallyweir.sources.feeds import END_OF_FEED

# Allowed lateness relative to a feed's latest arrival, for jobs that need no exact order.
CLOCK_GRACE = SECOND

_ARRIVAL_MICROS_SQL = "unix_micros(arrived_at)"
_IS_END_MARKER_SQL = f"(seq IS NULL AND {_ARRIVAL_MICROS_SQL} >= {END_OF_FEED})"

_Point = TypeVar("_Point", int, list[int])


def latest(values: Iterable[_Point | None]) -> _Point | None:
    """Return the largest non-None value, or None if there is none."""
    return max((value for value in values if value is not None), default=None)


def _position_sql(order: Sequence[str]) -> str:
    return f"array({_ARRIVAL_MICROS_SQL}, seq)" if len(order) > 1 else "array(seq)"


@dataclass(frozen=True)
class Progress:
    """A feed's last position in the job's order, latest arrival in microseconds, and closed flag."""

    position: list[int] | None = None
    arrival: int | None = None
    closed: bool = False

    @property
    def clock(self) -> int | None:
        """The low watermark for the feed's future lines, or None if it has delivered nothing."""
        return END_OF_FEED if self.closed else self.arrival

    @staticmethod
    def summary_sql(feed_predicate: str, order: Sequence[str]) -> str:
        """Return the SQL aggregate that summarizes rows matching `feed_predicate` for `advanced`."""
        line_filter = f"FILTER (WHERE {feed_predicate} AND seq IS NOT NULL)"
        if len(order) > 1:
            position = f"max({_position_sql(order)}) {line_filter}"
        else:
            # Spark supports codegen for `max` over numbers, but not over arrays.
            position = (
                f"nvl2(max(seq) {line_filter}, array(max(seq) {line_filter}), NULL)"
            )
        return f"""struct(
            {position} AS position,
            max({_ARRIVAL_MICROS_SQL}) FILTER (WHERE {feed_predicate} AND NOT {_IS_END_MARKER_SQL}) AS arrival,
            count_if({feed_predicate} AND {_IS_END_MARKER_SQL}) > 0 AS closed
        )"""

    def advanced(self, summary: Row) -> "Progress":
        """Return the progress updated with a batch's `summary`."""
        return Progress(
            latest([self.position, summary.position]),
            latest([self.arrival, summary.arrival]),
            self.closed or summary.closed,
        )

    def has_passed_sql(self, order: Sequence[str]) -> str:
        """Return a SQL predicate matching lines that are out of order given this progress."""
        conditions = [str(self.closed)]
        if self.position is not None and "seq" in order:
            last_position = ", ".join(f"{value}L" for value in self.position)
            conditions.append(f"{_position_sql(order)} <= array({last_position})")
        if self.arrival is not None and "arrived_at" in order:
            grace_micros = 0 if "seq" in order else micros(CLOCK_GRACE)
            conditions.append(f"{_ARRIVAL_MICROS_SQL} < {self.arrival - grace_micros}")
        return " OR ".join(conditions)
