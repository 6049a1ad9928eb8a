"""Jobs whose results depend on exact line order but not on micro-batch boundaries."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyweir import storage
from tallyweir.functions.clock import from_micros
from tallyweir.operators.slices import (
    SliceBoundaries,
    compute_range_boundaries,
    get_rows_per_slice,
)
from tallyweir.sinks.loads import QUARANTINE
from tallyweir.sources.delimited import (
    STATUS_OK,
    Layout,
    get_valid_rows,
    clear_parsed_lines,
    parse,
    get_rejected_rows,
)
from tallyweir.sources.feeds import Feed, is_heartbeat, read_feed
from tallyweir.streaming.batches import Batch, start_batches
from tallyweir.streaming.progress import Progress, latest

BY_SEQ = ("seq",)
BY_ARRIVAL = ("arrived_at", "seq")
BY_CLOCK = ("arrived_at",)
ANY_ORDER = ()

OUT_OF_ORDER = "out_of_order"

_log = logging.getLogger(__name__)


class OrderedBatch(Batch):
    """A micro-batch whose `rows` are valid, typed, and ordered after those of earlier batches.

    Attributes:
        order: The columns that define the row order.
        size: The number of `rows`.
        earlier_arrival: The `last_arrival` of the previous batch.
    """

    def __init__(
        self,
        parsed: DataFrame,
        number: int,
        output: str,
        *,
        feeds: Sequence[str],
        layout: Layout,
        order: Sequence[str],
    ) -> None:
        super().__init__(parsed, number, output)
        self.order = list(order)
        self.size = 0
        self._layout = layout
        self._progress = self._read_progress(feeds)
        self.earlier_arrival = self.last_arrival

    @property
    def closed(self) -> bool:
        """Whether every feed has ended, so any buffered rows should be flushed."""
        return all(progress.closed for progress in self._progress.values())

    @property
    def clock(self) -> Column:
        """The low watermark for future lines across all feeds; null while any feed is empty."""
        clocks = [progress.clock for progress in self._progress.values()]
        return from_micros(None if None in clocks else min(clocks))

    @property
    def last_arrival(self) -> Column:
        """The latest arrival time so far. Unlike `clock`, it does not advance when feeds end."""
        return from_micros(
            latest(progress.arrival for progress in self._progress.values())
        )

    @cached_property
    def cuts(self) -> SliceBoundaries:
        """The range boundaries that split this batch into slices by `order`."""
        return (
            compute_range_boundaries(self.rows, self.order)
            if self.size > get_rows_per_slice(self.spark)
            else []
        )

    def keep(self, name: str, rows: DataFrame) -> None:
        """Save `rows` as state for the next batch. Skipped once all feeds have ended."""
        if not self.closed:
            super().keep(name, rows)

    def _apply(self, step: Callable[["OrderedBatch"], object]) -> None:
        was_closed = self.closed
        self._admit()
        if not was_closed:
            step(self)

    def _admit(self) -> None:
        """Quarantine invalid and out-of-order lines, and record each feed's progress."""
        parsed = clear_parsed_lines(self._flag_out_of_order(self.rows), self._layout)
        count_exprs = [
            f"count_if(status = '{STATUS_OK}' AND seq IS NOT NULL)",
            "count(seq)",
        ]
        summary_exprs = [
            Progress.summary_sql(f"feed = '{feed}'", self.order)
            for feed in self._progress
        ]
        [stats] = self.cached(parsed).selectExpr(*count_exprs, *summary_exprs).collect()
        self.size, input_count, *summaries = stats
        _log.info(
            "%s, batch %d: took %d of %d",
            self.output,
            self.number,
            self.size,
            input_count,
        )
        self._advance(summaries)

        lines = parsed.filter(~is_heartbeat())
        if len(self._progress) == 1:
            lines = lines.drop("feed")
        # The first batch writes the quarantine even if empty, so readers can infer its schema.
        if self.size < input_count or self.number == 1:
            self.append(QUARANTINE, get_rejected_rows(lines, self._layout))
        self.rows = get_valid_rows(lines, self._layout)

    def _flag_out_of_order(self, parsed: DataFrame) -> DataFrame:
        is_out_of_order = " OR ".join(
            f"(feed = '{feed}' AND ({progress.has_passed_sql(self.order)}))"
            for feed, progress in self._progress.items()
        )
        return parsed.withColumn(
            "status", expr(f"if({is_out_of_order}, '{OUT_OF_ORDER}', status)")
        )

    def _advance(self, summaries: Sequence[Row]) -> None:
        for feed, summary in zip(self._progress, summaries):
            self._progress[feed] = self._progress[feed].advanced(summary)
        snapshot = {feed: asdict(progress) for feed, progress in self._progress.items()}
        write = partial(storage.write_json, self.spark, value=snapshot)
        self.submit(
            partial(storage.publish_once, self.spark, self._progress_file(), write)
        )

    def _read_progress(self, feeds: Sequence[str]) -> dict[str, Progress]:
        if self.number == 1:
            return {feed: Progress() for feed in feeds}
        snapshot = storage.read_json(self.spark, self._progress_file(batches_ago=1))
        return {feed: Progress(**snapshot[feed]) for feed in feeds}

    def _progress_file(self, batches_ago: int = 0) -> str:
        return f"{self.output}/state/progress/{self.number - batches_ago}.json"


def start_ordered(
    spark: SparkSession,
    feeds: Feed | Mapping[str, Feed],
    layout: Layout,
    order: Sequence[str],
    output: str,
    step: Callable[[OrderedBatch], None],
    every: timedelta | None,
    name: str = "results",
) -> list[StreamingQuery]:
    """Call `step` on each micro-batch of one feed, or of several identified by the `feed` column.

    Deliveries must arrive in `order`. Out-of-order lines, such as redelivered lines or those that
    arrive after their feed has ended, go to `<output>/quarantine` along with invalid lines.
    """
    feeds_by_name = feeds if isinstance(feeds, Mapping) else {"lines": feeds}
    streams = [
        read_feed(spark, feed, layout).withColumn("feed", lit(name))
        for name, feed in feeds_by_name.items()
    ]
    make_batch = partial(
        OrderedBatch, feeds=list(feeds_by_name), layout=layout, order=order
    )
    stream = parse(reduce(DataFrame.union, streams), layout)
    return [
        start_batches(stream, output, step, every, make_batch=make_batch, name=name)
    ]
