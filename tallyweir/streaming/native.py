"""Jobs built on Spark's native streaming aggregations, joins and keyed state."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyweir import storage
from tallyweir.functions.clock import DAY, MILLISECOND, format_interval, shift_timestamp
from tallyweir.sources.delimited import Layout, records
from tallyweir.sources.feeds import (
    Feed,
    create_heartbeat,
    is_heartbeat,
    create_empty_records,
    read_feed,
)
from tallyweir.streaming.batches import Batch, start_batches, start_query
from tallyweir.streaming.ordered import ANY_ORDER, BY_CLOCK, OrderedBatch, start_ordered
from tallyweir.streaming.progress import CLOCK_GRACE
from tallyweir.streaming.runs import QueryStarter, start_stages, pin_settings

ADMITTED = "admitted"

# Spark drops rows exactly at the watermark and tracks it in whole milliseconds. This delay keeps
# the watermark behind every admitted line.
_WATERMARK_DELAY = CLOCK_GRACE + MILLISECOND
# Spark's watermark starts at the Unix epoch. This offset shifts even year 1 past 1970.
_MIN_LEAD_TIME = 2000 * 366 * DAY


def with_heartbeat(batch: OrderedBatch, df: DataFrame) -> DataFrame:
    """Append a heartbeat row carrying the batch's clock, which invalid lines also advance."""
    return df.unionByName(
        create_heartbeat(batch.spark, batch.clock).dropna(how="all"), True
    )


class NativeStreamingJob:
    """An ingestion query that writes a job's lines to a typed log, plus the job's result query.

    `settings` are the parameters the job's state depends on. Resuming with different values fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        every: timedelta | None,
        **settings: object,
    ) -> None:
        pin_settings(spark, output, **settings)
        self.spark = spark
        self._output = output
        self._every = every
        self._admission: list[QueryStarter] = []
        self._lead = timedelta(0)

    def admitted(
        self,
        feeds: Feed | Mapping[str, Feed],
        layout: Layout,
        order: Sequence[str],
        build_entries: Callable[[OrderedBatch], DataFrame],
        schema: StructType | str,
    ) -> DataFrame:
        """Log the output of `build_entries` for valid, in-order lines and stream it with `schema`."""
        log_path = f"{self._output}/{ADMITTED}"
        storage.make_folder(self.spark, log_path)

        def append_entries(batch: OrderedBatch) -> None:
            batch.append(ADMITTED, build_entries(batch))

        args = (
            self.spark,
            feeds,
            layout,
            order,
            self._output,
            append_entries,
            self._every,
        )
        self._admission = [partial(start_ordered, *args, name=ADMITTED)]
        return self.spark.readStream.schema(schema).parquet(
            log_path, recursiveFileLookup=True
        )

    def records(self, feed: Feed, layout: Layout, *columns: str) -> DataFrame:
        """Stream `columns` from the valid lines of `feed` without enforcing an order."""
        if not layout.fields:
            lines = read_feed(self.spark, feed, layout).filter(~is_heartbeat())
            return records(lines, layout).select(*columns)
        schema = create_empty_records(self.spark, layout).select(*columns).schema
        return self.admitted(
            feed, layout, ANY_ORDER, lambda batch: batch.rows[columns], schema
        )

    def timed_records(
        self, feed: Feed, layout: Layout, slide: timedelta, *columns: str
    ) -> DataFrame:
        """Like `records`, with a `watermarked` arrival time. Late lines are quarantined."""
        log_columns = ["seq", "arrived_at", *columns]

        def build_entries(batch: OrderedBatch) -> DataFrame:
            return with_heartbeat(batch, batch.rows.select(log_columns))

        schema = create_empty_records(self.spark, layout).select(log_columns).schema
        return self.watermarked(
            self.admitted(feed, layout, BY_CLOCK, build_entries, schema), slide
        )

    def watermarked(self, entries: DataFrame, slide: timedelta) -> DataFrame:
        """Set a watermark on `arrived_at`, and drop heartbeats once they have advanced it.

        Timestamps are shifted forward by a multiple of `slide`, the window slide interval, so that
        none precedes Spark's initial watermark. All timestamps in the result are shifted back.
        """
        self._lead = -(-_MIN_LEAD_TIME // slide) * slide
        shifted = entries.withColumn(
            "arrived_at", shift_timestamp("arrived_at", self._lead)
        )
        # Spark pushes filters, including those inferred from joins, below the watermark unless they
        # reference its event time. That would drop heartbeats, so make every column depend on it.
        other_columns = entries.drop("arrived_at").columns
        guarded_columns = {
            name: when(isnotnull("arrived_at"), col(name)) for name in other_columns
        }
        with_watermark = shifted.withWatermark(
            "arrived_at", format_interval(_WATERMARK_DELAY)
        )
        return with_watermark.withColumns(guarded_columns).filter(~is_heartbeat())

    def append(self, table: str, results: DataFrame) -> list[StreamingQuery]:
        """Start appending final results to a Parquet table under the output directory."""
        writer = self._set_back(results).writeStream.format("parquet")
        writer = writer.option("path", f"{self._output}/{table}")
        checkpoint = f"{self._output}/checkpoints/results"
        return self._start(
            lambda: [start_query(self.spark, writer, checkpoint, self._every)]
        )

    def each_batch(
        self,
        results: DataFrame,
        process_batch: Callable[[Batch], None],
        mode: str = "append",
    ) -> list[StreamingQuery]:
        """Start calling `process_batch` on each micro-batch of results, in the given output mode."""
        stream = self._set_back(results)
        return self._start(
            lambda: [
                start_batches(stream, self._output, process_batch, self._every, mode)
            ]
        )

    def log_updates(self, log_name: str, results: DataFrame) -> list[StreamingQuery]:
        """Start appending each micro-batch's new and updated rows to a Parquet log."""
        return self.each_batch(
            results, lambda batch: batch.append(log_name, batch.rows), "update"
        )

    def _set_back(self, results: DataFrame) -> DataFrame:
        timestamp_columns = [
            name
            for name, dtype in results.dtypes
            if dtype == "timestamp" and self._lead
        ]
        return results.withColumns(
            {name: shift_timestamp(name, -self._lead) for name in timestamp_columns}
        )

    def _start(self, start_results: QueryStarter) -> list[StreamingQuery]:
        return start_stages([*self._admission, start_results], self._every)
