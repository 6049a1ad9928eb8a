"""Text lines archived as plain UTF-8 files, with one file series per channel."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_replace,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import MINUTE, window_start
from tallyweir.functions.text import to_safe_dir_name
from tallyweir.operators.folds import count, fold, max_fold, min_fold, total
from tallyweir.operators.joins import Lookup
from tallyweir.operators.rollover import compute_periods, with_period
from tallyweir.sinks.logs import BATCH_COLUMN, read_log
from tallyweir.sinks.text_series import (
    series_from_path,
    escape_leading_bom,
    write_series,
)
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TEXT_LAYOUT
from tallyweir.sources.tables import read_table
from tallyweir.sources.text_files import read_numbered_lines
from tallyweir.storage import CreatedPath, checkpoint_df, publish_once, new_scratch_path
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.ordered import BY_ARRIVAL, OrderedBatch, start_ordered
from tallyweir.streaming.runs import pin_settings

_CHANNEL_KEY = ["channel"]
_FILE_STATS_AGGS = {
    "first": min_fold("struct(arrived_at, seq)"),
    "last": max_fold("struct(arrived_at, seq)"),
    "n_lines": count(),
    "n_bytes": total("octet_length(line) + 1"),
}


def _with_series(df: DataFrame) -> DataFrame:
    return df.withColumn("series", to_safe_dir_name("channel"))


def write_channel_files(lines: DataFrame, output: str) -> None:
    """Write each channel's lines in order to one text file, of any size, under `<output>/files`.

    Null lines are written as empty lines, and embedded line breaks are replaced with spaces.
    `<output>/channels` maps each channel to its directory.
    """
    sanitized_line = regexp_replace(coalesce("line", lit("")), r"[\r\n]", " ")
    file_lines = _with_series(lines).withColumns(
        {"file_no": lit(1), "line": sanitized_line}
    )
    write_series(escape_leading_bom(file_lines, "seq"), ["seq"], f"{output}/files")
    _with_series(lines.select(*_CHANNEL_KEY).distinct()).write.parquet(
        f"{output}/channels"
    )


def read_channel_files(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `write_channel_files`, deriving line numbers from the files alone."""
    lines = read_numbered_lines(spark, f"{output}/files", series_from_path("file"))
    channels = spark.read.schema("channel STRING, series STRING").parquet(
        f"{output}/channels"
    )
    return (
        Lookup(channels)
        .join(lines, ["series"])
        .select(*_CHANNEL_KEY, "line_no", "line")
    )


class _RollingArchive:
    """Micro-batch handler for `start_rolling_archive`.

    Lines of files that remain open are written once to the `spool` log. State holds only a few
    arrival times per open file, each with `since`, the first batch that spooled its lines.
    """

    def __init__(self, max_age: timedelta, max_idle: timedelta) -> None:
        self._max_age, self._max_idle = max_age, max_idle
        self._spooled: dict[int, CreatedPath] = {}

    def __call__(self, batch: OrderedBatch) -> None:
        lines = batch.rows.filter("line IS NOT NULL").select(
            *_CHANNEL_KEY, *batch.order, "line"
        )
        new_times = lines.select(
            *_CHANNEL_KEY, "arrived_at", lit(batch.number).alias("since")
        )
        state_times = batch.kept("open_files", new_times.schema)
        arrival_times = new_times.union(state_times)
        files = self._files(batch, arrival_times)
        if not batch.closed:
            self._hold_back(
                batch, lines, arrival_times, files.filter("NOT is_finished")
            )

        finished_files = files.filter("is_finished")
        rollover_channels = finished_files.select(
            *_CHANNEL_KEY, "is_finished"
        ).distinct()
        [[first_batch_to_retain, first_batch_to_read]] = (
            state_times.join(rollover_channels, _CHANNEL_KEY, "left")
            .selectExpr("min(since)", "min(since) FILTER (WHERE is_finished)")
            .collect()
        )
        for batch_id in [
            batch_id
            for batch_id in [*self._spooled]
            if batch_id < (first_batch_to_retain or batch.number)
        ]:
            self._spooled.pop(batch_id).remove()
        if first_batch_to_read:
            spool_paths = [
                self._spool(batch, batch_id)
                for batch_id in range(first_batch_to_read, batch.number)
            ]
            lines = lines.union(
                batch.spark.read.schema(lines.schema).parquet(*spool_paths)
            )
        self._publish(
            batch,
            with_period(
                lines, finished_files, _CHANNEL_KEY, "arrived_at", self._max_age
            ),
        )

    @staticmethod
    def _spool(batch: OrderedBatch, batch_id: int) -> str:
        return f"{batch.output}/spool/{BATCH_COLUMN}={batch_id}"

    def _files(self, batch: OrderedBatch, arrival_times: DataFrame) -> DataFrame:
        """Return the files covering `arrival_times`, with `file_no` and `is_finished` columns."""
        files = compute_periods(
            arrival_times, _CHANNEL_KEY, "arrived_at", self._max_age, self._max_idle
        )
        count_aggs = {"written": count()}
        prior_counts = batch.kept(
            "file_counts", fold(files, _CHANNEL_KEY, count_aggs).schema
        )
        numbered_files = checkpoint_df(
            files.join(prior_counts, _CHANNEL_KEY, "left")
            .withColumn("file_no", expr("coalesce(written, 0) + period_no"))
            .withColumn("is_finished", col("closed_at") <= batch.clock)
        )
        batch.keep(
            "file_counts",
            fold(
                numbered_files.filter("is_finished"),
                _CHANNEL_KEY,
                count_aggs,
                prior_counts,
            ),
        )
        return numbered_files

    def _hold_back(
        self,
        batch: OrderedBatch,
        lines: DataFrame,
        arrival_times: DataFrame,
        open_files: DataFrame,
    ) -> None:
        open_file_lookup = Lookup(open_files.select(*_CHANNEL_KEY, "opened_at"))
        pending_lines, pending_times = (
            open_file_lookup.join(df, _CHANNEL_KEY)
            .filter("arrived_at >= opened_at")
            .drop("opened_at")
            for df in (lines, arrival_times)
        )
        # The min and max of each `max_idle` bucket are enough to preserve file starts and idle gaps.
        bounds = array(F.min("arrived_at"), F.max("arrived_at")).alias("arrived_at")
        buckets = pending_times.groupBy(
            *_CHANNEL_KEY, window_start("arrived_at", self._max_idle)
        )
        compacted = buckets.agg(bounds, F.min("since").alias("since")).select(
            arrival_times.columns
        )
        batch.keep(
            "open_files", compacted.withColumn("arrived_at", explode("arrived_at"))
        )

        def write_spool() -> None:
            path = self._spool(batch, batch.number)
            if created_path := publish_once(
                batch.spark, path, pending_lines.write.parquet
            ):
                self._spooled[batch.number] = created_path

        batch.submit(write_spool)

    @staticmethod
    def _publish(batch: OrderedBatch, lines: DataFrame) -> None:
        file_key = [*_CHANNEL_KEY, "file_no"]
        seq_bounds = ["first.seq AS first_seq", "last.seq AS last_seq"]
        lines = batch.cached(lines.select(*file_key, *batch.order, "line"))
        batch.append_with(
            "files", partial(write_series, _with_series(lines), batch.order)
        )
        file_stats = fold(lines, file_key, _FILE_STATS_AGGS).selectExpr(
            *file_key, *seq_bounds, "n_lines", "n_bytes"
        )
        batch.append("catalogue", file_stats)


def start_rolling_archive(
    spark: SparkSession,
    feed: Feed,
    output: str,
    max_age: timedelta = 15 * MINUTE,
    max_idle: timedelta = 5 * MINUTE,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Archive each channel to `files`, rolling over at `max_age` or after `max_idle` of inactivity.

    Both are measured in arrival time, so a replay produces the same files. Each file is written
    when it closes and is then recorded in `catalogue`.
    """
    pin_settings(spark, output, max_age=max_age, max_idle=max_idle)
    process_batch = _RollingArchive(max_age, max_idle)
    return start_ordered(
        spark, feed, TEXT_LAYOUT, BY_ARRIVAL, output, process_batch, every
    )


def text_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text lines to one file per channel and read them back with line numbers."""
    output = new_scratch_path(spark, "channel-files")
    write_channel_files(read_table(spark, data_dir, "text_lines"), output)
    return read_channel_files(spark, output)


def rolling_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the text feed and return each file's sequence range and size."""
    output = replay(
        spark,
        data_dir,
        start_rolling_archive,
        "text_lines",
        by="arrived_at",
        deliveries=2,
    )
    return read_log(spark, f"{output}/catalogue")
