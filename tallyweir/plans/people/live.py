"""Stream-stream window and interval joins of persons and locations, based on arrival time."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.fields import int64, non_empty
from tallyweir.plans.people.matching import (
    JOIN_WINDOW,
    PEOPLE_TABLES,
    PERSON_ID,
    format_match_line,
)
from tallyweir.sinks.logs import read_log
from tallyweir.sources.delimited import Field, Layout
from tallyweir.sources.feeds import Feed, is_heartbeat
from tallyweir.streaming import joins
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.native import NativeStreamingJob, with_heartbeat
from tallyweir.streaming.ordered import BY_CLOCK, OrderedBatch

# Layout shared by both feeds: a person ID followed by a name or a place.
_ID_TEXT_LAYOUT = Layout([Field("person_id", int64), Field("text", non_empty)])
_JOIN_INPUT_SCHEMA = (
    "seq BIGINT, arrived_at TIMESTAMP, person_id BIGINT, text STRING, is_left BOOLEAN"
)


def _prepare_join_streams(
    job: NativeStreamingJob,
    persons: Feed,
    locations: Feed,
    watermark_step: timedelta,
    salt_rows: Callable[[OrderedBatch, DataFrame], DataFrame],
) -> list[DataFrame]:
    """Parse and salt both feeds once, and return the location and person streams, in that order."""

    def build_join_input(batch: OrderedBatch) -> DataFrame:
        tagged_df = batch.rows.withColumn("is_left", col("feed") == "locations").drop(
            "feed"
        )
        return with_heartbeat(batch, salt_rows(batch, tagged_df))

    feeds = {"persons": persons, "locations": locations}
    input_df = job.admitted(
        feeds,
        _ID_TEXT_LAYOUT,
        BY_CLOCK,
        build_join_input,
        f"{_JOIN_INPUT_SCHEMA}, {joins.SALT_SCHEMA}",
    )
    return [
        job.watermarked(
            input_df.filter(is_heartbeat() | (col("is_left") == is_left)),
            watermark_step,
        )
        .drop("is_left")
        .withColumnRenamed("text", col_name)
        for is_left, col_name in {True: "place", False: "person_name"}.items()
    ]


def _publish_pairs(batch: Batch) -> None:
    pairs_df = batch.rows.select("window_start", *PERSON_ID, "person_name", "place")
    batch.append_both(
        "pairs", "lines", pairs_df.withColumn("line", format_match_line()), "line"
    )


def start_window_matches(
    spark: SparkSession,
    persons: Feed,
    locations: Feed,
    output: str,
    size: timedelta = JOIN_WINDOW,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Join the feeds on person ID and window, appending matches to `pairs` and as text to `lines`."""
    job = NativeStreamingJob(spark, output, every, size=size)
    salt_rows = partial(joins.window_entries, keys=PERSON_ID, size=size)
    pairs_df = joins.window_join(
        *_prepare_join_streams(job, persons, locations, size, salt_rows),
        PERSON_ID,
        size,
    )
    return job.each_batch(pairs_df, _publish_pairs)


def start_interval_matches(
    spark: SparkSession,
    persons: Feed,
    locations: Feed,
    output: str,
    span: timedelta = JOIN_WINDOW,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Left-join locations to persons with the same ID arriving within `span`, and append to `matches`.

    An unmatched location is emitted once no match can arrive. Redelivered rows are deduplicated.
    """
    job = NativeStreamingJob(spark, output, every, span=span)
    salt_rows = partial(joins.interval_entries, keys=PERSON_ID, span=span)
    joined_df = joins.interval_join(
        *_prepare_join_streams(job, persons, locations, span, salt_rows),
        PERSON_ID,
        span,
    )
    id_exprs = ["own.seq AS location_seq", "partner.seq AS person_seq", "own.person_id"]
    return job.append(
        "matches", joined_df.selectExpr(*id_exprs, "person_name", "place")
    )


def person_location_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join persons and locations on person ID within 100-second arrival-time windows."""
    output = replay(
        spark, data_dir, start_window_matches, *PEOPLE_TABLES, by="arrived_at"
    )
    return read_log(spark, f"{output}/pairs")


def stream_person_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each location to persons with the same ID that arrived within 100 seconds of it."""
    output = replay(
        spark, data_dir, start_interval_matches, *PEOPLE_TABLES, by="arrived_at"
    )
    return spark.read.parquet(f"{output}/matches")
