"""Case-insensitive word counts across all channels: exact, running, trending and approximate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import MINUTE, format_interval, shift_timestamp
from tallyweir.functions.text import words
from tallyweir.operators.folds import count, fold, total
from tallyweir.operators.ranking import top_n_per_group
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import SliceBoundaries, compute_range_boundaries
from tallyweir.sinks.logs import read_latest, read_log
from tallyweir.sinks.versions import read_snapshot
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TEXT_LAYOUT
from tallyweir.sources.tables import read_table
from tallyweir.storage import new_scratch_path
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.keyed import split_rows_and_states, union_rows_and_states
from tallyweir.streaming.native import NativeStreamingJob
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch

_RUNNING_COUNT_AGGS = {"running_count": count()}


def _explode_words(lines: DataFrame, *columns: str) -> DataFrame:
    return lines.select(*columns, explode(words("line")).alias("word"))


def _explode_words_with_position(lines: DataFrame) -> DataFrame:
    exploded = lines.select("seq", posexplode(words("line")))
    return exploded.selectExpr("seq", "pos + 1 AS pos", "col AS word")


def _with_running_count(
    occurrences: DataFrame,
    boundaries: SliceBoundaries,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    order_by = ["seq", "pos"]
    return with_running_aggregates(
        occurrences,
        ["word"],
        order_by,
        _RUNNING_COUNT_AGGS,
        earlier=prior_counts,
        cuts=boundaries,
    )


def compute_running_counts(lines: DataFrame) -> DataFrame:
    """Return each word occurrence with its position in the line (`pos`) and its running count."""
    return _with_running_count(
        _explode_words_with_position(lines), compute_range_boundaries(lines, ["seq"])
    )


def start_running_word_counts(
    spark: SparkSession, feed: Feed, output: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Append every word in the feed to `occurrences` with its running count.

    Spark's state holds each word's count after a micro-batch. Subtracting the batch's own
    occurrences gives the prior count.
    """

    def process_batch(batch: Batch) -> None:
        lines, totals = split_rows_and_states(batch)
        occurrences = _explode_words_with_position(lines)
        prior_counts = fold(
            occurrences, ["word"], {"running_count": total("-1L")}, totals
        )
        boundaries = compute_range_boundaries(lines, ["seq"])
        batch.append(
            "occurrences",
            _with_running_count(
                occurrences, boundaries, prior_counts.filter("running_count > 0")
            ),
        )

    def select_lines(batch: OrderedBatch) -> DataFrame:
        return batch.rows.select("seq", "line")

    job = NativeStreamingJob(spark, output, every)
    line_stream = job.admitted(
        feed, TEXT_LAYOUT, BY_SEQ, select_lines, "seq BIGINT, line STRING"
    )
    counts = fold(_explode_words(line_stream), ["word"], _RUNNING_COUNT_AGGS)
    return job.each_batch(
        union_rows_and_states(line_stream, counts), process_batch, "update"
    )


def start_word_counts(
    spark: SparkSession, feed: Feed, output: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Log the updated count of every word in each batch to `counts`."""
    job = NativeStreamingJob(spark, output, every)
    occurrences = _explode_words(job.records(feed, TEXT_LAYOUT, "line"))
    return job.log_updates(
        "counts", occurrences.groupBy("word").agg(F.count("*").alias("n"))
    )


def start_trending_words(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = 10 * MINUTE,
    limit: int = 10,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each closed window's top words by count gain over the previous window to `trends`.

    A sliding window of twice the size covers both counts, with the previous one in its first
    half, so a single streaming aggregation is enough.
    """

    def process_batch(batch: Batch) -> None:
        trending = batch.rows.withColumn("gain", expr("n - prev_n")).filter("gain > 0")
        top_words = top_n_per_group(
            trending, ["window_start"], [desc("gain"), "word"], limit
        )
        batch.append(
            "trends",
            top_words.select("window_start", "pos", "word", "n", "prev_n", "gain"),
        )

    job = NativeStreamingJob(spark, output, every, size=size)
    midpoint = shift_timestamp("both.start", size)
    counts = (
        _explode_words(job.timed_records(feed, TEXT_LAYOUT, size, "line"), "arrived_at")
        .withColumn(
            "both",
            window("arrived_at", format_interval(2 * size), format_interval(size)),
        )
        .withColumn("is_recent", col("arrived_at") >= midpoint)
        .groupBy("both", "word")
        .agg(
            expr("count_if(is_recent) AS n"), expr("count_if(NOT is_recent) AS prev_n")
        )
        .select(midpoint.alias("window_start"), "word", "n", "prev_n")
    )
    return job.each_batch(counts, process_batch)


def start_frequent_words(
    spark: SparkSession,
    feed: Feed,
    output: str,
    one_in: int = 1000,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Overwrite `frequent` after each batch with words whose frequency is at least `1 / one_in`.

    The only state is a mergeable frequent-items sketch with `10 * one_in` counters. It never
    underestimates, and overestimates by less than half of the frequency threshold.
    """

    def process_batch(batch: Batch) -> None:
        top_words = batch.rows.selectExpr("inline(top) AS (word, estimate)", "n_words")
        batch.replace("frequent", top_words.filter(f"estimate * {one_in} >= n_words"))

    job = NativeStreamingJob(spark, output, every)
    summary = _explode_words(job.records(feed, TEXT_LAYOUT, "line")).agg(
        expr(f"approx_top_k(word, {2 * one_in}, {10 * one_in}) AS top"),
        expr("count(*) AS n_words"),
    )
    return job.each_batch(summary, process_batch, "complete")


def channel_summaries(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Return each channel's word count and a HyperLogLog sketch with `2 ** precision` buckets."""
    return (
        _explode_words(lines, "channel")
        .groupBy("channel")
        .agg(
            F.count("*").alias("n_words"),
            hll_sketch_agg("word", precision).alias("sketch"),
        )
    )


def compute_vocabulary_sizes(summaries: DataFrame) -> DataFrame:
    """Merge `channel_summaries` from one or more loads, per channel and overall (null channel)."""
    return summaries.rollup("channel").agg(
        F.sum("n_words").alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count at each word occurrence."""
    return compute_running_counts(read_table(spark, data_dir, "text_lines"))


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count at each word occurrence in the streaming text feed."""
    output = replay(spark, data_dir, start_running_word_counts, "text_lines", by="seq")
    return read_log(spark, f"{output}/occurrences")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of each word in the streaming text feed."""
    output = replay(
        spark, data_dir, start_word_counts, "text_lines", by="seq", deliveries=2
    )
    return read_latest(spark, f"{output}/counts", ["word"]).drop("update_no")


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words with the largest count increase in each 10-minute window."""
    output = replay(
        spark, data_dir, start_trending_words, "text_lines", by="arrived_at"
    )
    return read_log(spark, f"{output}/trends")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text feed, using constant memory."""
    output = replay(spark, data_dir, start_frequent_words, "text_lines", by="seq")
    return read_snapshot(spark, f"{output}/frequent")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per channel and overall from stored sketches."""
    path = new_scratch_path(spark, "channel-summaries")
    summaries = channel_summaries(read_table(spark, data_dir, "text_lines"))
    summaries.write.parquet(path)
    return compute_vocabulary_sizes(spark.read.schema(summaries.schema).parquet(path))
