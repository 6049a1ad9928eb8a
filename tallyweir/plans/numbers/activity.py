"""Active key counts, for estimating the state size of a keyed job."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import MINUTE, SECOND, format_interval, micros
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import KEYED_NUMBER_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.native import NativeStreamingJob


def start_active_keys(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = MINUTE,
    slide: timedelta = 10 * SECOND,
    precision: int = 14,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each closed sliding window to `windows`, with its approximate distinct key count.

    A window's state is a HyperLogLog sketch of `2 ** precision` buckets: by default at most 8 KiB,
    with a standard error of 0.8%. Each line is added to the sketch of a single pane, shared by
    the overlapping windows, and each window merges the sketches of its panes.
    """
    job = NativeStreamingJob(
        spark, output, every, size=size, slide=slide, precision=precision
    )
    pane_size = timedelta(microseconds=math.gcd(micros(size), micros(slide)))
    approx_key_count = hll_sketch_estimate(hll_union_agg("sketch"))
    windows_df = (
        job.timed_records(feed, KEYED_NUMBER_LAYOUT, slide, "key_id")
        .groupBy(window("arrived_at", format_interval(pane_size)).alias("pane"))
        .agg(count("*").alias("n"), hll_sketch_agg("key_id", precision).alias("sketch"))
        .groupBy(window("pane", format_interval(size), format_interval(slide)))
        .agg(F.sum("n").alias("n_lines"), approx_key_count.alias("active_keys"))
        .selectExpr("window.start AS window_start", "n_lines", "active_keys")
    )
    return job.append("windows", windows_df)


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct key count per one-minute window, sliding by ten seconds."""
    output = replay(
        spark, data_dir, start_active_keys, "keyed_number_lines", by="arrived_at"
    )
    return spark.read.parquet(f"{output}/windows")
