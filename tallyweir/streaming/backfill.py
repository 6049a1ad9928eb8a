"""Backfill a streaming job by replaying archived lines to reproduce its live output."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyweir import storage
from tallyweir.operators.slices import (
    SLICE_COLUMN,
    compute_range_boundaries,
    with_slice,
)
from tallyweir.sources.feeds import close_feed
from tallyweir.sources.tables import read_table, table_path
from tallyweir.streaming.runs import run_with_retries

# Session config key for the minimum number of deliveries. More deliveries mean smaller
# micro-batches and less work lost on failure.
MIN_DELIVERIES = "spark.tallyweir.minDeliveries"

_MIN_LINES_PER_FILE = 20_000


def _write_deliveries(
    archives: Mapping[str, DataFrame], base_dir: str, by: str, deliveries: int
) -> Iterator[None]:
    """Write archived lines to the feeds at `<base_dir>/<name>`, yielding between deliveries.

    All archives are range-partitioned on `by` with the same boundaries, in a single pass.
    """
    spark = next(iter(archives.values())).sparkSession
    lines_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df.withColumn("feed", lit(name)) for name, df in archives.items()),
    )
    boundaries = compute_range_boundaries(lines_df, [by], deliveries)
    lines_per_core = lines_df.count() // (
        deliveries * spark.sparkContext.defaultParallelism
    )
    (
        with_slice(lines_df, [by], boundaries)
        .write.option("maxRecordsPerFile", max(lines_per_core, _MIN_LINES_PER_FILE))
        .option("parquet.enable.dictionary", False)
        .partitionBy(SLICE_COLUMN, "feed")
        .parquet(f"{base_dir}/staged")
    )
    for slice_id in range(len(boundaries) + 1):
        if slice_id > 0:
            yield
        for name in archives:
            storage.make_folder(spark, f"{base_dir}/{name}")
            partition_path = f"{base_dir}/staged/{SLICE_COLUMN}={slice_id}/feed={name}"
            if storage.exists(spark, partition_path):
                storage.move(
                    spark, partition_path, f"{base_dir}/{name}/delivery-{slice_id + 1}"
                )


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Sequence[StreamingQuery]],
    *tables: str,
    by: str,
    deliveries: int = 1,
    close: bool = True,
) -> str:
    """Run `job(spark, *feeds, output)` over archived line tables and return its output directory.

    The lines are split into `deliveries` ranges of `by`, regardless of data size. The job stops
    after each delivery and resumes from its checkpoint, like a scheduled job. A single delivery is
    streamed directly from the tables. If `close` is set, the feeds close after their last line.
    """
    archive_paths = [table_path(data_dir, name) for name in tables]
    deliveries = max(deliveries, int(spark.conf.get(MIN_DELIVERIES, "1")))
    output = storage.new_scratch_path(spark, "output")
    with storage.temporary_folder(spark, "feeds") as base_dir:
        feed_dirs = [f"{base_dir}/{name}" for name in tables]
        feeds = feed_dirs if deliveries > 1 else list(zip(archive_paths, feed_dirs))
        start_job = partial(job, spark, *feeds, output)
        if deliveries > 1:
            archives = {name: read_table(spark, data_dir, name) for name in tables}
            for _ in _write_deliveries(archives, base_dir, by, deliveries):
                run_with_retries(start_job)
        for feed in feed_dirs:
            storage.make_folder(spark, feed)
            if close:
                close_feed(spark, feed)
        run_with_retries(start_job)
    return output
