"""Convert plain text into the input for downstream jobs: lines with `seq` and `arrived_at`."""

from datetime import timedelta
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnotnull,
    lit,
    replace,
    split,
    try_element_at,
    url_decode,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.folds import max_fold, total
from tallyweir.sources.feeds import deliver, is_heartbeat
from tallyweir.sources.text_files import with_file_metadata, read_lines, with_line_no
from tallyweir.storage import make_folder
from tallyweir.streaming.batches import Batch, start_batches
from tallyweir.streaming.carried import aggregate_with_state

_FILE_TIMESTAMP_EXPR = (
    "try_cast(regexp_extract(_metadata.file_name, '@(-?[0-9]{1,15})[.]') AS BIGINT)"
)
_LANDED_AT_EXPR = f"coalesce(timestamp_millis({_FILE_TIMESTAMP_EXPR}), _metadata.file_modification_time) AS landed_at"
_RECEIVER_AGGS = {"n": total("nvl2(line_no, 1L, 0L)"), "clock": max_fold("landed_at")}


def import_text(spark: SparkSession, source: str, output: str) -> None:
    """Read the text files at `source` in file name order and write them as a line table."""
    read_lines(spark, source, "text").write.parquet(output)


def _read_text_stream(spark: SparkSession, source: str) -> DataFrame:
    source_uri = urlsplit(source)
    if source_uri.scheme != "socket":
        # By default Spark ignores files that are more than a week older than the newest one.
        files_df = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        ).text(source)
        return with_file_metadata(files_df, _LANDED_AT_EXPR)
    options = {"host": source_uri.hostname, "port": source_uri.port, "numPartitions": 1}
    lines_df = spark.readStream.load(format="socket", includeTimestamp=True, **options)
    return lines_df.selectExpr(
        "'' file", "0L split_start", "value line", "timestamp landed_at"
    )


def _parent_folder_name(path_col: str) -> Column:
    """Extract the parent directory name from a URL-encoded file path."""
    encoded_name = try_element_at(split(path_col, "/"), lit(-2))
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def start_receiving(
    spark: SparkSession,
    source: str,
    output: str,
    tag: str | None = None,
    heartbeats: bool = True,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Stream new text files from the directory `source` into the feed `<output>/feed`.

    A line's arrival time is its file's modification time. Lines are numbered by that time, then by
    file name, regardless of when or in how many runs they are read. A late file, older than the
    feed's latest data, gets the next sequence numbers and the feed's latest timestamp. If storage
    does not preserve modification times, the file name can include the timestamp in epoch
    milliseconds: `sales@1741593600000.txt`.

    If `tag` names a column, such as `stock` or `channel`, each producer writes to a subdirectory
    whose name populates that column. With `heartbeats`, every poll of the source advances the
    feed's event time to the current time, so that windows close while the source is idle.

    `source` can also be `socket://host:port`. Use this for testing only: a socket is read by a
    single process and cannot replay the data consumed by a failed micro-batch.
    """
    feed_path = f"{output}/feed"
    make_folder(spark, feed_path)
    tag_cols = {tag: _parent_folder_name("file")} if tag else {}

    def process_batch(batch: Batch) -> None:
        is_line = isnotnull("file")
        lines_df = with_line_no(
            batch.rows.filter(is_line).withColumns(tag_cols), lit(""), ["landed_at"]
        )
        batch_df = lines_df.unionByName(
            batch.rows.filter(~is_line).select("landed_at"), True
        )
        state_df = aggregate_with_state(batch, "received", batch_df, [], _RECEIVER_AGGS)
        batch.keep("received", state_df)
        previous_state_df = batch.kept("received", state_df.schema)
        seq = coalesce(previous_state_df.select("n").scalar(), lit(0)) + col("line_no")
        arrived_at = greatest("landed_at", previous_state_df.select("clock").scalar())
        output_df = batch_df.select(
            seq.alias("seq"), arrived_at.alias("arrived_at"), "line", *tag_cols
        )
        batch.submit(partial(deliver, output_df, feed_path, str(batch.number)))

    stream_df = _read_text_stream(spark, source)
    if heartbeats:
        rate_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        heartbeat_df = rate_df.select(current_timestamp().alias("landed_at"))
        stream_df = stream_df.unionByName(heartbeat_df, allowMissingColumns=True)
    return [start_batches(stream_df, output, process_batch, every)]


def read_received(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines written so far by `start_receiving` as a line table, without heartbeats."""
    return spark.read.parquet(f"{output}/feed", recursiveFileLookup=True).filter(
        ~is_heartbeat()
    )
