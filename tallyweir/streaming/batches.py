"""Exactly-once output for `foreachBatch` jobs.

Every micro-batch output is named by batch number and committed by atomic rename. When Spark
retries a batch after a failure, committed outputs are kept and the missing ones are added.
"""

from collections import deque
from collections.abc import Callable
from concurrent.futures import Future, wait
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyweir import storage
from tallyweir.functions.clock import format_interval
from tallyweir.session import (
    ActionPool,
    default_settings,
    is_local,
    get_shuffle_parallelism,
)
from tallyweir.sinks.logs import BATCH_COLUMN, append_once
from tallyweir.sinks.versions import read_version, write_version

# Snapshot retention: a running job deletes snapshots it wrote more than this many batches ago.
KEPT_SNAPSHOTS = 20

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKS_DB_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKS_DB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition of a stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_STREAM_DEFAULTS = {
    # Directories are renamed into place only when complete, so they need no _SUCCESS marker.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Micro-batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small partitions and split skewed ones in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Without this, all rows of a hot key are shuffled to one task before any sessions are merged.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def state(name: str) -> str:
    """Return the path of the state table `name`, relative to the job's output directory."""
    return f"state/{name}"


class Batch:
    """A micro-batch, numbered from 1. Table and log names are paths under the job's output."""

    def __init__(self, df: DataFrame, number: int, output: str) -> None:
        self.rows = df
        self.number = number
        self.output = output
        self.spark = df.sparkSession
        self._cached: list[DataFrame] = []
        self._pool = ActionPool(self.spark)
        self._writes: list[Future[storage.CreatedPath | None]] = []

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch ends. Lost partitions are recomputed from lineage."""
        self._cached.append(df.persist())
        return df

    def measured(self, df: DataFrame) -> DataFrame:
        """Eagerly cache `df`, so Spark plans joins with accurate size statistics.

        If `df` is small, Spark then broadcasts it instead of shuffling a large stored table.
        """
        self.cached(df).count()
        return df

    def previous(self, table: str, schema: StructType) -> DataFrame:
        """Read `table` as of the previous batch."""
        return read_version(
            self.spark, f"{self.output}/{table}", self.number - 1, schema
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Write `df` as the new version of `table`."""
        self.submit(lambda: write_version(df, f"{self.output}/{table}", self.number))

    def kept(self, name: str, schema: StructType) -> DataFrame:
        """Read the state table `name` as of the previous batch."""
        return self.previous(state(name), schema)

    def keep(self, name: str, df: DataFrame) -> None:
        """Save `df` as the state table `name` for the next batch."""
        self.replace(state(name), df)

    def append(self, log: str, df: DataFrame) -> None:
        """Append `df` to a Parquet log."""
        self.append_with(log, df.write.parquet)

    def append_lines(self, log: str, df: DataFrame, line: Column | str) -> None:
        """Append one line per row to a directory of UTF-8 text files."""
        self.append_with(log, df.select(line).write.text)

    def append_both(
        self, log: str, text_log: str, df: DataFrame, line: Column | str
    ) -> None:
        """Append `df` to a Parquet log, then copy it to a text log to avoid recomputing it."""

        def write_logs() -> None:
            log_path = f"{self.output}/{log}"
            append_once(self.spark, log_path, self.number, df.write.parquet)
            written_df = self.spark.read.schema(df.schema).parquet(
                f"{log_path}/{BATCH_COLUMN}={self.number}"
            )
            text_path = f"{self.output}/{text_log}"
            append_once(
                self.spark, text_path, self.number, written_df.select(line).write.text
            )

        self.submit(write_logs)

    def append_with(self, log: str, write: Callable[[str], None]) -> None:
        """Append to a log using a `write` callback, which receives the directory to write to."""
        self.submit(
            lambda: append_once(self.spark, f"{self.output}/{log}", self.number, write)
        )

    def submit(self, write: Callable[[], storage.CreatedPath | None]) -> None:
        """Submit an idempotent `write`, which returns a `CreatedPath` if its output may expire."""
        self._writes.append(self._pool.start(write))

    def await_writes(self) -> None:
        """Wait for the writes submitted so far, which materialise the `cached` DataFrames they use.

        Reading those DataFrames any earlier computes them a second time, on other executors.
        """
        wait(list(self._writes))

    def run(self, batch_fn: Callable[["Batch"], object]) -> list[storage.CreatedPath]:
        """Run `batch_fn`, wait for all its writes, and return their `CreatedPath` handles."""
        try:
            with self._pool:
                self._apply(batch_fn)
        finally:
            for df in reversed(self._cached):
                df.unpersist()
        return [
            created_path for future in self._writes if (created_path := future.result())
        ]

    def _apply(self, batch_fn: Callable[["Batch"], object]) -> None:
        batch_fn(self)


def _get_num_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new job. It cannot change once checkpointed.

    One per core is enough in local mode. On a cluster, executors may not have registered yet.
    """
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_shuffle_parallelism(spark)
    )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start `writer` with the trigger interval `every`, or an `availableNow` trigger if None."""
    settings = {
        **_STREAM_DEFAULTS,
        **(
            _ROCKS_DB_DEFAULTS
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKS_DB_PROVIDER)
            == _ROCKS_DB_PROVIDER
            else {}
        ),
        "spark.sql.shuffle.partitions": str(_get_num_state_partitions(spark)),
    }
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_batches(
    stream_df: DataFrame,
    output: str,
    batch_fn: Callable[[Batch], None],
    every: timedelta | None,
    mode: str = "append",
    make_batch: Callable[[DataFrame, int, str], Batch] = Batch,
    name: str = "results",
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch of `stream_df`, committing it once its writes finish."""
    snapshots: deque[list[storage.CreatedPath]] = deque()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots.append(make_batch(batch_df, batch_id + 1, output).run(batch_fn))
        if len(snapshots) > KEPT_SNAPSHOTS:
            for snapshot in snapshots.popleft():
                snapshot.remove()

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start_query(
        stream_df.sparkSession, writer, f"{output}/checkpoints/{name}", every
    )
