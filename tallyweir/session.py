"""Spark session set-up."""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")

# On a local filesystem Hadoop already writes checksums, and Spark's default checkpoint file manager
# spawns several shell commands for every rename.
_LOCAL_MODE_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_settings_lock = threading.RLock()


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a SparkSession for the CLI and tests.

    The library itself works with any session: no result depends on these settings.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Lines compress well and are costly to parse, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": "1m",
        # Streaming jobs rebuild and recompile the same plans for every micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    options = {**defaults, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=options).getOrCreate()
    if is_local(spark):
        for key, value in _LOCAL_MODE_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys the user has already set."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


class ActionPool(ThreadPoolExecutor):
    """Runs independent Spark actions concurrently so small jobs do not leave the cluster idle."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(max_workers=16)
        self._spark = spark

    def start(self, action: Callable[[], _Result]) -> Future[_Result]:
        """Submit `action` in the caller's job group, so that it is cancelled with the caller."""
        return self.submit(inheritable_thread_target(self._spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent actions concurrently and return their results. Wait for all before raising."""
    with ActionPool(spark) as pool:
        futures = [pool.start(action) for action in actions]
    return [future.result() for future in futures]
