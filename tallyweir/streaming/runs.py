"""Run streaming jobs to completion, restarting them after failures."""

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir import storage
from tallyweir.functions.clock import MILLISECOND

QueryStarter = Callable[[], Sequence[StreamingQuery]]

_log = logging.getLogger(__name__)


def pin_settings(spark: SparkSession, output: str, **settings: object) -> None:
    """Persist the parameters a job's state depends on, and raise if they differ on resume."""
    if not settings:
        return
    path = f"{output}/settings.json"
    requested = {name: str(settings[name]) for name in settings}
    if not storage.exists(spark, path):
        storage.publish_once(
            spark, path, partial(storage.write_json, spark, value=requested)
        )
    if (stored := storage.read_json(spark, path)) != requested:
        raise ValueError(
            f"{output} was started with {stored}; use a new folder for {requested}"
        )


def _await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate; raise as soon as one fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def start_stages(
    stages: Sequence[QueryStarter], every: timedelta | None
) -> list[StreamingQuery]:
    """Start a pipeline of stages, each of which reads the previous stage's output.

    With a trigger interval, the stages run concurrently. If `every` is None, they only process
    the available data, so each waits for the previous one to finish.
    """
    started: list[StreamingQuery] = []
    with ExitStack() as on_failure:
        for start_stage in stages:
            if every is None:
                _await_termination(started)
            for query in start_stage():
                started.append(query)
                on_failure.callback(query.stop)
        on_failure.pop_all()
    return started


def run_with_retries(
    start_job: QueryStarter,
    retries: int = 3,
    retry_delay: timedelta = 100 * MILLISECOND,
) -> None:
    """Run a job to completion, restarting from its checkpoint on failure up to `retries` times."""
    for retries_left in range(retries, -1, -1):
        queries: Sequence[StreamingQuery] = []
        try:
            queries = start_job()
            _await_termination(queries)
            return
        except StreamingQueryException as error:
            if not retries_left:
                raise
            _log.warning("job failed, %d restart(s) left: %s", retries_left, error)
        finally:
            for query in queries:
                query.stop()
        time.sleep(retry_delay.total_seconds())
