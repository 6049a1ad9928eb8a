"""Ingest incoming purchase files and aggregate their totals by arrival time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import SECOND
from tallyweir.operators.folds import max_fold, min_fold
from tallyweir.operators.windows import aggregate_time_windows
from tallyweir.plans.ingestion.receiving import start_receiving
from tallyweir.plans.purchases.running_totals import AMOUNT_AGGS, MONTH_KEY
from tallyweir.sources.layouts import PURCHASE_LAYOUT
from tallyweir.streaming.native import NativeStreamingJob
from tallyweir.streaming.runs import start_stages

_WINDOW_AGGS = {**AMOUNT_AGGS, "first_no": min_fold("seq"), "last_no": max_fold("seq")}


def start_file_ingestion(
    spark: SparkSession,
    source: str,
    output: str,
    size: timedelta = 2 * SECOND,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Ingest the purchase files in `source` and append each month's closed windows to `windows`.

    Lines get a sequence number and arrival time and are written to `<output>/received/feed`. Only
    the files advance that feed's event time, so results do not depend on when they are read. The
    last window is closed by a later file, a heartbeat or `close_feed`.
    """

    def start_aggregation() -> list[StreamingQuery]:
        job = NativeStreamingJob(spark, output, every, size=size)
        purchases_df = job.timed_records(
            f"{output}/received/feed", PURCHASE_LAYOUT, size, *MONTH_KEY, "amount"
        )
        return job.append(
            "windows",
            aggregate_time_windows(
                purchases_df, MONTH_KEY, "arrived_at", _WINDOW_AGGS, size
            ),
        )

    start_receiver = partial(
        start_receiving, spark, source, f"{output}/received", heartbeats=False
    )
    return start_stages(
        [partial(start_receiver, every=every), start_aggregation], every
    )
