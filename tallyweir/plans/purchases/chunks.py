"""Deliver purchases downstream in fixed-size chunks."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.sinks.chunks import Sender, chunk_records, send_chunks
from tallyweir.sinks.logs import read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import PURCHASE_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch, start_ordered

# Target number of chunks per writer, which also bounds the fraction of partial chunks.
_CHUNKS_PER_WRITER = 200


def start_chunked_delivery(
    spark: SparkSession,
    feed: Feed,
    output: str,
    chunk_size: int = 100,
    send: Sender | None = None,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Write each purchase's product and amount to `chunks` exactly once, with one row per chunk.

    If `send` is given, chunks are also delivered to an external system at least once. Each writer
    flushes its partial chunk at the end of a micro-batch, so no buffered data is lost on restart.
    """

    def process_batch(batch: OrderedBatch) -> None:
        num_writers = batch.size // (_CHUNKS_PER_WRITER * chunk_size) + 1
        records_df = batch.rows.select("seq", "product", "amount")
        chunks_df = chunk_records(records_df, "seq", chunk_size, num_writers)
        if send is not None:
            batch.submit(partial(send_chunks, batch.cached(chunks_df), send))
        batch.append("chunks", chunks_df)

    return start_ordered(
        spark, feed, PURCHASE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def buffered_sink_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase delivered in chunks of 100 by a job that was restarted mid-stream."""
    output = replay(
        spark,
        data_dir,
        start_chunked_delivery,
        "purchase_lines",
        by="seq",
        deliveries=2,
    )
    chunks_df = read_log(spark, f"{output}/chunks")
    return chunks_df.selectExpr(
        "inline(records)", "chunk_id", "size(records) AS chunk_size"
    )
