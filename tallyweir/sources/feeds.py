"""Feeds: replayable streams of lines, stored as a directory of Parquet deliveries.

Each delivery is committed by atomic rename, so a micro-batch always contains complete deliveries,
regardless of their file count. A row with a null `seq` is a heartbeat: it has no line and only
guarantees that no row with an earlier `arrived_at` will follow. A heartbeat at `END_OF_FEED`
closes the feed, which makes jobs flush their remaining windows.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tallyweir import storage
from tallyweir.functions.clock import from_micros
from tallyweir.sources.delimited import Layout, records
from tallyweir.sources.tables import LINE_SCHEMA

# Sentinel in epoch microseconds: ten thousand years after the latest date a line can have.
END_OF_FEED = 2**59

# A feed directory, or several locations read as one stream: archived line tables followed by the
# live directory. This lets a new job backfill historical data without copying it.
Feed = str | Sequence[str]


def locations(feed: Feed) -> list[str]:
    """Return the paths that make up `feed`. Only the last one receives new data."""
    return [feed] if isinstance(feed, str) else list(feed)


def _schema(layout: Layout) -> str:
    return ", ".join([LINE_SCHEMA, *(f"{tag} STRING" for tag in layout.tags)])


def read_feed(spark: SparkSession, feed: Feed, layout: Layout) -> DataFrame:
    """Stream the raw rows of `feed`, including heartbeats, with the tag columns of `layout`."""
    streams = [
        spark.readStream.schema(_schema(layout)).parquet(
            location, recursiveFileLookup=True
        )
        for location in locations(feed)
    ]
    return reduce(DataFrame.union, streams)


def create_empty_records(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return an empty DataFrame with the schema of a feed's valid records."""
    return records(spark.createDataFrame([], _schema(layout)), layout)


def is_heartbeat() -> Column:
    """Return a predicate that matches heartbeat rows."""
    return isnull("seq")


def create_heartbeat(spark: SparkSession, at: Column) -> DataFrame:
    """Return a single heartbeat row indicating that the receiver's clock has reached `at`."""
    return spark.range(0, 1, numPartitions=1).select(
        lit(None).cast("bigint").alias("seq"), at.alias("arrived_at")
    )


def deliver(lines: DataFrame, feed: str, name: str | None = None) -> None:
    """Append `lines` to `feed` as one delivery. The write is idempotent for a given `name`."""
    path = f"{feed}/delivery-{name or uuid.uuid4().hex}"
    storage.publish_once(lines.sparkSession, path, lines.write.parquet)


def send_heartbeat(spark: SparkSession, feed: str, at: datetime) -> None:
    """Signal that no line earlier than `at` will arrive, so an idle feed's windows can close."""
    deliver(create_heartbeat(spark, lit(at)), feed)


def close_feed(spark: SparkSession, feed: str) -> None:
    """Signal the end of the feed, so jobs flush their pending results."""
    deliver(create_heartbeat(spark, from_micros(END_OF_FEED)), feed)
