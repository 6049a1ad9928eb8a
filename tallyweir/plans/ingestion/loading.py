"""Load raw lines into typed tables: valid ones to `records`, others to `quarantine` with a reason."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyweir.plans.staff.roster import STAFF_TABLES
from tallyweir.session import run_concurrently
from tallyweir.sinks.loads import (
    RECORDS,
    load,
    read_load_results,
    validate_and_quarantine,
)
from tallyweir.sources.delimited import Layout
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import (
    EMPLOYEE_LAYOUT,
    LAYOUTS,
    PURCHASE_LAYOUT,
    TRADE_LAYOUT,
)
from tallyweir.sources.tables import read_table, table_path
from tallyweir.storage import new_scratch_path
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.ordered import ANY_ORDER, OrderedBatch, start_ordered

# The simple feeds map to a common schema so that they can be queried together.
_COMMON_COLUMNS = {
    "seq": "bigint",
    "key_id": "bigint",
    "ts": "timestamp",
    "text_value": "string",
    "number": "bigint",
}
_SIMPLE_FEEDS = {
    "person_lines": {"seq": "seq", "key_id": "person_id", "text_value": "person_name"},
    "location_lines": {"seq": "seq", "key_id": "person_id", "text_value": "place"},
    "keyed_number_lines": {"seq": "seq", "key_id": "key_id", "number": "value"},
    "timed_number_lines": {"seq": "seq", "ts": "ts", "number": "value"},
    "number_lines": {"number": "number"},
}


def load_lines(spark: SparkSession, source: str, output: str, layout: Layout) -> None:
    """Load the line table `source`. Lines whose `seq` is already loaded are skipped."""
    load(spark.read.parquet(source), layout, output)


def start_loading(
    spark: SparkSession,
    feed: Feed,
    output: str,
    layout: Layout,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Load a feed continuously, with exactly-once semantics across restarts."""

    def process_batch(batch: OrderedBatch) -> None:
        batch.append(RECORDS, batch.rows)

    return start_ordered(spark, feed, layout, ANY_ORDER, output, process_batch, every)


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    output = new_scratch_path(spark, name)
    load_lines(spark, table_path(data_dir, name), output, LAYOUTS[name])
    return read_load_results(spark, output).withColumn("feed", lit(name))


def ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase feed and return each line's status and, if valid, its fields."""
    return _load_table(spark, data_dir, "purchase_lines").select(
        "seq", "status", *PURCHASE_LAYOUT.names
    )


def ingest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster and resignation feeds into separate tables and return all their lines."""
    load_tasks = [partial(_load_table, spark, data_dir, name) for name in STAFF_TABLES]
    employees_df, resignations_df = run_concurrently(spark, load_tasks)
    return employees_df.union(resignations_df).select(
        "feed", "seq", "status", *EMPLOYEE_LAYOUT.names
    )


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed into its table and return each line's status and, if valid, fields."""
    job = partial(start_loading, layout=TRADE_LAYOUT)
    output = replay(spark, data_dir, job, "trade_lines", by="seq", deliveries=2)
    return read_load_results(spark, output).select(
        "seq", "stock", "status", *TRADE_LAYOUT.names
    )


def ingest_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five simple feeds into separate tables by layout and union their valid rows."""

    def load_feed(name: str) -> DataFrame:
        output = new_scratch_path(spark, name)
        lines_df = read_table(spark, data_dir, name).withColumn("feed", lit(name))
        valid_df = validate_and_quarantine(lines_df, LAYOUTS[name], output)
        valid_df.write.parquet(f"{output}/{RECORDS}")
        cast_exprs = [
            f"CAST({_SIMPLE_FEEDS[name].get(column, 'NULL')} AS {data_type}) AS {column}"
            for column, data_type in _COMMON_COLUMNS.items()
        ]
        records_df = spark.read.schema(valid_df.schema).parquet(f"{output}/{RECORDS}")
        return records_df.selectExpr("feed", *cast_exprs)

    feed_dfs = run_concurrently(
        spark, [partial(load_feed, name) for name in _SIMPLE_FEEDS]
    )
    return reduce(DataFrame.union, feed_dfs)
