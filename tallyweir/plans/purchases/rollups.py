"""Monthly profit rollups for a single category over a CSV table of purchases."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.fields import int32
from tallyweir.functions.text import format_tuple
from tallyweir.operators.folds import count
from tallyweir.operators.ranking import get_latest_per_key
from tallyweir.operators.running import with_running_aggregates
from tallyweir.plans.purchases.history import FEATURED_CATEGORY
from tallyweir.sinks.logs import BATCH_COLUMN
from tallyweir.sources.csv_tables import result_table, source_table
from tallyweir.sources.delimited import Field, Layout
from tallyweir.sources.feeds import Feed, read_feed
from tallyweir.sources.tables import read_table
from tallyweir.storage import checkpoint_df, new_scratch_path
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.native import NativeStreamingJob

# Table name that SQL queries use to reference the purchases.
SOURCE_TABLE = "purchases_csv"

PROFIT_PER_MONTH_SQL = f"""
    SELECT month_name, sum(profit) AS total
    FROM {SOURCE_TABLE}
    WHERE category = :category
    GROUP BY month_name
"""
RANKED_PROFIT_PER_MONTH_SQL = f"{PROFIT_PER_MONTH_SQL} ORDER BY total, month_name"

_SOURCE_LAYOUT = Layout(
    [
        *map(Field, ["date", "month_name", "category", "product"]),
        Field("profit", int32),
    ],
    allow_extra=False,
)


def run_sql_rollup(
    lines_df: DataFrame, sql: str, category: str = FEATURED_CATEGORY
) -> DataFrame:
    """Run `sql` over a batch or streaming DataFrame of CSV purchase lines."""
    with source_table(lines_df, _SOURCE_LAYOUT) as purchases_table:
        scoped_sql = f"WITH {SOURCE_TABLE} AS (TABLE {purchases_table}) ({sql.strip().rstrip(';')}\n)"
        return lines_df.sparkSession.sql(scoped_sql, args={"category": category})


def write_sql_rollup(
    spark: SparkSession,
    source_path: str,
    output: str,
    category: str = FEATURED_CATEGORY,
    sql: str = RANKED_PROFIT_PER_MONTH_SQL,
) -> DataFrame:
    """Run `sql` over the CSV files in `source_path`, write the result in order as text and return it."""
    result_df = checkpoint_df(
        run_sql_rollup(spark.read.text(source_path).toDF("line"), sql, category)
    )
    result_df.select(format_tuple(*result_df.columns)).write.text(output)
    return result_df


def start_sql_rollup(
    spark: SparkSession,
    feed: Feed,
    output: str,
    category: str = FEATURED_CATEGORY,
    sql: str = PROFIT_PER_MONTH_SQL,
    then: Callable[[DataFrame], DataFrame] | None = None,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Run `sql` over a purchase feed, and append each new or changed result row to `lines`.

    `then` is an optional transformation applied to the change stream before it is written.
    """

    def process_batch(batch: Batch) -> None:
        batch.append_lines("lines", batch.rows, format_tuple(*batch.rows.columns))

    changes_df = run_sql_rollup(read_feed(spark, feed, _SOURCE_LAYOUT), sql, category)
    job = NativeStreamingJob(spark, output, every, sql=sql, category=category)
    return job.each_batch(
        then(changes_df) if then else changes_df, process_batch, "update"
    )


def insert_monthly_profit(
    spark: SparkSession,
    source_path: str,
    output: str,
    category: str = FEATURED_CATEGORY,
) -> DataFrame:
    """Insert monthly profit totals in ascending order into the CSV table at `output`, and return it."""
    with (
        source_table(
            spark.read.text(source_path).toDF("line"), _SOURCE_LAYOUT
        ) as purchases_table,
        result_table(spark, output, "month_name STRING, total BIGINT") as profit_table,
    ):
        totals_df = (
            spark.table(purchases_table)
            .filter(col("category") == category)
            .groupBy("month_name")
            .agg(F.sum("profit").alias("total"))
        )
        totals_df.orderBy("total", "month_name").write.insertInto(profit_table)
        return spark.table(profit_table).fillna({"month_name": ""})


def _export_as_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the archived purchase lines in their original CSV format and return the directory."""
    csv_dir = new_scratch_path(spark, "purchases-csv")
    read_table(spark, data_dir, "purchase_lines").select("line").write.text(csv_dir)
    return csv_dir


def category_profit_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL rollup, with `pos` giving each row's position in the text output."""
    output = new_scratch_path(spark, "monthly-profit")
    rollup_df = write_sql_rollup(spark, _export_as_csv(spark, data_dir), output)
    return with_running_aggregates(
        rollup_df, [], ["total", "month_name"], {"pos": count()}
    )


def sql_rollup_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each month from the streaming SQL rollup's text changelog."""
    output = replay(
        spark, data_dir, start_sql_rollup, "purchase_lines", by="seq", deliveries=3
    )
    lines_df = spark.read.schema(f"line STRING, {BATCH_COLUMN} BIGINT").text(
        f"{output}/lines"
    )
    fields_expr = "split(substring(line, 2, length(line) - 2), ',')"
    changes_df = lines_df.selectExpr(
        f"{fields_expr}[0] AS month_name",
        f"bigint({fields_expr}[1]) AS total",
        f"{BATCH_COLUMN} AS update_no",
    )
    latest_df = checkpoint_df(
        get_latest_per_key(changes_df, ["month_name"], "update_no")
    )
    ranked_df = with_running_aggregates(
        latest_df, [], ["total", "month_name"], {"pos": count()}
    )
    return ranked_df.select("month_name", "total", "pos", "update_no")


def category_profit_csv_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the monthly profit rollup into a CSV table and read it back."""
    output = new_scratch_path(spark, "monthly-profit")
    return insert_monthly_profit(spark, _export_as_csv(spark, data_dir), output)
