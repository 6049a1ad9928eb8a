"""Running aggregates per booked month (`month_name`), emitted after every purchase or every N purchases."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.folds import Folds, count, max_fold, min_fold, total
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import compute_range_boundaries
from tallyweir.session import run_concurrently
from tallyweir.sinks.loads import validate_and_quarantine
from tallyweir.sinks.logs import read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import PURCHASE_LAYOUT
from tallyweir.sources.tables import table_path
from tallyweir.sources.text_files import read_lines
from tallyweir.storage import new_scratch_path
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.carried import with_stream_running_aggregates
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch, start_ordered

MONTH_KEY = ["month_name"]
AMOUNT_AGGS = {"n": count(), "total": total("amount")}

_PURCHASE_STRUCT_EXPR = (
    "struct(seq, purchase_date, category, product, amount) AS purchase"
)
_ROLLING_AGGS = {
    **AMOUNT_AGGS,
    "first": min_fold(f"struct(seq, {_PURCHASE_STRUCT_EXPR})"),
    "low": min_fold(f"struct(amount, {_PURCHASE_STRUCT_EXPR})"),
    "high": max_fold(f"struct(amount, ~seq AS earliness, {_PURCHASE_STRUCT_EXPR})"),
}
# Maps each output label to its value column and associated purchase column.
_LABELS = {
    "Sum": ("total", "first"),
    "Minimum": ("low.amount", "first"),
    "Min By": ("low.amount", "low"),
    "Max By": ("high.amount", "high"),
}


def average_amount() -> Column:
    """Compute the average amount from the `AMOUNT_AGGS` columns."""
    return expr("total / n AS average")


def _compute_monthly_running_aggregates(
    lines_df: DataFrame, output: str, folds: Folds
) -> DataFrame:
    purchases_df = validate_and_quarantine(lines_df, PURCHASE_LAYOUT, output)
    return with_running_aggregates(
        purchases_df,
        MONTH_KEY,
        ["seq"],
        folds,
        cuts=compute_range_boundaries(lines_df, ["seq"]),
    )


def _finalise_aggregates(running_df: DataFrame) -> DataFrame:
    """Select the `_ROLLING_AGGS` results, unwrapping the first, min and max purchase structs."""
    purchase_exprs = [f"{name}.purchase AS {name}" for name in ("first", "low", "high")]
    return running_df.selectExpr("seq", *MONTH_KEY, *AMOUNT_AGGS, *purchase_exprs)


def _build_labelled_outputs(aggregates_df: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per label in `_LABELS`, keyed by its output partition directory."""
    return {
        f"updates/label={label}": aggregates_df.selectExpr(
            "seq",
            *MONTH_KEY,
            f"bigint({value_col}) AS value",
            f"{purchase_col} AS purchase",
        )
        for label, (value_col, purchase_col) in _LABELS.items()
    }


def _flatten_aggregates(aggregates_df: DataFrame) -> DataFrame:
    min_max_exprs = [
        f"{struct_col}.{field} AS {prefix}_{field}"
        for prefix, struct_col in {"min": "low", "max": "high"}.items()
        for field in ("amount", "seq", "product")
    ]
    return aggregates_df.selectExpr(
        "seq", *MONTH_KEY, *AMOUNT_AGGS, "first.seq AS first_seq", *min_max_exprs
    )


def publish_rolling_aggregates(
    spark: SparkSession, source_path: str, output: str, source_format: str = "parquet"
) -> None:
    """Write the monthly running sum, min and max for each purchase in a line table or text files.

    `aggregates` has one wide row per purchase. `updates` has the same results under four labels:
    Sum and Minimum include the month's first purchase; Min By and Max By, its smallest and largest.
    """
    lines_df = read_lines(spark, source_path, source_format)
    aggregates_df = _finalise_aggregates(
        _compute_monthly_running_aggregates(lines_df, output, _ROLLING_AGGS)
    )
    aggregates_df.write.parquet(f"{output}/aggregates")
    materialised_df = spark.read.schema(aggregates_df.schema).parquet(
        f"{output}/aggregates"
    )
    write_tasks = [
        partial(updates_df.write.parquet, f"{output}/{subdir}")
        for subdir, updates_df in _build_labelled_outputs(materialised_df).items()
    ]
    run_concurrently(spark, write_tasks)


def start_rolling_aggregates(
    spark: SparkSession, feed: Feed, output: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Append the same outputs as `publish_rolling_aggregates` from a purchase stream."""

    def process_batch(batch: OrderedBatch) -> None:
        running_df = with_stream_running_aggregates(
            batch, "months", batch.rows, MONTH_KEY, _ROLLING_AGGS
        )
        aggregates_df = batch.measured(_finalise_aggregates(running_df))
        for subdir, df in {
            "aggregates": aggregates_df,
            **_build_labelled_outputs(aggregates_df),
        }.items():
            batch.append(subdir, df)

    return start_ordered(
        spark, feed, PURCHASE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def publish_running_averages(
    spark: SparkSession, source_path: str, output: str, source_format: str = "parquet"
) -> None:
    """Write the monthly running average for each purchase in a line table or text files to `averages`."""
    running_df = _compute_monthly_running_aggregates(
        read_lines(spark, source_path, source_format), output, AMOUNT_AGGS
    )
    running_df.select("seq", *MONTH_KEY, *AMOUNT_AGGS, average_amount()).write.parquet(
        f"{output}/averages"
    )


def start_running_totals(
    spark: SparkSession,
    feed: Feed,
    output: str,
    stride: int = 5,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append a month's cumulative totals to `totals` on every `stride`-th purchase in that month."""

    def process_batch(batch: OrderedBatch) -> None:
        running_df = with_stream_running_aggregates(
            batch, "months", batch.rows, MONTH_KEY, AMOUNT_AGGS
        )
        triggered_df = running_df.filter(col("n") % stride == 0)
        batch.append(
            "totals",
            triggered_df.select(*MONTH_KEY, "n", "seq", "total", average_amount()),
        )

    return start_ordered(
        spark, feed, PURCHASE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def monthly_rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly running sum and min/max purchases as of each purchase."""
    output = new_scratch_path(spark, "rolling-aggregates")
    publish_rolling_aggregates(spark, table_path(data_dir, "purchase_lines"), output)
    return _flatten_aggregates(spark.read.parquet(f"{output}/aggregates"))


def stream_rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly running sum and min/max purchases as of each streamed purchase."""
    output = replay(
        spark, data_dir, start_rolling_aggregates, "purchase_lines", by="seq"
    )
    return _flatten_aggregates(read_log(spark, f"{output}/aggregates"))


def monthly_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly running average amount as of each purchase."""
    output = new_scratch_path(spark, "running-averages")
    publish_running_averages(spark, table_path(data_dir, "purchase_lines"), output)
    return spark.read.parquet(f"{output}/averages")


def purchase_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative total and average at every fifth streamed purchase of each month."""
    output = replay(
        spark, data_dir, start_running_totals, "purchase_lines", by="seq", deliveries=2
    )
    return read_log(spark, f"{output}/totals")
