"""Incrementally updated totals over the purchase stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.folds import count, fold, merge, min_fold, total
from tallyweir.plans.purchases.running_totals import AMOUNT_AGGS, MONTH_KEY
from tallyweir.sinks.logs import read_latest
from tallyweir.sinks.versions import read_snapshot
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import PURCHASE_LAYOUT
from tallyweir.sources.tables import read_table
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.carried import aggregate_with_state, initialise_state
from tallyweir.streaming.native import NativeStreamingJob
from tallyweir.streaming.ordered import BY_SEQ, start_ordered

_DAY_CATEGORY_KEYS = ["purchase_date", "category"]
_DAILY_TOTAL_AGGS = {**AMOUNT_AGGS, "n_from_feed": count()}


def start_labelled_updates(
    spark: SparkSession, feed: Feed, output: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """After each micro-batch, append new or changed monthly Sum and Minimum values to `updates`."""
    aggs_by_label = {"Sum": total("amount"), "Minimum": min_fold("bigint(amount)")}

    def process_batch(batch: Batch) -> None:
        state_df = batch.cached(
            aggregate_with_state(batch, "months", batch.rows, MONTH_KEY, aggs_by_label)
        )
        batch.keep("months", state_df)
        previous_df, current_df = (
            monthly_df.unpivot(MONTH_KEY, list(aggs_by_label), "label", "current_value")
            for monthly_df in (batch.kept("months", state_df.schema), state_df)
        )
        batch.append(
            "updates", current_df.join(previous_df, current_df.columns, "left_anti")
        )

    return start_ordered(
        spark, feed, PURCHASE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def start_daily_totals(
    spark: SparkSession,
    feed: Feed,
    output: str,
    history: DataFrame | None = None,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Upsert totals into the table read by `read_daily_totals`, seeding it from `history` if given."""
    if history is not None:
        initial_df = fold(
            history.dropna(subset=[*_DAY_CATEGORY_KEYS, "amount"]),
            _DAY_CATEGORY_KEYS,
            AMOUNT_AGGS,
        )
        initialise_state(
            output, "totals", initial_df.withColumn("n_from_feed", expr("0L"))
        )

    def process_batch(batch: Batch) -> None:
        batch_totals_df = fold(batch.rows, _DAY_CATEGORY_KEYS, _DAILY_TOTAL_AGGS)
        previous_df = batch.previous("totals", batch_totals_df.schema)
        batch.replace(
            "totals",
            merge(
                previous_df.unionByName(batch_totals_df),
                _DAY_CATEGORY_KEYS,
                _DAILY_TOTAL_AGGS,
            ),
        )

    return start_ordered(
        spark, feed, PURCHASE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current count and total per day and category."""
    return read_snapshot(spark, f"{output}/totals")


def start_category_ranking(
    spark: SparkSession, feed: Feed, output: str, every: timedelta | None = None
) -> list[StreamingQuery]:
    """After each micro-batch, overwrite `ranking` with each category's months ranked by ascending profit."""
    rank_col = row_number().over(
        Window.partitionBy("category").orderBy("total", *MONTH_KEY)
    )

    def process_batch(batch: Batch) -> None:
        batch.replace("ranking", batch.rows.withColumn("pos", rank_col.cast("bigint")))

    job = NativeStreamingJob(spark, output, every)
    purchases_df = job.records(feed, PURCHASE_LAYOUT, "category", *MONTH_KEY, "amount")
    totals_df = fold(purchases_df, ["category", *MONTH_KEY], {"total": total("amount")})
    return job.each_batch(totals_df, process_batch, "complete")


def labelled_update_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Sum and Minimum for each month from the update log."""
    output = replay(
        spark,
        data_dir,
        start_labelled_updates,
        "purchase_lines",
        by="seq",
        deliveries=3,
    )
    return read_latest(spark, f"{output}/updates", ["label", *MONTH_KEY])


def purchase_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per category after upserting the purchase feed into the historical totals."""
    start_job = partial(
        start_daily_totals, history=read_table(spark, data_dir, "purchases")
    )
    output = replay(
        spark, data_dir, start_job, "purchase_lines", by="seq", deliveries=3
    )
    return read_daily_totals(spark, output)


def stream_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ranking of months per category after replaying the purchase feed."""
    output = replay(
        spark,
        data_dir,
        start_category_ranking,
        "purchase_lines",
        by="seq",
        deliveries=2,
    )
    return read_snapshot(spark, f"{output}/ranking")
