"""Incremental upserts into the minute report table, with no limit on how late trades may arrive."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, lit
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.changes import percent_change_or_zero
from tallyweir.functions.clock import MINUTE, utc_date
from tallyweir.operators.folds import (
    Fold,
    Folds,
    with_partial_aggregates,
    count,
    fold,
    max_fold,
    merge,
)
from tallyweir.operators.windows import assign_tumbling_windows
from tallyweir.plans.trades.history import STOCK_WINDOW_KEYS, complete
from tallyweir.plans.trades.report import MIN_MAX_AGGS, previous_window_value
from tallyweir.sinks.versions import DailyTable
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TRADE_LAYOUT
from tallyweir.sources.tables import read_table
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import state
from tallyweir.streaming.carried import (
    initialise_state,
    is_initialised,
    union_with_state,
)
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch, start_ordered

_SCHEMA = (
    "stock STRING, window_start TIMESTAMP, n_trades BIGINT, max_price DOUBLE, min_price DOUBLE, "
    "max_volume INT, min_volume INT, price_change_pct DOUBLE, origin STRING"
)
_STOCK_DAY_KEYS = ["stock", "day"]
_MINUTE_AGGS = {"n_trades": count(), **MIN_MAX_AGGS}
_ORIGIN_AGG = Fold(
    "origin", lambda name: expr(f"if(min({name}) = max({name}), min({name}), 'both')")
)
_DAY_END_AGGS = {"last": max_fold("struct(window_start, max_price)")}
# The last window a batch updates per stock and day. State rows lack this column and read as null.
_LAST_UPDATED_WINDOW_AGGS = {"touched": max_fold("last.window_start")}


def get_report_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the table that `start_report_upserts` maintains under `output`."""
    return DailyTable(spark, f"{output}/report", _SCHEMA, time="window_start")


def _aggregate_minutes(trades: DataFrame, origin: str) -> DataFrame:
    minute_stats = fold(
        assign_tumbling_windows(trades, "ts", MINUTE), STOCK_WINDOW_KEYS, _MINUTE_AGGS
    )
    return minute_stats.withColumn("origin", lit(origin))


def _with_price_change(minute_stats: DataFrame) -> DataFrame:
    change_pct = percent_change_or_zero("max_price", previous_window_value("max_price"))
    return minute_stats.withColumn("price_change_pct", change_pct)


def _get_last_minute_per_day(minute_stats: DataFrame) -> DataFrame:
    """Return the last minute per stock and day, the only state that later days depend on."""
    return fold(
        minute_stats.withColumn("day", utc_date("window_start")),
        _STOCK_DAY_KEYS,
        _DAY_END_AGGS,
    )


def _find_affected_days(day_ends: DataFrame) -> set[str]:
    """Return the updated days, plus a stock's next trading day if its last minute was updated."""
    next_day = lead("day").over(Window.partitionBy("stock").orderBy("day"))
    affected_days = (
        day_ends.withColumn("next_day", next_day)
        .filter("touched IS NOT NULL")
        .selectExpr(
            "explode(array(day, if(touched = last.window_start, next_day, NULL))) AS day"
        )
    )
    return {
        day
        for (day,) in affected_days.dropna()
        .selectExpr("string(day)")
        .distinct()
        .collect()
    }


def _merge_by_stock(
    partials: DataFrame, keys: Sequence[str], folds: Folds
) -> DataFrame:
    """Merge existing and new aggregates, sharing one shuffle with the downstream window function.

    Each key has at most one existing and one new row, so map-side aggregation would not help.
    """
    return merge(partials.repartition("stock"), keys, folds)


def _merge_batch(batch: OrderedBatch) -> None:
    updates = batch.cached(_aggregate_minutes(batch.rows, "feed"))
    partial_day_ends = union_with_state(
        batch,
        "day_ends",
        with_partial_aggregates(
            _get_last_minute_per_day(updates), _LAST_UPDATED_WINDOW_AGGS
        ),
    )
    day_ends = batch.cached(
        _merge_by_stock(
            partial_day_ends,
            _STOCK_DAY_KEYS,
            {**_DAY_END_AGGS, **_LAST_UPDATED_WINDOW_AGGS},
        )
    )
    # Collecting the days materialises both caches. A write started earlier would duplicate that work.
    table = get_report_table(batch.spark, batch.output)
    affected_days = _find_affected_days(day_ends)
    batch.keep("day_ends", day_ends.drop(*_LAST_UPDATED_WINDOW_AGGS))

    existing = table.read(affected_days, before=batch.number).select(*updates.columns)
    unaffected_day_ends = day_ends.filter(
        ~col("day").cast("string").isin(affected_days)
    ).select("stock", "last.*")
    minute_stats = existing.union(updates).unionByName(
        unaffected_day_ends, allowMissingColumns=True
    )
    merged = _with_price_change(
        _merge_by_stock(
            minute_stats, STOCK_WINDOW_KEYS, {**_MINUTE_AGGS, "origin": _ORIGIN_AGG}
        )
    )
    batch.submit(
        partial(table.replace_days, merged.filter("n_trades IS NOT NULL"), batch.number)
    )


def start_report_upserts(
    spark: SparkSession,
    feed: Feed,
    output: str,
    history: DataFrame | None = None,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Upsert a trade feed into the table from `get_report_table`, optionally seeded with `history`.

    The history is read only on the first start. Each batch reads and rewrites only the day
    partitions where it updates a minute or recomputes the price change of the following minute.
    """
    if history is not None and not is_initialised(spark, output, state("day_ends")):
        table = get_report_table(spark, output)
        table.replace_days(
            _with_price_change(_aggregate_minutes(complete(history), "history")),
            version=0,
        )
        initialise_state(
            output, state("day_ends"), _get_last_minute_per_day(table.read())
        )
    return start_ordered(spark, feed, TRADE_LAYOUT, BY_SEQ, output, _merge_batch, every)


def minute_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the report table with the trade history, upsert the trade feed and return the result."""
    job = partial(start_report_upserts, history=read_table(spark, data_dir, "trades"))
    return get_report_table(
        spark, replay(spark, data_dir, job, "trade_lines", by="seq")
    ).read()
