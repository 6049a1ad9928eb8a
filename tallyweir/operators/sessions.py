"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, lag

from tallyweir.functions.clock import micros, micros_between, window_start
from tallyweir.operators.folds import Folds, fold, max_fold, merge, min_fold


def sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, folds: Folds
) -> DataFrame:
    """Return one row per session, in which consecutive rows are at most `gap` apart.

    The output has the keys, the aggregates, `first_time` and `last_time`. A session cannot split
    within a time bucket of width `gap`, so rows are pre-aggregated per key and bucket. The
    sequential step then scales with the time range rather than with a key's row count.
    """
    session_aggs = {
        "first_time": min_fold(time_col),
        "last_time": max_fold(time_col),
        **folds,
    }
    bucketed_df = df.withColumn("_bucket", window_start(time_col, gap))
    bucket_aggs_df = fold(bucketed_df, [*keys, "_bucket"], session_aggs)
    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    idle_micros = micros_between(lag("last_time").over(key_window), "first_time")
    sessionized_df = bucket_aggs_df.withColumn(
        "_opens", idle_micros > micros(gap)
    ).withColumn("_session", count_if("_opens").over(key_window))
    return merge(sessionized_df, [*keys, "_session"], session_aggs).drop("_session")
