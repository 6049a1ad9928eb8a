"""SCD Type 2 histories: repeated observations collapsed into versions with validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyweir.operators.folds import count, max_fold
from tallyweir.operators.running import with_running_aggregates
from tallyweir.storage import checkpoint_df


def history(
    df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    order: str,
    time: str,
) -> DataFrame:
    """Collapse each key's consecutive rows (by `order`) with equal `tracked_cols` into one version.

    The output has the keys, a 1-based `version_no`, the tracked columns, `valid_from`, `valid_to`
    (null for the current version) and `n_lines`. Two running aggregations replace `lag` and `lead`
    so that hot keys can be split across tasks. The first finds the rows that start a version. The
    second closes each version at the next boundary: either the start of the next version or a
    sentinel after the key's last row.
    """
    observations = checkpoint_df(
        df.select(
            *keys,
            order,
            col(time).alias("_time"),
            struct(*tracked_cols).alias("_value"),
        )
    )
    lag_folds = {"_before": count(), "_previous": max_fold(struct(order, "_value"))}
    version_starts = (
        with_running_aggregates(observations, keys, [order], lag_folds, inclusive=False)
        .filter("_value IS DISTINCT FROM _previous._value")
        .fillna(0, "_before")
        .drop("_previous")
    )
    sentinels = observations.groupBy(*keys).agg(
        F.max(order).alias(order), F.count("*").alias("_before")
    )
    boundaries = checkpoint_df(
        version_starts.unionByName(sentinels, allowMissingColumns=True)
    )

    version_folds = {
        "version_no": count(),
        "_opener": max_fold("struct(_before, _time, _value)"),
    }
    return (
        with_running_aggregates(
            boundaries, keys, [order, "_before"], version_folds, inclusive=False
        )
        .filter("version_no IS NOT NULL")
        .selectExpr(
            *keys,
            "version_no",
            "_opener._value.*",
            "_opener._time AS valid_from",
            "_time AS valid_to",
            "_before - _opener._before AS n_lines",
        )
    )
