"""Iterative outlier removal, also known as sigma clipping."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, stddev_pop

from tallyweir.operators.joins import Lookup
from tallyweir.storage import checkpoint_df


def find_sigma_clipped_rows(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    deviations: float,
    min_fraction: float,
) -> DataFrame:
    """Return the rows removed by sigma clipping, each with the `pass_no` that removed it.

    Each pass removes rows whose distance from the group mean exceeds both `deviations` standard
    deviations and `min_fraction` of the mean. A group's min and max show whether it has outliers,
    so only those groups are rescanned, and each pass processes fewer rows than the previous one.
    """

    def is_outlier(column: str) -> Column:
        threshold = f"greatest({deviations} * _deviation, {min_fraction} * abs(_mean))"
        return expr(f"abs({column} - _mean) > {threshold}")

    statistics = [
        avg(value).alias("_mean"),
        stddev_pop(value).alias("_deviation"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    ]
    has_outliers = is_outlier("_low") | is_outlier("_high")
    remaining = df
    outliers = df.limit(0).withColumn("pass_no", lit(0))
    for pass_no in itertools.count(1):
        outlier_groups = Lookup(
            remaining.groupBy(*keys).agg(*statistics).filter(has_outliers)
        )
        if outlier_groups.is_empty:
            break
        flagged = checkpoint_df(
            outlier_groups.join(remaining, keys).select(
                *df.columns, is_outlier(value).alias("_goes")
            )
        )
        outliers = outliers.union(
            flagged.filter("_goes").select(*df.columns, lit(pass_no))
        )
        remaining = flagged.filter("NOT _goes").drop("_goes")
    return outliers
