"""Ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `pos`.

    Spark pushes rank filters of up to 1,000 below the shuffle, so each input partition
    contributes at most `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("pos", row_number).filter(col("pos") <= limit)


def get_latest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Return the row with the greatest `by` for each key. `by` must be unique within a key."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(max_by(name, by).alias(name) for name in value_cols))
