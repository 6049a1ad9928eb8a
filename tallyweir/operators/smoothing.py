"""Exponential smoothing, a recurrence that no window function can express."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number


def smoothed(
    df: DataFrame, keys: Sequence[str], order: str, value: str, alpha: float
) -> DataFrame:
    """Add `smoothed`, the per-key exponentially weighted moving average (EWMA) of `value`.

    It starts at the key's first `value` and continues as `alpha * value + (1 - alpha) * previous`.
    Intended for series with one row per key and time window. A series is processed in sorted Arrow
    batches with one value carried between them, so its length does not affect memory use.
    """
    columns = df.columns

    def compute_ewma(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_ewma = np.nan
        for batch in batches:
            values = pd.Series(
                np.append(previous_ewma, batch[value].to_numpy(zero_copy_only=False))
            )
            series_ids = np.append(
                0, batch["_is_first"].to_numpy(zero_copy_only=False)
            ).cumsum()
            ewma = (
                values.groupby(series_ids)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()
            )
            previous_ewma = ewma[-1]
            yield batch.select(columns).append_column("smoothed", pa.array(ewma[1:]))

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1
    return (
        df.withColumn("_is_first", is_first)
        .sortWithinPartitions(*keys, order)
        .mapInArrow(
            compute_ewma, df.withColumn("smoothed", lit(None).cast("double")).schema
        )
    )
