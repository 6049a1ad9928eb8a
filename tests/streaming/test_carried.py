"""Rows that are both stored as state and emitted downstream are computed only once."""

from functools import partial

import pytest
from pyspark.sql.functions import col, expr, timestamp_seconds, udf

from tallyweir.streaming.batches import Batch
from tallyweir.streaming.carried import emit_final_rows, with_previous_window


def _release_rows(batch, name, rows):
    return emit_final_rows(batch, name, rows, col("id") < 50)


_with_previous_id = partial(with_previous_window, keys=["key"], columns=["id"])


@pytest.mark.parametrize(
    "carry, passed_on", [(_release_rows, 50), (_with_previous_id, 100)]
)
def test_downstream_actions_do_not_recompute_rows(spark, tmp_path, carry, passed_on):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(value):
        udf_calls.add(1)
        return value

    def process_batch(batch):
        emitted_df = carry(batch, "carried", batch.rows)
        assert udf_calls.value == 100
        assert len(emitted_df.collect()) == passed_on

    windows = spark.range(100).select(
        count_calls("id").alias("id"),
        expr("nullif(id % 3, 0) AS key"),
        timestamp_seconds("id").alias("window_start"),
    )
    Batch(windows, 1, str(tmp_path)).run(process_batch)
    assert udf_calls.value == 100
