"""Runs kernels on size-bounded slices of text in Spark's Python tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyweir.llm.corpus import text_or_empty
from tallyweir.llm.kernels.arrays import iter_runs
from tallyweir.shipping import ship_package

# Target input size per kernel call, in text bytes or tokens. A single text is never split.
SLICE_SIZE = 4 * 1024**2


def valid_text(column: str = "text") -> Column:
    """Sanitize text for kernels, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a text or list array, each covering about `SLICE_SIZE` bytes or elements.

    Unused memory is released to the OS afterwards. Python workers are reused across tasks and
    would otherwise retain their peak allocation.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64)
    yield from iter_runs(end_offsets // SLICE_SIZE)
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def apply_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
) -> Column:
    """Apply `kernel` to a non-null text or list column. Other columns never leave the JVM."""
    ship_package(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield kernel(batch[row_slice])

    return arrow_udf(apply_to_slices, result_type)(values)
