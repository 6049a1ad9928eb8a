"""Range-partition a sort order into slices with roughly equal row counts.

Order-sensitive operators work per key and slice instead of per key, so a hot key with a third of
all rows is spread over many tasks. Slice boundaries affect only load balancing, never results.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyweir.session import get_shuffle_parallelism

# Boundaries in ascending order, each with one numeric value per leading sort column.
SliceBoundaries = Sequence[Sequence[int]]

SLICE_COLUMN = "_slice"
MAX_SLICES = 4096
# Session config key for the target rows per slice, below which splitting is not worthwhile.
ROWS_PER_SLICE_CONF = "spark.tallyweir.rowsPerSlice"

_DEFAULT_ROWS_PER_SLICE = 100_000
_SAMPLES_PER_SLICE = 16
_MIN_SAMPLES = 512
_NUMERIC_CAST_TEMPLATES = {
    "timestamp": "unix_micros(`{}`)",
    "date": "bigint(unix_date(`{}`))",
    **dict.fromkeys(
        ("boolean", "tinyint", "smallint", "int", "bigint"), "bigint(`{}`)"
    ),
}


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices for a hot key."""
    return min(4 * get_shuffle_parallelism(spark), MAX_SLICES)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target rows per slice, as configured by `ROWS_PER_SLICE_CONF`."""
    return int(spark.conf.get(ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE)))


def _build_numeric_order_exprs(rows: DataFrame, order: Sequence[str]) -> list[str]:
    """Return SQL that converts the leading integer and temporal columns of `order` to BIGINT."""
    dtypes, order_exprs = dict(rows.dtypes), []
    for name in order:
        if dtypes[name] not in _NUMERIC_CAST_TEMPLATES:
            break
        order_exprs.append(_NUMERIC_CAST_TEMPLATES[dtypes[name]].format(name))
    if not order_exprs:
        raise TypeError(
            f"an order must start with a whole number or a time, unlike {order}"
        )
    return order_exprs


def _count_and_sample(
    rows: DataFrame, exprs: Sequence[str], slices: int
) -> tuple[int, list[tuple]]:
    """Return the row count and a fixed-size sample of `exprs` in one job, skipping nulls."""
    sample_size = max(_SAMPLES_PER_SLICE * slices, _MIN_SAMPLES)
    sampled_rows = (
        rows.filter(" AND ".join(f"{expr} IS NOT NULL" for expr in exprs))
        .selectExpr(
            "*",
            f"monotonically_increasing_id() % {sample_size} AS _lot",
            "rand(0) AS _ticket",
        )
        .groupBy("_lot")
        .agg(
            F.expr("count(*)"), *(F.expr(f"min_by({expr}, _ticket)") for expr in exprs)
        )
        .collect()
    )
    return sum(row[1] for row in sampled_rows), [row[2:] for row in sampled_rows]


def _compute_num_slices(spark: SparkSession, size: int) -> int:
    return min(math.ceil(size / get_rows_per_slice(spark)), get_max_slices(spark))


def _compute_quantile_boundaries(
    sample: Sequence[tuple], slices: int
) -> SliceBoundaries:
    sorted_sample = sorted(sample)
    return sorted(
        {
            sorted_sample[len(sorted_sample) * i // slices]
            for i in range(1, slices)
            if sorted_sample
        }
    )


def compute_range_boundaries(
    rows: DataFrame, order: Sequence[str], slices: int | None = None
) -> SliceBoundaries:
    """Return boundaries that split `rows` into `slices` even ranges, by default as many as needed.

    Triggers one Spark job. Boundaries computed from raw lines also apply to the parsed rows, which
    avoids an extra parsing pass.
    """
    spark = rows.sparkSession
    row_count, sample = _count_and_sample(
        rows, _build_numeric_order_exprs(rows, order), slices or get_max_slices(spark)
    )
    return _compute_quantile_boundaries(
        sample, slices or _compute_num_slices(spark, row_count)
    )


def compute_hot_key_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[Column, SliceBoundaries]:
    """Return a predicate that matches hot keys, and boundaries that split their rows evenly.

    A key is hot if its share of the sample is at least half that of the smallest possible slice,
    which bounds the number of hot keys.
    """
    spark = rows.sparkSession
    max_slices = get_max_slices(rows.sparkSession)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"
    row_count, sample = _count_and_sample(
        rows, [hash_expr, *_build_numeric_order_exprs(rows, order)], max_slices
    )
    key_counts = Counter(key for key, *_ in sample)
    hot_keys = {
        key
        for key, count in key_counts.items()
        if 2 * max_slices * count >= len(sample)
    }
    is_hot = (
        f"{hash_expr} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )
    hot_sample = [row[1:] for row in sample if row[0] in hot_keys]
    return F.expr(is_hot), _compute_quantile_boundaries(
        hot_sample, _compute_num_slices(spark, row_count)
    )


def with_slice(
    rows: DataFrame, order: Sequence[str], cuts: SliceBoundaries | None = None
) -> DataFrame:
    """Add `SLICE_COLUMN`: the number of boundaries at or before the row, found by binary search."""
    cuts = compute_range_boundaries(rows, order) if cuts is None else cuts
    sliced_df = rows.withColumn(SLICE_COLUMN, lit(0))
    if not cuts:
        return sliced_df

    order_exprs = _build_numeric_order_exprs(rows, order)[: len(cuts[0])]
    sort_key = order_exprs[0]
    boundaries = [boundary[0] for boundary in cuts]
    element_type = "BIGINT"
    if len(order_exprs) > 1:
        sort_key = f"array({', '.join(order_exprs)})"
        boundaries = cuts
        element_type = "ARRAY<BIGINT>"
    # Spark folds this into one constant. Thousands of separate literals would slow down planning.
    boundaries_expr = f"from_json('{json.dumps(boundaries)}', 'ARRAY<{element_type}>')"
    for bit in reversed(range(len(cuts).bit_length())):
        candidate_slice = f"{SLICE_COLUMN} + {2**bit}"
        boundary_reached = (
            f"get({boundaries_expr}, {candidate_slice} - 1) <= {sort_key}"
        )
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            F.expr(f"if({boundary_reached}, {candidate_slice}, {SLICE_COLUMN})"),
        )
    return sliced_df
