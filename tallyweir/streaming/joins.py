"""Time-based stream-stream joins with adaptive salting of hot keys.

Both sides arrive in one DataFrame, distinguished by `is_left`. Each join key is split into time
buckets (`cell`). A skewed bucket is split further into a grid of salts: a row is assigned one salt
for its own side and replicated across every salt of the other. Spark buffers rows in the state
store by salt, so a bucket's salt counts are fixed by the first micro-batch that touches it. A key
that becomes hot later is salted from its next bucket onward.

The `*_entries` functions salt each admitted micro-batch, and the joins read the resulting log.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from tallyweir.functions.clock import (
    from_micros,
    format_interval,
    shift_timestamp,
    units_between,
)
from tallyweir.operators.folds import max_fold
from tallyweir.operators.joins import Lookup
from tallyweir.operators.slices import MAX_SLICES, get_max_slices, get_rows_per_slice
from tallyweir.streaming.carried import aggregate_with_state
from tallyweir.streaming.ordered import OrderedBatch
from tallyweir.streaming.progress import CLOCK_GRACE

# Columns added by the `*_entries` functions.
SALT_SCHEMA = "cell BIGINT, salt INT, sees_all BOOLEAN"

_SALT_COUNT_AGGREGATES = {"lefts": max_fold("lefts"), "rights": max_fold("rights")}
# A key stays salted for this many time buckets after the last one in which it was hot.
_LOOKAHEAD_CELLS = 2
_MATCH_PROBE_SALT = -1


def _cell(timestamp: Column | str, width: timedelta) -> Column:
    return units_between(from_micros(0), timestamp, width)


def _update_salt_counts(
    batch: OrderedBatch,
    rows: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    reach: timedelta,
) -> Lookup:
    """Return the salt counts (`lefts`, `rights`) of skewed buckets and save those still open."""
    max_pairs = get_rows_per_slice(batch.spark)
    max_slices = get_max_slices(batch.spark)
    first_unseen_cell = _cell(shift_timestamp(batch.earlier_arrival, reach), width) + 1
    start_cell = greatest("cell", first_unseen_cell)
    required_salts = (
        rows.groupBy(*keys, "cell")
        .agg(
            expr("greatest(count_if(is_left), 1D) AS n_left"),
            expr("greatest(count_if(NOT is_left), 1D) AS n_right"),
        )
        .filter(f"n_left * n_right > {max_pairs}")
        .withColumn(
            "parts", expr(f"ceil(least(n_left * n_right / {max_pairs}, {max_slices}))")
        )
        .withColumn(
            "lefts", expr("int(least(ceil(sqrt(parts * n_left / n_right)), parts))")
        )
        .withColumn("rights", expr("int(ceil(parts / lefts))"))
        .withColumn(
            "cell", explode(sequence(start_cell, start_cell + _LOOKAHEAD_CELLS))
        )
    )
    salt_counts = Lookup(
        aggregate_with_state(
            batch, "grids", required_salts, [*keys, "cell"], _SALT_COUNT_AGGREGATES
        )
    )
    is_expired = col("cell") < _cell(
        shift_timestamp(batch.clock, -reach - CLOCK_GRACE), width
    )
    batch.keep("grids", salt_counts.rows.filter(~is_expired.eqNullSafe(True)))
    return salt_counts


def _with_salt_counts(
    rows: DataFrame, salt_counts: Lookup, keys: Sequence[str]
) -> DataFrame:
    if salt_counts.is_empty:
        return rows.withColumns(dict.fromkeys(_SALT_COUNT_AGGREGATES, lit(1)))
    return salt_counts.join(rows, [*keys, "cell"], "left").fillna(
        1, list(_SALT_COUNT_AGGREGATES)
    )


def _explode_salts(df: DataFrame, hash_args_sql: str) -> DataFrame:
    """Replicate each row across its salts. `sees_all` is true if the right side is not split."""
    side_salt = f"pmod(hash({hash_args_sql}), if(is_left, lefts, rights))"
    salt = f"if(is_left, {side_salt} * {MAX_SLICES} + other, other * {MAX_SLICES} + {side_salt})"
    return (
        df.selectExpr(
            "*", "explode(sequence(0, if(is_left, rights, lefts) - 1)) AS other"
        )
        .selectExpr("*", f"{salt} AS salt", "rights = 1 AS sees_all")
        .drop("other", *_SALT_COUNT_AGGREGATES)
    )


def window_entries(
    batch: OrderedBatch, rows: DataFrame, keys: Sequence[str], size: timedelta
) -> DataFrame:
    """Bucket and salt the rows of a micro-batch for `window_join`."""
    bucketed = rows.withColumn("cell", _cell("arrived_at", size))
    salt_counts = _update_salt_counts(batch, bucketed, keys, size, reach=timedelta(0))
    # Hash the partition ID too, to spread exact duplicates across salts.
    return _explode_salts(
        _with_salt_counts(bucketed, salt_counts, keys), "seq, spark_partition_id()"
    )


def window_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: timedelta
) -> DataFrame:
    """Inner-join rows on `keys` within the same tumbling window, and add `window_start`."""
    window = F.window("arrived_at", format_interval(size))
    left_windowed, right_windowed = (
        rows.withColumn("_window", window).drop("seq", "arrived_at", "cell", "sees_all")
        for rows in (left, right)
    )
    joined = left_windowed.join(right_windowed, [*keys, "_window", "salt"])
    return joined.withColumn("window_start", col("_window.start")).drop(
        "_window", "salt"
    )


def interval_entries(
    batch: OrderedBatch, rows: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Bucket and salt a micro-batch for `interval_join`. Each right row goes to two buckets.

    When the right side is split, no single salt can determine that a left row is unmatched. The
    row is then also joined to a few probe rows: the first and last right row of each interval of
    length `span`. If any right row is within range, so is one of the probes.
    """
    width = 2 * span
    right_cells = array(
        *(
            _cell(shift_timestamp("arrived_at", offset), width)
            for offset in (-span, span)
        )
    )
    cells = when(col("is_left"), array(_cell("arrived_at", width))).otherwise(
        right_cells
    )
    bucketed = rows.withColumn("cell", explode(cells))
    with_counts = _with_salt_counts(
        bucketed, _update_salt_counts(batch, bucketed, keys, width, reach=span), keys
    )

    split_rows = with_counts.filter("rights > 1").drop(*_SALT_COUNT_AGGREGATES)
    arrival_bounds = array(F.min("arrived_at"), F.max("arrived_at"))
    right_probes = (
        split_rows.filter("NOT is_left")
        .groupBy(*keys, "is_left", "cell", _cell("arrived_at", span).alias("seq"))
        .agg(arrival_bounds.alias("arrived_at"))
        .withColumn("arrived_at", explode("arrived_at"))
    )
    probe_rows = split_rows.filter("is_left").unionByName(
        right_probes, allowMissingColumns=True
    )
    probe_rows = probe_rows.withColumns(
        {"salt": lit(_MATCH_PROBE_SALT), "sees_all": lit(True)}
    )
    return _explode_salts(with_counts, "seq").unionByName(probe_rows)


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row once the watermark has passed it.

    `dropDuplicates` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle.
    """
    return rows.groupBy(*rows.columns).count().drop("count")


def interval_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Left-join distinct rows at most `span` apart on `keys`, as `own.*` and `partner.*`."""
    interval_sql = f"INTERVAL {format_interval(span)}"
    conditions = [
        *(f"own.{name} = partner.{name}" for name in (*keys, "cell", "salt")),
        f"partner.arrived_at >= own.arrived_at - {interval_sql}",
        f"partner.arrived_at <= own.arrived_at + {interval_sql}",
    ]
    left_deduped = _deduplicate_stream(left).alias("own")
    right_deduped = _deduplicate_stream(right).alias("partner")
    joined = left_deduped.join(right_deduped, expr(" AND ".join(conditions)), "left")
    return joined.filter(
        f"if(partner.seq IS NULL, own.sees_all, own.salt <> {_MATCH_PROBE_SALT})"
    )
