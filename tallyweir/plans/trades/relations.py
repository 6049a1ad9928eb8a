"""Stock co-movement: return correlations and clustering by shared alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    size,
    sort_array,
    when,
)

from tallyweir.functions.changes import exceeds_threshold
from tallyweir.functions.clock import MINUTE, shift_timestamp
from tallyweir.operators.components import connected_components
from tallyweir.operators.folds import count, total
from tallyweir.operators.joins import salted_join, with_group_aggregates
from tallyweir.operators.similarity import find_similar_pairs
from tallyweir.plans.trades.alerts import THRESHOLD_PCT, compute_price_changes
from tallyweir.plans.trades.bars import build_time_bars
from tallyweir.plans.trades.history import STOCK_WINDOW_KEYS, read_plausible_trades
from tallyweir.plans.trades.report import previous_window_value
from tallyweir.storage import checkpoint_df


def compute_leader_correlations(
    trades: DataFrame, num_leaders: int = 10, min_minutes: int = 30
) -> DataFrame:
    """Correlate each stock's one-minute returns with those of the most traded stocks.

    Each return joins at most `num_leaders` rows, so the cost is linear in the number of stocks.
    """
    is_consecutive = shift_timestamp(
        previous_window_value("window_start"), MINUTE
    ) == col("window_start")
    minute_bars = checkpoint_df(
        build_time_bars(trades, MINUTE, {"n": count()})
        .withColumn(
            "before", when(is_consecutive, previous_window_value("close_price"))
        )
        .selectExpr(
            *STOCK_WINDOW_KEYS,
            "n",
            "try_divide(close_price - before, before) AS change"
        )
    )
    ranked_stocks = (
        minute_bars.groupBy("stock")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "stock")
    )
    returns = minute_bars.filter("change IS NOT NULL").drop("n")
    leader_returns = returns.join(
        broadcast(ranked_stocks.limit(num_leaders)), "stock"
    ).selectExpr("stock AS leader", "window_start", "change AS leader_change")
    pearson_sql = """
        CASE WHEN min(change) < max(change) AND min(leader_change) < max(leader_change)
        THEN try_divide(
            covar_pop(change, leader_change), stddev_pop(change) * stddev_pop(leader_change)
        ) END"""
    return (
        returns.join(leader_returns, "window_start")
        .filter("stock <> leader")
        .groupBy("leader", "stock")
        .agg(F.count("*").alias("n_minutes"), expr(pearson_sql).alias("correlation"))
        .filter(col("n_minutes") >= min_minutes)
    )


def _build_alert_sets(trades: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return each stock's alerts as a sorted array of integers encoding window and direction.

    Each array grows by at most 288 elements per day, regardless of the number of trades.
    """
    encoded_alert = expr("2 * unix_seconds(window_start) + int(change_pct > 0)")
    return (
        compute_price_changes(trades)
        .filter(exceeds_threshold("change_pct", threshold))
        .groupBy("stock")
        .agg(sort_array(collect_list(encoded_alert)).alias("items"))
        .filter(size("items") >= min_size)
    )


def group_by_shared_alerts(
    trades: DataFrame,
    threshold: float = THRESHOLD_PCT,
    min_shared: int = 3,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Group stocks into connected components by the Jaccard similarity of their alert sets.

    Stocks with identical alert sets are deduplicated to one representative before the similarity
    join, so duplicates generate no extra pairs.
    """
    alert_sets = checkpoint_df(_build_alert_sets(trades, threshold, min_shared))
    distinct_sets = checkpoint_df(
        alert_sets.groupBy("items").agg(
            F.min("stock").alias("id"), F.count("*").alias("twins")
        )
    )
    edges = checkpoint_df(find_similar_pairs(distinct_sets, min_shared, min_jaccard))
    neighbour_counts = (
        edges.union(edges.select("other", "one"))
        .join(distinct_sets.selectExpr("id AS other", "twins"), "other")
        .groupBy(col("one").alias("id"))
        .agg(F.sum("twins").alias("linked"))
    )
    groups = (
        distinct_sets.join(neighbour_counts, "id", "left")
        .join(connected_components(edges), "id", "left")
        .selectExpr(
            "id",
            "items",
            "twins",
            "coalesce(linked, 0) + twins - 1 AS n_links",
            "coalesce(component, id) AS group_id",
        )
        .filter("n_links > 0")
    )
    groups_with_size = with_group_aggregates(
        checkpoint_df(groups), ["group_id"], {"group_size": total("twins")}, "id"
    )
    return salted_join(alert_sets, groups_with_size, ["items"]).selectExpr(
        "stock", "bigint(size(items)) AS n_alerts", "n_links", "group_id", "group_size"
    )


def stock_change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stock's one-minute returns with those of the ten most traded stocks."""
    return compute_leader_correlations(read_plausible_trades(spark, data_dir))


def co_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of stocks with co-occurring price alerts."""
    return group_by_shared_alerts(read_plausible_trades(spark, data_dir))
