"""Cluster stocks by trading behaviour so that alert thresholds can be set per cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyweir.functions.clock import MINUTE
from tallyweir.operators.folds import count, total
from tallyweir.plans.trades.alerts import compute_price_changes
from tallyweir.plans.trades.history import read_plausible_trades
from tallyweir.session import run_concurrently
from tallyweir.storage import checkpoint_df

FEATURE_COLUMNS = ["activity", "trade_size", "volatility"]


def stock_traits(trades: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute features for each stock that traded in at least `min_minutes` distinct minutes.

    `activity` is the log of its number of trades, `trade_size` the mean of `ln(1 + volume)`, and
    `volatility` the median absolute percent change of its highest price between minutes. The
    median is exact; it is taken over one value per minute, not over the trades.
    """
    return (
        compute_price_changes(
            trades, MINUTE, {"n": count(), "log_volume": total("log1p(volume)")}
        )
        .groupBy("stock")
        .agg(
            expr("ln(sum(n)) AS activity"),
            expr("sum(log_volume) / sum(n) AS trade_size"),
            expr("median(abs(change_pct)) AS volatility"),
            expr("count(*) AS minutes"),
        )
        .filter(col("minutes") >= max(min_minutes, 2))
        .drop("minutes")
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    # Round so that floating-point noise in a constant feature is not scaled up to unit variance.
    rounded_columns = {f"steady_{name}": F.round(name, 10) for name in FEATURE_COLUMNS}
    assembled = VectorAssembler(
        inputCols=list(rounded_columns), outputCol="raw"
    ).transform(features.withColumns(rounded_columns))
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    return scaler.fit(assembled).transform(assembled)


def _fit_best_k_means(
    features: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost model of several runs, as k-means can reach a poor local optimum."""
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            maxIter=100,
            predictionCol="cluster_id",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_stocks(
    trades: DataFrame, num_clusters: int = 4, num_runs: int = 8
) -> DataFrame:
    """Return `stock_traits` with a `cluster_id` from k-means on the standardised features."""
    features = checkpoint_df(stock_traits(trades))
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(0))
    scaled_features = _standardise_features(features)
    model = _fit_best_k_means(scaled_features, num_clusters, num_runs)
    return model.transform(scaled_features).select(*features.columns, "cluster_id")


def stock_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into four clusters by activity, trade size and volatility."""
    return cluster_stocks(read_plausible_trades(spark, data_dir))
