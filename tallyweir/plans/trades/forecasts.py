"""Models of a stock's next 5-minute window, trained on earlier windows and tested on later ones.

Every non-empty window of a stock except its first is a sample. Its features come only from that
stock's earlier windows and from its own start time.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    unix_micros,
    when,
)

from tallyweir.functions.changes import exceeds_threshold, percent_change
from tallyweir.functions.clock import micros, micros_between, utc_date
from tallyweir.operators.folds import count, min_fold, total
from tallyweir.plans.trades.alerts import (
    ALERT_WINDOW,
    THRESHOLD_PCT,
    compute_bar_changes,
    compute_price_changes,
)
from tallyweir.plans.trades.history import STOCK_WINDOW_KEYS, read_plausible_trades
from tallyweir.plans.trades.report import previous_window_value
from tallyweir.storage import checkpoint_df

TEST_SHARE = Fraction(1, 5)


def _trailing_mean(value: Column, lookback: int | None = None) -> Column:
    """Average `value` over the stock's previous `lookback` windows, or all earlier ones if None."""
    frame_start = Window.unboundedPreceding if lookback is None else -lookback
    trailing_window = (
        Window.partitionBy("stock").orderBy("window_start").rowsBetween(frame_start, -1)
    )
    return avg(value.cast("double")).over(trailing_window)


def _calendar_features() -> list[Column]:
    previous_start = previous_window_value("window_start")
    is_first_of_day = utc_date(previous_start) != utc_date("window_start")
    windows_elapsed = micros_between(previous_start, "window_start") / micros(
        ALERT_WINDOW
    )
    return [is_first_of_day, when(~is_first_of_day, ln(windows_elapsed))]


def _build_samples(
    windows: DataFrame, columns: Mapping[str, Column], features: list[Column]
) -> DataFrame:
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    with_features = windows.withColumns(
        {**columns, "features": array(*numeric_features)}
    )
    return checkpoint_df(
        with_features.filter("prev_max IS NOT NULL").select(
            *STOCK_WINDOW_KEYS, *columns, "features"
        )
    )


def _split_by_time(
    samples: DataFrame, test_fraction: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets, holding out the latest `test_fraction` of distinct windows."""
    window_starts = samples.select(
        unix_micros("window_start").alias("start")
    ).distinct()
    test_starts = window_starts.orderBy(desc("start")).limit(
        math.ceil(window_starts.count() * test_fraction)
    )
    is_test = unix_micros("window_start") >= lit(
        test_starts.agg(F.min("start")).first()[0]
    )
    return samples.filter(~is_test), samples.filter(is_test)


def _predict_holdout(
    samples: DataFrame,
    label_col: str,
    estimator: Estimator,
    prediction: Column,
    fallback: Column,
) -> DataFrame:
    """Add `prediction` to the test set as `estimate`, or `fallback` if training labels don't vary."""
    labelled = samples.withColumns(
        {
            "label": col(label_col).cast("double"),
            "features": array_to_vector(col("features")),
        }
    )
    train, test = _split_by_time(labelled, TEST_SHARE)
    if not train.agg(F.min("label") < F.max("label")).first()[0]:
        return test.withColumn("estimate", fallback)
    return estimator.fit(train).transform(test).withColumn("estimate", prediction)


def forecast_volume(trades: DataFrame) -> DataFrame:
    """Predict `ln(1 + volume)` of each test window by ridge regression.

    `previous`, the same measure one window earlier, is the naive baseline.
    """
    folds = {
        "n": count(),
        "volume": total("volume"),
        "log_sizes": total("log1p(volume)"),
    }
    log_volume = log1p("volume")
    log_trade_count = ln("n")
    mean_log_size = expr("log_sizes / n")
    trailing_features = [
        _trailing_mean(measure, lookback)
        for measure in (log_volume, log_trade_count, mean_log_size)
        for lookback in (1, 6, None)
    ]
    samples = _build_samples(
        compute_price_changes(trades, folds=folds),
        {"actual": log_volume, "previous": previous_window_value(log_volume)},
        [*trailing_features, *_calendar_features()],
    )
    estimator = LinearRegression(regParam=0.001, solver="normal")
    predictions = _predict_holdout(
        samples, "actual", estimator, col("prediction"), fallback=col("previous")
    )
    return predictions.selectExpr(
        *STOCK_WINDOW_KEYS, "actual", "previous", "estimate AS predicted"
    )


def forecast_alerts(trades: DataFrame, threshold: float = THRESHOLD_PCT) -> DataFrame:
    """Predict each test window's price alert probability (`risk`) by logistic regression.

    The features capture the stock's past volatility, and whether its previous window closed so far
    below its maximum that an unchanged price would trigger an alert.
    """

    def clipped_log_magnitude(change: Column) -> Column:
        return ln(least(F.abs(change), lit(2 * threshold)) + 0.1)

    alerted = exceeds_threshold("change_pct", threshold)
    log_change = clipped_log_magnitude(col("change_pct"))
    drawdown = percent_change("close_price", "curr_max")
    log_range = clipped_log_magnitude(percent_change("low", "curr_max"))
    features = [
        sqrt(_trailing_mean(alerted)),
        *(_trailing_mean(measure) for measure in (log_change, log_range, ln("n"))),
        *(
            previous_window_value(flag)
            for flag in (alerted, exceeds_threshold(drawdown, threshold))
        ),
        *_calendar_features(),
    ]
    windows = compute_bar_changes(
        trades, folds={"n": count(), "low": min_fold("price")}
    )
    samples = _build_samples(windows, {"alerted": alerted}, features)
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    alert_probability = vector_to_array(col("probability"))[1]
    predictions = _predict_holdout(
        samples, "alerted", estimator, alert_probability, fallback=lit(0.5)
    )
    return predictions.selectExpr(*STOCK_WINDOW_KEYS, "alerted", "estimate AS risk")


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual volume for the latest fifth of the trade history."""
    return forecast_volume(read_plausible_trades(spark, data_dir))


def alert_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted alert risk and actual outcome for the latest fifth of the trade history."""
    return forecast_alerts(read_plausible_trades(spark, data_dir))
