"""Models are built from the correct samples and generalize to held-out data."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyweir.plans.trades.clusters import FEATURE_COLUMNS
from tallyweir.plans.trades.forecasts import (
    alert_risk_model,
    forecast_alerts,
    forecast_volume,
    volume_forecast,
)
from tallyweir.plans.trades.history import read_plausible_trades
from tests.support.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_rows,
    query_reference_rows,
)


def _sample_path(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _load_held_out_rows(duck, columns):
    rows = query_reference_rows(duck, "held_out_windows")
    return [{name: row[name] for name in columns} for row in rows]


def _squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _min_clustering_cost(points, n_clusters):
    rng, costs = np.random.default_rng(1), []
    for _ in range(100):
        initial_centroids = rng.choice(points, n_clusters, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(20):
            distances = _squared_distances_to_centroids(
                points, distances.argmin(axis=1)
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.query("stock_clusters")
def test_clusters_have_low_inertia(result, duck):
    assert_matches_reference(result.drop("cluster_id"), duck, "stock_traits")
    stocks = result.toPandas()
    if len(stocks) >= 4:
        features = stocks[FEATURE_COLUMNS].to_numpy()
        labels = stocks["cluster_id"].to_numpy()
        points = (features - features.mean(axis=0)) / np.maximum(
            features.std(axis=0), 1e-9
        )
        distances = _squared_distances_to_centroids(points, labels)
        assert set(labels) == {0, 1, 2, 3}
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert distances[
            np.arange(len(labels)), labels
        ].sum() <= 1.3 * _min_clustering_cost(points, 4)


@pytest.mark.query("volume_forecast")
def test_volume_forecast_covers_the_test_period(result, duck):
    rows = collect_rows(result)
    assert all(np.isfinite(row.pop("predicted")) for row in rows)
    assert_same_rows(
        rows, _load_held_out_rows(duck, ["stock", "window_start", "actual", "previous"])
    )


@pytest.mark.query("alert_risk_model")
def test_alert_risk_covers_the_test_period(result, duck):
    rows = collect_rows(result)
    assert all(0 <= row.pop("risk") <= 1 for row in rows)
    assert_same_rows(
        rows, _load_held_out_rows(duck, ["stock", "window_start", "alerted"])
    )


def test_volume_forecast_outperforms_previous_window_baseline(spark):
    predictions = volume_forecast(spark, _sample_path("sf0.1")).toPandas()
    mae = (
        predictions[["predicted", "previous"]]
        .sub(predictions["actual"], axis=0)
        .abs()
        .mean()
    )
    assert len(predictions) >= 1000
    assert mae["predicted"] < 0.95 * mae["previous"]


def test_alert_risk_ranks_alerts_above_non_alert_windows(spark):
    predictions = alert_risk_model(spark, _sample_path("sf0.1")).toPandas()
    positive_scores, negative_scores = (
        predictions["risk"][predictions["alerted"] == flag].to_numpy()
        for flag in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.65


@pytest.mark.parametrize(
    "forecast, estimate", [(forecast_volume, "predicted"), (forecast_alerts, "risk")]
)
def test_forecasts_have_no_target_leakage(spark, forecast, estimate):
    trades = read_plausible_trades(spark, _sample_path("sf0.001"))
    window = expr("unix_seconds(ts) DIV 300")
    factor = when(window == trades.agg(F.max(window)).first()[0], 0.5).otherwise(1)
    perturbed_trades = trades.withColumns(
        {"price": col("price") * factor, "volume": (col("volume") * factor).cast("int")}
    )
    columns = ["stock", "window_start", estimate]
    assert_same_rows(
        *(
            collect_rows(forecast(df).select(columns))
            for df in (trades, perturbed_trades)
        )
    )
