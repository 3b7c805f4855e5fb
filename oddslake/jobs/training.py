"""Jobs that train a model, save it as a table in the store and return its predictions."""

from __future__ import annotations

import logging
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from oddslake.functions.times import time_literal
from oddslake.models import activity, calibration, latency
from oddslake.operators.trade_history import get_closing_prices
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store

log = logging.getLogger(__name__)


def calibrate_prices(store: Store, training_cutoff: datetime) -> DataFrame:
    """Fit the calibration model on markets that closed before the cutoff and save it with its log loss on later ones."""
    closing_prices = get_closing_prices(
        store.read("markets"), store.read("trades"), store.read("settlements")
    )
    closing_prices = stage(
        closing_prices.selectExpr(
            "ticker",
            "closing_price",
            "settled_yes",
            f"close_time < {time_literal(training_cutoff)} AS in_training",
        )
    )
    model = calibration.fit(closing_prices.filter("in_training"))
    scored_df = calibration.score(closing_prices, model)
    report = calibration.compute_log_losses(
        scored_df.filter("NOT in_training")
    ).selectExpr(
        "*",
        f"{model.intercept}D AS intercept",
        f"{model.slope}D AS slope",
        f"{time_literal(training_cutoff)} AS trained_before",
    )
    log.info(
        "Fitted the price calibration: %s",
        store.replace("calibration_model", report).first().asDict(),
    )
    return scored_df


def cluster_markets(store: Store, num_clusters: int = 4) -> DataFrame:
    """Cluster the markets by activity and save the centroids for assigning new markets."""
    features_df = stage(
        activity.compute_market_activity(
            *map(store.read, ("markets", "orderbook_snapshots", "trades"))
        )
    )
    centroids = activity.fit(features_df, num_clusters)
    centroid_columns = {
        feature: [centroid[i] for centroid in centroids]
        for i, feature in enumerate(activity.FEATURES)
    }
    store.replace(
        "activity_centres",
        store.spark.createDataFrame(
            pa.table({"cluster": range(len(centroids))} | centroid_columns)
        ),
    )
    return activity.assign_clusters(features_df, centroids)


def train_latency_model(store: Store, training_cutoff: datetime) -> DataFrame:
    """Fit the latency model on requests before the cutoff and return predictions for the later ones."""
    features_df = latency.extract_latency_features(store.read("request_records"))
    model = store.replace(
        "latency_model",
        latency.fit(stage(features_df.filter(f"ts < {time_literal(training_cutoff)}"))),
    )
    predictions = latency.predict(
        features_df.filter(f"ts >= {time_literal(training_cutoff)}"), model
    )
    return predictions.select(
        "request_no", "endpoint_class", "latency_ms", "expected_ms", "is_slow"
    )
