"""Cluster markets into activity tiers with k-means on log-scaled snapshot count, trade count and volume.

Initialization is deterministic and all sums are exact, so the same input yields the same tiers regardless of
partitioning, unlike k-means with random initialization.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from oddslake.operators.catalog import with_ticker
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.trade_history import VOLUME_TYPE

FEATURES = {
    "log_snapshots": "log1p(snapshots)",
    "log_trades": "log1p(trade_count)",
    "log_volume": "log1p(volume)",
}
Centroid = tuple[float, ...]

# k-means has converged once updating the centroids would reassign at most this fraction of the points.
_CONVERGENCE_TOLERANCE = 0.01
_FEATURE_SUMS = {
    feature: f"CAST(sum(CAST({feature} AS decimal(18,14))) AS DOUBLE)"
    for feature in FEATURES
}


def compute_market_activity(
    markets: DataFrame, snapshots: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return the snapshot count, trade count and volume of each known market with any activity."""
    events = union_by_name(
        [
            snapshots.selectExpr("market_id", "1 AS book"),
            trades.selectExpr("market_id", "1 AS trade", "quantity"),
        ]
    )
    totals = summarize(
        events,
        ["market_id"],
        snapshots="count(book)",
        trade_count="count(trade)",
        volume=f"CAST(sum(greatest(quantity, 0)) AS {VOLUME_TYPE})",
    )
    return with_ticker(totals, markets)


def _add_features(activity: DataFrame) -> DataFrame:
    return activity.selectExpr(
        "*", *(f"{expression} AS {feature}" for feature, expression in FEATURES.items())
    )


def _nearest_centroid_sql(centroids: list[Centroid]) -> str:
    """Build SQL for the `tier` of a point's nearest centroid and the squared `distance` to it.

    The centroids are a single array literal, so every iteration reuses the same generated code.
    """
    centroid_literals = ", ".join(
        "array(" + ", ".join(f"{value}D" for value in centroid) + ")"
        for centroid in centroids
    )
    distance = " + ".join(
        f"pow({feature} - centre[{index}], 2)" for index, feature in enumerate(FEATURES)
    )
    candidate = f"named_struct('distance', {distance}, 'tier', number)"
    return f"array_min(transform(array({centroid_literals}), (centre, number) -> {candidate}))"


def _init_centroids_by_volume(points: DataFrame, num_tiers: int) -> list[Centroid]:
    """Return the means of equal-sized volume quantile groups, estimated from a histogram of up to about 6,000 bins."""
    bins = np.array(
        sorted(
            summarize(
                points,
                ["floor(100 * log_volume) AS bin"],
                size="count(*)",
                **_FEATURE_SUMS,
            ).collect()
        )
    )
    if not len(bins):
        return []
    cumulative = np.vstack([np.zeros(4), np.cumsum(bins[:, 1:], axis=0)])
    edges = np.linspace(0, cumulative[-1, 0], num_tiers + 1)
    sums = np.column_stack(
        [
            np.diff(np.interp(edges, cumulative[:, 0], column))
            for column in cumulative[:, 1:].T
        ]
    )
    return [tuple(centroid) for centroid in (sums / edges[1]).round(12).tolist()]


def _find_farthest_point(
    points: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
    farthest_sql = f"max(struct({_nearest_centroid_sql(centroids)}.distance, {', '.join(FEATURES)}))"
    squared_distance, *point = points.selectExpr(farthest_sql).first()[0]
    return tuple(point) if squared_distance > 1e-24 else None


def fit(activity: DataFrame, num_tiers: int = 4) -> list[Centroid]:
    """Return `num_tiers` centroids by ascending volume, or fewer only if there are too few distinct points."""
    points = _add_features(activity)
    centroids, previous_centroids = _init_centroids_by_volume(points, num_tiers), None
    while centroids:
        # `centroids` are the means of the clusters around `previous_centroids`, so this pass tests those for convergence.
        previous_tier = (
            f"{_nearest_centroid_sql(previous_centroids)}.tier"
            if previous_centroids
            else "-1"
        )
        assigned = points.selectExpr(
            "*",
            f"{_nearest_centroid_sql(centroids)}.tier AS tier",
            f"{previous_tier} AS before",
        )
        clusters = sorted(
            summarize(
                assigned,
                ["tier"],
                size="count(*)",
                moved="count_if(tier <> before)",
                **_FEATURE_SUMS,
            ).collect()
        )
        if sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return [
                centroid
                for _, centroid in sorted(
                    zip((mean[-1] for mean in centroids), previous_centroids)
                )
            ]
        previous_centroids = [centroids[cluster.tier] for cluster in clusters]
        centroids = [
            tuple(cluster[feature] / cluster.size for feature in FEATURES)
            for cluster in clusters
        ]
        if len(centroids) < num_tiers and (
            outlier := _find_farthest_point(points, centroids)
        ):
            centroids, previous_centroids = [*centroids, outlier], None
    return []


def assign_clusters(activity: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add a `cluster` column with the index of the nearest centroid. Also works for markets not seen in training."""
    cluster = (
        f"{_nearest_centroid_sql(centroids)}.tier" if centroids else "CAST(NULL AS INT)"
    )
    return _add_features(activity).selectExpr(
        *activity.columns, f"{cluster} AS cluster"
    )
