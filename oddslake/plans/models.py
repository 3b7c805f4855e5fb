"""Queries that fit models on historical data and apply them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from oddslake.jobs import training
from oddslake.jobs.intake import get_watch_list
from oddslake.models import anomalies, gap_repair, teams
from oddslake.operators import books
from oddslake.operators.catalog import with_market_id, with_ticker
from oddslake.operators.keyed import union_by_name
from oddslake.plans import AS_OF
from oddslake.plans.books import LADDER_TEXT_COLUMNS, read_feed_messages
from oddslake.session import run_concurrently
from oddslake.sources.frames import decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store

CALIBRATION_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team ratings on settled head-to-head markets, adjusting for opponent strength."""
    tables = Store(spark, data_dir)
    return teams.fit_strength_ratings(
        tables.read("markets"), tables.read("settlements")
    )


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into circuits (connected components of the match graph), within which ratings are comparable."""
    return teams.find_circuits(Store(spark, data_dir).read("markets"))


def price_calibration_model(
    spark: SparkSession, data_dir: str, as_of: datetime = CALIBRATION_CUTOFF
) -> DataFrame:
    """Predict each settled market's YES probability from its closing price, training on those closed before `as_of`."""
    return training.calibrate_prices(Store(spark, data_dir).branch(), as_of)


def market_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into four activity tiers for polling and storage capacity planning."""
    return training.cluster_markets(Store(spark, data_dir).branch())


def request_latency_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train on requests before `as_of`, then predict latency for the remaining requests and flag the slow ones."""
    return training.train_latency_model(Store(spark, data_dir).branch(), as_of)


def feed_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed intervals in which a market had no messages, a traffic spike, or an unusual spread or price move."""
    tables = Store(spark, data_dir)
    history = tables.read("orderbook_snapshots")
    watched_ids = tables.read("markets").selectExpr("id AS market_id")
    messages, initial_books, baselines = run_concurrently(
        spark,
        lambda: stage(read_feed_messages(tables)),
        lambda: stage(books.get_latest_stored_books(history, watched_ids)),
        lambda: stage(
            anomalies.fit_baseline(anomalies.compute_window_measures(history))
        ),
    )
    windows = anomalies.compute_window_measures(
        books.book_history(messages, initial_books)
    )
    return _detect_anomalies(
        tables, messages, anomalies.score(windows, baselines), anomalies.WINDOW_SECONDS
    )


def match_anomaly_detection(
    spark: SparkSession, data_dir: str, window_seconds: int = 120
) -> DataFrame:
    """Detect anomalies in the live match capture, using short windows.

    No stored history is comparable, so the baseline is fitted on the capture itself.
    """
    tables = Store(spark, data_dir)
    messages = stage(read_feed_messages(tables, "match_frames"))
    windows = stage(
        anomalies.compute_window_measures(books.book_history(messages), window_seconds)
    )
    return _detect_anomalies(
        tables,
        messages,
        anomalies.score(windows, anomalies.fit_baseline(windows)),
        window_seconds,
    )


def _detect_anomalies(
    tables: Store, messages: DataFrame, book_scores: DataFrame, window_seconds: int
) -> DataFrame:
    markets = tables.read("markets")
    message_counts = stage(
        anomalies.count_messages_per_window(messages, window_seconds)
    )
    scores = union_by_name(
        [book_scores, anomalies.score_traffic(message_counts, markets, window_seconds)]
    )
    return with_ticker(
        anomalies.merge_anomalous_windows(scores, window_seconds), markets
    )


def book_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate books for intervals with missing deltas from the surrounding snapshots, polls and trades."""
    tables = Store(spark, data_dir)
    polls = decode_items(
        filter_by_caller(tables.read("rest_pages"), "book_poll"), ["polled_book"]
    )
    decoded = union_by_name([decode_frames(tables.read("feed_frames")), polls]).drop(
        "unlisted", "envelope_unlisted", "raw"
    )
    repaired = gap_repair.repair_books(
        stage(with_market_id(decoded, get_watch_list(tables)))
    )
    return with_ticker(
        repaired.selectExpr("* EXCEPT (yes_bids, no_bids)", *LADDER_TEXT_COLUMNS),
        tables.read("markets"),
    )
