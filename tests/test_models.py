"""Validate models against brute-force solutions, optimality conditions and held-out data."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median_low

import numpy as np
import pytest

from oddslake.jobs import training
from oddslake.models import activity, anomalies
from oddslake.plans import models
from oddslake.sources.store import Store
from tests.support.made_up import (
    NOW,
    at,
    delta,
    market,
    page,
    snapshot,
    trade,
    make_landing_tables,
)
from tests.support.results import assert_same_rows, run_duckdb, rows, sample_folder
from tests.support.row_by_row import ReferenceQueries, group_rows


def played(data_dir):
    """Return the two normalized team names and the settlement result for each head-to-head market."""
    sql = """SELECT yes_sub_title, no_sub_title, s.result
        FROM markets m LEFT JOIN settlements s ON s.market_id = m.id WHERE market_type = 'binary'"""
    matches = [
        ((yes or "").strip(" ").lower(), (no or "").strip(" ").lower(), result)
        for yes, no, result in run_duckdb(data_dir, sql).fetchall()
    ]
    return [
        (yes, no, result) for yes, no, result in matches if yes and no and yes != no
    ]


def make_match_store(make_store, pairs):
    """Create a store with one settled market for each (winner, loser) pair."""
    return make_store(
        markets=[
            market(n, str(n), market_type="binary", yes_sub_title=a, no_sub_title=b)
            for n, (a, b) in enumerate(pairs)
        ],
        settlements=[{"market_id": n, "result": "yes"} for n in range(len(pairs))],
    )


def fit_ridge_logistic(features, labels):
    """Return the weights that minimize log loss plus half their squared L2 norm, using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + weights
        )
    return weights


def assert_optimal_ratings(ratings_df, data_dir):
    games = [
        (yes, no) if result == "yes" else (no, yes)
        for yes, no, result in played(data_dir)
        if result in ("yes", "no")
    ]
    teams = sorted({team for game in games for team in game})
    signs = np.array(
        [
            [(team == winner) - (team == loser) for team in teams]
            for winner, loser in games
        ],
        dtype=float,
    )
    signs = signs.reshape(len(games), len(teams))
    actual = sorted(rows(ratings_df))
    assert [row[:3] for row in actual] == list(
        zip(teams, (signs != 0).sum(axis=0), (signs > 0).sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(
        np.exp(fit_ridge_logistic(signs, 1)), rel=2e-8
    )


def assert_expected_circuits(circuits_df, data_dir):
    opponents = defaultdict(set)
    for yes, no, _ in played(data_dir):
        opponents[yes].add(no)
        opponents[no].add(yes)
    expected = []
    for team in opponents:
        component, frontier = set(), {team}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(opponents[member] for member in frontier)) - component
            )
        expected.append((team, min(component), len(component), len(opponents[team])))
    assert_same_rows(circuits_df, expected)


def test_team_ratings(spark, data_dir):
    assert_optimal_ratings(models.team_strength_ratings(spark, data_dir), data_dir)


def test_team_ratings_on_largest_sample(spark):
    assert_optimal_ratings(
        models.team_strength_ratings(spark, sample_folder("sf0.1")),
        sample_folder("sf0.1"),
    )


def test_team_ratings_with_undefeated_team(spark, make_store):
    store = make_match_store(make_store, [("A", "b"), (" a", "B"), ("a", "c")])
    assert_optimal_ratings(models.team_strength_ratings(spark, store.root), store.root)


def test_team_ratings_with_skewed_match_counts(spark, make_store):
    rng = random.Random(1)
    pairs = [
        ("hub", f"t{rng.randrange(60)}")[:: rng.choice((1, 1, -1))] for _ in range(3000)
    ]
    store = make_match_store(
        make_store,
        pairs + [tuple(f"t{n}" for n in rng.sample(range(80), 2)) for _ in range(300)],
    )
    assert_optimal_ratings(models.team_strength_ratings(spark, store.root), store.root)


def test_rating_iterations_do_not_broadcast_teams(spark, make_store, written_plans):
    store = make_match_store(make_store, [("a", "b"), ("a", "b"), ("b", "a")])
    assert_optimal_ratings(models.team_strength_ratings(spark, store.root), store.root)
    assert any("theirs" in output for _, output, _ in written_plans)
    assert [
        output for name, output, _ in written_plans if name == "BroadcastExchange"
    ] == []


def test_team_circuits(spark, data_dir):
    assert_expected_circuits(models.team_circuits(spark, data_dir), data_dir)


def test_long_chain_and_star_each_form_one_connected_component(spark, make_store):
    chain = [f"t{number}" for number in random.Random(1).sample(range(150), 150)]
    store = make_match_store(
        make_store,
        [*zip(chain, chain[1:]), *(("hub", f"a{number}") for number in range(100))],
    )
    assert_expected_circuits(models.team_circuits(spark, store.root), store.root)


def test_price_calibration_is_optimal_on_training_set(spark, data_dir):
    sql = """SELECT m.ticker, last(yes_price ORDER BY event_ts, t.id), s.result = 'yes', close_time < '2025-10-01'
        FROM markets m JOIN settlements s ON s.market_id = m.id JOIN trades t ON t.market_id = m.id
        WHERE s.result IN ('yes', 'no') AND event_ts <= close_time GROUP BY ALL"""
    actual = rows(models.price_calibration_model(spark, data_dir))
    assert_same_rows([row[:4] for row in actual], run_duckdb(data_dir, sql).fetchall())
    price, label, is_train, probability = (
        np.array([row[1:] for row in actual], dtype=float).reshape(-1, 4).T
    )
    price = price.clip(0.01, 0.99)
    features = np.column_stack([np.ones_like(price), np.log(price / (1 - price))])
    weights = fit_ridge_logistic(features[is_train == 1], label[is_train == 1])
    assert probability == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=1e-10
    )


def test_saved_calibration_outperforms_overconfident_prices_on_holdout_set(make_store):
    rng = random.Random(1)
    prices = [rng.choice(["0.02", "0.98"]) for _ in range(400)]
    store = make_store(
        markets=[market(n, str(n), close_time=at(n)) for n in range(400)],
        trades=[
            {"id": n, "market_id": n, "event_ts": NOW, "yes_price": Decimal(price)}
            for n, price in enumerate(prices)
        ],
        settlements=[
            {
                "market_id": n,
                "result": "yes" if (p > "0.5") == (rng.random() < 0.7) else "no",
            }
            for n, p in enumerate(prices)
        ],
    )
    training.calibrate_prices(store, at(200))
    saved_model = store.read("calibration_model").first()
    assert saved_model.later_markets == 200 and 0 < saved_model.slope < 0.5
    assert saved_model.model_log_loss < 0.7 < saved_model.price_log_loss


def test_activity_clusters_are_converged_ordered_and_compact(spark, data_dir):
    sql = """SELECT ticker, (SELECT count(*) FROM orderbook_snapshots WHERE market_id = m.id) AS books,
            (SELECT count(*) FROM trades WHERE market_id = m.id) AS traded,
            (SELECT coalesce(sum(quantity), 0) FROM trades WHERE market_id = m.id AND quantity > 0)
        FROM markets m WHERE books + traded > 0"""
    actual = sorted(
        rows(models.market_activity_clusters(spark, data_dir)),
        key=lambda row: (row[3], row[0]),
    )
    assert_same_rows([row[:4] for row in actual], run_duckdb(data_dir, sql).fetchall())
    if not actual:
        return
    points = np.log1p(np.array([row[1:4] for row in actual], dtype=float))
    tiers = np.array([row[4] for row in actual])
    assert set(tiers) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[tiers == tier].mean(axis=0) for tier in sorted(set(tiers))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 2]) >= 0).all()
    assert (squared_distances.argmin(axis=1) == tiers).mean() >= 0.98
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert (
        squared_distances[np.arange(len(points)), tiers].sum()
        <= 1.15 * baseline_inertia
    )


@pytest.mark.parametrize(
    ("books", "tiers"),
    [([3] * 9, 1), ([1, 1, 1, 50], 2), ([1] * 40 + [2, 3, 4, 900], 4)],
)
def test_activity_clusters_are_nonempty_and_independent_of_partitioning(
    spark, books, tiers
):
    markets = spark.range(1).selectExpr(
        f"explode(array{tuple(books)}) AS snapshots", "0 AS trade_count", "0 AS volume"
    )
    centroids = activity.fit(markets)
    assert centroids == activity.fit(markets.repartition(3))
    assert {
        tier
        for (tier,) in rows(activity.assign_clusters(markets, centroids), "cluster")
    } == set(range(tiers))


def latency_errors(data_dir, predictions):
    """Return the mean absolute log error of the predictions and of a per-class median latency baseline."""
    sql = r"""SELECT DISTINCT request_no, regexp_replace(regexp_replace(regexp_replace(split_part(url, '?', 1),
            '^https?://[^/]*', ''), '^/markets/[^/]+/orderbook$', '/markets/*/orderbook'),
            '^/events/[^/]+$', '/events/*'), latency_ms, ts < '2025-12-24 18:00:00'
        FROM request_records WHERE url <> '' AND latency_ms > 0"""
    splits = group_rows(
        run_duckdb(data_dir, sql).fetchall(), lambda request: request[3]
    )
    assert_same_rows(
        [row[:3] for row in predictions], [request[:3] for request in splits[False]]
    )
    assert all(
        expected > 0 and is_slow == (ms > 3 * expected)
        for *_, ms, expected, is_slow in predictions
    )
    train_by_class = group_rows(splits[True], lambda request: request[1])
    medians = {
        name: median_low(request[2] for request in train_by_class[name] or splits[True])
        for name in {row[1] for row in predictions}
    }
    errors = [
        (abs(np.log(ms / expected)), abs(np.log(ms / medians[name])))
        for _, name, ms, expected, _ in predictions
    ]
    return np.mean(errors or [(0, 0)], axis=0)


def test_latency_error_is_within_tolerance_of_median_baseline(spark, data_dir):
    predictions = rows(models.request_latency_model(spark, data_dir))
    error, baseline = latency_errors(data_dir, predictions)
    assert len(predictions) < 1000 or error <= 1.01 * baseline


def test_latency_error_bound_holds_with_sufficient_sample_size(spark):
    predictions = rows(models.request_latency_model(spark, sample_folder("sf0.01")))
    error, baseline = latency_errors(sample_folder("sf0.01"), predictions)
    assert len(predictions) >= 1000 and error <= 1.01 * baseline


def test_latency_model_learns_that_retries_are_slow(make_store):
    rng = random.Random(1)
    records = [
        {
            "request_no": n,
            "ts": at(n - 3000),
            "url": url,
            "retry_count": retries,
            "latency_ms": round(base_ms * 4**retries * rng.lognormvariate(0, 0.2)),
        }
        for n in range(4000)
        for (url, base_ms), retries in [
            (
                rng.choice([("/series", 500), (f"/events/E{n}", 40)]),
                int(rng.random() < 0.25),
            )
        ]
    ]
    store = make_store(
        request_records=[
            *records,
            {"request_no": -1, "ts": NOW, "url": "/unseen", "latency_ms": 100},
        ]
    )
    error, baseline = latency_errors(
        store.root, rows(training.train_latency_model(store, NOW))
    )
    assert error < 0.6 * baseline
    assert store.exists("latency_model")


def test_flags_only_intervals_with_injected_faults(spark, make_store):
    def make_bids(price):
        return [{"price": Decimal(price), "qty": Decimal(1)}]

    history = [
        {
            "id": n,
            "market_id": n % 3,
            "event_ts": ts,
            "ingest_ts": ts,
            "yes_bids": make_bids("0.49"),
            "no_bids": make_bids("0.49"),
        }
        for n in range(900)
        for ts in [at(-100 * (n + 1))]
    ]
    baseline = [
        (300 * n, delta("0.49", str(n + 2), ticker=ticker))
        for n in range(30)
        for ticker in ("CALM", "STORM", "CROSS")
    ]
    burst = [
        (1800 + 5 * n, delta("0.48", str(n + 1), ticker="STORM")) for n in range(360)
    ]
    crossed_book = [
        (4500, delta("0.90", "1", ticker="CROSS")),
        (5399, delta("0.90", "0", ticker="CROSS")),
    ]
    frames = [
        frame | {"received_ts": at(s)}
        for s, frame in sorted(
            baseline + burst + crossed_book, key=lambda pair: pair[0]
        )
    ]
    markets = [
        market(*id_and_ticker)
        for id_and_ticker in enumerate(["CALM", "STORM", "CROSS"])
    ]
    flagged_df = models.feed_anomaly_detection(
        spark,
        make_store(
            markets=markets, orderbook_snapshots=history, **make_landing_tables(*frames)
        ).root,
    )
    assert sorted(rows(flagged_df, "ticker", "from_ts", "to_ts", "symptom")) == [
        ("CROSS", at(4500), at(5400), "spread"),
        ("STORM", at(1800), at(3600), "rate"),
    ]


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (models.feed_anomaly_detection, "feed_frames"),
        (models.match_anomaly_detection, "match_frames"),
    ],
)
def test_flags_outage_and_redelivery_burst(spark, make_store, query, source):
    baseline = [
        (second, delta("0.49", str(second % 7 + 1), ticker=ticker))
        for second in range(0, 18_000, 9)
        for ticker in ("CALM", "DEAD", "ECHO", "OVER")
        if not (
            ticker == "DEAD"
            and 3600 <= second < 14_400
            or ticker == "OVER"
            and second >= 3600
        )
    ]
    duplicates = [(1800.5, delta("0.49", "2", ticker="ECHO"))] * 5000
    frames = [
        frame | {"received_ts": at(s)}
        for s, frame in sorted(baseline + duplicates, key=lambda pair: pair[0])
    ]
    markets = [
        market(1, "CALM"),
        market(2, "DEAD"),
        market(3, "ECHO"),
        market(4, "OVER", close_time=at(3600)),
    ]
    flagged_df = query(
        spark,
        make_store(
            markets=markets, **{source: make_landing_tables(*frames)["feed_frames"]}
        ).root,
    )
    outage, burst = sorted(rows(flagged_df, "ticker", "from_ts", "symptom", "to_ts"))
    assert outage == ("DEAD", at(3600), "outage", at(14_400)) and burst[:3] == (
        "ECHO",
        at(1800),
        "rate",
    )


@pytest.mark.parametrize("window", [900, 120])
def test_outage_score_increases_with_duration_beyond_typical_gaps(
    spark, make_table, window
):
    day, every_9_s = 86_400, range(0, 86_400, 9)
    scenarios = {
        "HOURS": (every_9_s, day + 3 * 3600),
        "DAYS": (every_9_s, 14 * day),
        "SLOW": (range(0, day, 300), 14 * day),
        "NIGHTS": (
            [second for second in range(0, 15 * day, 300) if second % day < day / 2],
            15 * day,
        ),
        "ONCE": ([0], day),
    }
    markets, counts = [], Counter()
    for market_id, (ticker, (message_offsets, close_offset)) in enumerate(
        scenarios.items()
    ):
        markets.append(
            market(market_id, ticker, open_time=at(0), close_time=at(close_offset))
        )
        counts.update(
            (market_id, second // window * window) for second in message_offsets
        )
    windows = [
        (market_id, at(second), message_count)
        for (market_id, second), message_count in counts.items()
    ]
    windows = spark.createDataFrame(
        windows, "market_id long, ts timestamp, messages long"
    )
    windows = windows.selectExpr("market_id", "unix_seconds(ts) AS from_s", "messages")
    scored = anomalies.score_traffic(windows, make_table("markets", markets), window)
    flagged = sorted(
        rows(
            anomalies.merge_anomalous_windows(scored, window),
            "market_id",
            "symptom",
            "to_ts",
            "peak_score",
        )
    )
    assert [row[:3] for row in flagged] == [
        (n, "outage", markets[n]["close_time"]) for n in range(3)
    ]
    assert flagged[0][3] < flagged[1][3]


def test_anomaly_intervals_per_market_are_not_overlapping_or_adjacent(spark, data_dir):
    flagged = sorted(
        rows(
            models.feed_anomaly_detection(spark, data_dir), "ticker", "from_ts", "to_ts"
        )
    )
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(flagged, flagged[1:]))


@pytest.mark.usefixtures("tiny_slices")
def test_gap_repair_recovers_order_books_after_dropped_deltas(spark, make_store):
    rng, book, frames = random.Random(1), {}, []
    for seq in range(600):
        price = f"0.{rng.randint(10, 49)}"
        qty = str(rng.randint(0, 5))
        if seq % 20:
            book[price] = qty
        levels = [[p, q] for p, q in book.items() if q != "0"]
        frames.append(
            delta(price, qty, seq=seq) if seq % 20 else snapshot(levels, seq=seq)
        )
    all_frames = make_landing_tables(*frames)["feed_frames"]
    store = make_store(
        markets=[market()],
        feed_frames=[
            f for f in all_frames if "snapshot" in f["raw"] or rng.random() > 0.03
        ],
    )
    true_books, rebuilt_books = (
        ReferenceQueries(s.root).book_history()
        for s in (make_store(markets=[market()], feed_frames=all_frames), store)
    )

    def get_bids_as_of(books, arrival_no):
        return [book[4] for book in books if book[0] <= arrival_no][-1]

    counts = Counter()
    for arrival_no, estimate in rows(
        models.book_gap_repair(spark, store.root), "arrival_no", "yes_bids"
    ):
        truth = get_bids_as_of(true_books, arrival_no)
        counts.update(
            books=1,
            repaired=estimate == truth,
            rebuilt=get_bids_as_of(rebuilt_books, arrival_no) == truth,
        )
    assert counts["books"] > 50 and counts["rebuilt"] == 0
    assert counts["repaired"] > 0.8 * counts["books"]


def test_gap_repair_uses_trade_timestamp_for_change_polled_during_outage(
    spark, make_store
):
    poll = page("book_poll", "/markets/M/orderbook", ticker="M") | {
        "raw": json.dumps({"orderbook_fp": {"yes_dollars": [["0.5", "1"]]}})
    }
    store = make_store(
        markets=[market()],
        **make_landing_tables(
            snapshot([["0.6", "1"], ["0.5", "1"]]), trade("t", 0, "0.6"), poll
        ),
    )
    assert rows(models.book_gap_repair(spark, store.root)) == [
        ("M", 2, at(2), "trade", 1, 3, '[["0.5000", "1.00"]]', "[]")
    ]


def test_repairs_are_unique_and_no_later_than_their_confirmation(spark, data_dir):
    repaired = rows(
        models.book_gap_repair(spark, data_dir), "ticker", "arrival_no", "confirmed_no"
    )
    assert len({row[:2] for row in repaired}) == len(repaired)
    assert all(arrival_no <= confirmed_no for _, arrival_no, confirmed_no in repaired)
    assert {row[0] for row in repaired} <= {
        ticker for (ticker,) in rows(Store(spark, data_dir).read("markets"), "ticker")
    }
