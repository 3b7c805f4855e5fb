"""Test the physical plan properties that jobs need in order to scale to 100 TB."""

from __future__ import annotations

import random
import re
from datetime import date
from itertools import pairwise

import pytest

from oddslake.jobs import collector
from oddslake.jobs.archive import write_weeks
from oddslake.operators import books, episodes, health, keyed, lookups
from oddslake.operators.catalog import build_watch_list, filter_watched
from oddslake.operators.health import Cycle
from oddslake.operators.keyed import last_per_key, join_lookup
from oddslake.operators.stored_books import compute_implied_asks
from oddslake.sources.frames import decode_frames
from tests.support.made_up import NOW, at, delta, market, make_landing_tables
from tests.support.results import assert_same_rows, executed_plan_nodes, rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf[key] = spark.conf.get(key)
            spark.conf.set(key, value)

    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_hot_key_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 80_000
    assert "skew=true" in plan(joined_df)


def test_last_per_key_partially_aggregates_before_shuffle(spark):
    plan_text = plan(
        last_per_key(
            spark.range(100).selectExpr("id", "id % 3 AS key"), ["key"], ["id"]
        )
    )
    assert (
        plan_text.index("Exchange") < plan_text.index("partial_max_by")
        and "Window" not in plan_text
    )


def test_filters_and_joins_on_decoded_frames_do_not_reparse_json(make_store, settings):
    store = make_store(markets=[market()], **make_landing_tables(delta("0.5", "1")))
    watched_df = filter_watched(
        decode_frames(store.read("feed_frames")),
        build_watch_list(store.read("markets")),
    )
    plan_text = plan(
        watched_df.filter("side = 'yes' AND seq > 0").select(
            "market_id", "price_dollars"
        )
    )
    assert plan_text.count("StructField( price_dollars") == 1
    assert "Python" not in plan_text and "market_key" not in plan_text


def test_time_filter_uses_partition_pruning_and_predicate_pushdown(
    make_store, make_table, settings
):
    store = make_store(markets=[market()]).branch(["markets"])
    trades = [
        {"id": n, "trade_id": str(n), "market_id": 1, "event_ts": at(-n * 10**6)}
        for n in range(3)
    ]
    write_weeks(store, "trades", make_table("trades", trades))
    plan_text = plan(
        lookups.get_trades_since(
            store.read("trades"), store.read("markets"), date(2025, 12, 24)
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*week_start#\d+ >= 2025-12-22", plan_text
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_ts", plan_text)


def test_freshness_checks_prune_bid_columns(make_store, settings):
    store = make_store()
    assert "yes_bids" not in plan(
        health.compute_book_ages(
            store.read("markets"), store.read("orderbook_snapshots"), Cycle(NOW)
        )
    )


def test_row_wise_transform_does_not_shuffle_large_input(spark):
    bids_sql = "array(struct(0.5 AS price, 1.0 AS qty))"
    columns = (
        "id",
        "id AS market_id",
        "now() AS event_ts",
        f"{bids_sql} AS yes_bids",
        f"{bids_sql} AS no_bids",
    )
    assert "Exchange" not in plan(
        compute_implied_asks(spark.range(10**9).selectExpr(*columns))
    )


def test_latest_book_reads_bids_only_from_matching_week_partitions(
    make_store, make_table, monkeypatch
):
    store = make_store(
        markets=[market(1, "M"), market(2, "N"), market(3, "SILENT")]
    ).branch(["markets"])
    offsets_by_market = {1: range(0, 400), 2: range(150, 300), 99: range(390, 400)}
    history = [
        {
            "id": 1000 * market_id + n,
            "market_id": market_id,
            "event_ts": at(-(n // 2) * 10**5),
            "yes_bids": [],
        }
        for market_id, offsets in offsets_by_market.items()
        for n in offsets
    ]
    write_weeks(
        store, "orderbook_snapshots", make_table("orderbook_snapshots", history)
    )

    def get_latest():
        return lookups.latest_book(
            store.read("orderbook_snapshots"), store.read("markets")
        )

    bid_nodes = [
        (name, metrics)
        for name, output, metrics in executed_plan_nodes(get_latest())
        if "yes_bids" in output
    ]
    assert [
        metrics["numPartitions"]
        for name, metrics in bid_nodes
        if name.startswith("Scan")
    ] == [2]
    assert {
        metrics["numOutputRows"] for name, metrics in bid_nodes if "Join" in name
    } == {2}
    assert sorted(rows(get_latest(), "ticker", "snapshot_id")) == [
        ("M", 1001),
        ("N", 2151),
    ]
    expected = rows(get_latest())
    monkeypatch.setattr(books, "_MAX_BOOKS_FETCHED", 0)
    assert_same_rows(get_latest(), expected)


def test_append_skips_join_for_rows_above_high_watermark(
    make_store, make_table, written_plans
):
    store = make_store().branch()

    def append(*arrival_nos):
        updates = [
            {"arrival_no": arrival_no, "item_no": 0, "event_ts": at(0)}
            for arrival_no in arrival_nos
        ]
        return sorted(
            rows(
                store.append("market_updates", make_table("market_updates", updates)),
                "arrival_no",
            )
        )

    assert append(1, 2) + append(3, 4) == [(1,), (2,), (3,), (4,)]
    assert [name for name, *_ in written_plans if "Join" in name] == []
    assert append(4, 5) + append(0, 2) + append() == [(5,), (0,)]


def test_batch_watch_list_contains_only_batch_tickers_on_full_catalog_scan(
    make_store, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_BROADCAST_KEYS", 0)
    store = make_store(
        markets=[market(1, "M"), market(2, "SILENT")],
        **make_landing_tables(delta("0.5", "1"), delta("0.6", "1")),
    )
    decoded = decode_frames(store.read("feed_frames"))
    assert rows(
        collector._build_batch_watch_list(store, decoded, decoded.limit(0)),
        "ticker",
        "market_id",
    ) == [("M", 1)]


def test_sweep_line_interval_intersection_matches_brute_force(spark):
    rng = random.Random(1)

    def make_intervals():
        bounds = {
            key: sorted(rng.choices(range(30), k=rng.randrange(14)))
            for key in range(60)
        }
        return [
            (key, *span, rng.random())
            for key in bounds
            for span in pairwise(bounds[key])
            if rng.random() < 0.7
        ]

    left, right = make_intervals(), make_intervals()
    pairs = [
        (k, max(a, c), min(b, d), x, y)
        for k, a, b, x in left
        for key, c, d, y in right
        if k == key
    ]
    dfs = (
        spark.createDataFrame(side, ["key", "first", "end", name])
        for side, name in ((left, "x"), (right, "y"))
    )
    assert_same_rows(
        episodes.intersect_intervals(*dfs, "key"),
        [pair for pair in pairs if pair[1] < pair[2]],
    )


def test_many_open_intervals_and_pauses_per_market_do_not_cause_row_explosion(
    make_table,
):
    intervals = [
        {"from_ts": at(3600 * n), "to_ts": at(3600 * n + 3000)} for n in range(1000)
    ]
    failures_df = episodes.find_market_failures(
        make_table(
            "market_phases",
            [market(close_time=at(10**7)) | interval for interval in intervals],
        ),
        make_table(
            "book_pauses", [{"market_id": 1} | interval for interval in intervals]
        ),
        make_table("markets", [market()]),
        stale_after_seconds=1800,
    )
    assert failures_df.filter("first < end").count() == 3000
    assert (
        max(
            metrics.get("numOutputRows", 0)
            for *_, metrics in executed_plan_nodes(failures_df)
        )
        == 3000
    )
