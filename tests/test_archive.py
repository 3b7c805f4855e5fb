"""Tests for weekly partitioning, archiving and the views over live and archived data."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oddslake.jobs import archive
from oddslake.jobs.archive import (
    archive_weeks,
    prune_archived_rows,
    read_with_archive_flag,
    write_weeks,
)
from oddslake.jobs.compaction import compact, lay_out
from oddslake.jobs.views import register_views
from oddslake.plans.lookups import latest_book
from oddslake.plans.storage import (
    adhoc_sql_views,
    partition_upkeep,
    retention_tiers,
    weekly_archive,
)
from oddslake.plans.trades import trade_candles, weekly_distinct_estimates
from oddslake.sources.store import Store
from oddslake.sources.tables import FACT_TABLES
from tests.support.made_up import NOW, corrupt_files
from tests.support.results import assert_same_rows, run_duckdb, rows

ONLY_TRADES = {"names": ("trades",)}


def stored_trade(row_id, day):
    return {
        "id": row_id,
        "trade_id": str(row_id),
        "market_id": 1,
        "event_ts": datetime.fromisoformat(day).replace(tzinfo=UTC),
    }


@pytest.fixture
def store(make_store):
    """Build a store with three weeks of trades. The first two are due for archiving; the second spans the cutoff."""
    days = ["2022-01-02T23:59:59.999999", "2022-12-19", "2022-12-25", "2022-12-26"]
    return make_store(
        trades=[stored_trade(*id_and_day) for id_and_day in enumerate(days)]
    )


def archive_status(store):
    return sorted(rows(read_with_archive_flag(store, "trades"), "id", "is_archived"))


def test_rewriting_week_adds_no_duplicates_and_preserves_existing_files(store):
    weekly_store = store.branch(adopt=[])
    write_weeks(weekly_store, "trades", store.read("trades").filter("id <> 2"))
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(weekly_store.root).rglob("*.parquet")
    }
    assert rows(
        write_weeks(
            weekly_store,
            "trades",
            store.read("trades").filter("week_start = '2022-12-19'"),
        ),
        "id",
    ) == [(2,)]
    assert_same_rows(weekly_store.read("trades"), store.read("trades"))
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_archive_writes_full_weeks_as_zstd_and_is_idempotent(store):
    manifest = rows(archive_weeks(store, NOW, **ONLY_TRADES))
    prune_archived_rows(store, **ONLY_TRADES)
    assert sorted((week[0], week[4]) for week in manifest) == [
        ("trades_2021_w52", 1),
        ("trades_2022_w51", 2),
    ]
    files = [file for *_, path in manifest for file in Path(path).glob("*.parquet")]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    assert rows(store.read_live("trades"), "id") == [(3,)]
    assert_same_rows(archive_weeks(store, NOW, **ONLY_TRADES), manifest)
    assert archive_status(store) == [(0, True), (1, True), (2, True), (3, False)]


def test_week_with_incomplete_export_stays_live_until_rerun(store, monkeypatch):
    with monkeypatch.context() as patch:
        original_by_week = archive.by_week
        patch.setattr(
            archive,
            "by_week",
            lambda df, name: original_by_week(df.filter("id <> 2"), name),
        )
        assert rows(archive_weeks(store, NOW, **ONLY_TRADES), "partition_name") == [
            ("trades_2021_w52",)
        ]
    prune_archived_rows(store, **ONLY_TRADES)
    assert archive_status(store) == [(0, True), (1, False), (2, False), (3, False)]
    archive_weeks(store, NOW, **ONLY_TRADES)
    assert archive_status(store) == [(0, True), (1, True), (2, True), (3, False)]


def test_failure_before_manifest_write_creates_no_duplicates(store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "revise", lambda *_: 1 / 0)
        archive_weeks(store, NOW, **ONLY_TRADES)
    assert archive_status(store) == [(row_id, False) for row_id in range(4)]
    archive_weeks(store, NOW, **ONLY_TRADES)
    assert archive_status(store) == [(0, True), (1, True), (2, True), (3, False)]


def test_late_arriving_rows_stay_live_until_next_archive_run(
    store, make_table, tmp_path
):
    archive_weeks(store, NOW, **ONLY_TRADES)
    prune_archived_rows(store, **ONLY_TRADES)
    store.append(
        "trades",
        make_table(
            "trades", [stored_trade(9, "2022-12-20"), stored_trade(1, "2022-12-19")]
        ),
    )
    compact(store, None)
    assert archive_status(store) == [
        (0, True),
        (1, True),
        (2, True),
        (3, False),
        (9, False),
    ]
    archive_weeks(store, NOW, location=str(tmp_path), **ONLY_TRADES)
    assert archive_status(store) == [
        (0, True),
        (1, True),
        (2, True),
        (3, False),
        (9, True),
    ]


def test_weekly_sketches_persist_after_archiving(spark, store):
    before = rows(weekly_distinct_estimates(spark, store.root))
    archive_weeks(store, NOW, **ONLY_TRADES)
    prune_archived_rows(store, **ONLY_TRADES)
    corrupt_files(store.root, "archive/**/*.parquet")
    assert_same_rows(weekly_distinct_estimates(spark, store.root), before)
    assert rows(
        archive.update_weekly_sketches(store).orderBy("week_start"), "trade_rows"
    ) == [(1,), (2,), (1,)]


def test_archived_week_with_missing_sketch_or_late_rows_is_fully_recomputed(
    store, make_table
):
    archive_weeks(store, NOW, **ONLY_TRADES)
    branch = store.branch(["trades"])
    branch.append("trades", make_table("trades", [stored_trade(9, "2022-12-20")]))
    assert rows(
        archive.update_weekly_sketches(branch).orderBy("week_start"), "trade_rows"
    ) == [(1,), (3,), (1,)]


def test_views_split_live_and_archived_rows_by_manifest(spark, store):
    archive_weeks(store, NOW, **ONLY_TRADES)
    assert {"t_markets", "t_archive_manifest"} <= set(
        register_views(store, prefix="t_")
    )
    assert [
        spark.table(view).count()
        for view in ("t_trades", "t_trades_live", "t_trades_archive")
    ] == [4, 1, 3]


def test_archiving_preserves_all_rows_and_query_results(spark, data_dir):
    source_store = Store(spark, data_dir)
    store = source_store.branch()
    archive_weeks(store, NOW)
    prune_archived_rows(store)
    for name in FACT_TABLES:
        assert_same_rows(
            store.read_archived(name).unionByName(store.read_live(name)),
            source_store.read(name),
        )
    for query in (retention_tiers, partition_upkeep, trade_candles, latest_book):
        assert_same_rows(query(spark, store.root), query(spark, data_dir))
    assert rows(store.append("trades", source_store.read("trades"))) == []


def test_archiving_partitioned_table_does_not_rewrite_live_weeks(store):
    lay_out(store, "trades")
    files = set(Path(store.root).glob("trades/**/*.parquet"))
    archive_weeks(store, NOW, **ONLY_TRADES)
    prune_archived_rows(store, **ONLY_TRADES)
    assert set(Path(store.root).glob("trades/**/*.parquet")) == files
    for file in files:
        if "week_start=2022-12-26" not in str(file):
            file.write_text("made-up damage, which would fail any read")
    assert (
        archive_status(store)
        == archive_status(store.branch())
        == [(0, True), (1, True), (2, True), (3, False)]
    )
    assert archive_status(store.branch(adopt=["markets"])) == []


def test_compacted_loads_and_branches_distinguish_archived_from_late_rows(
    store, make_table
):
    for row_id in (4, 5):
        store.append(
            "trades", make_table("trades", [stored_trade(row_id, "2022-12-20")])
        )
    compact(store, None)
    archive_weeks(store, NOW, **ONLY_TRADES)
    store.append("trades", make_table("trades", [stored_trade(6, "2022-12-20")]))
    branch = store.branch()
    branch.append("trades", make_table("trades", [stored_trade(7, "2022-12-20")]))
    assert archive_status(branch) == [
        (row_id, row_id not in (3, 6, 7)) for row_id in range(8)
    ]
    archive_weeks(branch, NOW, **ONLY_TRADES)
    assert archive_status(branch) == [(row_id, row_id != 3) for row_id in range(8)]


FACTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, market_id, date_trunc('week', event_ts)::DATE AS week FROM {name}"
    for name in FACT_TABLES
)


def test_manifest_lists_every_week_due_for_archiving(spark, data_dir):
    manifest = rows(weekly_archive(spark, data_dir))
    expected_sql = f"""SELECT name || strftime(week, '_%G_w%V'), name, week, count(*), count(*), TIMESTAMPTZ '{NOW}'
        FROM ({FACTS_SQL}) WHERE week <= '2022-12-24' GROUP BY name, week"""
    assert_same_rows(
        [week[:-1] for week in manifest], run_duckdb(data_dir, expected_sql).fetchall()
    )
    assert all(
        pq.read_table(path).num_rows == archived_rows
        for *_, archived_rows, _, path in manifest
    )


def test_sql_views_include_archived_and_live_rows(spark, data_dir):
    overview_df = adhoc_sql_views(spark, data_dir).select(
        "series_ticker", "markets", "trades", "archived_rows"
    )
    expected_sql = f"""SELECT series_ticker, count(DISTINCT id), count(*) FILTER (name = 'trades'),
        count(*) FILTER (week <= '2022-12-24') FROM markets LEFT JOIN ({FACTS_SQL}) ON market_id = id GROUP BY ALL"""
    assert_same_rows(overview_df, run_duckdb(data_dir, expected_sql).fetchall())
