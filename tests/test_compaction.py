"""Tests that compaction merges only eligible partitions and does not change read results."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oddslake.jobs import compaction
from oddslake.jobs.compaction import FileSize, compact, lay_out, list_superseded_folders
from oddslake.plans.storage import store_compaction
from oddslake.sources.loads import LoadFolders
from oddslake.sources.store import Store
from oddslake.sources.tables import FACT_TABLES
from tests.support.made_up import at, corrupt_files
from tests.support.results import assert_same_rows, run_duckdb, rows

CURRENT_WEEK = date(2025, 12, 22)
WEEK_SECONDS = 7 * 24 * 3600


def stored_trade(row_id, weeks_ago):
    return {
        "id": row_id,
        "trade_id": "the same",
        "market_id": 1,
        "event_ts": at(-weeks_ago * WEEK_SECONDS),
    }


@pytest.fixture
def store(make_store, make_table):
    """Seed a store with one trade and add three loads. All weeks except the oldest span multiple loads."""
    store = make_store(trades=[stored_trade(0, 1)])
    for load_id, week_offsets in enumerate([(0, 1, 2, 3), (0, 1, 1), (1, 2)], 1):
        store.add(
            "trades",
            make_table(
                "trades",
                [stored_trade(load_id, weeks_ago) for weeks_ago in week_offsets],
            ),
        )
    return store


def incremental_read_results(store):
    reopened = Store(store.spark, store.root)
    return [
        sorted(rows(reopened.read_since("trades", load_id), "id", "event_ts"))
        for load_id in (None, 0, 1, 2, 3)
    ]


def compaction_actions(report_df):
    return rows(
        report_df.orderBy("week_start"), "action", "files_before", "files_after"
    )


def files(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.root).glob("trades/**/*.parquet")
    }


def test_compacting_closed_weeks_is_idempotent_and_preserves_read_results(store):
    expected_reads = incremental_read_results(store)
    files_before = files(store)
    expected_actions = [
        ("kept", 1, 1),
        ("compacted", 2, 1),
        ("compacted", 3, 1),
        ("open", 2, 2),
    ]
    assert compaction_actions(compact(store, CURRENT_WEEK)) == expected_actions
    files_after = files(store)
    assert (
        files_before.items() < files_after.items()
        and len(files_after) == len(files_before) + 2
    )
    assert compaction_actions(compact(store, CURRENT_WEEK)) == 3 * [("kept", 1, 1)] + [
        ("open", 2, 2)
    ]
    assert files(store) == files_after
    lay_out(store, "trades")
    assert incremental_read_results(store) == expected_reads


def test_deleting_superseded_folders_preserves_data_and_load_id_sequence(
    store, make_table
):
    compact(store, CURRENT_WEEK)
    store.add("trades", make_table("trades", [stored_trade(4, 1)]))
    compact(store, None)
    expected_reads = incremental_read_results(store)
    for (path,) in rows(list_superseded_folders(store), "path"):
        shutil.rmtree(path)
    assert len(files(store)) == 4 and incremental_read_results(store) == expected_reads
    corrupt_files(store.root, "trades/**/*.parquet")
    store.add("trades", make_table("trades", [stored_trade(5, 1)]))
    assert rows(store.read_since("trades", 4), "id") == [(5,)]


def test_rerun_recovers_from_failed_commit_or_incomplete_write_without_data_loss(
    store, monkeypatch
):
    expected_reads = incremental_read_results(store)
    original_into_files = compaction._into_files
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadFolders, "complete", lambda *_: 1 / 0)
        compact(store, CURRENT_WEEK)
    assert incremental_read_results(store) == expected_reads
    with monkeypatch.context() as patch:
        patch.setattr(
            compaction,
            "_into_files",
            lambda *args: original_into_files(*args).filter("id <> 2"),
        )
        assert compaction_actions(compact(store, CURRENT_WEEK))[1:3] == [
            ("compacted", 2, 1),
            ("kept", 3, 3),
        ]
    assert incremental_read_results(store) == expected_reads
    assert compaction_actions(compact(store, CURRENT_WEEK))[1:3] == [
        ("kept", 1, 1),
        ("compacted", 3, 1),
    ]
    assert incremental_read_results(store) == expected_reads


@pytest.mark.parametrize(("write", "rows_after"), [("add", 11), ("replace", 1)])
def test_compaction_preserves_concurrent_writes(
    spark, store, make_table, monkeypatch, write, rows_after
):
    original_into_files = compaction._into_files

    def inject_concurrent_write(*args):
        getattr(Store(spark, store.root), write)(
            "trades", make_table("trades", [stored_trade(4, 1)])
        )
        return original_into_files(*args)

    monkeypatch.setattr(compaction, "_into_files", inject_concurrent_write)
    compact(store, CURRENT_WEEK)
    assert store.read("trades").count() == rows_after and rows(
        store.read_since("trades", 3), "id"
    ) == [(4,)]


def test_large_partition_is_split_evenly_despite_market_skew(spark, make_store):
    store = make_store()
    columns = (
        "id",
        "IF(id % 10 = 0, id, 1) AS market_id",
        "timestamp_seconds(1e9) AS event_ts",
        "uuid() AS trade_id",
    )
    for load in range(6):
        store.add(
            "trades", spark.range(2000 * load, 2000 * load + 2000).selectExpr(*columns)
        )
    size_config = FileSize(
        target_bytes=1 + sum(path.stat().st_size for path in files(store)) // 3,
        min_rows=10,
    )
    assert compaction_actions(compact(store, CURRENT_WEEK, size_config)) == [
        ("compacted", 6, 3)
    ]
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(store.root).glob("trades/compacted=*/*/*.parquet")
    ]
    assert sum(row_counts) == 12_000 and min(row_counts) > 3000


def test_compaction_merges_revisions_without_restoring_deleted_rows(
    make_store, make_table
):
    store = make_store()
    for end_times in (
        {"A": None, "B": at(0), "C": at(-WEEK_SECONDS)},
        {"A": at(5), "B": at(0), "D": None},
    ):
        pauses_df = make_table(
            "feed_pauses",
            [{"ticker": ticker, "to_ts": end} for ticker, end in end_times.items()],
        )
        store.revise("feed_pauses", pauses_df, replacing=store.read("feed_pauses"))
    report_df = compact(
        store, CURRENT_WEEK, names=["feed_pauses", "markets", "silences"]
    )
    assert [
        (action, files_after)
        for action, _, files_after in compaction_actions(report_df)
    ] == [("compacted", n) for n in (1, 0, 1)]
    assert_same_rows(store.read("feed_pauses").drop("week_start"), pauses_df)
    assert (
        store.read_folders("feed_pauses", store.layout("feed_pauses").folders).count()
        == 3
    )


def test_compaction_report_attributes_rows_to_original_loads(spark, data_dir):
    facts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS name, date_trunc('week', event_ts)::DATE AS week, isodow(ingest_ts) AS day FROM {name}"
        for name in FACT_TABLES
    )
    expected_sql = f"""SELECT name, week,
            CASE WHEN week >= '{CURRENT_WEEK}' THEN 'open' WHEN min(day) < max(day) THEN 'compacted' ELSE 'kept' END,
            count(*), count(DISTINCT day), count(*) FILTER (day > 3)
        FROM ({facts_sql}) GROUP BY name, week"""
    weeks = rows(store_compaction(spark, data_dir))
    assert_same_rows(
        [week[:6] for week in weeks], run_duckdb(data_dir, expected_sql).fetchall()
    )
    for _, _, action, _, load_count, _, files_before, files_after in weeks:
        assert files_before >= load_count and files_after == (
            1 if action == "compacted" else files_before
        )
