"""Test the Parquet store and the scratch directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from oddslake.jobs.compaction import compact
from oddslake.operators import keyed
from oddslake.sources.scratch import scratch_path, short_lived, stage
from oddslake.sources.store import Store
from tests.support.made_up import at, corrupt_files, market
from tests.support.results import assert_same_rows, rows, count_shuffled_rows

WEEK_SECONDS = 7 * 24 * 3600


def requests(make_table, *request_nos):
    return make_table(
        "counted_requests",
        [{"request_no": n, "ts": at(n * WEEK_SECONDS)} for n in request_nos],
    )


def test_append_inserts_only_new_keys_into_week_partitions(make_store, make_table):
    store = make_store()
    store.append("counted_requests", requests(make_table, 0, 1))
    assert rows(
        store.append("counted_requests", requests(make_table, 1, 2)), "request_no"
    ) == [(2,)]
    assert rows(store.append("counted_requests", requests(make_table, 0, 2))) == []
    expected = [(0, date(2025, 12, 22)), (1, date(2025, 12, 29)), (2, date(2026, 1, 5))]
    assert (
        sorted(rows(store.read("counted_requests"), "request_no", "week_start"))
        == expected
    )


def test_append_does_not_read_unrelated_partitions(make_store, make_table):
    store = make_store()
    store.append("counted_requests", requests(make_table, 0, 1, 2))
    corrupt_files(store.root, "counted_requests/*/week_start=2025-12-29/*.parquet")
    assert rows(
        store.append("counted_requests", requests(make_table, 0, 2, 3)), "request_no"
    ) == [(3,)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, make_store, make_table, write):
    store = make_store(markets=[market()])
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(8).selectExpr(
            "IF(id = 7, raise_error('made-up failure'), string(id)) AS ticker"
        )
        getattr(store, write)("markets", failing_df)
    assert rows(store.read("markets"), "ticker") == [("M",)]
    store.replace(
        "markets",
        store.read("markets").unionByName(make_table("markets", [market(2, "N")])),
    )
    assert sorted(rows(store.read("markets"), "ticker")) == [("M",), ("N",)]


def test_read_ignores_load_without_success_marker(make_store, make_table):
    store = make_store()
    store.append("counted_requests", requests(make_table, 0))
    writer = store.conform(
        "counted_requests", requests(make_table, 1)
    ).write.partitionBy("week_start")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{store.root}/counted_requests/load=2")
    assert rows(store.read("counted_requests"), "request_no") == [(0,)]
    store.append("counted_requests", requests(make_table, 1))
    assert sorted(rows(store.read("counted_requests"), "request_no")) == [(0,), (1,)]


def test_read_returns_latest_revision_before_and_after_compaction(
    make_store, make_table
):
    store = make_store()
    for states in ({"A": "active", "B": "active"}, {"A": None}):
        store.revise(
            "market_states",
            make_table(
                "market_states", [{"ticker": t, "status": s} for t, s in states.items()]
            ),
        )
    assert sorted(rows(store.read("market_states"), "ticker", "status")) == [
        ("A", None),
        ("B", "active"),
    ]
    compact(store, None, names=["market_states"])
    store.revise(
        "market_states",
        make_table("market_states", [{"ticker": "B", "status": "closed"}]),
    )
    assert sorted(rows(store.read("market_states"), "ticker", "status")) == [
        ("A", None),
        ("B", "closed"),
    ]
    with pytest.raises(ValueError):
        store.revise("trades", make_table("trades", []))


def test_revise_upserts_only_changed_rows_and_deletes_missing_keys(
    make_store, make_table
):
    store = make_store(
        markets=[market(1, "SAME"), market(2, "CHANGED"), market(3, "GONE")]
    )
    updates_df = make_table(
        "markets",
        [market(1, "SAME"), market(2, "CHANGED", status=None), market(4, "NEW")],
    )
    for expected in ([("CHANGED",), ("NEW",)], []):
        assert (
            sorted(
                rows(
                    store.revise(
                        "markets", updates_df, replacing=store.read("markets")
                    ),
                    "ticker",
                )
            )
            == expected
        )
    assert_same_rows(store.read("markets"), updates_df)
    assert [path.name for path in Path(store.root).glob("markets/*")] == ["load=1"]


def test_writes_are_append_only_and_compaction_merges_loads(spark, make_store):
    store = make_store(markets=[market(0, "GONE")])
    for market_id in range(1, 51):
        deleted_df = store.read("markets").filter("id = 0") if market_id == 5 else None
        updates_df = spark.range(market_id, market_id + 1, 1, 1).selectExpr(
            "id", "string(id % 20) AS ticker"
        )
        store.revise("markets", updates_df, replacing=deleted_df)
    assert spark.read.parquet(f"{store.root}/markets").count() == 51
    compact(store, None, names=["markets"])
    compacted_df = Store(spark, store.root).read("markets")
    assert sorted(rows(compacted_df, "id")) == [
        (market_id,) for market_id in range(31, 51)
    ]
    assert (
        len(
            [
                file
                for file in compacted_df.inputFiles()
                if not file.endswith("/markets.parquet")
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("listed", "broadcast", "most_shuffled"), [(9, 9, 6), (0, 9, 6), (0, 0, 2000)]
)
def test_key_filter_applies_before_shuffle_unless_key_limits_are_exceeded(
    spark, make_store, monkeypatch, listed, broadcast, most_shuffled
):
    monkeypatch.setattr(keyed, "_MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(keyed, "_MAX_BROADCAST_KEYS", broadcast)
    store = make_store(markets=[market(n, f"M{n}" if n else None) for n in range(1000)])
    store.revise(
        "markets",
        store.read("markets").selectExpr("id", "ticker", "'closed' AS status"),
    )
    keys_df = spark.createDataFrame(
        [("M7",), ("M7",), ("M8",), ("unknown",), (None,)], "ticker string"
    )
    result_df = store.read("markets", keyed.KeyFilter(keys_df, "ticker"))
    assert {(0, "closed"), (7, "closed"), (8, "closed")} <= set(
        rows(result_df, "id", "status")
    )
    assert count_shuffled_rows(result_df, "ticker") == most_shuffled


def test_read_raises_on_unexpected_directory_layout(make_store):
    store = make_store()
    Path(store.root, "trades/version=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="version=0"):
        store.read("trades")


def test_store_persists_base_reference_without_modifying_base(
    spark, make_store, make_table, tmp_path
):
    base = make_store(markets=[market()])
    Store.create(spark, tmp_path / "new", base.root).append(
        "markets", make_table("markets", [market(2, "N")])
    )
    reopened = Store(spark, tmp_path / "new")
    assert sorted(rows(reopened.read("markets"), "ticker")) == [("M",), ("N",)]
    assert rows(reopened.read_own("markets"), "ticker") == [("N",)]
    assert rows(base.read("markets"), "ticker") == [("M",)]
    assert rows(reopened.branch(adopt=["trades"]).read("markets")) == []


def test_store_raises_on_missing_root_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "missing")


def test_short_lived_context_deletes_only_its_staged_tables_on_exit(spark):
    outer_df = stage(spark.range(3))
    with short_lived(spark):
        staged_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_directory():
    class FakeSparkContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=FakeSparkContext(), conf={}), "table")
