"""Tests for order book reconstruction."""

from __future__ import annotations

import random
from decimal import Decimal

import pyarrow as pa
import pytest

from oddslake.jobs.books import compact_books, load_books
from oddslake.operators import replay
from oddslake.plans.books import format_book_history
from tests.support.made_up import (
    NOW,
    at,
    delta,
    market,
    millis,
    snapshot,
    make_landing_tables,
)
from tests.support.results import assert_same_rows, rows
from tests.support.row_by_row import ReferenceQueries

# Each case is one market: (input frames, expected YES ladder after each stored frame).
CASES = {
    "a delta adds a level and zero removes it": (
        [delta("0.6500", "100.00"), delta("0.65", "0")],
        [[("0.65", 100)], []],
    ),
    "a delta sets the quantity and never adds to it": (
        [delta("0.5", "100"), delta("0.5", "40"), delta("0.5", "-5")],
        [[("0.5", 100)], [("0.5", 40)], [("0.5", -5)]],
    ),
    "levels are sorted by numeric price": (
        [snapshot([["0.50", "1"], ["10", "2"], ["9", "3"]])],
        [[(10, 2), (9, 3), ("0.5", 1)]],
    ),
    "a snapshot keeps zeros and the last of a repeated price": (
        [snapshot([["0.50", "1"], ["0.5", "0"]]), snapshot()],
        [[("0.5", 0)], []],
    ),
    "numbers compare by value": (
        [delta("0.5", "100"), delta("0.5000", "100.00"), snapshot([["0.50", "100.0"]])],
        [[("0.5", 100)]],
    ),
    "a book that returns is stored again": (
        [delta("0.5", "1"), delta("0.5", "1"), delta("0.5", "2"), delta("0.5", "1")],
        [[("0.5", 1)], [("0.5", 2)], [("0.5", 1)]],
    ),
    "the exchange's time reorders nothing": (
        [
            delta("0.5", qty, ts_ms=millis(seconds))
            for qty, seconds in (("1", 10), ("2", 5), ("1", 6))
        ],
        [[("0.5", 1)], [("0.5", 2)], [("0.5", 1)]],
    ),
    "the first frame is stored even if the book stays empty": (
        [delta("0.5", "0"), delta("0.6", "0")],
        [[]],
    ),
    "any other side means NO": ([delta("0.5", "1", side="YES")], [[]]),
    "one bad level refuses the whole snapshot": (
        [delta("0.5", "1"), snapshot([["0.6", "1"], ["abc", "1"]])],
        [[("0.5", 1)]],
    ),
}


def build_book_history(make_store, *frames, **tables):
    store = make_store(
        **{"markets": [market()]} | make_landing_tables(*frames) | tables
    )
    return load_books(store, store.read("feed_frames")).orderBy("arrival_no")


def test_replay_produces_expected_ladders(make_store):
    frames = [
        f | {"raw": f["raw"].replace('"M"', f'"{name}"')}
        for name, (inputs, _) in CASES.items()
        for f in inputs
    ]
    actual = rows(
        build_book_history(
            make_store, *frames, markets=[market(*case) for case in enumerate(CASES)]
        ),
        "market_id",
        "yes_bids",
    )
    for case_id, (name, (_, ladders)) in enumerate(CASES.items()):
        expected = [
            tuple((Decimal(price), qty) for price, qty in ladder) for ladder in ladders
        ]
        assert [
            ladder for market_id, ladder in actual if market_id == case_id
        ] == expected, name


def test_checksums_match_known_digests(make_store):
    frames = [
        snapshot(),
        snapshot([["0.65", "100"]], [["0.35", "75"]]),
        delta("0.60", "50"),
    ]
    assert rows(build_book_history(make_store, *frames), "checksum") == [
        ("507743d2f673b31af26ef5aff0c5a6427ec051d684c8a0f9aa8a3d05243e9bf4",),
        ("9b1d0a3ee095dd642378a08d5356f330887564ec7fbccdb3a2f2021768dd98ad",),
        ("9620aa8d3d127098d7eb8ee053fc34978409b895b2baa917adc8353095b7749e",),
    ]


def test_missing_event_time_defaults_to_receive_time_and_ids_follow_arrival_order(
    make_store,
):
    books_df = build_book_history(
        make_store,
        delta("0.5", "1", ts_ms=millis(-60)),
        delta("0.5", "2", ts_ms=0),
        delta("0.5", "3"),
    )
    assert rows(books_df, "event_ts") == [(at(-60),), (at(2),), (at(3),)]
    assert rows(books_df, "id") == sorted(set(rows(books_df, "id")))


def test_replay_resumes_from_last_stored_book_regardless_of_event_time(make_store):
    def make_book_row(row_id, qty, event_ts, ingest_ts):
        ladders = {
            "yes_bids": [{"price": Decimal("0.5"), "qty": Decimal(qty)}],
            "no_bids": [],
        }
        return {
            "id": row_id,
            "market_id": 1,
            "event_ts": event_ts,
            "ingest_ts": ingest_ts,
            "checksum": "wrong",
        } | ladders

    books = [make_book_row(1, 7, at(-50), at(-1)), make_book_row(2, 9, NOW, at(-2))]
    added_df = build_book_history(
        make_store, delta("0.5", "7"), delta("0.4", "1"), orderbook_snapshots=books
    )
    assert rows(added_df, "arrival_no", "yes_bids") == [
        (2, ((Decimal("0.5"), 7), (Decimal("0.4"), 1)))
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_overlapping_loads_of_skewed_delta_only_feed_match_reference(make_store):
    choice = random.Random(1).choice
    frames = [
        delta(
            f"0.{choice(range(10, 60))}",
            choice("0123"),
            choice(["yes", "no"]),
            choice("MMMMMMMMMN"),
        )
        for _ in range(900)
    ]
    store = make_store(
        markets=[market(), market(2, "N")], **make_landing_tables(*frames)
    )
    for arrival_filter in ("arrival_no <= 300", "arrival_no > 200"):
        load_books(store, store.read("feed_frames").filter(arrival_filter))
    assert rows(load_books(store, store.read("feed_frames"))) == []
    assert_same_rows(
        format_book_history(store.read("orderbook_snapshots"), store),
        ReferenceQueries(store.root).book_history(),
    )


def test_replay_limits_output_batch_size_for_deep_books(monkeypatch):
    monkeypatch.setattr(replay, "_LEVELS_PER_OUTPUT_BATCH", 1000)
    ladder_type = pa.list_(
        pa.struct([("price", pa.decimal128(10, 4)), ("qty", pa.decimal128(16, 2))])
    )
    deltas = pa.record_batch(
        {
            "market_id": [1] * 200,
            "kind": [replay.DELTA] * 200,
            "yes_bids": pa.array(
                [
                    [{"price": Decimal(price), "qty": Decimal(1)}]
                    for price in range(200)
                ],
                ladder_type,
            ),
            "no_bids": pa.array([[]] * 200, ladder_type),
            "wanted": [False] * 200,
            "book_arrival_no": range(200),
        }
    )
    batches = list(
        replay.replay_batches(
            [deltas.slice(0, 150), deltas.slice(150)], ["market_id"], changes=True
        )
    )
    assert [len(book) for batch in batches for book in batch["yes_bids"]] == list(
        range(1, 201)
    )
    assert max(len(batch["yes_bids"].flatten()) for batch in batches) <= 1000 + 200


def test_compaction_preserves_all_columns_and_is_idempotent(make_store):
    zero_level = [{"price": Decimal("0.5"), "qty": Decimal(0)}]
    books = [
        {
            "id": n,
            "market_id": 1,
            "event_ts": NOW,
            "ingest_ts": at(n),
            "yes_bids": yes_bids,
            "no_bids": [],
            "checksum": str(n),
        }
        for n, yes_bids in enumerate([[], [], zero_level, []])
    ]
    store = make_store(orderbook_snapshots=books)
    expected = rows(store.read("orderbook_snapshots").filter("id <> 1"))
    assert sorted(rows(compact_books(store), "id", "repeats")) == [
        (0, 1),
        (2, 0),
        (3, 0),
    ]
    assert sorted(rows(compact_books(store), "id", "repeats")) == [
        (0, 0),
        (2, 0),
        (3, 0),
    ]
    assert_same_rows(store.read("orderbook_snapshots"), expected)
