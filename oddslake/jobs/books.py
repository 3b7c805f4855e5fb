"""Jobs that maintain the order book history."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oddslake.jobs.archive import read_with_archive_flag
from oddslake.jobs.intake import admit_watched_records, quarantine_records
from oddslake.operators import books, stored_books
from oddslake.operators.keyed import KeyFilter, union_by_name
from oddslake.session import in_background
from oddslake.sources.frames import BOOK_TYPES, decode_frames
from oddslake.sources.loads import TableLayout
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.records import filter_by_type
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store

# Per store, the layout of the `markets` table when this process last compared each book state table against it.
_last_compared_layouts: WeakKeyDictionary[Store, dict[str, TableLayout]] = (
    WeakKeyDictionary()
)


def load_books(
    store: Store,
    frames: DataFrame,
    pages: DataFrame | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Load feed frames, and polled books if `pages` is given, into the book history. Return the new snapshots."""
    decoded_df = decode_frames(frames, BOOK_TYPES)
    if pages is not None:
        decoded_df = union_by_name(
            [
                decoded_df,
                decode_items(filter_by_caller(pages, "book_poll"), ["polled_book"]),
            ]
        )
    with (
        in_background(store.spark, lambda: bootstrap_current_books(store)) as (
            bootstrap_future,
        ),
        admit_watched_records(store, decoded_df) as records,
    ):
        bootstrap_future.result()
        return record_books(store, records, batch_no)


def record_books(
    store: Store, records: DataFrame, batch_no: int | None = None
) -> DataFrame:
    """Apply validated records to each market's last known order book and append the changed snapshots.

    Book state is stored in `current_books`, and `dormant_books` tracks markets that have history but no state. The
    history is read on the first run, and afterwards only when a dormant market receives new messages.
    """
    bootstrap_current_books(store)
    incoming_df = filter_by_type(records, *BOOK_TYPES, "polled_book")
    market_filter = KeyFilter(incoming_df, "market_id")
    if store.exists("dormant_books"):
        _restore_dormant_books(store, incoming_df, market_filter)
    with advancing_books(
        store, "current_books", incoming_df, market_filter, batch_no, "dormant_books"
    ) as (messages_df, initial_state_df):
        return store.append(
            "orderbook_snapshots",
            books.book_history(messages_df, initial_state_df),
            times_of=messages_df,
        )


def bootstrap_current_books(store: Store) -> None:
    """On the first run, initialize `current_books` with each watched market's latest snapshot and mark the rest dormant.

    This does not depend on the batch input, so it can run while the input is being decoded.
    """
    if store.exists("current_books"):
        return
    initial_state_df = history_df = store.read("orderbook_snapshots")
    if store.exists("orderbook_snapshots"):
        watched_df = store.read("markets").selectExpr("id AS market_id")
        store.append(
            "dormant_books",
            history_df.select("market_id")
            .distinct()
            .join(watched_df, "market_id", "left_anti"),
        )
        initial_state_df = books.get_latest_stored_books(history_df, watched_df)
    store.replace("current_books", initial_state_df)


def _restore_dormant_books(
    store: Store, incoming_df: DataFrame, speaking: KeyFilter
) -> None:
    """Restore state for dormant markets with new messages. It is saved first so a retry starts from the same state."""
    dormant_df, current_df = (
        store.read(name, speaking).select("market_id")
        for name in ("dormant_books", "current_books")
    )
    if dormant_df.isEmpty():
        return
    reactivated_df = dormant_df.join(current_df, "market_id", "left_anti").intersect(
        incoming_df.select("market_id")
    )
    if not reactivated_df.isEmpty():
        history_df = store.read(
            "orderbook_snapshots", KeyFilter(reactivated_df, "market_id")
        )
        store.revise(
            "current_books", books.get_latest_stored_books(history_df, reactivated_df)
        )


@contextmanager
def advancing_books(
    store: Store,
    name: str,
    records: DataFrame,
    speaking: KeyFilter,
    batch_no: int | None,
    note_in: str | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the unprocessed book messages in `records` and the initial book state for all markets in `records`.

    If the block succeeds, the updated books are upserted into the state table `name` so the messages are not
    reapplied. State for markets that are no longer watched is evicted, after appending their ids to the table
    `note_in`, if given. The eviction check runs on the process's first batch, and afterwards only when rows may have
    been deleted from the `markets` table. No other books are shuffled or rewritten.
    """
    incoming_df = filter_by_type(records, *BOOK_TYPES, "polled_book")
    state_df = store.read(name, speaking)
    initial_state_df = state_df.join(
        records.select("market_id").distinct(), "market_id", "left_semi"
    )
    messages_df = books.normalize_book_messages(
        _filter_stale_records(store, incoming_df, state_df, batch_no)
    )
    last_layouts = _last_compared_layouts.setdefault(store, {})
    layout = store.layout("markets")
    with in_background(
        store.spark,
        lambda: stage(books.update_book_state(messages_df, initial_state_df)),
        lambda: _find_unwatched_markets(
            store, name, initial_state_df, last_layouts.get(name)
        ),
    ) as futures:
        yield messages_df, initial_state_df
    final_state_df, unwatched_df = (future.result() for future in futures)
    if note_in and unwatched_df is not None:
        store.append(note_in, unwatched_df)
    store.revise(
        name,
        final_state_df.withColumn("batch_no", lit(batch_no)),
        replacing=unwatched_df,
    )
    last_layouts[name] = layout


def _find_unwatched_markets(
    store: Store,
    name: str,
    initial_state_df: DataFrame,
    last_layout: TableLayout | None,
) -> DataFrame | None:
    """Return the markets that have book state but are no longer on the watch list, or None if there are none."""
    if last_layout and not store.may_have_lost_rows("markets", last_layout):
        return None
    # Markets in this batch count as watched, even if their merge into the `markets` table is still in progress.
    watched_df = (
        store.read("markets")
        .selectExpr("id AS market_id")
        .union(initial_state_df.select("market_id"))
    )
    unwatched_df = (
        store.read(name).select("market_id").join(watched_df, "market_id", "left_anti")
    )
    return None if unwatched_df.isEmpty() else unwatched_df


def _filter_stale_records(
    store: Store, incoming_df: DataFrame, state_df: DataFrame, batch_no: int | None
) -> DataFrame:
    """Return the records newer than their market's book state. Quarantine the rest unless they were already loaded.

    Batch jobs detect already loaded records from the high-water mark of the record's source (feed or poll). Streaming
    jobs pass `batch_no`, because a micro-batch contains already loaded records only when that batch is replayed.
    """
    if not books.may_overlap(incoming_df, state_df):
        return incoming_df
    flagged_df = stage(books.flag_processed_messages(incoming_df, state_df))
    is_new_batch = (
        batch_no is not None and state_df.filter(f"batch_no = {batch_no}").isEmpty()
    )
    late_df = flagged_df.filter("passed" if is_new_batch else "passed AND NOT loaded")
    quarantine_records(
        store,
        late_df.drop("passed", "loaded"),
        "order",
        "the book has moved past this message",
    )
    return flagged_df.filter("NOT passed")


def compact_books(store: Store) -> DataFrame:
    """Remove consecutive duplicates from the live snapshots. Return the retained snapshots with duplicate counts."""
    snapshots_df = read_with_archive_flag(store, "orderbook_snapshots")
    store.replace(
        "orderbook_snapshots",
        stored_books.drop_unchanged_books(snapshots_df).filter("NOT is_archived"),
    )
    return stored_books.count_consecutive_duplicates(
        store.read("orderbook_snapshots"), snapshots_df
    )
