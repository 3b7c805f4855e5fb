"""Executor-side order book replay over Arrow batches that Spark has already grouped and sorted.

Instead of applying messages one at a time, this computes the range of rows over which each price level is active
and reconstructs the books from those ranges with vectorized operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Message kinds: a seed restores a known book, a snapshot replaces the book, a delta sets one price level, and a
# probe reads the current book without modifying it.
SEED, SNAPSHOT, DELTA, PROBE = range(4)

SIDES = ("yes_bids", "no_bids")
_LEVELS_PER_OUTPUT_BATCH = 500_000


class _SideLevels:
    """The price levels on one side of the book, each active over the row range `start <= row < end`."""

    def __init__(
        self, ladders: pa.ListArray, is_delta: np.ndarray, next_reset: np.ndarray
    ) -> None:
        levels = ladders.flatten()
        sort_idx = np.argsort(-_to_unscaled_ints(levels.field("price")), kind="stable")
        price, qty = (
            _to_unscaled_ints(levels.field(name))[sort_idx] for name in ("price", "qty")
        )
        start = ladders.value_parent_indices().to_numpy()[sort_idx]
        end = next_reset[start]
        superseded_idx = np.flatnonzero(price[:-1] == price[1:])
        end[superseded_idx] = np.minimum(end[superseded_idx], start[superseded_idx + 1])
        is_active = (start < end) & ~(is_delta[start] & (qty == 0))
        self.levels = levels.take(sort_idx[is_active])
        self.price = price[is_active]
        self.qty = qty[is_active]
        self.start = start[is_active]
        self.end = end[is_active]

    def change_rows(self) -> np.ndarray:
        """Return the row indices at which a level is added, is removed or changes quantity."""
        is_unchanged = (
            (np.diff(self.price) == 0)
            & (np.diff(self.qty) == 0)
            & (self.end[:-1] == self.start[1:])
        )
        unchanged_idx = np.flatnonzero(is_unchanged)
        return np.concatenate(
            [
                np.delete(self.start, unchanged_idx + 1),
                np.delete(self.end, unchanged_idx),
            ]
        )

    def depth_at(self, rows: np.ndarray) -> np.ndarray:
        """Return the number of active levels after each of the given rows."""
        num_started, num_ended = (
            np.searchsorted(np.sort(bounds), rows, side="right")
            for bounds in (self.start, self.end)
        )
        return num_started - num_ended

    def ladders_at(self, rows: np.ndarray) -> pa.ListArray:
        """Return the ladder after each of the given rows, sorted by descending price."""
        first_ladder = np.searchsorted(rows, self.start)
        ladder_counts = np.searchsorted(rows, self.end) - first_ladder
        level_idx = np.repeat(np.arange(len(ladder_counts)), ladder_counts)
        ladder_idx = (
            np.arange(len(level_idx))
            + (first_ladder - (np.cumsum(ladder_counts) - ladder_counts))[level_idx]
        )
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(ladder_idx, minlength=len(rows)))]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.levels.take(level_idx[np.argsort(ladder_idx, kind="stable")])
        )


def _to_unscaled_ints(decimals: pa.Array) -> np.ndarray:
    return (
        decimals.view(pa.decimal128(decimals.type.precision, 0))
        .cast(pa.int64())
        .to_numpy()
    )


def _materialize_books(
    batch: pa.RecordBatch, sides: dict[str, _SideLevels], rows: np.ndarray
) -> pa.RecordBatch:
    columns = [
        (
            sides[field.name].ladders_at(rows).cast(field.type)
            if field.name in sides
            else batch[field.name].take(rows)
        )
        for field in batch.schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.get_field_index(name), batch.schema.field(name), values
    )


def replay_batches(
    batches: Iterable[pa.RecordBatch], group: list[str], changes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the selected messages with their ladders replaced by the full book state after each message.

    Rows must be sorted by the `group` columns and then by arrival order. A delta holds its level as a single-element
    ladder. Rows marked `wanted` are selected and, if `changes` is true, so are rows that initialize or change a book.
    Probes get `book_arrival_no` forward-filled from the preceding message. Memory use is independent of group size
    because only the last book is carried over between batches.
    """
    carryover = None
    for input_batch in batches:
        if not input_batch.num_rows:
            continue
        batch = (
            input_batch
            if carryover is None
            else pa.concat_batches([carryover, input_batch])
        )
        num_rows, kind = batch.num_rows, batch["kind"].to_numpy()
        row_idx = np.arange(num_rows)
        is_group_start = np.append(
            True,
            np.any([np.diff(batch[name].to_numpy()) != 0 for name in group], axis=0),
        )
        is_reset = is_group_start | (kind == SEED) | (kind == SNAPSHOT)
        next_reset = np.append(np.flatnonzero(is_reset), num_rows)[np.cumsum(is_reset)]
        sides = {
            name: _SideLevels(batch[name], kind == DELTA, next_reset) for name in SIDES
        }
        last_message_idx = np.maximum.accumulate(
            np.where(is_group_start | (kind != PROBE), row_idx, 0)
        )
        batch = _replace(
            batch, "book_arrival_no", batch["book_arrival_no"].take(last_message_idx)
        )

        is_selected = batch["wanted"].to_numpy(zero_copy_only=False)
        if changes:
            is_changed = np.append(is_group_start, False)
            for side in sides.values():
                is_changed[side.change_rows()] = True
            is_selected = is_selected | (is_changed[:num_rows] & (kind != SEED))
        rows = np.flatnonzero(
            is_selected & (row_idx >= num_rows - input_batch.num_rows)
        )
        output_batch_no = (
            np.cumsum(sum(side.depth_at(rows) for side in sides.values()))
            // _LEVELS_PER_OUTPUT_BATCH
        )
        for chunk in np.split(rows, np.flatnonzero(np.diff(output_batch_no)) + 1):
            yield _materialize_books(batch, sides, chunk)
        carryover = _replace(
            _materialize_books(batch, sides, row_idx[-1:]),
            "kind",
            pa.array([SEED], batch["kind"].type),
        )


# Pickle this module by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
