"""Shared executor-side helpers for processing Arrow text columns as flat NumPy arrays and hashing their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the text, so process it in chunks of about this size.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_true_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values in `mask`, also splitting runs at `split_points`."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
        is_boundary & padded[:-1]
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the rows in each segment between consecutive offsets. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offset of each value in it."""
    _, offsets, data = (large_binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets, with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `max_bytes`. An oversized text gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key`, ending each batch at the first key boundary after `min_rows` rows."""
    buffered = []
    rows_needed = min_rows
    last_key = None
    for batch in filter(len, batches):
        keys, start = batch[key].to_numpy(), 0
        boundaries = np.flatnonzero(
            np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
        )
        while (boundary_idx := np.searchsorted(boundaries, start + rows_needed)) < len(
            boundaries
        ):
            yield pa.concat_batches(
                [*buffered, batch[start : boundaries[boundary_idx]]]
            )
            buffered = []
            rows_needed = min_rows
            start = int(boundaries[boundary_idx])
        buffered.append(batch[start:])
        rows_needed = rows_needed - len(buffered[-1])
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(
            block + remaining_bytes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * (segment_positions(extra_block_counts) + 1)
    extra_hashes = hash_block(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] += segment_sums(
        extra_hashes, lengths_to_offsets(extra_block_counts), np.uint64
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word found by `find_word_spans`, and each text's offset into the hashes."""
    data, starts, lengths, offsets = find_word_spans(texts)
    return hash_spans(data, starts, lengths), offsets


def find_word_spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Tokenize texts. Return the lowercased bytes, each word's start and length, and each text's offset into the words.

    Punctuation separates words. Chinese and Japanese have no spaces, so each character is treated as a word.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = np.frombuffer(bytearray(data).translate(_WORD_BYTE_TABLE), bool)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    first_byte = data[multibyte_starts]
    second_byte = data[multibyte_starts + 1]
    two_byte_symbols = multibyte_starts[first_byte == 0xC2]
    three_byte_symbols = multibyte_starts[
        (first_byte == 0xE2)
        | ((first_byte == 0xE3) & (second_byte == 0x80))
        | ((first_byte == 0xEF) & (second_byte == 0xBC))
    ]
    is_word_byte[np.add.outer(two_byte_symbols, range(2))] = is_word_byte[
        np.add.outer(three_byte_symbols, range(3))
    ] = False
    cjk_starts = multibyte_starts[(first_byte >= 0xE3) & (first_byte <= 0xE9)]
    starts, ends = find_true_runs(
        is_word_byte, np.concatenate([offsets, cjk_starts, cjk_starts + 3])
    )
    return data, starts, ends - starts, np.searchsorted(starts, offsets)
