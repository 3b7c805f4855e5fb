"""Property-based tests of the executor-side batch helpers against plain Python."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddslake.llm.batches import iter_chunk_slices, rebatch_by_key, hash_words

TEXTS = st.lists(st.text("aaaaaaAbé\0 ,", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    hashes, offsets = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert [end - start for start, end in pairwise(offsets)] == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_chunks_cover_all_rows_and_only_single_row_chunks_exceed_limit(
    texts, max_bytes
):
    chunks = [
        texts[row_slice]
        for row_slice in iter_chunk_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-4, 4), max_size=40).map(sorted),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatch_splits_at_first_key_boundary_after_min_rows(
    keys, batch_rows, min_rows
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    blocks = [
        block["key"].to_pylist() for block in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(blocks, []) == keys
    assert all(
        len(block) >= min_rows and block[-1] != next_block[0]
        for block, next_block in pairwise(blocks)
    )
    assert all(len(set(block[min_rows - 1 :])) <= 1 for block in blocks)
