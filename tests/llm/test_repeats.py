"""Test column-wise BWT construction against a naive suffix sort, and substring deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddslake.llm.bwt import BwtCollection
from oddslake.llm.queries import repeated_passages
from oddslake.llm.repeats import remove_repeats
from tests.llm.made_up import random_text, sample_rows, table, with_edge_case_rows
from tests.support.results import assert_same_rows, rows, sample_folder


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab\0é", min_size=1, max_size=12), min_size=1, max_size=8),
    st.integers(1, 6),
)
def test_bwt_and_lcp_match_naive_suffix_sort(strings, depth):
    strings = sorted((string.encode() for string in strings), key=len, reverse=True)
    collection = BwtCollection.begin(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array(list(map(len, strings))),
        depth,
    )
    collection.advance(3)
    collection.advance(100)
    suffixes = sorted(
        (s[offset:], n, (b"\xff" + s)[offset])
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    assert collection.bwt.tolist() == [prev_byte for *_, prev_byte in suffixes]
    expected_lcp = [
        min(len(commonprefix([a[0], b[0]])), depth)
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert collection.lcp.tolist() == [0, *expected_lcp]
    windows = [
        string[offset : offset + depth]
        for string in strings
        for offset in range(len(string))
    ]
    assert collection.repeated().tolist() == [
        len(w) == depth and windows.count(w) > 1 for w in windows
    ]


def brute_force_repeats(docs, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        text[offset : offset + width]
        for _, text in encoded
        for offset in range(len(text) - width + 1)
    )
    for doc_id, text in encoded:
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if counts[text[offset : offset + width]] > 1:
                repeat_mask[offset : offset + width] = b"\1" * width
        retained = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        ], retained


def make_corpus(width):
    rng = random.Random(width)
    shared_text = random_text(1, 120, "ab cd ef gh ij kl")
    long_text = random_text(2, 12_000)
    excerpts = (
        shared_text[rng.randrange(40) :][: rng.randrange(3 * width)] for _ in range(60)
    )
    texts = [
        random_text(n, n % 30) + excerpt + random_text(n + 99, n % 7)
        for n, excerpt in enumerate(excerpts, 10)
    ]
    for offset, size in ((0, width - 1), (31_400, 3 * width)):
        texts.append(f"x{long_text[offset:].encode()[:size].decode(errors='ignore')}y")
    texts += [
        long_text,
        "a" * width,
        "b" * (width + 1),
        "é" * 40_000,
        "xyz" * width + random_text(3, 50),
    ]
    texts += ["ä" + shared_text, "¤" + shared_text, ("0123456" * width)[: width + 7]]
    return with_edge_case_rows(list(enumerate(texts)))


@pytest.mark.parametrize(
    ("width", "columns_per_pass", "max_variants"),
    [(200, 128, 4096), (200, 999, 3), (9, 7, 20)],
)
def test_removes_exactly_the_bytes_in_repeated_windows(
    spark, width, columns_per_pass, max_variants
):
    docs = make_corpus(width)
    result_df = remove_repeats(
        table(spark, docs), width, columns_per_pass, max_variants
    )
    assert_same_rows(result_df, brute_force_repeats(docs, width))


def test_frequent_passage_is_compared_across_partitions(spark):
    docs = [
        (
            n,
            f"{random_text(n % 350 + 1, 20)} {random_text(0, 14)} {random_text(n % 349 + 500, 20)}",
        )
        for n in range(400)
    ]
    expected = list(brute_force_repeats(docs, 200))
    assert (
        0
        < sum(len(retained) for *_, retained in expected)
        < 0.9 * sum(size for _, size, *_ in expected)
    )
    assert_same_rows(remove_repeats(table(spark, docs), max_variants=10), expected)


def test_repeated_passages_query_on_sample_documents(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_repeats(
            sample_rows("sf0.001", "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_folder("sf0.001")), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(table(spark, []))) == []
