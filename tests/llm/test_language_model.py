"""Test context-tree weighting against its recursive definition, and the unigram baseline against plain word counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from oddslake.llm.language_model import score_texts
from oddslake.llm.queries import language_model_scores
from tests.llm.made_up import random_text, sample_rows, table, with_edge_case_rows
from tests.support.results import rows, sample_folder


def bit_contexts(text, depth):
    """Yield each bit of a text and its terminator with its context path: the bit prefix, then prior bytes in reverse."""
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for byte_index in range(depth, len(padded)):
        bits = f"{padded[byte_index]:08b}"
        for bit_index in range(8):
            yield (
                bits[:bit_index],
                *padded[byte_index - depth : byte_index][::-1],
            ), int(bits[bit_index])


def reference_tree_scorer(training_texts, depth):
    """Build a scorer that predicts each bit from the change in the root's weighted probability when it is counted."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for path, bit in bit_contexts(text, depth):
            for level in range(1, depth + 2):
                counts[path[:level]][bit] += 1
                children[path[: level - 1]].add(path[:level])

    def kt_log_prob(zeros, ones):
        return (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )

    @cache
    def weighted_log_prob(node, path=None, bit=None):
        node_log_prob = kt_log_prob(
            counts[node][0] + (bit == 0), counts[node][1] + (bit == 1)
        )
        if len(node) > depth:
            return node_log_prob
        path_child = path and path[: len(node) + 1]
        children_log_prob = sum(
            map(weighted_log_prob, children[node] - {path_child})
        ) + (weighted_log_prob(path_child, path, bit) if path else 0)
        return max(node_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
        )

    def score(text):
        bit_log_probs = (
            weighted_log_prob(path[:1], path, bit) - weighted_log_prob(path[:1])
            for path, bit in bit_contexts(text, depth)
        )
        return sum(bit_log_probs) / math.log(10)

    return score


def reference_word_scorer(training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            total,
            base_score,
        )

    return score


@pytest.mark.parametrize(
    ("depth", "max_broadcast_keys"), [(4, 100), (2, 0), (3, 10**6)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, depth, max_broadcast_keys
):
    docs = with_edge_case_rows(
        [(n, random_text(n, 10 * n).title()) for n in range(12)]
        + [(13, "a"), (14, "ab\0 " * 900)]
    )
    training_texts = [
        text for doc_id, text in docs if doc_id is not None and doc_id % 3
    ]
    tree_scorer = reference_tree_scorer(training_texts, depth)
    word_scorer = reference_word_scorer(training_texts)
    actual_df = score_texts(
        table(spark, docs), col("doc_id") % 3 != 0, depth, max_broadcast_keys
    ).drop("bits_per_byte")
    expected = [
        (doc_id, bool((doc_id or 0) % 3), *word_scorer(text), tree_scorer(text))
        for doc_id, text in docs
    ]
    sorted_results = (
        sorted(result, key=lambda row: (str(row[0]), row[-1]))
        for result in (rows(actual_df), expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-8
        )


def test_baseline_matches_reference_on_sample_documents(spark):
    docs = dict(sample_rows("sf0.001", "documents", "doc_id", "text"))
    held_out = {doc_id: crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs}
    word_scorer = reference_word_scorer(
        [text for doc_id, text in docs.items() if not held_out[doc_id]]
    )
    actual = rows(language_model_scores(spark, sample_folder("sf0.001")))
    assert len(actual) == len(docs)
    for doc_id, *values, score, bits_per_byte in actual:
        assert values == pytest.approx(
            [held_out[doc_id], *word_scorer(docs[doc_id])], rel=1e-10
        )
        assert -score / math.log10(2) == pytest.approx(
            bits_per_byte * (len(docs[doc_id].encode()) + 1)
        )


def test_held_out_text_has_lower_bits_per_byte_than_noise(spark):
    noise = "".join(random.Random(1).choices("kalominesutrvzpdh ", k=2000))
    docs_df = table(
        spark, [(0, random_text(0, 200_000)), (1, random_text(1, 300)), (2, noise)]
    )
    bits_per_byte = dict(
        rows(score_texts(docs_df, col("doc_id") == 0), "doc_id", "bits_per_byte")
    )
    assert bits_per_byte[1] < 2 and bits_per_byte[2] > 6


def test_empty_table_returns_no_scores(spark):
    assert rows(score_texts(table(spark, []))) == []


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual = rows(
        score_texts(table(spark, [(1, "a b")]), lit(False)),
        "n_known",
        "base_score",
        "bits_per_byte",
    )
    assert actual == [pytest.approx((0, 0, 8))]
