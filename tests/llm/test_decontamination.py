"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from oddslake.llm import decontamination
from oddslake.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    drop_contaminated,
)
from oddslake.llm.queries import benchmark_contamination
from tests.llm.made_up import random_text, sample_rows, table, with_edge_case_rows
from tests.support.results import assert_same_rows, rows, sample_folder

BENCHMARK_ITEMS = [
    (1, random_text(1, 13)),
    (2, random_text(2, 40)),
    (3, random_text(3, 9)),
    (4, random_text(4, 7)),
    (5, None),
    (6, random_text(2, 40)),
]
BENCHMARK_ITEMS += [
    (7, random_text(7, 12)),
    (8, random_text(8, 5)),
    (9, "all of these"),
    (10, "yes"),
]


def words(text):
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
    )


def brute_force_matches(docs, items):
    items, results = [(item_id, words(text)) for item_id, text in items], []
    for doc_id, text in docs:
        doc_words, hits = words(text), []
        for item_id, item_words in items:
            width = min(len(item_words), 13)
            if 0 < width <= len(doc_words):
                mismatches = (
                    sliding_window_view(doc_words, width)[:, None]
                    != sliding_window_view(item_words, width)
                ).sum(axis=2)
                max_mismatches = (width >= 7) + (width == 13)
                hits += [
                    (item_id, start, start + width, width)
                    for start in np.nonzero(mismatches <= max_mismatches)[0].tolist()
                ]
        item_ids, starts, ends, widths = zip(*hits or [[None] * 4])
        is_contaminated = bool(hits) and max(widths) >= min(5, len(doc_words))
        results.append(
            (
                doc_id,
                is_contaminated,
                min(item_ids),
                min(starts),
                max(ends),
                max(widths),
            )
        )
    return results


def make_contaminated_text(item_text, substituted_positions, seed):
    passage = [
        "other" if i in substituted_positions else word.upper() + ","
        for i, word in enumerate(item_text.split())
    ]
    return " ".join(
        [
            random_text(1000 + seed, seed % 4),
            *passage,
            random_text(2000 + seed, seed % 3),
        ]
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("filter_blocks", "max_contexts"), [(1, 8), (1 << 16, 8), (1 << 16, 0)]
)
def test_detects_overlaps_regardless_of_substitution_positions(
    spark, monkeypatch, filter_blocks, max_contexts
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BLOCKS", filter_blocks)
    rng = random.Random(1)
    variants = [
        (BENCHMARK_ITEMS[0][1], positions)
        for count in (0, 2, 3)
        for positions in combinations(range(13), count)
    ]
    variants += [
        (BENCHMARK_ITEMS[1][1], rng.sample(range(40), n // 4)) for n in range(80)
    ]
    for _, short_text in (*BENCHMARK_ITEMS[2:4], *BENCHMARK_ITEMS[6:]):
        variants += [
            (short_text, positions)
            for positions in [
                (),
                *combinations(range(len(short_text.split())), 1),
                (0, 2),
            ]
        ]
    halves = [
        " ".join(half)
        for half in (
            BENCHMARK_ITEMS[0][1].split()[:8],
            BENCHMARK_ITEMS[0][1].split()[8:],
        )
    ]
    long_text = f"{random_text(9, 30_000)} {BENCHMARK_ITEMS[0][1]}"
    texts = [
        *(
            make_contaminated_text(*variant, seed)
            for seed, variant in enumerate(variants)
        ),
        *halves,
        long_text,
        "Yes!",
    ]
    docs = with_edge_case_rows(
        [
            *enumerate(texts),
            (None, BENCHMARK_ITEMS[0][1]),
            (904, BENCHMARK_ITEMS[0][1]),
            (904, BENCHMARK_ITEMS[0][1]),
        ]
    )
    expected = brute_force_matches(docs, BENCHMARK_ITEMS)
    assert 100 < sum(row[1] for row in expected) < len(docs) - 100
    actual_df = detect_contamination(
        table(spark, docs), benchmark(spark), SpacedSeeds(max_contexts=max_contexts)
    )
    assert_same_rows(actual_df, expected)


def make_templated_texts(count, first_seed):
    """Generate texts with a shared question prefix followed by random words that rarely match across texts."""
    return [
        (n, f"{random_text(0, 10)} {random_text(first_seed + n, 6, 'ka lo mi')}")
        for n in range(count)
    ]


def test_shared_prefix_preserves_recall_without_join_explosion(spark):
    docs = make_templated_texts(100, 1000)
    items = make_templated_texts(40, 5000)
    expected = brute_force_matches(docs, items)
    assert 10 < sum(row[1] for row in expected) < 95
    assert_same_rows(
        detect_contamination(table(spark, docs), benchmark(spark, items)), expected
    )
    docs = table(spark, make_templated_texts(1200, 1000))
    items = benchmark(spark, make_templated_texts(1200, 5000))
    hit_counts = rows(
        decontamination._find_seed_hits(docs, items, SpacedSeeds())
        .groupBy("key", "position", "seed")
        .count(),
        "count",
    )
    assert max(hit_counts) <= (8,) and sum(count for (count,) in hit_counts) < 20 * 1200


def test_query_matches_brute_force_on_sample_documents(spark):
    docs = sample_rows("sf0.001", "documents", "doc_id", "text")
    expected = brute_force_matches(
        docs, sample_rows("sf0.001", "benchmark", "item_id", "text")
    )
    assert any(row[1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_folder("sf0.001")), expected)


def test_tokenization_ignores_unicode_punctuation_and_splits_ideographs(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    docs_df = table(
        spark,
        [
            (1, "«" + "\xa0—“".join(BENCHMARK_ITEMS[0][1].split()) + "…"),
            (2, f"前{cjk_text}。"),
            (3, "clean"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [BENCHMARK_ITEMS[0], (None, cjk_text)])
    )
    assert clean_df.columns == docs_df.columns and rows(clean_df, "doc_id") == [(3,)]


def test_empty_tables(spark):
    assert rows(detect_contamination(table(spark, []), benchmark(spark))) == []
    assert rows(
        detect_contamination(table(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, []))
    ) == [(1, False, *[None] * 4)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="missed"):
        SpacedSeeds(masks=("111111",))
