"""Test lookup-table scoring against matrix multiplication, and hard negative mining against a brute-force reference."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from oddslake.llm.bit_planes import BitPlaneFormat
from oddslake.llm.corpus import read_table
from oddslake.llm.negatives import MiningConfig, mine_hard_negatives
from tests.llm.made_up import embeddings, sample_rows
from tests.support.results import assert_same_rows, rows, sample_folder


@settings(deadline=None, database=None, max_examples=100)
@given(st.integers(1, 29), st.integers(1, 4), st.integers(0, 99), st.booleans())
def test_lookup_table_scores_equal_inner_products(bits, groups, seed, only_extremes):
    rng = np.random.default_rng(seed)
    min_value = -(1 << bits - 1)
    shape = 600, 8 * groups
    vectors = (
        rng.choice([min_value, ~min_value], shape)
        if only_extremes
        else rng.integers(min_value, -min_value, shape)
    )
    plane_format = BitPlaneFormat(bits, groups, int((vectors**2).sum(axis=1).max()))
    packed = plane_format.pack(vectors)
    assert (
        packed.nbytes == 600 * bits * groups
        and (plane_format.unpack(packed) == vectors).all()
    )
    assert (
        plane_format.scores(plane_format.subset_sums(vectors[:9]), packed)
        == vectors[:9] @ vectors.T
    ).all()


def brute_force_negatives(records, anchor_modulus, config=MiningConfig()):
    valid_records = {
        vec_id: (label, [math.floor(config.scale * entry) for entry in vector])
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and None not in vector
        and all(map(math.isfinite, vector))
    }
    for anchor_id in (
        vec_id for vec_id in valid_records if vec_id % anchor_modulus == 0
    ):
        label, anchor = valid_records[anchor_id]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor, vector))
            for vec_id, (_, vector) in valid_records.items()
        }
        ranked = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if valid_records[vec_id][0] == label
        ][: config.positives]:
            low, high = (
                percent * scores[positive]
                for percent in (config.low_percent, config.high_percent)
            )
            in_band = [
                candidate
                for candidate in ranked
                if valid_records[candidate][0] != label
                and low <= 100 * scores[candidate] <= high
            ]
            for rank, negative in enumerate(in_band[: config.negatives], 1):
                yield anchor_id, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def edge_case_rows():
    """Return coarsely quantized vectors with many score ties (a third are identical), plus every kind of row that mining skips."""
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, (420, 11)) / 4).tolist()
    records = [
        (n - 20, vectors[n * (n % 3 > 0)], int(rng.integers(3))) for n in range(420)
    ]
    records += [
        (500, [0.5], 1),
        (502, [], 1),
        (504, [0.0] * 11, 0),
        (506, vectors[1], 7),
        (2**62, vectors[2], 0),
    ]
    records += [(508, [1.0, 1.0], 8), (509, [-1.0, -1.0], 8), records[30], records[30]]
    records += [
        (510 + 2 * n, [1.0, invalid_value], 0)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    return [*records, (520, None, 0), (522, vectors[3], None), (None, vectors[3], 0)]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(scale=4, tile_anchors=80, tile_rows=150),
        MiningConfig(
            scale=2**29, positives=2, negatives=7, low_percent=0, high_percent=100
        ),
    ],
    ids=["default", "many tiles", "scores near 64 bits"],
)
def test_triplets_match_brute_force(spark, tiny_slices, mining):
    expected = list(brute_force_negatives(edge_case_rows(), 2, mining))
    assert len(expected) > 2000
    assert_same_rows(
        mine_hard_negatives(
            embeddings(spark, edge_case_rows()), expr("vec_id % 2 = 0"), mining
        ),
        expected,
    )


def test_sample_embeddings_match_brute_force_without_cross_join(spark):
    result_df = mine_hard_negatives(
        read_table(spark, sample_folder("sf0.1"), "embeddings"), expr("vec_id % 50 = 0")
    )
    assert_same_rows(
        result_df,
        brute_force_negatives(
            sample_rows("sf0.1", "embeddings", "vec_id", "embedding", "label"), 50
        ),
    )
    assert not any(
        join in result_df._jdf.queryExecution().executedPlan().toString()
        for join in ("Cartesian", "Loop")
    )


def test_score_band_is_inclusive_and_ids_are_deduplicated(spark):
    records = [
        (0, [1], 0),
        (1, [100], 0),
        (1, [90], 5),
        *((score, [score], 1) for score in (49, 50, 95, 96)),
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, records), expr("vec_id = 0"), MiningConfig(scale=1)
    )
    assert sorted(rows(result_df)) == [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)]


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    assert rows(mine_hard_negatives(embeddings(spark, []), lit(True))) == []
    assert (
        rows(
            mine_hard_negatives(
                embeddings(spark, edge_case_rows()), lit(None).cast("boolean")
            )
        )
        == []
    )


def test_rejects_score_overflow_and_invalid_band(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(embeddings(spark, [(0, [1e30], 0)]), lit(True))
    with pytest.raises(ValueError):
        replace(MiningConfig(), low_percent=96)
