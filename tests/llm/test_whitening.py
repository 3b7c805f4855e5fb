"""Test Lanczos bidiagonalization against a known dense SVD, and whitening against the covariance eigendecomposition."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from oddslake.llm.lanczos import leading_singular_vectors
from oddslake.llm.vectors import is_finite_vector, filter_finite_vectors
from oddslake.llm.whitening import (
    _downcast_with_offset,
    fit,
    compute_whitening_error,
    whiten,
)
from tests.llm.made_up import embeddings
from tests.support.results import rows


def matrix_with_singular_values(values, num_cols, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.standard_normal((size, len(values))))[0]
        for size in (300, num_cols)
    )
    return left * values @ right.T


def run_svd(matrix, num_components, tolerance=None):
    passes = []

    def compute_products(coefficients):
        passes.append(left := matrix @ coefficients)
        return np.linalg.norm(left), left @ matrix

    return *leading_singular_vectors(
        compute_products,
        matrix.shape[1],
        np.linalg.norm(matrix),
        num_components,
        tolerance,
    ), len(passes)


SPECTRA = {
    "crowded": np.linspace(1.01, 1, 40),
    "six orders of magnitude": np.geomspace(1e3, 1e-3, 40),
    "all equal": np.ones(40),
    "equal in threes, and short of full rank": np.repeat([5.0, 2, 1], 3),
    "rank one": np.array([3.0]),
    "rank thirty": np.linspace(9, 1, 30),
    "zero": np.zeros(0),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_singular_values_and_vectors_are_exact(name):
    for seed in range(20):
        matrix = matrix_with_singular_values(SPECTRA[name], 40, seed)
        values, vectors, num_passes = run_svd(matrix, 35)
        assert (
            values == pytest.approx(SPECTRA[name][:35], rel=1e-9) and num_passes <= 40
        )
        left_vectors = matrix @ vectors.T / values
        assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
        assert left_vectors.T @ left_vectors == pytest.approx(
            np.eye(len(values)), abs=1e-8
        )


def test_tolerance_enables_early_stopping_on_wide_matrix():
    spectrum = 1 / np.arange(1, 251)
    values, _, num_passes = run_svd(
        matrix_with_singular_values(spectrum, 250), 8, tolerance=1e-13
    )
    assert values == pytest.approx(spectrum[:8], rel=1e-12) and num_passes < 40


def test_whitening_matches_covariance_eigendecomposition_with_large_offset(
    spark, tiny_slices
):
    samples = np.random.default_rng(2).integers(-20, 20, (301, 6)) @ np.triu(
        np.ones((6, 6))
    )
    samples[::3] = samples[0]
    valid_rows = [
        (n, vector, None) for n, vector in enumerate((samples + 1e12).tolist())
    ]
    invalid_rows = [
        (400 + n, [invalid_value] * 9, 0)
        for n, invalid_value in enumerate([None, math.nan, math.inf])
    ] + [(404, None, 0)]
    input_df = embeddings(spark, valid_rows + invalid_rows)
    model = fit(input_df, components=4)
    result_df = whiten(input_df, model)

    centered = samples - samples.mean(axis=0)
    variances, axes = np.linalg.eigh(centered.T @ centered / len(centered))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(6)])
    actual = np.array(
        [whitened for _, whitened in sorted(rows(result_df, "vec_id", "whitened"))]
    )
    assert actual == pytest.approx(
        (centered @ axes / np.sqrt(variances))[:, :1:-1], abs=1e-11
    )
    assert model.count == 301 and model.explained == pytest.approx(
        variances[:1:-1] / variances.sum(), rel=1e-12
    )
    assert result_df.columns == [*input_df.columns, "whitened"]
    assert (
        compute_whitening_error(result_df, model)
        < 1e-12
        < 0.1
        < compute_whitening_error(result_df.filter("vec_id % 3 > 0"), model)
    )


@pytest.mark.parametrize(
    ("listed", "expected"),
    [
        ([], []),
        ([(1, [], 0)], [[]]),
        (3 * [(1, [0.1, 0.7], 0)], [[], [], []]),
        (
            2 * [(None, [5.0], 0)] + 2 * [(2, [5.0, 3.0, 4.0], 0)],
            [[-1], [-1], [1], [1]],
        ),
    ],
    ids=[
        "no rows",
        "no dimensions",
        "no variance",
        "short and repeated vectors on a line",
    ],
)
def test_zero_variance_components_are_dropped(spark, listed, expected):
    input_df = embeddings(spark, listed)
    model = fit(input_df)
    result_df = whiten(input_df, model)
    assert [list(whitened) for (whitened,) in rows(result_df, "whitened")] == [
        pytest.approx(row) for row in expected
    ]
    assert compute_whitening_error(result_df, model) < 1e-12


def test_spark_and_arrow_finite_vector_filters_agree(spark):
    entries = [None, math.nan, math.inf, -math.inf, 0.0, -1e308]
    vectors = [
        None,
        *(
            list(vector)
            for size in range(4)
            for vector in product(entries, repeat=size)
        ),
    ]
    expected = [
        vector
        for vector in vectors[1:]
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    input_df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    ).orderBy("vec_id")
    assert [
        row.embedding for row in input_df.filter(is_finite_vector()).collect()
    ] == expected
    assert (
        filter_finite_vectors(
            input_df.toArrow()["embedding"].combine_chunks()
        ).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("column", "entry_bytes"),
    [
        ([1e12, 1e12 + 255], 1),
        ([-200, 56], 2),
        ([0.5, 2], 4),
        ([0.1, 0.7], 8),
        ([-1e308, 1e308], 8),
        ([-1, 1e-30], 8),
    ],
)
def test_block_downcast_is_lossless(column, entry_bytes):
    matrix = np.array([column], float).T
    offset, entries = _downcast_with_offset(matrix)
    assert entries.itemsize == entry_bytes and np.array_equal(entries + offset, matrix)


def test_fit_combines_blocks_with_different_dtypes_and_dimensions(spark):
    rng = np.random.default_rng(3)
    blocks = [
        rng.integers(-9, 9, (2000, 40)),
        rng.integers(0, 999, (50, 7)),
        rng.standard_normal((50, 40)),
    ]
    block_dfs = [
        embeddings(spark, [(0, vector, 0) for vector in block.astype(float).tolist()])
        for block in blocks
    ]
    first_df, second_df, third_df = (df.coalesce(1) for df in block_dfs)
    model = fit(
        first_df.union(second_df).union(third_df), components=2, tolerance=1e-13
    )
    matrix = np.vstack(
        [np.pad(block, ((0, 0), (0, 40 - block.shape[1]))) for block in blocks]
    )
    assert model.deviations**2 == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:-3:-1], rel=1e-11
    )
