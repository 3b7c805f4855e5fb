"""Test that sliced timelines match standard window functions while keeping every slice small."""

from __future__ import annotations

import pytest

from oddslake.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    as_of_join,
    greatest,
    latest,
    adjacent_value,
    total,
)
from tests.support.results import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def skewed(spark):
    """Skewed data: one hot key has half the rows, mostly at one timestamp, and some slices have only null values."""
    return spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 < 2 THEN NULL ELSE string(id % 300) END AS key",
        "timestamp_seconds(IF(id % 3 = 0, hash(id) % 50, 7)) AS ts",
        "IF(hash(id) % 90 = 0, hash(id, 1) % 100, NULL) AS value",
    )


@pytest.mark.parametrize(
    ("direction", "order"), [("forward", "ts, id"), ("backward", "ts DESC, id DESC")]
)
def test_running_aggregates_match_standard_window_functions(skewed, direction, order):
    timeline = Timeline(skewed, ["key"], ["ts", "id"])
    assert timeline.has_hot_keys
    window = f"PARTITION BY key ORDER BY {order}"
    aggregates = {"beside": adjacent_value("value")}
    window_exprs = [f"lag(value) OVER ({window}) AS beside"]
    for agg_func, sql in (
        (total, "sum(value)"),
        (greatest, "max(value)"),
        (latest, "last(value, true)"),
    ):
        for exclusive, frame_end in ((False, "CURRENT ROW"), (True, "1 PRECEDING")):
            name = f"{agg_func.__name__}_{exclusive}"
            aggregates[name] = agg_func("value", exclusive=exclusive)
            window_exprs.append(
                f"{sql} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}) AS {name}"
            )
    assert_same_rows(
        getattr(timeline, direction)(skewed, **aggregates),
        skewed.selectExpr("*", *window_exprs),
    )


def test_slice_size_is_bounded_with_duplicate_timestamps(skewed):
    slice_sizes_df = (
        Timeline(skewed, ["key"], ["ts", "id"])
        .sliced(skewed)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert max(size for (size,) in rows(slice_sizes_df, "count")) < 4000 / 32


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not Timeline(
        spark.range(4000).selectExpr("id", "id % 1000 AS key"), ["key"], ["id"]
    ).has_hot_keys


def test_as_of_join_matches_latest_row_at_or_before_each_timestamp(skewed):
    left_df = skewed.filter("key IS NOT NULL").drop("value")
    right_df = skewed.filter("value IS NOT NULL")
    candidates = rows(right_df, "key", "ts", "id")
    expected = [
        (
            row_id,
            max(
                ((t, i) for k, t, i in candidates if k == key and t <= ts),
                default=(None, None),
            )[1],
        )
        for row_id, key, ts in rows(left_df)
    ]
    assert_same_rows(
        as_of_join(left_df, right_df, "key", "ts", "match").selectExpr(
            "id", "match.id AS match_id"
        ),
        expected,
    )
