"""Skew-tolerant window functions over rows ordered within each key.

A window partitioned by market sends a whole market to one task. A `Timeline` instead splits the few hot keys into
contiguous slices of roughly equal size and partitions by key and slice. Each slice of a hot key is pre-aggregated,
and the aggregate of the preceding slices is added to its window as one carry-in row. Results match the plain
window exactly regardless of the slice boundaries, and keys that are not hot incur no overhead.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from oddslake.operators.keyed import union_by_name, summarize

SLICE_COLUMN = "_slice"

# A key is hot if it would fill two evenly sized shuffle partitions or holds a sixth of all rows, provided its row
# count also exceeds this session setting.
MIN_HOT_ROWS_SETTING = "spark.oddslake.minHotKeyRows"
_MIN_HOT_ROWS = 5_000
_SLICES_AT_HOT_THRESHOLD = 16
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class RunningAggregate(NamedTuple):
    """A window aggregate over a timeline. Build one with `total`, `greatest`, `latest` or `adjacent_value`."""

    value: str
    per_slice: str
    window: str
    frame: str


def total(value: str, *, exclusive: bool = False) -> RunningAggregate:
    """Build a running sum, which is null until the first non-null value. `exclusive` omits the current row."""
    return RunningAggregate(
        value,
        "sum({x})",
        "sum({x})",
        _PRECEDING_ROWS_FRAME if exclusive else _CUMULATIVE_FRAME,
    )


def greatest(value: str, *, exclusive: bool = False) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(
        value,
        "max({x})",
        "max({x})",
        _PRECEDING_ROWS_FRAME if exclusive else _CUMULATIVE_FRAME,
    )


def latest(value: str, *, exclusive: bool = False) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value in the scan direction."""
    per_slice = "{last_by}({x}, {position}) FILTER (WHERE {x} IS NOT NULL)"
    return RunningAggregate(
        value,
        per_slice,
        "last({x}, true)",
        _PRECEDING_ROWS_FRAME if exclusive else _CUMULATIVE_FRAME,
    )


def adjacent_value(value: str) -> RunningAggregate:
    """Build a lag (previous row's value) for `forward`, or a lead (next row's value) for `backward`."""
    return RunningAggregate(value, "{last_by}({x}, {position})", "lag({x})", "")


class Timeline:
    """A per-key row ordering, with slice boundaries for hot keys.

    Args:
        rows: Rows used to size the slices. They are counted and sampled eagerly, so pass a scan or a staged table.
            The timeline can then be applied to any DataFrame with the same key and order columns.
        keys: The partition key columns.
        order: Timestamp, integer or boolean columns that order a key's rows without ties. The first must be
            non-null; in the others, null sorts as the smallest value.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        dtypes = dict(rows.dtypes)
        order_exprs = [
            f"unix_micros({c})" if dtypes[c] == "timestamp" else f"CAST({c} AS BIGINT)"
            for c in order
        ]
        order_exprs = [f"coalesce({expr}, {-(2**63)}L)" for expr in order_exprs]
        self._key_hash = f"xxhash64({', '.join(keys)})"
        self._point = f"array({self._key_hash}, {', '.join(order_exprs)})"
        self.row_count = rows.count()
        boundaries = self._find_cuts(rows)
        self._cuts = sorted(boundary.point for boundary in boundaries)
        self._hot_values = {boundary.leading_key for boundary in boundaries}

    def _find_cuts(self, rows: DataFrame) -> list[Row]:
        """Select every nth sampled row of each hot key as a slice boundary, up to roughly `_MAX_SLICES` in total."""
        conf = rows.sparkSession.conf
        hot_fraction = min(2 / int(conf.get("spark.sql.shuffle.partitions")), 1 / 6)
        hot_threshold = max(
            int(hot_fraction * self.row_count),
            int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
        )
        if self.row_count <= hot_threshold:
            return []
        rows_per_slice = max(
            hot_threshold // _SLICES_AT_HOT_THRESHOLD, self.row_count // _MAX_SLICES, 2
        )
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        partition_by = f"PARTITION BY {', '.join(self.keys)}"
        samples = (
            rows.selectExpr(*self.keys, *self.order)
            .sample(step / rows_per_slice, seed=0)
            .selectExpr(
                f"{self._point} AS point",
                f"{self.keys[0]} AS leading_key",
                f"row_number() OVER ({partition_by} ORDER BY {', '.join(self.order)}) AS n",
                f"count(*) OVER ({partition_by}) AS sampled",
            )
        )
        return samples.filter(
            f"sampled > {step * hot_threshold // rows_per_slice} AND n % {step} = 0"
        ).collect()

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is split into slices."""
        return bool(self._cuts)

    @property
    def is_hot(self) -> str:
        """SQL predicate matching rows with a hot key. Integer keys are listed as literals to enable data skipping."""
        if not self._cuts:
            return "false"
        in_lists = {self._key_hash: {boundary[0] for boundary in self._cuts}}
        if all(isinstance(value, int) for value in self._hot_values):
            in_lists[self.keys[0]] = self._hot_values
        predicates = (
            f"{column} IN ({', '.join(f'{n}L' for n in sorted(values))})"
            for column, values in in_lists.items()
        )
        return f"({' AND '.join(predicates)})"

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, a slice index that is non-decreasing in each key's sort order."""
        if not self._cuts:
            return rows.selectExpr("*", f"0 AS {SLICE_COLUMN}")
        boundaries = f"from_json('{json.dumps(self._cuts)}', 'array<array<bigint>>')"
        strides = ", ".join(
            str(2**bit) for bit in reversed(range(len(self._cuts).bit_length()))
        )
        binary_search = f"""aggregate(array({strides}), 0, (passed, stride) ->
            IF(get({boundaries}, passed + stride - 1) <= {self._point}, passed + stride, passed))"""
        return rows.selectExpr(
            "*", f"IF({self.is_hot}, {binary_search}, 0) AS {SLICE_COLUMN}"
        )

    def forward(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates, computed in ascending order within each key."""
        return self._run(rows, columns, "ASC", "max_by")

    def backward(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates, computed in descending order within each key."""
        return self._run(rows, columns, "DESC", "min_by")

    def _run(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: str,
        last_by: str,
    ) -> DataFrame:
        def build_window_exprs(
            partition: list[str], order: list[str], exclusive: bool = False
        ) -> list[str]:
            ordering = ", ".join(
                [
                    f"{order[0]} {direction} NULLS FIRST",
                    *(f"{c} {direction}" for c in order[1:]),
                ]
            )
            return [
                f"{agg.window.format(x=name)} OVER (PARTITION BY {', '.join(partition)} ORDER BY {ordering} "
                f"{_PRECEDING_ROWS_FRAME if exclusive and agg.frame else agg.frame}) AS {name}"
                for name, agg in columns.items()
            ]

        inputs = rows.selectExpr(
            "*", *(f"{agg.value} AS {name}" for name, agg in columns.items())
        )
        if not self._cuts:
            return inputs.selectExpr(
                *rows.columns, *build_window_exprs(self.keys, self.order)
            )

        slice_keys = [*self.keys, SLICE_COLUMN]
        position = f"struct({', '.join(self.order)})"
        per_slice = {
            name: agg.per_slice.format(x=name, last_by=last_by, position=position)
            for name, agg in columns.items()
        }
        slice_aggregates = summarize(
            self.sliced(inputs.filter(self.is_hot)), slice_keys, **per_slice
        )
        carry_in = slice_aggregates.selectExpr(
            *slice_keys, *build_window_exprs(self.keys, [SLICE_COLUMN], exclusive=True)
        )
        # A carry-in row has null order columns, so it sorts first in its slice and can be filtered out afterwards.
        combined = union_by_name([self.sliced(inputs), carry_in])
        return combined.selectExpr(
            *rows.columns, *build_window_exprs(slice_keys, self.order)
        ).filter(f"{self.order[0]} IS NOT NULL")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts_column: str,
    struct_name: str,
    tie_breakers: Sequence[str] = ("id",),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The match is added as the struct column `struct_name`, which is null if there is no match. Both sides need
    the `tie_breakers` columns, which order rows with equal timestamps. The two sides are unioned and scanned
    once, which avoids the row explosion of a range join.
    """
    payload = ", ".join(column for column in right.columns if column != key)
    combined = union_by_name(
        [
            left.selectExpr("*", "true AS _is_left"),
            right.selectExpr(
                key,
                ts_column,
                *tie_breakers,
                "false AS _is_left",
                f"struct({payload}) AS _right",
            ),
        ]
    )
    matched = Timeline(combined, [key], [ts_column, "_is_left", *tie_breakers]).forward(
        combined, **{struct_name: latest("_right")}
    )
    return matched.filter("_is_left").select(*left.columns, struct_name)
