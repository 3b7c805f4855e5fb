"""Key-based operations: aggregation, lookup joins, deduplication, and the merge used by every upsert.

Deduplication and merging are aggregations, so skewed keys are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc, expr, lit

from oddslake.session import estimate_input_bytes
from oddslake.sources.tables import POSITION_COLUMNS

# Maximum number of keys to inline in an IN filter, and maximum number to broadcast (eight bytes each).
_MAX_LISTED_KEYS = 256
_MAX_BROADCAST_KEYS = 1 << 18
# A small staged table is mostly file footer, so size estimates below this are not meaningful.
_MIN_BATCH_BYTES = 128 << 10
_UNKNOWN_BYTES = 2**63 - 1


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or aliased SQL expressions, and compute one named SQL aggregate per keyword."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits the hot key across tasks, but only
    if both sides come directly from a shuffle. A table just grouped or joined on the keys would not be reshuffled,
    so its keys are passed through a generator to hide its partitioning from the planner.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    value_columns = [column for column in lookup.columns if column not in keys]
    return rows.join(
        lookup.selectExpr(*value_columns, f"inline(array(struct({', '.join(keys)})))"),
        keys,
        how,
    )


def is_smaller_than_batch(table: DataFrame, batch: DataFrame) -> bool:
    """Return whether a table is known to be smaller than a batch's first input, so a full scan adds little cost."""
    return (
        max(sum(estimate_input_bytes(table)), _MIN_BATCH_BYTES)
        < estimate_input_bytes(batch)[0]
        < _UNKNOWN_BYTES
    )


class KeyFilter:
    """Pre-filter a table to the keys present in `rows` before any shuffle.

    This is only an optimization and never affects results. Hash collisions can let other keys through. Filtering is
    skipped if there are too many keys to broadcast, or if the table is smaller than the staged batch that `rows`
    comes from. The keys are collected lazily and cached.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        # Leave a single bigint key unhashed so that predicate pushdown can skip row groups.
        is_bigint_key = len(keys) == 1 and dict(rows.dtypes)[keys[0]] == "bigint"
        self._rows = rows
        self._code = (
            keys[0]
            if is_bigint_key
            else f"xxhash64({', '.join(f'string({key})' for key in keys)})"
        )

    @cached_property
    def _codes(self) -> pa.Table:
        return (
            self._rows.selectExpr(f"{self._code} AS _code")
            .distinct()
            .limit(_MAX_BROADCAST_KEYS + 1)
            .toArrow()
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Return a superset of the rows in `table` that match these keys. `table` must have the same key columns."""
        if is_smaller_than_batch(table, self._rows):
            return table
        key_codes = self._codes["_code"]
        if len(key_codes) > _MAX_BROADCAST_KEYS or key_codes.null_count:
            return table
        if len(key_codes) > _MAX_LISTED_KEYS:
            broadcast_codes = broadcast(table.sparkSession.createDataFrame(self._codes))
            return table.join(
                broadcast_codes, expr(f"{self._code} = _code"), "left_semi"
            )
        in_list = ", ".join(f"{code}L" for code in key_codes.to_pylist())
        return table.filter(f"{self._code} IN ({in_list})" if in_list else "false")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Deduplicate by key, keeping the first row (in arrival order by default)."""
    return _select_row_per_key("min_by", rows, keys, order_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Deduplicate by key, keeping the last row (in arrival order by default)."""
    return _select_row_per_key("max_by", rows, keys, order_by)


def _select_row_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    deduplicated = summarize(
        rows,
        keys,
        _row=f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)}))",
    )
    return deduplicated.selectExpr(*keys, "_row.*")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    keep_if_null: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target` in arrival order and return only the inserted or updated rows.

    `source` has the target's columns plus the position columns. The last write for a key overwrites the row, nulls
    included, regardless of its timestamps. `insert_only` columns keep the existing value, or the first write's value
    for a new key. `keep_if_null` columns keep their last non-null value. Key matching is null-safe.
    """
    columns = target.columns
    overwrite_columns = [
        column
        for column in columns
        if column not in (*keys, *insert_only, *keep_if_null)
    ]
    source_keys = source.selectExpr(*(f"{key} AS _{key}" for key in keys)).distinct()
    matched = target.join(
        source_keys,
        expr(" AND ".join(f"{key} <=> _{key}" for key in keys)),
        "left_semi",
    )
    incoming = source.selectExpr(*columns, *POSITION_COLUMNS, "true AS _is_write")
    sort_key = f"struct(_is_write, {', '.join(POSITION_COLUMNS)})"
    merged = summarize(
        union_by_name([matched.selectExpr("*", "false AS _is_write"), incoming]),
        keys,
        _last=f"max_by(struct({', '.join(overwrite_columns)}), {sort_key})",
        **{column: f"min_by({column}, {sort_key})" for column in insert_only},
        **{
            column: f"max_by({column}, IF({column} IS NULL, NULL, {sort_key}))"
            for column in keep_if_null
        },
    )
    return merged.selectExpr(
        *(f"_last.{c}" if c in overwrite_columns else c for c in columns)
    )


def with_merge_actions(before: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """Return the full table after a merge, with an `action` column of `inserted`, `updated` or `kept`."""
    upserted = merged.join(
        before.selectExpr(key, "'updated' AS action"), key, "left"
    ).fillna({"action": "inserted"})
    return (
        before.join(merged, key, "left_anti")
        .withColumn("action", lit("kept"))
        .unionByName(upserted)
    )


def top_n(rows: DataFrame, count: int, *order_by: str) -> DataFrame:
    """Return the first `count` rows sorted by terms such as `"ts DESC", "id"`, with a 1-based `rank_no`."""
    sort_columns = [
        desc(term.split()[0]) if term.endswith(" DESC") else asc(term)
        for term in order_by
    ]
    return (
        rows.orderBy(*sort_columns)
        .limit(count)
        .selectExpr(
            "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS rank_no"
        )
    )
