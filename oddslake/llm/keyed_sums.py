"""Count keys extracted from texts and sum lookup values over each text's keys, for lookup tables of any size.

A model that assigns a value to each word or byte context has one row per distinct key in the corpus. The most frequent
keys, up to a fixed limit, are broadcast and cover most occurrences. The remaining occurrences are resolved by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from oddslake.llm.batches import chunk_batches, to_list_array, segment_sums
from oddslake.llm.corpus import checkpoint_rows
from oddslake.operators.keyed import union_by_name, summarize

# Maps an array of texts to a flat array of int64 keys and each text's offset into it.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MAX_BUFFERED_KEYS = 1 << 21


def count_keys(
    docs: DataFrame, extractors: Mapping[str, KeyExtractor]
) -> dict[str, DataFrame]:
    """Return a table per extractor with each `key`'s count in all texts (`seen`) and in training texts (`trained`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in chunk_batches(batches):
            for is_train in (True, False):
                texts = batch["text"].filter(
                    batch["trained"].to_numpy(zero_copy_only=False) == is_train
                )
                for kind, extract_keys in enumerate(extractors.values()):
                    keys, counts = np.unique(extract_keys(texts)[0], return_counts=True)
                    kinds = np.full(len(keys), kind, np.int8)
                    buffer.append(
                        pa.record_batch(
                            {
                                "kind": kinds,
                                "key": keys,
                                "seen": counts,
                                "trained": counts * is_train,
                            }
                        )
                    )
            if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
                buffer = _merge_counts(buffer)
                if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS // 2:
                    yield from buffer
                    buffer = []
        yield from _merge_counts(buffer)

    partial_counts = docs.select("text", "trained").mapInArrow(
        count_partition, "kind byte, key long, seen long, trained long"
    )
    totals = checkpoint_rows(
        summarize(
            partial_counts, ["kind", "key"], seen="sum(seen)", trained="sum(trained)"
        )
    )
    return {
        name: totals.where(f"kind = {kind}").drop("kind")
        for kind, name in enumerate(extractors)
    }


def _merge_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Merge partial counts into one batch per kind, with one row per key."""
    merged = []
    for kind in {batch["kind"][0] for batch in batches if batch}:
        rows = pa.concat_batches(
            [batch for batch in batches if batch and batch["kind"][0] == kind]
        )
        order = np.argsort(keys := rows["key"].to_numpy(), kind="stable")
        group_starts = np.flatnonzero(
            np.concatenate([[True], np.diff(keys[order]) != 0])
        )
        sums = {
            name: np.add.reduceat(rows[name].to_numpy()[order], group_starts)
            for name in ("seen", "trained")
        }
        merged.append(
            pa.record_batch(
                {
                    "kind": rows["kind"][: len(group_starts)],
                    "key": keys[order[group_starts]],
                    **sums,
                }
            )
        )
    return merged


def sum_values(
    docs: DataFrame,
    extractors: Mapping[str, KeyExtractor],
    lookup_tables: Mapping[str, DataFrame],
    max_broadcast_keys: int,
) -> DataFrame:
    """Look up each text's keys and sum their values, replacing `text` with three columns per kind of key.

    `<kind>_keys` counts the text's keys, `<kind>_found` counts those in the lookup table, and `<kind>_sum` sums their
    values. Each lookup table has one row per `key`, with its `value` and occurrence count (`seen`).
    """
    passthrough_cols = [column for column in docs.columns if column != "text"]
    frequent_lookups = {
        name: _most_frequent_keys(lookup_tables[name], max_broadcast_keys)
        for name in extractors
    }
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(frequent_lookups)

    def sum_frequent_values(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            columns = {column: batch[column] for column in passthrough_cols}
            for name, extract_keys in extractors.items():
                (keys, offsets), (index, values) = (
                    extract_keys(batch["text"]),
                    broadcast_lookups.value[name],
                )
                lookup_indices = index.get_indexer(keys)
                rare_indices = np.flatnonzero(lookup_indices < 0)
                columns[f"{name}_keys"] = np.diff(offsets)
                columns[f"{name}_sum"] = segment_sums(values[lookup_indices], offsets)
                columns[f"{name}_rare"] = to_list_array(
                    keys[rare_indices], np.searchsorted(rare_indices, offsets)
                )
            yield pa.record_batch(columns)

    passthrough_fields = [
        f"{column} {dict(docs.dtypes)[column]}" for column in passthrough_cols
    ]
    added_fields = [
        f"{name}_keys long, {name}_sum double, {name}_rare array<long>"
        for name in extractors
    ]
    # Checkpointing makes the row ids stable, so they can serve as a join key even for duplicate rows.
    rows = docs.mapInArrow(
        sum_frequent_values, ", ".join(passthrough_fields + added_fields)
    )
    rows = checkpoint_rows(rows.withColumn("row_no", monotonically_increasing_id()))
    rare_values = union_by_name(
        rows.selectExpr("row_no", f"explode({name}_rare) AS key")
        .join(lookup_tables[name].selectExpr("key", f"value AS {name}"), "key")
        .drop("key")
        for name in extractors
    )
    agg_exprs = {
        name: f"(count({name}) AS n, sum({name}) AS sum)" for name in extractors
    }
    rare_sums = summarize(rare_values, ["row_no"], **agg_exprs)
    total_exprs = [
        expr
        for name in extractors
        for expr in (
            f"{name}_keys",
            f"{name}_frequent + coalesce({name}.n, 0) AS {name}_found",
            f"{name}_sum + coalesce({name}.sum, 0) AS {name}_sum",
        )
    ]
    rows = rows.withColumns(
        {
            f"{name}_frequent": F.expr(f"{name}_keys - size({name}_rare)")
            for name in extractors
        }
    )
    return rows.join(rare_sums, "row_no", "left").selectExpr(
        *passthrough_cols, *total_exprs
    )


def _most_frequent_keys(table: DataFrame, limit: int) -> tuple[pd.Index, np.ndarray]:
    """Collect up to `limit` of the most frequent keys and their values, with a trailing 0 as the default value."""
    tiered = table.withColumn("tier", F.expr("int(4 * log2(seen))"))
    tier_counts = sorted(tiered.groupBy("tier").count().collect(), reverse=True)
    top_tiers = [
        tier
        for (tier, _), total in zip(
            tier_counts, np.cumsum([count for _, count in tier_counts])
        )
        if total <= limit
    ]
    rows = tiered.where(col("tier").isin(top_tiers)).select("key", "value").toArrow()
    return pd.Index(rows["key"].to_numpy()), np.append(rows["value"].to_numpy(), 0.0)
