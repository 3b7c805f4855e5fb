"""Exact substring deduplication: remove all text that occurs more than once in a corpus, by column-wise suffix sorting.

A *window* is a substring of `min_bytes` bytes. Building one Burrows-Wheeler transform (BWT) for the whole corpus
would take one round per byte of its longest document, so the corpus is first partitioned into small collections of
short strings, with equal windows co-located:

1. A window's *anchor* is its minimizer, the smallest hash of its k-mers (k <= 64 bytes), so equal windows have equal
   anchors. A *fragment* is a run of consecutive windows with the same anchor, and is less than two windows long.
2. A fragment with a unique anchor contains no repeat, unless it is *periodic*: the anchor occurs in it twice.
   Identical fragments are deduplicated by hash and marked as fully repeated, so copies cost as much as one document.
3. The remaining fragments are grouped by anchor into collections, after trimming the ends that a longer k-mer shows
   to be unique. Their BWT and longest common prefix (LCP) arrays are built one column per round. Rounds are grouped
   into passes. Each pass streams the partial arrays from the previous checkpoint on shared storage and writes the next.
4. A suffix that shares a full window with an adjacent suffix in sorted order starts a repeat.

A skewed anchor with many distinct fragments, such as a widely quoted passage, is salted into several partitions
(`part`) by a second hash. If a window's hash occurs once in its partition and also in another, a fragment containing
it is replicated from that other partition. The hash only selects the replica: step 4 decides if the window repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from oddslake.llm.batches import (
    chunk_batches,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_positions,
    find_true_runs,
    rebatch_by_key,
)
from oddslake.llm.bwt import BwtCollection, lcp_dtype
from oddslake.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    let,
    checkpoint_rows,
    sanitize_text,
)
from oddslake.operators.keyed import join_lookup, union_by_name, summarize

_ANCHOR_BLOCK_SIZE = 1 << 15
_STRINGS_PER_COLLECTION = 1024
_WINDOWS_PER_BUCKET = 1 << 20
_WINDOW_DTYPE = np.dtype(
    [("digest", np.int64), ("part", np.int64), ("fragment", np.int64), ("alone", bool)]
)
_FRAGMENT_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, start int, length int, anchor long, digest long, periodic boolean"
_SPAN_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, start int, length int"
_COLLECTION_SCHEMA = (
    f"keys array<{DOCUMENT_KEY_TYPE}>, starts array<int>, lengths array<int>, text binary, "
    "columns int, bwt binary, lcp binary, rows array<long>"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    columns_per_pass: int = 128,
    max_variants: int = 256,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also occurs elsewhere, in any document.

    All occurrences are removed, including overlapping ones, and matching uses the original input text. For each row,
    returns `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as byte offsets `start` and exclusive `end`) and
    `kept`, the remaining UTF-8 bytes, which may be cut in the middle of a character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows count as repeats of
    each other and each produces an output row. Rows with a null or shared id are separate documents. `max_variants`
    roughly caps an anchor's fragments per partition; neither it nor `columns_per_pass` affects the result.
    """
    corpus = docs.select(
        document_key().alias("key"), sanitize_text().cast("binary").alias("text")
    )
    spans_by_doc = summarize(
        find_repeated_spans(corpus, min_bytes, columns_per_pass, max_variants),
        ["key"],
        covered="sort_array(collect_set(shiftleft(bigint(start), 32) | (start + length)))",
    )
    # Merge intervals: with starts and ends sorted independently, a new span begins where a start exceeds the prior end.
    merged_spans_sql = let(
        """zip_with(
            filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
            filter(ends, (end, i) -> coalesce(get(starts, i + 1) > end, true)),
            (start, end) -> (start AS start, end AS end))""",
        packed="coalesce(covered, array())",
        starts="transform(packed, span -> int(shiftright(span, 32)))",
        ends=f"sort_array(transform(packed, span -> int(span & {2**32 - 1})))",
    )
    gaps_sql = """transform(
        concat(array(0), spans.end),
        (end, i) -> string(substr(text, end + 1, coalesce(get(spans, i).start, length(text)) - end)))"""
    return (
        join_lookup(corpus, spans_by_doc, "key", "left")
        .selectExpr("key.doc_id", "text", f"{merged_spans_sql} AS spans")
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "spans",
            f"binary(array_join({gaps_sql}, '')) AS kept",
        )
    )


def find_repeated_spans(
    corpus: DataFrame, min_bytes: int, columns_per_pass: int, max_variants: int
) -> DataFrame:
    """Return spans (`key`, `start`, `length`) whose union is exactly the repeated windows of each binary `text`."""
    if min(min_bytes, columns_per_pass, max_variants) < 1:
        raise ValueError(
            "min_bytes, columns_per_pass and max_variants must be positive."
        )
    fragments = checkpoint_rows(
        corpus.mapInArrow(partial(_find_fragments, min_bytes), _FRAGMENT_SCHEMA)
    )
    periodic_agg = {"periodic": "bool_or(periodic)"}
    repeated_anchors = summarize(
        fragments, ["anchor"], uses="count(*)", **periodic_agg
    ).filter("uses > 1 OR periodic")
    candidates = checkpoint_rows(
        join_lookup(fragments, repeated_anchors.select("anchor"), "anchor")
    )
    variants = summarize(
        candidates,
        ["anchor", "digest"],
        first="min((key, start, length))",
        **periodic_agg,
    )
    unresolved_anchors = summarize(
        variants, ["anchor"], variants="count(*)", **periodic_agg
    ).filter("variants > 1 OR periodic")
    partition_sql = (
        f"xxhash64(anchor, pmod(digest, ceil(variants / {max_variants}))) AS part"
    )
    ranges_by_doc = summarize(
        join_lookup(variants, unresolved_anchors, "anchor"),
        ["first.key AS key"],
        wanted=f"collect_list(struct(first.start, first.length, {partition_sql}, variants > {max_variants} AS is_split))",
    )
    fragment_texts = checkpoint_rows(
        join_lookup(corpus, checkpoint_rows(ranges_by_doc), "key")
        .dropDuplicates(["key"])
        .selectExpr("key", "text", "inline(wanted)")
        .selectExpr(
            "key",
            "start",
            "part",
            "is_split",
            "substr(text, start + 1, length) AS text",
        )
    )
    replicas = _find_cross_partition_fragments(
        fragment_texts.filter("is_split"), min_bytes
    )
    return union_by_name(
        spans.select("key", "start", "length")
        for spans in (
            join_lookup(
                candidates,
                _find_duplicate_keys(candidates, "anchor", "digest"),
                ["anchor", "digest"],
            ),
            _sort_suffixes(
                union_by_name([fragment_texts, replicas]), min_bytes, columns_per_pass
            ),
        )
    )


def _find_cross_partition_fragments(
    fragment_texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the fragments of salted anchors that must be replicated, each with its destination `part`.

    Window hashes are deduplicated within each partition and shuffled as one packed array per hash bucket.
    """
    if not (num_fragments := fragment_texts.count()):
        return fragment_texts.limit(0)
    shuffle_partitions = int(
        fragment_texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, num_fragments * min_bytes // _WINDOWS_PER_BUCKET)
    with_ids = fragment_texts.withColumn("fragment", xxhash64("text"))
    by_part = with_ids.repartition("part").sortWithinPartitions("part")
    window_hashes = by_part.mapInArrow(
        partial(_hash_windows, min_bytes, buckets), "bucket long, windows binary"
    )
    by_bucket = window_hashes.repartition("bucket").sortWithinPartitions("bucket")
    replica_targets = by_bucket.mapInArrow(
        partial(_pair_windows, buckets), "part long, fragment long"
    ).distinct()
    return checkpoint_rows(
        replica_targets.join(with_ids.drop("part"), "fragment").drop("fragment")
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)


def _sort_suffixes(
    fragment_texts: DataFrame, min_bytes: int, columns_per_pass: int
) -> DataFrame:
    """Build the BWT collections in checkpointed passes and extract the repeated spans from the completed arrays."""
    num_passes = -(-(2 * min_bytes - _kmer_length(min_bytes)) // columns_per_pass)
    df = fragment_texts.repartition("part").sortWithinPartitions("part")
    read = _pack_collections
    for _ in range(num_passes - 1):
        pass_fn = partial(
            _run_pass, read, _serialize_collection, min_bytes, columns_per_pass
        )
        df = checkpoint_rows(df.mapInArrow(pass_fn, _COLLECTION_SCHEMA))
        read = _deserialize_collections
    return checkpoint_rows(
        df.mapInArrow(
            partial(
                _run_pass, read, _extract_repeat_spans, min_bytes, columns_per_pass
            ),
            _SPAN_SCHEMA,
        )
    )


def _kmer_length(min_bytes: int) -> int:
    """Return the k-mer length used for anchors: a power of two, at most 64 and at most half a window."""
    return min(64, 1 << max(min_bytes.bit_length() - 2, 0))


def _compute_anchors(
    data: np.ndarray, min_bytes: int, kmer_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window and the hash of each k-mer of `kmer_length` bytes.

    Both the hashes and their sliding minimum are computed by repeatedly doubling the width.
    """
    width = min(kmer_length, 8)
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    while width < kmer_length:
        step = min(width, kmer_length - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * np.uint64(
            0xBF58476D1CE4E5B9
        ) + hashes[step:]
        width += step
    kmer_hashes = hashes
    while width < min_bytes:
        step = min(width - kmer_length + 1, min_bytes - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes.view(np.int64), kmer_hashes.view(np.int64)


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    substrings = map(
        memoryview(data).__getitem__,
        map(slice, starts.tolist(), (starts + lengths).tolist()),
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
    ).view(np.int64)


def _find_fragments(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    kmer_length = _kmer_length(min_bytes)
    max_windows = min_bytes - kmer_length + 1
    for batch in chunk_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        runs, anchor_positions = [], []
        for row, (begin, end) in enumerate(
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ):
            for block_start in range(begin, end - min_bytes + 1, _ANCHOR_BLOCK_SIZE):
                anchors, kmer_hashes = _compute_anchors(
                    data[block_start:end][: _ANCHOR_BLOCK_SIZE + min_bytes - 1],
                    min_bytes,
                    kmer_length,
                )
                anchor_positions.append(
                    block_start + np.flatnonzero(anchors == kmer_hashes[: len(anchors)])
                )
                bounds = np.concatenate(
                    [
                        [0],
                        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                        [len(anchors)],
                    ]
                )
                runs.append(
                    (
                        np.full(len(bounds) - 1, row),
                        block_start + bounds[:-1],
                        bounds[1:] - bounds[:-1],
                        anchors[bounds[:-1]],
                    )
                )
        if not runs:
            continue
        rows, starts, window_counts, anchors = map(np.concatenate, zip(*runs))
        # Periodic text can keep the same anchor indefinitely, so split long runs.
        fragment_counts = -(-window_counts // max_windows)
        run_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
        run_offsets = segment_positions(fragment_counts) * max_windows
        rows = rows[run_ids]
        starts = starts[run_ids] + run_offsets
        lengths = (
            np.minimum(window_counts[run_ids] - run_offsets, max_windows)
            + min_bytes
            - 1
        )
        # If a window starts with its anchor and the next window has the same anchor, the anchor occurs twice.
        first_rank, last_rank = np.searchsorted(
            np.concatenate(anchor_positions), [starts, starts + lengths - min_bytes]
        )
        yield pa.record_batch(
            {
                **_build_span_columns(
                    batch["key"].take(rows), starts - offsets[rows], lengths
                ),
                "anchor": anchors[run_ids],
                "digest": _compute_digests(data, starts, lengths),
                "periodic": first_rank < last_rank,
            }
        )


def _hash_windows(
    min_bytes: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "part", 4 * _STRINGS_PER_COLLECTION):
        data, offsets = flatten_bytes(batch["text"])
        window_counts = np.diff(offsets) - min_bytes + 1
        rows = np.repeat(np.arange(len(batch)), window_counts)
        windows = np.ones(len(rows), _WINDOW_DTYPE)
        windows["digest"] = _compute_digests(
            data,
            offsets[rows] + segment_positions(window_counts),
            np.full(len(rows), min_bytes),
        )
        windows["part"], windows["fragment"] = (
            batch[name].to_numpy()[rows] for name in ("part", "fragment")
        )
        windows = _deduplicate_windows(
            windows[np.argsort(windows["digest"], kind="stable")], ["digest", "part"]
        )
        bucket_ids, bucket_sizes = np.unique(
            windows["digest"] % buckets, return_counts=True
        )
        packed = windows[np.argsort(windows["digest"] % buckets)].view(np.uint8)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "windows": to_binary_array(
                    packed, lengths_to_offsets(bucket_sizes) * _WINDOW_DTYPE.itemsize
                ),
            }
        )


def _pair_windows(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each window unique in its partition with another fragment sharing its hash, buffering only one bucket."""
    carryover = np.zeros(0, _WINDOW_DTYPE)
    for batch in batches:
        windows = np.concatenate(
            [carryover, flatten_bytes(batch["windows"])[0].view(_WINDOW_DTYPE)]
        )
        windows = windows[np.argsort(windows["digest"], kind="stable")]
        run_starts, run_ends = (
            np.searchsorted(windows["digest"], windows["digest"], side)
            for side in ("left", "right")
        )
        target_indices = np.flatnonzero(windows["alone"] & (run_ends - run_starts > 1))
        source_indices = run_starts[target_indices] + (
            run_starts[target_indices] == target_indices
        )
        yield pa.record_batch(
            {
                "part": windows["part"][target_indices],
                "fragment": windows["fragment"][source_indices],
            }
        )
        carryover = _deduplicate_windows(
            windows[windows["digest"] % buckets == batch["bucket"][-1].as_py()],
            ["digest"],
        )


def _deduplicate_windows(windows: np.ndarray, fields: list[str]) -> np.ndarray:
    """Keep the first of each run of windows with equal `fields`, clearing its `alone` flag if it had duplicates."""
    run_starts = np.flatnonzero(
        np.append(True, windows[fields][1:] != windows[fields][:-1])
    )
    deduplicated = windows[run_starts]
    deduplicated["alone"] &= np.diff(run_starts, append=len(windows)) == 1
    return deduplicated


def _build_span_columns(
    keys: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    return {
        "key": keys,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }


# A BWT collection, with the source document key and byte offset of each of its strings.
LocatedCollection = tuple[BwtCollection, pa.Array, np.ndarray]


def _run_pass(
    read, write, min_bytes: int, rounds: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for collection, keys, starts in read(batches, min_bytes):
        collection.advance(rounds)
        yield write(collection, keys, starts)


def _pack_collections(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[LocatedCollection]:
    for batch in rebatch_by_key(batches, "part", _STRINGS_PER_COLLECTION):
        # Fragments are already distinct, but a replicated fragment may appear in several of this batch's partitions.
        fragments = batch.take(
            np.unique(batch["text"].dictionary_encode().indices, return_index=True)[1]
        )
        data, offsets = flatten_bytes(fragments["text"])
        rows, starts, lengths = _find_candidate_ranges(data, offsets, min_bytes)
        if len(rows):
            text = data[np.repeat(starts, lengths) + segment_positions(lengths)]
            doc_offsets = fragments["start"].to_numpy()[rows] + (
                starts - offsets[rows]
            ).astype(np.int32)
            yield BwtCollection.begin(text, lengths, min_bytes), fragments["key"].take(
                rows
            ), doc_offsets


def _find_candidate_ranges(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Recompute anchors with much longer k-mers, and trim leading and trailing windows whose anchor is then unique.

    Returns the row index, start and length of each trimmed fragment, longest first.
    """
    anchors, kmer_hashes = _compute_anchors(data, min_bytes, min_bytes - min_bytes // 6)
    window_counts = np.diff(offsets) - min_bytes + 1
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[rows] + segment_positions(window_counts)
    kmer_hashes = np.sort(kmer_hashes)
    is_candidate = (
        np.searchsorted(kmer_hashes, anchors[starts], "right")
        - np.searchsorted(kmer_hashes, anchors[starts])
        > 1
    )
    starts = starts[is_candidate]
    rows, first_indices, window_counts = np.unique(
        rows[is_candidate], return_index=True, return_counts=True
    )
    lengths = (
        starts[first_indices + window_counts - 1] - starts[first_indices] + min_bytes
    )
    order = np.argsort(-lengths, kind="stable")
    return rows[order], starts[first_indices][order], lengths[order]


def _serialize_collection(
    collection: BwtCollection, keys: pa.Array, starts: np.ndarray
) -> pa.RecordBatch:
    def to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
        return to_list_array(values, np.array([0, len(values)]))

    return pa.record_batch(
        {
            "keys": to_single_row_list(keys),
            "starts": to_single_row_list(starts),
            "lengths": to_single_row_list(collection.lengths.astype(np.int32)),
            "text": [collection.text.tobytes()],
            "columns": pa.array([collection.columns], pa.int32()),
            "bwt": [collection.bwt.tobytes()],
            "lcp": [collection.lcp.tobytes()],
            "rows": to_single_row_list(collection.rows),
        }
    )


def _deserialize_collections(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[LocatedCollection]:
    for batch in batches:
        for keys, starts, lengths, text, columns, bwt, lcp, rows in zip(*batch.columns):
            collection = BwtCollection(
                text=np.frombuffer(text.as_buffer(), np.uint8),
                lengths=lengths.values.to_numpy(),
                depth=min_bytes,
                columns=columns.as_py(),
                bwt=np.frombuffer(bwt.as_buffer(), np.uint8),
                lcp=np.frombuffer(lcp.as_buffer(), lcp_dtype(min_bytes)),
                rows=rows.values.to_numpy(),
            )
            yield collection, keys.values, starts.values.to_numpy()


def _extract_repeat_spans(
    collection: BwtCollection, keys: pa.Array, starts: np.ndarray
) -> pa.RecordBatch:
    """Return one span for each run of repeated windows in a fully built collection."""
    offsets = lengths_to_offsets(collection.lengths)
    run_starts, run_ends = find_true_runs(collection.repeated(), offsets)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    spans = _build_span_columns(
        keys.take(rows),
        starts[rows] + run_starts - offsets[rows],
        run_ends - run_starts + collection.depth - 1,
    )
    return pa.record_batch(spans)
