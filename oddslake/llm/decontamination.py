"""Detect benchmark passages in training documents using spaced seeds.

An overlap is a window of consecutive words that matches a window of a benchmark item up to a few word substitutions,
ignoring case and punctuation. A seed hashes the words at the 1s of a mask and skips those at its 0s. The masks are
chosen so that at least one seed avoids the substitutions wherever they occur, so no overlap is missed.

Both sides are joined on their seeds, and each hit is verified by comparing the surrounding words. A bounded-size Bloom
filter first drops training seeds that occur in no item, so only a small fraction of the corpus is shuffled. The filter
has no false negatives.

Some seeds have low selectivity, such as those from a question stem shared by many items or from a short item. These
*weak* seeds are not joined. Instead, each window containing one is hashed under every mask that skips exactly the
allowed number of substitutions. Items that match under such a mask are deduplicated, which bounds the join fan-out to
a few rows per training seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oddslake.llm.batches import chunk_batches, to_list_array, hash_words
from oddslake.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    with_document_key,
    let,
    checkpoint_rows,
    sanitize_text,
)
from oddslake.operators.keyed import join_lookup, union_by_name, summarize

MIN_WORDS = 5

# The filter uses one 64-bit block per seed up to this cap (64 MB). More seeds only raise the false positive rate.
_MAX_FILTER_BLOCKS = 1 << 23
_MIN_FILTER_BLOCKS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching criteria for overlaps and the seed masks used to find them.

    An item with fewer than `window` words must appear in full and is allowed a proportional number of substitutions,
    rounded down: by default, one for 7 or more words. A seed is weak if it occurs in more than `max_contexts` distinct
    contexts across the items. This threshold does not affect the result.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    max_substitutions: int = 2
    max_contexts: int = 8

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError(
                "The window must hold every mask, and have at most 31 words."
            )
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(
                all(start + pos not in substituted for pos in _mask_positions(mask))
                for mask in self.masks
                for start in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"No mask avoids substitutions at words {substituted}, so overlaps would be missed."
                )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def substitutions(self, width: int) -> int:
        """Return the number of substitutions allowed in an overlap of `width` words."""
        return width * self.max_substitutions // self.window

    def first_masks(self, width: int) -> tuple[str, ...]:
        """Return first-pass masks, at least one of which matches somewhere in every overlap of `width` words.

        Overlaps shorter than `window` use a contiguous mask, since they always contain a run of unchanged words.
        """
        return (
            self.masks
            if width == self.window
            else ("1" * (width // (self.substitutions(width) + 1)),)
        )

    def full_masks(self, width: int) -> Iterator[str]:
        """Yield full-width masks, at least one of which matches every overlap of `width` words."""
        for skipped in combinations(range(width), self.substitutions(width)):
            yield "".join("0" if pos in skipped else "1" for pos in range(width))


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _hash_seeds(
    words: np.ndarray, mask: str, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the words selected by `mask` at each of `starts`, or at every position by default."""
    num_seeds = max(len(words) - len(mask) + 1, 0) if starts is None else len(starts)
    hashes = np.full(num_seeds, int(f"1{mask}", 2), np.uint64)
    for pos in _mask_positions(mask):
        hashes *= _HASH_MULTIPLIER
        hashes += (
            words[pos : pos + num_seeds] if starts is None else words[starts + pos]
        )
    return hashes.view(np.int64)


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter. A seed's low bits select a block; its four high bytes each set a bit."""
    num_blocks = min(
        max(1 << item_seeds.count().bit_length(), _MIN_FILTER_BLOCKS),
        _MAX_FILTER_BLOCKS,
    )
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    )
    nonempty_blocks = summarize(
        item_seeds, [f"seed & {num_blocks - 1} AS block"], bits=f"bit_or({bits_expr})"
    ).toArrow()
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(blocks)


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the filter."""
    block = blocks[seeds & (len(blocks) - 1)]
    candidates = np.flatnonzero(block >> (seeds >> 32 & 63) & 1)
    for shift in (40, 48, 56):
        candidates = candidates[
            block[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


@dataclass(frozen=True)
class _SeedExtractor:
    """Extracts seeds from training documents or benchmark items.

    For `plain_widths`, it emits first-pass seeds. For `weak_widths`, it emits the full-width seeds of each window that
    has a first-pass seed in the `weak` Bloom filter. If the `wanted` Bloom filter is set, the texts are treated as
    training documents. Otherwise they are benchmark items, each of which has overlaps of a single width.
    """

    rule: SpacedSeeds
    plain_widths: Sequence[int]
    weak_widths: Sequence[int] = ()
    weak: Broadcast | None = None
    wanted: Broadcast | None = None

    def seeds(self, rows: DataFrame, key_type: str) -> DataFrame:
        """Return one row per seed in `text`, with its `position` and context words (`around`, null outside the text)."""
        schema = f"key {key_type}, seed long, position long, n_words long, width int, around array<int>"
        return rows.mapInArrow(self._of_batches, schema)

    def _of_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        context_offsets = np.arange(-self.rule.reach, self.rule.window)
        for batch in chunk_batches(batches):
            words, offsets = hash_words(batch["text"])
            for width, mask, starts in self._masks(words):
                hashes = _hash_seeds(words, mask, starts)
                candidates = (
                    _probe_bloom_filter(hashes, self.wanted.value)
                    if self.wanted
                    else np.arange(len(hashes))
                )
                positions = candidates if starts is None else starts[candidates]
                row_idx = np.searchsorted(offsets, positions, "right") - 1
                is_valid = positions + len(mask) <= offsets[row_idx + 1]
                if not self.wanted:
                    is_valid &= (
                        np.minimum(np.diff(offsets), self.rule.window)[row_idx] == width
                    )
                if not is_valid.any():
                    continue
                positions = positions[is_valid]
                row_idx = row_idx[is_valid]
                context_idx = np.add.outer(positions, context_offsets)
                out_of_bounds = (context_idx < offsets[row_idx, None]) | (
                    context_idx >= offsets[row_idx + 1, None]
                )
                context_words = pa.array(
                    words.take(context_idx.ravel(), mode="clip").astype(np.int32),
                    mask=out_of_bounds.ravel(),
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_idx),
                        "seed": hashes[candidates[is_valid]],
                        "position": positions - offsets[row_idx],
                        "n_words": np.diff(offsets)[row_idx],
                        "width": np.full(len(positions), width, np.int32),
                        "around": to_list_array(
                            context_words,
                            np.arange(len(positions) + 1) * len(context_offsets),
                        ),
                    }
                )

    def _masks(self, words: np.ndarray) -> Iterator[tuple[int, str, np.ndarray | None]]:
        """Yield (width, mask, starts) tuples, where `starts` is None if the mask applies at every position."""
        for width in self.plain_widths:
            yield from ((width, mask, None) for mask in self.rule.first_masks(width))
        for width in self.weak_widths:
            has_weak_seed = np.zeros(len(words), bool)
            for mask in self.rule.first_masks(width):
                weak_positions = _probe_bloom_filter(
                    _hash_seeds(words, mask), self.weak.value
                )
                has_weak_seed[
                    np.subtract.outer(
                        weak_positions, range(width - len(mask) + 1)
                    ).clip(0)
                ] = True
            starts = np.flatnonzero(has_weak_seed[: max(len(words) - width + 1, 0)])
            yield from (
                (width, mask, starts)
                for mask in self.rule.full_masks(width)
                if len(starts)
            )


def _find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Join document seeds to benchmark item seeds, including each hit's context in the item as `item_words`."""
    items = benchmark.select(
        col("item_id").cast("long").alias("key"), sanitize_text().alias("text")
    )
    first_pass_seeds = _SeedExtractor(config, range(1, config.window + 1)).seeds(
        items, "long"
    )
    item_seeds = checkpoint_rows(
        summarize(
            first_pass_seeds,
            ["seed", "width", "around AS item_words"],
            item_id="min(key)",
        )
    )
    context_counts = summarize(item_seeds, ["seed", "width"], contexts="count(*)")
    weak_seeds = context_counts.filter(
        f"contexts > {config.max_contexts} OR width < {config.window}"
    )
    weak_widths = [
        width for (width,) in weak_seeds.select("width").distinct().collect()
    ]
    weak_filter = None
    if weak_widths:
        weak_filter = _build_bloom_filter(weak_seeds)
        full_width_seeds = _SeedExtractor(config, (), weak_widths, weak_filter).seeds(
            items, "long"
        )
        deduplicated = summarize(
            full_width_seeds,
            ["seed", "width"],
            item="min((key IS NULL AS unnamed, key, around))",
        )
        replacement_seeds = deduplicated.selectExpr(
            "seed", "width", "item.around AS item_words", "item.key AS item_id"
        )
        item_seeds = checkpoint_rows(
            union_by_name(
                [
                    join_lookup(item_seeds, weak_seeds, ["seed", "width"], "left_anti"),
                    replacement_seeds,
                ]
            )
        )
    corpus = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    extractor = _SeedExtractor(
        config,
        [config.window],
        weak_widths,
        weak_filter,
        _build_bloom_filter(item_seeds),
    )
    return (
        extractor.seeds(corpus, DOCUMENT_KEY_TYPE)
        .drop("width")
        .join(item_seeds, "seed")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per seed hit and verified window, with the document `key`, `item_id`, `first_word` and `end_word`.

    `benchmark` must have `item_id` and `text` columns. Word positions are zero-based and the end is exclusive.
    `is_whole` is true if the overlap spans the entire document. If several items share a passage, the smallest id is
    reported.
    """

    def build_bitmask_sql(predicate: str) -> str:
        positions = range(seeds.reach + seeds.window)
        return " | ".join(
            f"IF((around[{i}] = item_words[{i}]) {predicate}, {1 << i}L, 0L)"
            for i in positions
        )

    window_mask = "shiftleft(shiftleft(1L, width) - 1, start)"
    max_mismatches = f"width * {seeds.max_substitutions} DIV {seeds.window}"
    is_match = f"(missing & {window_mask}) = 0 AND bit_count(changed & {window_mask}) <= {max_mismatches}"
    starts = f"filter(sequence(0, {seeds.reach}), start -> {is_match})"
    starts = let(
        starts,
        missing=build_bitmask_sql("IS NULL"),
        changed=build_bitmask_sql("IS FALSE"),
    )
    first_word = f"position - {seeds.reach} + start"
    return (
        _find_seed_hits(docs, benchmark, seeds)
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr(
            "key",
            "item_id",
            f"{first_word} AS first_word",
            f"{first_word} + width AS end_word",
            "n_words = width AS is_whole",
        )
    )


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, min_words: int
) -> DataFrame:
    """Aggregate overlaps to one row per matching document."""
    aggs = {
        "item_id": "min(item_id)",
        "first_word": "min(first_word)",
        "end_word": "max(end_word)",
    }
    max_width = "max(end_word - first_word)"
    is_contaminated = f"{max_width} >= {min_words} OR any(is_whole)"
    return checkpoint_rows(
        summarize(
            find_overlaps(docs, benchmark, seeds),
            ["key"],
            contaminated=is_contaminated,
            **aggs,
            width=max_width,
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the smallest matching `item_id` and the affected word span.

    Items of any length are matched. `first_word` and `end_word` span all overlaps, `width` is the word count of the
    longest, and all are null if there is no overlap. Items with fewer than `min_words` words can match by chance, so
    they are reported but only mark a document as contaminated if they make up its entire text.

    Null and empty texts are clean, as are all documents if the benchmark is empty. Duplicate rows are preserved, and
    rows with a null or duplicate id are each evaluated on their own text. Processing a text takes tens of times its
    size in task memory.
    """
    joined = docs.select(document_key().alias("key")).join(
        _summarize_overlaps(docs, benchmark, seeds, min_words), "key", "left"
    )
    return joined.selectExpr(
        "key.doc_id",
        "contaminated IS TRUE AS contaminated",
        "* EXCEPT (key, contaminated)",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the rows that `detect_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        _summarize_overlaps(docs, benchmark, seeds, min_words)
        .filter("contaminated")
        .select("key")
    )
    return (
        with_document_key(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
