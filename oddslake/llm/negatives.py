"""Hard negative mining for contrastive training, using exact integer scores of every anchor against every row.

Vectors are quantized and packed into bit planes once (see `bit_planes`). Anchors are then partitioned into groups and
rows into shards, and each *tile* (one group paired with one shard) runs as a task. The task keeps its anchors in
memory, scores its rows as a stream against the anchors' subset-sum tables, and returns only the top k per anchor. One
search finds the positives, and a second finds the negatives within a score band below each positive.

Tiles are hash-partitioned by id, so a label or vector shared by most rows causes no skew. Nothing is broadcast, and
the driver collects only one row of statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, floor, isnull, transform

from oddslake.llm.batches import to_binary_array, flatten_bytes
from oddslake.llm.bit_planes import BitPlaneFormat
from oddslake.llm.corpus import checkpoint_rows
from oddslake.llm.vectors import as_doubles, to_padded_matrix, is_finite_vector
from oddslake.operators.keyed import union_by_name, summarize

# Number of anchors and rows that a task scores at a time.
_BLOCK_ANCHORS, _BLOCK_ROWS = 128, 4096
# Minimum number of anchor-row pairs that justifies a separate task.
_MIN_TILE_PAIRS = 1 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each vector element x is quantized to floor(`scale` * x). An anchor gets at most `positives` positives, and each
    positive at most `negatives` negatives that score from `low_percent` to `high_percent` of its score. Anything
    closer is likely a mislabelled positive. The tile size, about `tile_anchors` by `tile_rows`, does not affect the
    result.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    tile_anchors: int = 8192
    tile_rows: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.tile_anchors, self.tile_rows) < 1:
            raise ValueError("Counts and tile sizes must be positive.")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "low_percent and high_percent must rise in that order, from 0 to 100."
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from rows of `vec_id`, `embedding` and an integer `label`.

    An anchor's positives are the top-scoring other rows with the same label. A positive's negatives are the
    top-scoring rows with a different label within its score band. Rows are ranked by descending score, with ties
    broken by the smaller id. The result has `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`,
    `positive_score` and `negative_score`. A positive with an empty band produces no rows, as does an empty input.

    Rows with a null id, label or vector, or with a null or non-finite element, are dropped. Rows are deduplicated by
    id, keeping one with the smallest label. Shorter vectors are zero-padded, and other columns are ignored.

    Raises:
        ValueError: If the vector norms are so large that a score could overflow 64 bits.
    """
    valid_df = embeddings.filter(
        is_finite_vector() & col("vec_id").isNotNull() & col("label").isNotNull()
    ).select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        transform(as_doubles(), lambda x: floor(x * config.scale)).alias("vector"),
    )
    stats = valid_df.selectExpr(
        "count(*) AS rows",
        "count_if(is_anchor) AS anchors",
        "coalesce(max(size(vector)), 0) AS dimensions",
        "coalesce(max(greatest(array_max(vector), ~array_min(vector))), 0) AS magnitude",
        "coalesce(max(aggregate(vector, 0D, (total, entry) -> total + double(entry) * entry)), 0) AS squared_length",
    ).first()
    tiling = _Tiling.of(
        stats, config, embeddings.sparkSession.sparkContext.defaultParallelism
    )
    rows = _packed(valid_df, tiling.planes)
    anchors = rows.filter("is_anchor")

    unbounded_anchors = anchors.selectExpr(
        "*", f"array({1 - 2**63}L) AS lows", f"array({2**63 - 1}L) AS highs"
    )
    matches = tiling.search(
        unbounded_anchors, rows, same_label=True, count=config.positives
    )
    positives = checkpoint_rows(
        summarize(
            matches,
            ["anchor_id"],
            positives="sort_array(collect_list((rank, vec_id, score)))",
        )
    )

    def bounds_sql(rounding: str, percent: int) -> str:
        return f"transform(positives.score, score -> bigint({rounding}(score * {percent / 100:.2f})))"

    bands = positives.selectExpr(
        "anchor_id AS vec_id",
        f"{bounds_sql('ceil', config.low_percent)} AS lows",
        f"{bounds_sql('floor', config.high_percent)} AS highs",
    )
    negatives = tiling.search(
        anchors.join(bands, "vec_id"), rows, same_label=False, count=config.negatives
    )
    return negatives.join(positives, "anchor_id").selectExpr(
        "anchor_id",
        "positives[band].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[band].score AS positive_score",
        "score AS negative_score",
    )


def _packed(valid_df: DataFrame, planes: BitPlaneFormat) -> DataFrame:
    """Replace each vector with its packed bit `planes` and deduplicate by id."""

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        packed = planes.pack(to_padded_matrix(vectors, 8 * planes.groups))
        return to_binary_array(
            packed.ravel(), np.arange(len(vectors) + 1) * planes.bits * planes.groups
        )

    packed_df = valid_df.withColumn("planes", pack("vector"))
    return checkpoint_rows(
        summarize(packed_df, ["vec_id"], row="min((label, planes, is_anchor))").select(
            "vec_id", "row.*"
        )
    )


@dataclass(frozen=True)
class _Tiling:
    """The bit-plane format of the vectors, and the number of anchor `groups` and row `shards`."""

    planes: BitPlaneFormat
    groups: int
    shards: int

    @classmethod
    def of(cls, stats: Row, config: MiningConfig, parallelism: int) -> _Tiling:
        # No inner product exceeds the largest squared norm. The margin covers rounding error in its sum.
        score_limit = ceil(stats.squared_length * (1 + 1e-9))
        if score_limit >= 2**63:
            raise ValueError(
                "Scores would not fit 64 bits. Normalize the vectors or lower the scale."
            )
        planes = BitPlaneFormat(
            stats.magnitude.bit_length() + 1,
            max(ceil(stats.dimensions / 8), 1),
            score_limit,
        )
        groups = max(ceil(stats.anchors / config.tile_anchors), 1)
        target_tasks = min(parallelism, stats.anchors * stats.rows // _MIN_TILE_PAIRS)
        return cls(
            planes,
            groups,
            max(ceil(stats.rows / config.tile_rows), ceil(target_tasks / groups), 1),
        )

    def search(
        self, anchors: DataFrame, rows: DataFrame, same_label: bool, count: int
    ) -> DataFrame:
        """Return the top `count` rows in each of an anchor's score bands, excluding the anchor itself.

        `same_label` selects rows with either the anchor's label or a different one. An anchor's bands are given by its
        `lows` and `highs` arrays. The result has `anchor_id`, the `band` index, and each row's `vec_id`, `score` and
        `rank`.
        """

        def replicate_to_tiles(
            df: DataFrame,
            buckets: int,
            bucket_stride: int,
            replicas: int,
            replica_stride: int,
        ) -> DataFrame:
            first_tile = f"int(pmod(xxhash64(vec_id), {buckets})) * {bucket_stride}"
            last_tile = f"{first_tile} + {(replicas - 1) * replica_stride}"
            return df.selectExpr(
                "* EXCEPT (is_anchor)",
                f"explode(sequence({first_tile}, {last_tile}, {replica_stride})) AS tile",
            )

        combined = union_by_name(
            [
                replicate_to_tiles(anchors, self.groups, self.shards, self.shards, 1),
                replicate_to_tiles(rows, self.shards, 1, self.groups, self.shards),
            ]
        )
        tiles = combined.repartitionById(self.groups * self.shards, "tile")
        candidates = tiles.sortWithinPartitions(isnull("lows"), "vec_id").mapInArrow(
            partial(_search_tile, self.planes, same_label, count),
            "anchor_id long, band int, vec_id long, score long",
        )
        rank_sql = "row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("*", rank_sql).filter(f"rank <= {count}")


def _search_tile(
    planes: BitPlaneFormat,
    same_label: bool,
    count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search one tile. The input must contain its anchors first, followed by its rows sorted by id."""
    blocks: list[_AnchorBlock] = []
    for are_anchors, group in groupby(
        _split_after_anchors(batches), lambda batch: batch["lows"].null_count == 0
    ):
        if are_anchors:
            anchors = pa.concat_batches(list(group)).sort_by("label")
            blocks = [
                _AnchorBlock(block, planes, same_label, count)
                for block in _slice_batches([anchors], _BLOCK_ANCHORS)
            ]
            continue
        for rows in _slice_batches(group, _BLOCK_ROWS):
            for block in blocks:
                block.consider(rows)
    return (block.best() for block in blocks)


def _split_after_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        num_anchors = len(batch) - batch["lows"].null_count
        yield from filter(len, (batch[:num_anchors], batch[num_anchors:]))


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _to_numpy_columns(
    rows: pa.RecordBatch, planes: BitPlaneFormat
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = flatten_bytes(rows["planes"])[0].reshape(
        len(rows), planes.bits, planes.groups
    )
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), packed


class _AnchorBlock:
    """A block of anchors with a running top k indexed by anchor, band and rank. Empty slots score below any band."""

    _VACANT = np.iinfo(np.int64).min

    def __init__(
        self,
        anchors: pa.RecordBatch,
        planes: BitPlaneFormat,
        same_label: bool,
        count: int,
    ) -> None:
        self._planes = planes
        self._same_label = same_label
        self._count = count
        self._ids, self._labels, self._packed = _to_numpy_columns(anchors, planes)
        self._lows = to_padded_matrix(anchors["lows"])
        self._highs = to_padded_matrix(anchors["highs"])
        self._has_band = (
            np.arange(self._lows.shape[1])
            < anchors["lows"].value_lengths().to_numpy()[:, None]
        )
        self._best_scores = np.full((*self._lows.shape, count), self._VACANT)
        self._best_ids = np.zeros_like(self._best_scores)

    def consider(self, rows: pa.RecordBatch) -> None:
        """Merge rows into the top k. Ids must ascend within and across calls, because the earlier row wins a tie."""
        ids, labels, packed = _to_numpy_columns(rows, self._planes)
        if self._same_label:
            has_anchor_label = np.isin(labels, self._labels)
            ids = ids[has_anchor_label]
            labels = labels[has_anchor_label]
            packed = packed[has_anchor_label]
        if not len(ids):
            return
        scores = self._planes.scores(
            self._planes.subset_sums(self._planes.unpack(self._packed)), packed
        )
        limits = np.iinfo(scores.dtype)
        is_excluded = ((self._labels[:, None] == labels) != self._same_label) | (
            self._ids[:, None] == ids
        )
        np.putmask(scores, is_excluded, limits.min)

        top_scores = np.empty_like(self._best_scores)
        top_ids = np.empty_like(self._best_ids)
        anchor_idx = np.arange(len(scores))
        for band, high in enumerate(
            self._highs.clip(limits.min, limits.max).astype(scores.dtype).T
        ):
            remaining = np.where(scores <= high[:, None], scores, limits.min)
            for rank in range(self._count):
                best_idx = remaining.argmax(axis=1)
                top_scores[:, band, rank], top_ids[:, band, rank] = (
                    remaining[anchor_idx, best_idx],
                    ids[best_idx],
                )
                remaining[anchor_idx, best_idx] = limits.min
        top_scores[top_scores == limits.min] = self._VACANT

        all_scores = np.dstack([self._best_scores, top_scores])
        all_ids = np.dstack([self._best_ids, top_ids])
        order = np.argsort(~all_scores, kind="stable")[..., : self._count]
        self._best_scores, self._best_ids = (
            np.take_along_axis(values, order, 2) for values in (all_scores, all_ids)
        )

    def best(self) -> pa.RecordBatch:
        """Return the top-k rows whose scores fall within their band."""
        in_band = (self._best_scores >= self._lows[..., None]) & self._has_band[
            ..., None
        ]
        anchor_idx, band_idx, _ = np.nonzero(in_band)
        return pa.record_batch(
            {
                "anchor_id": self._ids[anchor_idx],
                "band": band_idx.astype(np.int32),
                "vec_id": self._best_ids[in_band],
                "score": self._best_scores[in_band],
            }
        )
