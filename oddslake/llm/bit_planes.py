"""Exact integer inner products using lookup tables (the Method of Four Russians).

Vectors are stored as bit planes: plane b holds bit b of every entry in two's complement, eight dimensions per byte.
Each byte selects a subset of its eight dimensions, so a table of an anchor's 256 subset sums gives their contribution
to the product in a single lookup. The per-plane sums are then shifted and added, with the sign plane negated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Score candidates in batches small enough for the accumulators to stay in the CPU cache.
_CANDIDATE_BATCH_SIZE = 512


@dataclass(frozen=True)
class BitPlaneFormat:
    """Encoding for vectors of 8 * `groups` entries of `bits` bits, with inner products bounded by `score_limit`."""

    bits: int
    groups: int
    score_limit: int

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Pack rows of 8 * `groups` integers into bytes indexed by (row, plane, group), sign plane first."""
        planes = [
            np.packbits(vectors >> bit & 1, axis=1, bitorder="little")
            for bit in reversed(range(self.bits))
        ]
        return np.stack(planes, axis=1)

    def unpack(self, planes: np.ndarray) -> np.ndarray:
        """Decode bit planes produced by `pack` back into integer vectors."""
        sign_plane, *value_planes = np.unpackbits(
            planes, axis=2, bitorder="little"
        ).swapaxes(0, 1)
        vectors = -sign_plane.astype(np.int64)
        for plane in value_planes:
            vectors = 2 * vectors + plane
        return vectors

    def subset_sums(self, anchors: np.ndarray) -> np.ndarray:
        """Build subset-sum tables indexed by (group, subset, anchor), in a dtype wide enough for any plane's total."""
        max_l1_norm = int(np.abs(anchors).sum(axis=1).max(initial=0))
        tables = np.zeros(
            (self.groups, 256, len(anchors)), _smallest_signed_dtype(max_l1_norm)
        )
        entries = anchors.T.reshape(self.groups, 8, 1, len(anchors))
        for bit in range(8):
            tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + entries[:, bit]
        return tables

    def scores(self, tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each anchor in the `subset_sums` tables with each packed candidate.

        Intermediate sums may overflow and wrap around. The final result is still exact because it fits the dtype.
        """
        scores = np.empty(
            (tables.shape[2], len(planes)), _smallest_signed_dtype(self.score_limit)
        )
        for start in range(0, len(planes), _CANDIDATE_BATCH_SIZE):
            batch_slice = slice(start, start + _CANDIDATE_BATCH_SIZE)
            sign_plane, *value_planes = np.ascontiguousarray(
                planes[batch_slice].transpose(1, 2, 0), np.intp
            )
            total = -_lookup_plane_scores(tables, sign_plane).astype(scores.dtype)
            for plane in value_planes:
                total <<= 1
                total += _lookup_plane_scores(tables, plane)
            scores[:, batch_slice] = total.T
        return scores


def _lookup_plane_scores(tables: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Return one bit plane's contribution to the score of each (candidate, anchor) pair."""
    total = tables[0].take(plane[0], axis=0)
    for table, subsets in zip(tables[1:], plane[1:]):
        total += table.take(subsets, axis=0)
    return total


def _smallest_signed_dtype(limit: int) -> np.dtype:
    """Return the smallest signed dtype that holds [-limit, limit]. Its minimum value is always outside that range."""
    return np.min_scalar_type(-limit - 1)
