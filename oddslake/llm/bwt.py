"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array for a collection of short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). The strings are right-aligned, and each round
inserts one more suffix of every string into the sorted order. The suffix array itself is never stored: only the
symbol preceding each suffix, and the length of its longest common prefix (LCP) with the previous suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The symbol preceding the start of a string. This byte never occurs in UTF-8.
_START_SENTINEL = 0xFF


@dataclass
class BwtCollection:
    """Construction state after `columns` rounds. The strings are concatenated in `text`, longest first.

    `rows` holds the BWT row of each string's longest suffix inserted so far. LCP values are capped at `depth`.
    """

    text: np.ndarray
    lengths: np.ndarray
    depth: int
    columns: int
    bwt: np.ndarray
    lcp: np.ndarray
    rows: np.ndarray

    @classmethod
    def begin(cls, text: np.ndarray, lengths: np.ndarray, depth: int) -> BwtCollection:
        """Create the initial state, which contains only the empty suffix of each string."""
        lcp = np.zeros(len(lengths), lcp_dtype(depth))
        return cls(
            text,
            lengths,
            depth,
            0,
            text[np.cumsum(lengths) - 1],
            lcp,
            np.arange(len(lengths)),
        )

    def advance(self, rounds: int) -> None:
        """Insert up to `rounds` more columns."""
        # The arrays grow slightly each round, so the allocator would map fresh pages for all of them. Allocating and
        # freeing a block of their final size up front makes it reuse memory instead.
        np.empty((4, len(self.text)), np.int64)
        ends = np.cumsum(self.lengths)
        for column in range(
            self.columns + 1, min(self.columns + rounds, self.lengths[0]) + 1
        ):
            num_active = np.count_nonzero(self.lengths >= column)
            preceding = self.text.take(ends[:num_active] - column - 1, mode="clip")
            self._insert(
                self.rows[:num_active],
                np.where(
                    self.lengths[:num_active] > column, preceding, _START_SENTINEL
                ),
            )
            self.columns = column

    def _insert(self, rows: np.ndarray, symbols: np.ndarray) -> None:
        """Extend the suffixes at `rows` one symbol to the left, and record `symbols` as their preceding symbols.

        A stable sort of the BWT lists the suffixes in the order of their extensions. For two adjacent entries with
        the same symbol, the new LCP is one plus the minimum LCP between their rows.
        """
        bwt, num_strings = self.bwt, len(self.lengths)
        order = np.argsort(bwt, kind="stable")
        is_extended = np.zeros(len(bwt), bool)
        is_extended[rows] = True
        ranks = np.flatnonzero(is_extended.take(order))
        current_rows = order[ranks]
        prev_rows = order[ranks - 1]
        next_rows = order.take(ranks + 1, mode="wrap")
        prev_lcp = self._extended_prefix(prev_rows, current_rows)
        next_lcp = self._extended_prefix(current_rows, next_rows)

        new_rows = num_strings + ranks
        is_existing = np.ones(len(bwt) + len(rows), bool)
        is_existing[new_rows] = False
        self.rows = np.empty(len(rows), np.int64)
        self.rows[np.argsort(bwt[rows].astype(np.int64) << 32 | rows)] = new_rows
        self.bwt = np.empty(len(is_existing), np.uint8)
        self.bwt[is_existing], self.bwt[self.rows] = bwt, symbols
        lcp = np.empty(len(is_existing) + 1, self.lcp.dtype)
        lcp[:-1][is_existing], lcp[new_rows], lcp[new_rows + 1] = (
            self.lcp,
            prev_lcp,
            next_lcp,
        )
        self.lcp = lcp[:-1]

    def _extended_prefix(
        self, prev_rows: np.ndarray, next_rows: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes after both are extended one symbol to the left."""
        pairs = np.flatnonzero(
            (prev_rows < next_rows) & (self.bwt[prev_rows] == self.bwt[next_rows])
        )
        # Sort the ranges in descending order so the gaps between them are empty and `reduceat` does not scan them.
        pairs = pairs[np.argsort(-prev_rows[pairs])]
        bounds = np.stack([prev_rows[pairs], next_rows[pairs]], axis=1).ravel() + 1
        extended_lcp = np.zeros(len(prev_rows), self.lcp.dtype)
        min_lcp = np.minimum.reduceat(np.append(self.lcp, self.lcp[:1]), bounds)[::2]
        extended_lcp[pairs] = np.minimum(min_lcp, self.depth - 1) + 1
        return extended_lcp

    def repeated(self) -> np.ndarray:
        """Return a mask of the positions in `text` whose next `depth` bytes also occur elsewhere in the collection.

        All columns must have been inserted. Each string is traversed backwards using the LF mapping.
        """
        has_match = self.lcp >= self.depth
        has_match[:-1] |= has_match[1:]
        lf_mapping = np.empty(len(self.bwt), np.int64)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(
            len(self.bwt)
        ) + len(self.lengths)
        ends = np.cumsum(self.lengths)
        rows = np.arange(len(self.lengths))
        is_repeated = np.zeros(len(self.text), bool)
        for column in range(1, self.columns + 1):
            rows = lf_mapping[rows[: np.count_nonzero(self.lengths >= column)]]
            is_repeated[ends[: len(rows)] - column] = has_match[rows]
        return is_repeated


def lcp_dtype(depth: int) -> np.dtype:
    """Return the smallest dtype that holds LCP values up to `depth`."""
    return np.min_scalar_type(depth)
