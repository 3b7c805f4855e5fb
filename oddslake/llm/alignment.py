"""Linear-space alignment of two sequences by longest common subsequence (LCS)."""

from __future__ import annotations

import numpy as np


def lcs_mask(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements of `source` that belong to one LCS of `source` and `target`.

    Uses Hirschberg's algorithm (1975): find where the optimal alignment crosses the midpoint of `source`, then solve
    both halves. Elements absent from the other sequence and the common prefix and suffix are stripped first, which
    usually leaves nothing to align.
    """
    mask = np.zeros(len(source), bool)
    stack = [(np.arange(len(source)), target)]
    while stack:
        indices, right = stack.pop()
        indices = indices[np.isin(source[indices], right)]
        left = source[indices]
        right = right[np.isin(right, left)]
        prefix_len = _common_prefix_length(left, right)
        suffix_len = _common_prefix_length(
            left[prefix_len:][::-1], right[prefix_len:][::-1]
        )
        mask[indices[:prefix_len]] = mask[indices[len(indices) - suffix_len :]] = True
        indices, left, right = (
            values[prefix_len : len(values) - suffix_len]
            for values in (indices, left, right)
        )
        if len(indices) == 1:
            mask[indices] = left[0] in right
        elif len(indices) and len(right):
            mid = len(indices) // 2
            split = np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
            stack += [(indices[:mid], right[:split]), (indices[mid:], right[split:])]
    return mask


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] == right[:min_len], False).argmin())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value)), out=lengths[1:]
        )
    return lengths
