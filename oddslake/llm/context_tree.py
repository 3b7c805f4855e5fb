"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from counts.

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits, has its own tree of byte
contexts. A node holds the counts of zeros and ones seen in its context and their Krichevsky-Trofimov probability Pe.
Its weighted probability Pw is half Pe plus half the product of its children's Pw, or just Pe at maximum depth.
Both depend only on the counts, not on the order of observations, so the tree can be built by aggregation.

The next bit is predicted by mixing the estimates from all depths: a node's estimate has weight Pe / 2Pw, and the
residual weight goes to the next deeper node on the context path.

Each n-gram is a byte and its context, packed into an integer with the byte lowest and the oldest context byte highest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddslake.llm.batches import flatten_bytes, rebatch_by_key
from oddslake.llm.corpus import checkpoint_rows
from oddslake.operators.keyed import summarize

# Marks the end of a text and pads the context before its start. This byte never occurs in UTF-8.
BOUNDARY = 0xFF
# Subtrees, keyed by the last two context bytes, are weighted independently.
# Each has at most 256 ** (depth - 1) n-grams.
DEPTHS = range(2, 5)

_BLOCK_GRAMS = 1 << 16
_LOG_GAMMA_TABLE = np.array([0.0] + [math.lgamma(i / 2) for i in range(1, 256)])


def grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams for every byte and end-of-text marker, and each text's offset into them."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate(
        [np.full(7, BOUNDARY, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
    )
    offsets = offsets + np.arange(len(offsets))
    ngram_mask = (1 << 8 * (depth + 1)) - 1
    packed = np.ndarray(offsets[-1], ">i8", padded, strides=(1,)) & ngram_mask
    for pos in range(depth):
        packed[offsets[:-1][np.diff(offsets) > pos] + pos] |= (
            ngram_mask >> 8 * (pos + 1) << 8 * (pos + 1)
        )
    return packed, offsets


def compute_ngram_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    """Compute `value`, the natural log probability of each n-gram `key`'s last byte, from the `trained` counts.

    Depths 0 and 1 have at most 257 * 255 nodes regardless of corpus size, so they are collected and broadcast.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}.")
    partitioned = counts.selectExpr("*", "shiftright(key, 8) & 65535 AS subtree")
    partitioned = partitioned.repartition("subtree").sortWithinPartitions("subtree")
    children = partitioned.mapInArrow(
        partial(_aggregate_subtree_roots, depth),
        "node long, zeros double, ones double, below double",
    )
    top_nodes = summarize(
        children, ["node"], zeros="sum(zeros)", ones="sum(ones)", below="sum(below)"
    ).toArrow()
    top_weights = counts.sparkSession.sparkContext.broadcast(
        _compute_top_weights(*(column.to_numpy() for column in top_nodes.columns))
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contribution, residual_weight = top_weights.value
        for block in rebatch_by_key(batches, "subtree", _BLOCK_GRAMS):
            log_probs = np.zeros(len(block))
            for bits, nodes, subtree_probs, _ in _compute_subtree_weights(block, depth):
                log_probs += np.log(
                    contribution[bits, nodes & 0xFFFF]
                    + residual_weight[nodes & 0xFFFF] * subtree_probs
                )
            yield block.select(["key", "seen"]).append_column(
                "value", pa.array(log_probs)
            )

    return checkpoint_rows(
        partitioned.mapInArrow(predict, "key long, seen long, value double")
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log gamma for positive multiples of 0.5, by table lookup for small values and Stirling's series otherwise."""
    series = (
        (values - 0.5) * np.log(values)
        - values
        + math.log(2 * math.pi) / 2
        + (1 - values**-2 / 30) / values / 12
    )
    return np.where(
        values < 128,
        _LOG_GAMMA_TABLE.take((2 * values).astype(np.int64), mode="clip"),
        series,
    )


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, child_log_pw: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return each node's log Pw, contribution to the next-bit probabilities, and residual weight for deeper nodes."""
    log_pe = _log_kt_estimate(zeros, ones)
    log_pw = (
        log_pe
        if child_log_pw is None
        else np.logaddexp(log_pe, child_log_pw) - math.log(2)
    )
    residual_weight = (
        np.zeros_like(log_pe)
        if child_log_pw is None
        else np.exp(child_log_pw - log_pw) / 2
    )
    return (
        log_pw,
        (1 - residual_weight) * (np.stack([zeros, ones]) + 0.5) / (zeros + ones + 1),
        residual_weight,
    )


def _compute_subtree_weights(block: pa.RecordBatch, depth: int) -> Iterator[tuple]:
    """For each of the eight decisions, yield each n-gram's bit, depth-2 node and prediction, plus the node totals."""
    keys = block["key"].to_numpy()
    train_counts = block["trained"].to_numpy()
    for shift in range(8):
        bits = keys >> shift & 1
        nodes = (keys & ~0xFF) | (keys & 0xFF | 0x100) >> shift + 1
        node_idx = np.arange(len(keys))
        zeros = train_counts * (1 - bits)
        ones = train_counts * bits
        log_pw = None
        probs = 0.0
        for level in range(depth, 1, -1):
            nodes, parent_idx = np.unique(
                nodes & (1 << 8 * (level + 1)) - 1, return_inverse=True
            )
            zeros = np.bincount(parent_idx, zeros)
            ones = np.bincount(parent_idx, ones)
            node_idx = parent_idx[node_idx]
            child_log_pw = None if log_pw is None else np.bincount(parent_idx, log_pw)
            log_pw, contribution, residual_weight = _compute_node_weights(
                zeros, ones, child_log_pw
            )
            probs = contribution[bits, node_idx] + residual_weight[node_idx] * probs
        yield bits, nodes[node_idx], probs, (nodes, zeros, ones, log_pw)


def _aggregate_subtree_roots(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the depth-2 nodes' counts and log Pw, grouped by parent node."""
    for block in rebatch_by_key(batches, "subtree", _BLOCK_GRAMS):
        nodes, *totals = map(
            np.concatenate,
            zip(*(roots for *_, roots in _compute_subtree_weights(block, depth))),
        )
        parents, parent_idx = np.unique(nodes & 0xFFFF, return_inverse=True)
        sums = [np.bincount(parent_idx, total) for total in totals]
        yield pa.record_batch([parents, *sums], ["node", "zeros", "ones", "below"])


def _compute_top_weights(
    nodes: np.ndarray, *totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each depth-1 node's next-bit contribution and residual weight, both combined with the root's."""
    zeros, ones, child_log_pw = (
        np.bincount(nodes, total, 1 << 16).astype(float).reshape(256, 256)
        for total in totals
    )
    log_pw, contribution, residual_weight = _compute_node_weights(
        zeros, ones, child_log_pw
    )
    _, root_contribution, root_residual = _compute_node_weights(
        zeros.sum(axis=0), ones.sum(axis=0), log_pw.sum(axis=0)
    )
    return (root_contribution[:, None] + root_residual * contribution).reshape(2, -1), (
        root_residual * residual_weight
    ).ravel()
