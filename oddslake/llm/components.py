"""Distributed connected components for graphs whose edges do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddslake.llm.corpus import checkpoint_rows
from oddslake.operators.keyed import join_lookup, summarize

_BLOCK_EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given an edge list of two long columns.

    Roots have no row of their own. Each iteration contracts edges locally within a task and then applies pointer
    jumping, so the number of iterations is logarithmic in the longest chain. Edges are partitioned by their larger
    endpoint, which avoids skew from very large components. Every iteration is checkpointed to shared storage.
    """
    forest = checkpoint_rows(_contract_edges(edges.toDF("node", "root")))
    while not _is_flat(forest):
        parents = summarize(forest, ["node AS root"], above="min(root)").hint("merge")
        compressed = join_lookup(forest, parents, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        forest = checkpoint_rows(
            _contract_edges(compressed.repartition("node").sortWithinPartitions("node"))
        )
    return forest


def _is_flat(forest: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a parent."""
    endpoints = forest.selectExpr("stack(2, node, 1, root, 0) AS (vertex, upward)")
    degrees = summarize(endpoints, ["vertex"], upward="max(upward)", edges="count(*)")
    return degrees.filter("upward = 1 AND edges > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_contract_blocks, "node long, root long")


def _contract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    num_edges = 0
    for batch in batches:
        block.append(batch)
        num_edges += len(batch)
        if num_edges >= _BLOCK_EDGES:
            yield _contract_to_stars(block)
            block, num_edges = [], 0
    if block:
        yield _contract_to_stars(block)


def _contract_to_stars(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace a block of edges with one edge from each node to the smallest node reachable within the block."""
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in (0, 1) for batch in block]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    has_parent = nodes != nodes[root]
    return pa.record_batch({"node": nodes[has_parent], "root": nodes[root[has_parent]]})
