"""Near-duplicate detection with SimHash and an anchor-points similarity join (Afrati et al., 2012).

The anchors are the codewords of a Hamming code over a fingerprint's low bits. The code is perfect: every fingerprint
is within one bit of exactly one anchor, its home anchor. Any fingerprint within d bits of it is therefore within
1 + d bits of that anchor, so replicating each fingerprint to all anchors within 1 + d bits finds every matching pair.

Fingerprints are deduplicated first, so a group of exact copies costs as much as one document. Both sides of every
join grow with the corpus, so all joins are sort-merge joins and neither side is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from oddslake.llm.components import connected_components
from oddslake.llm.corpus import (
    document_key,
    with_document_key,
    checkpoint_rows,
    sanitize_text,
)
from oddslake.operators.keyed import join_lookup, summarize

_SEED = 42
_SHINGLE_BLOCK_SIZE = 1 << 14


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: each bit is 1 if it is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count once per occurrence.
    Text with fewer than `shingle_words` words forms a single shingle, and text that is null or has no words gets
    fingerprint 0. Each task processes one text at a time, using tens of times its size in memory.
    """

    @arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    _compute_simhash(value.as_py() or b"", shingle_words)
                    for value in batch
                ],
                pa.int64(),
            )

    return fingerprint(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_weights = np.zeros(64, np.int64)
    while block := b"".join(islice(hashes, _SHINGLE_BLOCK_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            bits
        )
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)


@dataclass(frozen=True)
class HammingCode:
    """A Hamming code (covering radius 1) over the lowest 2 ** parity_bits - 1 bits of a long.

    The default has 67 million anchors and a replication factor of about 156 at distance 2. With 4 parity bits these
    are 2,048 and 36, and with 6 they are 2 ** 57 and 652. Each replica is compared with every fingerprint whose home
    is that anchor, so use 6 above roughly a billion distinct fingerprints, where the anchor buckets grow large.
    """

    parity_bits: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.parity_bits <= 6:
            raise ValueError("parity_bits must be from 2 to 6.")

    @property
    def length(self) -> int:
        return 2**self.parity_bits - 1

    def anchors_within(self, fingerprint_col: str, radius: int) -> tuple[str, str]:
        """Return SQL for a fingerprint's code bits and for the XOR masks that map them to each anchor within `radius`.

        A word is an anchor if the 1-based positions of its set bits XOR to zero, so the masks depend only on that
        syndrome.
        """
        masks_by_syndrome: list[list[str]] = [[] for _ in range(self.length + 1)]
        for distance in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), distance):
                masks_by_syndrome[reduce(xor, positions, 0)].append(
                    str(sum(1 << position - 1 for position in positions))
                )
        mask_table_sql = ", ".join(
            f"cast(split('{','.join(masks)}', ',') AS array<long>)"
            for masks in masks_by_syndrome
        )
        syndrome_sql = " + ".join(
            f"(bit_count({fingerprint_col} & {self._checked_by(bit)}L) & 1) * {1 << bit}"
            for bit in range(self.parity_bits)
        )
        return (
            f"({fingerprint_col} & {2**self.length - 1}L)",
            f"array({mask_table_sql})[{syndrome_sql}]",
        )

    def _checked_by(self, parity_bit: int) -> int:
        return sum(
            1 << position - 1
            for position in range(1, self.length + 1)
            if position >> parity_bit & 1
        )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, code: HammingCode = HammingCode()
) -> DataFrame:
    """Return each pair of `fingerprint` values within Hamming distance `max_distance` once. Values must be distinct.

    A fingerprint has a bounded number of neighbours (2,080 at distance 2) regardless of its cluster size.
    Spark splits the comparisons for a skewed anchor across several tasks.
    """
    code_bits_sql, home_masks_sql = code.anchors_within("fingerprint", 1)
    _, probe_masks_sql = code.anchors_within("fingerprint", 1 + max_distance)
    with_home_anchor = fingerprints.selectExpr(
        "fingerprint", f"{code_bits_sql} ^ {home_masks_sql}[0] AS home"
    )
    indexed = with_home_anchor.selectExpr("home AS anchor", "fingerprint AS resident")
    # A pair would match at both of its home anchors, so skip shuffling the replica for the larger one.
    probes = (
        with_home_anchor.selectExpr("*", f"explode({probe_masks_sql}) AS flip")
        .selectExpr(
            f"{code_bits_sql} ^ flip AS anchor", "fingerprint AS visitor", "home"
        )
        .filter("anchor <= home")
        .selectExpr("anchor", "visitor", "anchor = home AS at_home")
    )
    match_condition = f"bit_count(resident ^ visitor) <= {max_distance} AND (NOT at_home OR resident < visitor)"
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise broadcast the probes.
    return (
        probes.join(indexed.hint("merge"), "anchor")
        .filter(match_condition)
        .select("resident", "visitor")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, code: HammingCode
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `key` and `fingerprint`, and each distinct fingerprint's `root` and `first` document."""
    fingerprint = simhash(sanitize_text(), shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint_rows(
        docs.select(document_key().alias("key"), fingerprint)
    )
    distinct_fingerprints = checkpoint_rows(
        summarize(
            doc_fingerprints,
            ["fingerprint"],
            first="min((key.doc_id IS NULL AS unnamed, key AS key))",
        )
    )
    roots = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance, code)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    return doc_fingerprints, with_roots.selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode = HammingCode(),
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Duplicate rows are preserved, and rows that share an id are each clustered by their own text. Null ids are ignored
    in the minimum, so `component_id` is null only if every id in the cluster is null. Empty texts form one cluster.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, code
    )
    component_ids = summarize(clusters, ["root"], component_id="min(first.key.doc_id)")
    components = join_lookup(
        clusters.drop("first"), component_ids.hint("merge"), "root"
    ).select("fingerprint", "component_id")
    return join_lookup(
        doc_fingerprints, components.hint("merge"), "fingerprint"
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode = HammingCode(),
) -> DataFrame:
    """Keep the row with the smallest id from each `near_duplicates` cluster, with all its columns.

    The texts are shuffled once, and duplicate rows are collapsed before the shuffle so no task receives them all.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, code)
    canonical_keys = checkpoint_rows(
        summarize(clusters, ["root"], leader="min(first)").select("leader.key")
    )
    # Canonical keys are unique, so an inner join is safe. A semi join could be pushed down below the deduplication.
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys.hint("merge"), "key")
        .select("row.*")
    )
