"""Document fingerprinting with one-permutation MinHash, in pure Spark SQL and without a shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin is filled from the first non-empty bin in its own probe sequence (Shrivastava's optimal
densification, 2017). Only the lowest bits of each bin are stored, and the similarity estimate is corrected for random
collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from oddslake.llm.corpus import let, quote_identifier, texts

# Hashes are truncated to 62 bits so that they sort as positive numbers.
_HASH_BITS = 62
_DIRECT_PROBES = 24
_CJK_CHAR_RANGE = r"\x{3040}-\x{9FFF}"


@dataclass(frozen=True)
class MinHash:
    """A fingerprint configuration: `bins` samples of `bits` bits each, over shingles of `shingle_words` words.

    Text is lowercased and split on whitespace, and each Chinese or Japanese character counts as a separate word. A
    text with fewer than `shingle_words` words forms a single shingle. Null texts and texts without words get an
    all-zero fingerprint, so they have a similarity of 1 to each other.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins a power of two that fills whole 64-bit words."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")

    def fingerprint(self, text_col: str) -> Column:
        """Return the fingerprint of `text_col` as an array of packed 64-bit words."""
        bin_shift = _HASH_BITS - (self.bins.bit_length() - 1)
        empty_sentinel = (1 << bin_shift) - 1
        shingle = ", ".join(f"get(words, i + {k})" for k in range(self.shingle_words))
        samples_per_word = 64 // self.bits
        packed = " | ".join(
            f"shiftleft(samples[i + {k}], {k * self.bits})"
            for k in range(samples_per_word)
        )
        densified = let(
            f"transform(sequence(0, {self.bins - 1}, {samples_per_word}), i -> {packed})",
            # Add each bin's maximum value as a sentinel, which sorts first only if the bin is empty.
            hashes=f"""sort_array(concat(
                transform(
                    sequence(0, greatest(size(words) - {self.shingle_words}, 0)),
                    i -> shiftrightunsigned(xxhash64({shingle}), {64 - _HASH_BITS})),
                sequence({empty_sentinel}L, {(1 << _HASH_BITS) - 1}L, {1 << bin_shift}L)))""",
            minima=f"""transform(
                filter(hashes, (h, i) -> i = 0 OR (h ^ hashes[i - 1]) > {empty_sentinel}L),
                h -> IF((h & {empty_sentinel}L) = {empty_sentinel}L, NULL, h))""",
            filled="filter(minima, h -> h IS NOT NULL)",
            samples=f"transform(minima, (h, bin) -> coalesce(h, {self._borrowed(bin_shift)}) & {2**self.bits - 1})",
        )
        zeros = f"array_repeat(0L, {self.bins // samples_per_word})"
        words = rf"regexp_extract_all(lower(coalesce({quote_identifier(text_col)}, '')), r'[^\s{_CJK_CHAR_RANGE}]++|\S', 0)"
        return expr(let(f"IF(size(words) = 0, {zeros}, {densified})", words=words))

    def _borrowed(self, bin_shift: int) -> str:
        """Return SQL that densifies an empty `bin` from the first non-empty bin in its probe sequence.

        The sequence is the same for every text and starts with hashed probes. If they all miss, it falls back to
        ranking all bins by hash, which bounds the number of steps even for a text with one shingle. The value is
        rehashed with the bin index, or else all bins filled from it would share their low bits and their random
        collisions would be correlated.
        """
        probes = [
            f"minima[hash(bin, {attempt}) & {self.bins - 1}]"
            for attempt in range(_DIRECT_PROBES)
        ]
        ranked = f"transform(filled, other -> (xxhash64(bin, shiftright(other, {bin_shift})) AS rank, other AS hash))"
        return f"xxhash64(bin, coalesce({', '.join(probes)}, array_min({ranked}).hash))"

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets, from 0 to 1, from their fingerprint columns."""
        xor_words = zip_with(
            quote_identifier(left_col),
            quote_identifier(right_col),
            lambda a, b: a.bitwiseXOR(b),
        )
        n_mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + bit_count(self._any_bit(word))
        )
        collision_prob = 2.0**-self.bits
        return when(
            n_mismatches.isNotNull(),
            greatest(lit(0.0), 1 - n_mismatches / (self.bins * (1 - collision_prob))),
        )

    def _any_bit(self, word: Column) -> Column:
        """Return a bitmask with one bit set for each nonzero sample in a packed word."""
        for step in range(self.bits.bit_length() - 1):
            word = word.bitwiseOR(shiftrightunsigned(word, 1 << step))
        return (
            word.bitwiseAND(sum(1 << shift for shift in range(0, 64, self.bits)))
            if self.bits > 1
            else word
        )


def fingerprint_to_hex(fingerprint_col: str) -> Column:
    """Encode a fingerprint column as a lowercase hexadecimal string."""
    return lower(
        array_join(
            transform(
                quote_identifier(fingerprint_col),
                lambda word: lpad(F.hex(word), 16, "0"),
            ),
            "",
        )
    )


def compute_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full text, preserving duplicate rows and null ids."""
    return texts(docs).select(
        "doc_id", minhash.fingerprint("text").alias("fingerprint")
    )
