"""Test one-permutation MinHash against a pure-Python reference and exact Jaccard similarity."""

from __future__ import annotations

import statistics

import pytest
import xxhash

from oddslake.llm.minhash import MinHash, fingerprint_to_hex, compute_fingerprints
from tests.llm.made_up import random_text, table, with_edge_case_rows
from tests.support.results import rows


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def bin_minima(text):
    minima = {}
    for shingle in shingles(text):
        value = 42
        for word in shingle:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        minima[value >> 56] = min(minima.get(value >> 56, value >> 2), value >> 2)
    return minima


def unpack_fingerprint(fingerprint):
    return [word >> shift & 15 for word in fingerprint for shift in range(0, 64, 4)]


def estimate_similarities(spark, pairs, minhash=MinHash()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        minhash.fingerprint("a").alias("a"), minhash.fingerprint("b").alias("b")
    )
    return [
        similarity
        for (similarity,) in rows(
            fingerprints_df.select(minhash.likeness("a", "b").alias("likeness"))
        )
    ]


def test_non_empty_bins_store_min_hash_and_densified_bits_vary(spark):
    docs = [
        (num_words, random_text(num_words, num_words))
        for num_words in (1, 4, 6, 40, 600, 60_000)
    ]
    for (_, text), (fingerprint,) in zip(
        docs, rows(compute_fingerprints(table(spark, docs)), "fingerprint"), strict=True
    ):
        minima, actual = bin_minima(text), unpack_fingerprint(fingerprint)
        assert len(actual) == 256
        assert {bin_idx: actual[bin_idx] for bin_idx in minima} == {
            bin_idx: min_hash & 15 for bin_idx, min_hash in minima.items()
        }
        assert set(actual) == set(range(16))


def test_densification_uses_first_non_empty_bin_in_probe_order(spark):
    def rehash(bin_idx, value):
        seed = xxhash.xxh64_intdigest(bin_idx.to_bytes(4, "little"), 42)
        return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)

    probes_by_bin = rows(
        spark.range(256),
        "transform(sequence(0, 23), attempt -> pmod(hash(int(id), attempt), 256)) AS draws",
    )
    docs = [
        (num_words, random_text(num_words, num_words)) for num_words in (1, 8, 40, 300)
    ]
    for (_, text), (fingerprint,) in zip(
        docs, rows(compute_fingerprints(table(spark, docs)), "fingerprint"), strict=True
    ):
        minima, expected = bin_minima(text), []
        for bin_idx, (probes,) in enumerate(probes_by_bin):
            probe_order = [
                *probes,
                *sorted(
                    range(256),
                    key=lambda candidate: rehash(bin_idx, candidate) ^ 1 << 63,
                ),
            ]
            source_bin = next(
                candidate for candidate in probe_order if candidate in minima
            )
            expected.append(
                minima.get(bin_idx, rehash(bin_idx, minima[source_bin])) & 15
            )
        assert unpack_fingerprint(fingerprint) == expected


def test_texts_without_spaces_use_character_shingles(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    edited_similarity, unrelated_similarity = estimate_similarities(
        spark, [(cjk_text, cjk_text.replace("丰", "の")), (cjk_text, cjk_text[::-1])]
    )
    assert edited_similarity > 0.95 and unrelated_similarity < 0.1


@pytest.mark.parametrize(("bits", "words"), [(4, 20), (4, 900), (1, 150), (16, 150)])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, words):
    pairs = [
        [
            f"{random_text(n, words)} {suffix}"
            for suffix in (random_text(100 + n, words), random_text(200 + n, 5))
        ]
        for n in range(40)
    ]
    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - jaccard
        for estimate, jaccard in zip(
            estimate_similarities(spark, pairs, MinHash(bits=bits)), exact
        )
    ]
    collision_prob = 2**-bits
    match_prob = collision_prob + (1 - collision_prob) * statistics.mean(exact)
    standard_error = (match_prob * (1 - match_prob) / 256) ** 0.5 / (1 - collision_prob)
    assert abs(statistics.mean(errors)) < 0.025
    assert (
        statistics.stdev(errors) < 1.35 * standard_error
        and max(map(abs, errors)) < 4 * standard_error
    )


def test_similarity_is_one_for_equal_texts_and_near_zero_for_unrelated_texts(spark):
    equal_pairs = [
        (random_text(1, 30), f" {random_text(1, 30).upper()}\n"),
        (None, " "),
        ("one", "one"),
    ]
    unrelated_pairs = [
        (random_text(1, 300), random_text(2, 300)),
        (None, random_text(1, 300)),
        *((f"a{n}", f"b{n}") for n in range(60)),
    ]
    similarities = estimate_similarities(spark, equal_pairs + unrelated_pairs)
    assert similarities[:3] == [1, 1, 1] and max(similarities[3:]) < 0.1


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    docs = with_edge_case_rows([])
    result_df = compute_fingerprints(table(spark, docs)).select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("hex")
    )
    actual = rows(result_df)
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in docs]
    assert [hex_fingerprint == "0" * 256 for _, hex_fingerprint in actual] == [
        not (text or "").strip() for _, text in docs
    ]
    assert not any(
        node in result_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "Exchange")
    )
    assert rows(compute_fingerprints(table(spark, []))) == []


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
