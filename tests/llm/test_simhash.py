"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from oddslake.llm.components import connected_components
from oddslake.llm.queries import simhash_groups
from oddslake.llm.simhash import (
    HammingCode,
    drop_near_duplicates,
    find_similar_pairs,
    near_duplicates,
)
from tests.llm.made_up import random_text, sample_rows, table, with_edge_case_rows
from tests.support.results import (
    assert_same_rows,
    executed_plan_nodes,
    rows,
    sample_folder,
    count_shuffled_rows,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    groups = {value: {value} for _, value in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in groups[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


# Each document adds one word to the previous one, so distant documents are only connected transitively.
NEAR_DUPLICATE_CHAIN = [
    (50 - n, " ".join(random_text(1, 1540).split()[: 1500 + n])) for n in range(40)
]
SHORT_DOCS = [(1, "ONE two"), (2, "one\x0bTwo"), (3, "É\xa0é"), (4, "é\xa0é")]
DOCS = with_edge_case_rows(
    [*NEAR_DUPLICATE_CHAIN, *SHORT_DOCS, (5, random_text(5, 40_000))]
)


def test_groups_match_brute_force(spark):
    expected = brute_force_groups(DOCS)
    assert (
        len({value for _, value, _ in expected})
        > len({component for *_, component in expected}) + 3
    )
    actual = rows(near_duplicates(table(spark, DOCS)))
    assert_same_rows(
        [(doc_id, value % 2**64, component) for doc_id, value, component in actual],
        expected,
    )


def test_simhash_groups_query_on_sample_documents(spark):
    expected = brute_force_groups(sample_rows("sf0.001", "documents", "doc_id", "text"))
    assert_same_rows(
        simhash_groups(spark, sample_folder("sf0.001")),
        [(i, f"{v:016x}", c) for i, v, c in expected],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = [
        (component,)
        for component in {component for *_, component in brute_force_groups(DOCS)}
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [*representatives, (904,), (None,)]
    )


def test_texts_are_shuffled_once_when_broadcast_join_is_disabled(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = (
            drop_near_duplicates(table(spark, SHORT_DOCS))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        plan.count("Exchange") == 2
    ), "one for the texts and one for the leaders' keys"


def test_grouping_avoids_broadcast_exchange(spark, written_plans):
    final_nodes = executed_plan_nodes(
        near_duplicates(table(spark, NEAR_DUPLICATE_CHAIN))
    )
    assert [
        output
        for name, output, _ in [*written_plans, *final_nodes]
        if name == "BroadcastExchange"
    ] == []


def test_deduplication_avoids_broadcast_exchange(spark, written_plans):
    final_node_names = [
        name
        for name, *_ in executed_plan_nodes(
            drop_near_duplicates(table(spark, NEAR_DUPLICATE_CHAIN))
        )
    ]
    assert any("visitor" in output for _, output, _ in written_plans)
    assert "BroadcastExchange" not in [
        *final_node_names,
        *(name for name, *_ in written_plans),
    ]
    assert (
        final_node_names.count("Exchange") == 2
    ), "one for the texts and one for the leaders' keys"


def test_identical_rows_are_deduplicated_before_text_shuffle(spark):
    assert (
        count_shuffled_rows(
            drop_near_duplicates(table(spark, SHORT_DOCS * 50).coalesce(1)), "key"
        )
        == len(SHORT_DOCS) + 3
    )


@pytest.mark.parametrize(("parity_bits", "distance"), [(5, 2), (3, 3), (6, 1)])
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, parity_bits, distance
):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(12)]
    values = {
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
        for c in centers
        for _ in range(60)
    }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "fingerprint long"
    )
    actual = [
        sorted(signed_value % 2**64 for signed_value in pair)
        for pair in rows(
            find_similar_pairs(signed_df, distance, HammingCode(parity_bits))
        )
    ]
    assert_same_rows(
        actual,
        [
            (a, b)
            for a, b in combinations(sorted(values), 2)
            if (a ^ b).bit_count() <= distance
        ],
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(1).sample(range(-500, 500), 1000)
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8)
    )
    assert_same_rows(
        components_df,
        [(n, -500) for n in range(-499, 500)]
        + [(n, 1000) for n in (*range(1001, 2000), 9000)],
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicates(table(spark, []))) == []
