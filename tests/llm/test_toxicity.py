"""Test the factorization machine toxicity classifier on held-out documents. The toxic terms used here are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from oddslake.llm import toxicity
from oddslake.llm.queries import toxicity_predictions
from oddslake.llm.toxicity import TrainingConfig, drop_toxic, fit, score_toxicity
from tests.llm.made_up import random_text, sample_rows, table, with_edge_case_rows
from tests.support.results import assert_same_rows, rows, sample_folder


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, toxic int")


@pytest.mark.parametrize(("rank", "lowest", "highest"), [(8, 0.97, 1), (0, 0, 0.8)])
def test_learning_xor_interaction_requires_latent_factors(spark, rank, lowest, highest):
    rng = random.Random(1)
    samples = [(n, rng.randrange(2), rng.randrange(2)) for n in range(1000)]
    docs = [
        (n, f"{('grubby', 'lofty')[a]} {random_text(n, 8)} {('elves', 'gnomes')[b]}")
        for n, a, b in samples
    ]
    model = fit(
        table(spark, docs),
        labels(spark, [(n, a ^ b) for n, a, b in samples[:800]]),
        TrainingConfig(rank=rank),
    )
    scores = dict(rows(score_toxicity(table(spark, docs[800:]), model)))
    assert (
        lowest
        <= sum((scores[n] >= 0.5) == a ^ b for n, a, b in samples[800:]) / 200
        <= highest
    )


def test_accuracy_on_held_out_sample_documents(spark):
    predictions = {
        doc_id: rest
        for doc_id, *rest in rows(toxicity_predictions(spark, sample_folder("sf0.1")))
    }
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert (
            held_out == (crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    label_rows = sample_rows("sf0.1", "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, predictions[doc_id][2])
        for doc_id, toxic in label_rows
        if predictions[doc_id][0]
    ]
    # Six of the 97 held-out texts labeled toxic contain no toxic term, so recall cannot exceed 94%.
    assert outcomes.count((1, 1)) > 9 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 200 * outcomes.count((0, 1))


def test_handles_edge_case_rows_and_toxic_term_at_end_of_long_text(spark):
    train_docs = [
        (n, random_text(n, 30) + " Snarfwit!" * (n % 4 == 0)) for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        (900, 0),
        (904, 0),
    ]
    model = fit(
        table(spark, with_edge_case_rows(train_docs)),
        labels(spark, label_rows),
        TrainingConfig(max_examples=150),
    )
    docs_df = table(
        spark,
        with_edge_case_rows(
            [(1, random_text(1, 200_000) + " snarfwit"), (2, random_text(2, 200_000))]
        ),
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("NOT doc_id <=> 1"))


def predict_toxic(spark, model, *texts):
    scores = sorted(rows(score_toxicity(table(spark, list(enumerate(texts))), model)))
    return [score >= 0.5 for _, score in scores]


def test_duplicate_long_texts_do_not_skew_training(spark):
    train_docs = [
        (n, random_text(n, 30) + " snarfwit" * (n % 4 == 0)) for n in range(200)
    ]
    duplicates = [(n, random_text(200, 6000) + " grobnik") for n in range(200, 300)]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0 or 200 <= n < 299)) for n in range(300)]
    )
    model, baseline_model = (
        fit(
            table(spark, train_docs + extra_docs),
            labels_df,
            TrainingConfig(max_examples=201),
        )
        for extra_docs in (duplicates, duplicates[:1])
    )
    assert predict_toxic(
        spark,
        model,
        random_text(1000, 30) + " snarfwit",
        random_text(1001, 30),
        duplicates[0][1],
    ) == [True, False, True]
    assert model.weights.tolist() == baseline_model.weights.tolist()


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    toxic_terms = [f"zq{n}" for n in range(3000)]
    toxic_texts = [
        " ".join([*toxic_terms[n % 300 :: 300], random_text(n, 10)])
        for n in range(1800)
    ]
    docs = list(
        enumerate(toxic_texts[300:] + [random_text(n, 10) for n in range(2000, 9500)])
    )
    model = fit(
        table(spark, docs), labels(spark, [(n, int(n < 1500)) for n, _ in docs])
    )
    assert predict_toxic(spark, model, *toxic_texts[:300], random_text(9500, 10)) == [
        True
    ] * 300 + [False]
    (_, empty_score), *term_scores = sorted(
        rows(score_toxicity(table(spark, list(enumerate(["", *toxic_terms]))), model))
    )
    assert all(score > empty_score for _, score in term_scores)


def test_learns_rare_toxic_term_from_three_examples(spark):
    train_docs = [
        (n, random_text(n, 30) + " snarfwit" * (n % 8 == 0) + " grobnik" * (0 < n < 4))
        for n in range(400)
    ]
    model = fit(
        table(spark, train_docs),
        labels(spark, [(n, int(n % 8 == 0 or n < 4)) for n in range(400)]),
    )
    assert predict_toxic(
        spark, model, random_text(1000, 30) + " grobnik", random_text(1000, 30)
    ) == [True, False]


def test_blockwise_fit_with_small_hash_table_matches_pairwise_reference_scores(spark):
    train_docs = [
        (n, random_text(n, 60) + " snarfwit" * (n % 4 == 0)) for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    model = fit(
        table(spark, train_docs),
        labels_df,
        TrainingConfig(slots=1000, block_bytes=30_000),
    )
    assert predict_toxic(
        spark,
        model,
        random_text(500, 30) + " snarfwit",
        random_text(501, 30),
        random_text(502, 9999),
    ) == [True, False, False]
    model.factors[:] = np.random.default_rng(0).normal(0, 0.3, (1000, 8))

    def brute_force_score(text):
        term_counts = Counter(toxicity._extract_terms(pa.array([text]))[0].tolist())
        informativeness = {
            t: model.terms.telling[t % 1000] * (model.terms.owner[t % 1000] == t)
            for t in term_counts
        }
        uninformative_total = max(len(term_counts) - sum(informativeness.values()), 1)
        sublinear_tf = {
            term: math.log(1 + count / 8, 9 / 8) for term, count in term_counts.items()
        }
        features = {
            t: math.sqrt(
                informativeness[t] * sublinear_tf[t]
                + (1 - informativeness[t]) / uninformative_total
            )
            for t in term_counts
        }
        margin = model.bias + sum(
            model.weights[term % 1000] * value for term, value in features.items()
        )
        squared_norm = max(sum(value**2 for value in features.values()), 1)
        for a, b in combinations(features, 2):
            margin += (
                model.factors[a % 1000].astype(float)
                @ model.factors[b % 1000]
                * features[a]
                * features[b]
                / squared_norm
            )
        return 1 / (1 + math.exp(-margin))

    test_texts = [
        "",
        "snarfwit",
        random_text(7, 40),
        *(f"{random_text(8, 9)}{' snarfwitless' * repeats}" for repeats in (7, 8, 300)),
    ]
    scores = [
        score
        for _, score in sorted(
            rows(score_toxicity(table(spark, list(enumerate(test_texts))), model))
        )
    ]
    assert (
        scores == pytest.approx(list(map(brute_force_score, test_texts)), rel=1e-4)
        and scores[3] < scores[4] < scores[5]
    )


def test_model_fitted_without_labels_flags_nothing_as_toxic(spark):
    model = fit(table(spark, []), labels(spark, []))
    assert rows(drop_toxic(table(spark, [(1, "snarfwit")]), model), "doc_id") == [(1,)]
    assert rows(score_toxicity(table(spark, []), model)) == []
