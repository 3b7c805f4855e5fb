"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a low-rank factor vector, and each pair of terms in a text contributes the dot
product of their vectors. This captures interactions that a linear model cannot, such as an insult and the name of a
group being more toxic together than apart.

Feature hashing maps every term to a weight in a fixed-size table, so model size is independent of the vocabulary.
Spark converts a sample of the labelled texts to sparse features and partitions them into blocks, which training loads
one at a time. The model is then broadcast and scores all documents in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from oddslake.llm.batches import (
    chunk_batches,
    iter_chunk_slices,
    to_list_array,
    hash_spans,
    segment_sums,
    find_word_spans,
)
from oddslake.llm.boosting import sigmoid
from oddslake.llm.corpus import checkpoint_rows, texts, sanitize_text
from oddslake.operators.keyed import summarize

_TERM_BITS = 40
_STEM_BYTES = 6
# G statistic against the label at which a term's relevance is 0.5. One in 10,000 terms exceeds it by chance.
_EVIDENCE_HALF_SATURATION = 15.1
# Term frequency at which one more occurrence adds half as much as the first.
_REPEAT_SATURATION = 8
_BATCH_ROWS = 256
# The minibatch size is reduced if a batch would otherwise contain more terms than this.
_BATCH_TERMS = 1 << 19
_VISITS_PER_BLOCK = 3
_CHUNKS_PER_AGGREGATION = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most `max_examples` distinct labelled texts, sampled by hash, and all of their terms. It keeps a
    parameter table of `slots` rows in memory, plus the examples from about `block_bytes` of text at a time.

    Only regularization limits a term's influence: the two decays are L2 penalties on the mean loss, and
    `weight_cost` is an L1 penalty on the summed loss. This favours one word shared by a few toxic texts over the
    many words that are unique to each.
    """

    max_examples: int = 30_000
    slots: int = 1 << 20
    block_bytes: int = 6 << 20
    rank: int = 8
    steps: int = 600
    learning_rate: float = 0.1
    weight_cost: float = 0.3
    weight_decay: float = 1e-4
    factor_decay: float = 2e-3


@dataclass(frozen=True)
class TermTable:
    """The hash of each slot's most relevant term (`owner`) and that term's relevance from 0 to 1 (`telling`).

    Colliding terms share the slot's weight but have zero relevance. Otherwise hash collisions would make a long,
    harmless text appear to contain insults.
    """

    owner: np.ndarray
    telling: np.ndarray

    def features(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slot and feature value of each text's distinct terms, and the per-text offsets into both.

        A fully relevant term has value 1, growing logarithmically with its frequency. The non-relevant share of all
        terms is capped at a combined L2 norm of 1, so that it does not dominate the relevant terms.
        """
        terms, term_counts, offsets = _count_terms_per_text(*_extract_terms(batch))
        slots = terms % len(self.owner)
        relevance = self.telling[slots] * (self.owner[slots] == terms)
        sublinear_tf = (
            np.log1p(term_counts / _REPEAT_SATURATION)
            / np.log1p(1 / _REPEAT_SATURATION)
        ).astype(np.float32)
        squared_values = relevance * sublinear_tf + _normalize_per_text(
            1 - relevance, offsets
        )
        return slots.astype(np.int32), np.sqrt(squared_values), offsets


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine, with a linear weight and a factor vector for each slot in `terms`."""

    terms: TermTable
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic. Null texts and texts without words are scored by the bias alone."""
        broadcast_params = spark.sparkContext.broadcast(
            (self.terms.owner, self.terms.telling, self.weights, self.factors)
        )
        bias = self.bias

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slot_terms, relevance, weights, factors = broadcast_params.value
            model = ToxicityModel(
                TermTable(slot_terms, relevance), bias, weights, factors
            )
            for batch in batches:
                chunk_scores = [
                    model.probabilities(batch[chunk_slice])
                    for chunk_slice in iter_chunk_slices(batch)
                ]
                yield pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

        return toxicity(coalesce(text, lit("")))

    def probabilities(self, batch: pa.Array) -> np.ndarray:
        """Return the toxicity probabilities for an in-memory batch of non-null texts."""
        slots, values, offsets = self.terms.features(batch)
        vectors = (
            self.factors.take(slots, axis=0)
            * _scale_interaction_values(values, offsets)[:, None]
        )
        return sigmoid(
            self.bias
            + _compute_margins(self.weights[slots] * values, vectors, offsets)[0]
        )


def _normalize_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return values / np.repeat(
        np.maximum(segment_sums(values, offsets, np.float32), 1), np.diff(offsets)
    )


def _scale_interaction_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cap each text's L2 norm at 1, since pairwise interactions grow quadratically with text length."""
    return np.sqrt(_normalize_per_text(values**2, offsets))


def _compute_margins(
    weights: np.ndarray, vectors: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's margin (linear and pairwise terms, excluding the bias) and the sum of its factor vectors."""
    factor_sums = segment_sums(vectors, offsets, np.float32)
    term_contributions = weights - np.einsum("ij,ij->i", vectors, vectors) / 2
    return (
        segment_sums(term_contributions, offsets) + (factor_sums**2).sum(axis=1) / 2,
        factor_sums,
    )


def _count_terms_per_text(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct terms, their counts, and the per-text offsets into both."""
    row_prefixes = np.arange(len(offsets), dtype=np.int64) << _TERM_BITS
    packed_keys, term_counts = np.unique(
        np.repeat(row_prefixes[:-1], np.diff(offsets)) | terms, return_counts=True
    )
    return (
        packed_keys & (2**_TERM_BITS - 1),
        term_counts,
        np.searchsorted(packed_keys, row_prefixes),
    )


def _extract_terms(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word into two terms: the full word, and a prefix stem shared by its inflections and compounds."""
    data, starts, lengths, offsets = find_word_spans(batch)
    hashes = np.stack(
        [
            hash_spans(data, starts, span_lengths)
            for span_lengths in (lengths, np.minimum(lengths, _STEM_BYTES))
        ],
        axis=1,
    )
    return (hashes.ravel() >> 64 - _TERM_BITS).view(np.int64), 2 * offsets


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def pack_terms_with_labels(chunk: pa.RecordBatch) -> np.ndarray:
        terms, _, offsets = _count_terms_per_text(*_extract_terms(chunk["text"]))
        return 2 * terms + np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )

    for chunk_group in batched(
        map(pack_terms_with_labels, chunk_batches(batches)), _CHUNKS_PER_AGGREGATION
    ):
        packed_keys, counts = np.unique(np.concatenate(chunk_group), return_counts=True)
        yield pa.record_batch(
            {
                "term": packed_keys >> 1,
                "texts": counts,
                "hits": counts * (packed_keys & 1),
            }
        )


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents that have a `toxic` label of 1 or 0 in `labels`, using only their text as features.

    Null labels and labels without a matching document are ignored. An id with several labels is toxic if any of them
    is, and an id with several texts counts once. Identical texts are deduplicated into one example, which is toxic if
    at least half of their ids are. With no labels, the model classifies nothing as toxic.
    """
    valid_labels = labels.where("toxic IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) != 0 AS toxic"
    )
    hashed_docs = texts(docs, xxhash64(sanitize_text()).alias("text_hash"))
    labelled = summarize(valid_labels, ["doc_id"], toxic="bool_or(toxic)").join(
        summarize(hashed_docs, ["doc_id"], text_hash="min(text_hash)"), "doc_id"
    )
    deduplicated = summarize(
        labelled, ["text_hash"], doc_id="min(doc_id)", toxic="avg(int(toxic)) >= 0.5"
    )
    sampled = checkpoint_rows(
        deduplicated.orderBy("text_hash").limit(config.max_examples)
    )
    examples = hashed_docs.join(broadcast(sampled), ["doc_id", "text_hash"])
    examples = checkpoint_rows(
        summarize(examples, ["doc_id", "toxic"], text="min(text)")
    )
    num_examples, num_toxic, total_bytes = examples.selectExpr(
        "count(*)", "count_if(toxic)", "sum(octet_length(text))"
    ).first()
    terms = _build_term_table(examples, num_examples, num_toxic, config.slots)
    batches = _iter_minibatches(
        _build_sparse_features(
            examples, terms, blocks=1 + (total_bytes or 0) // config.block_bytes
        ),
        config,
    )
    return ToxicityModel(
        terms,
        *_run_proximal_descent(
            batches, terms.owner >= 0, num_examples, num_toxic, config
        ),
    )


def _build_term_table(
    examples: DataFrame, num_examples: int, num_toxic: int, num_slots: int
) -> TermTable:
    """Score each term's relevance with a G-test against the label, and keep the most relevant term per slot."""
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "term long, texts long, hits long"
    )
    counts = summarize(partial_counts, ["term"], texts="sum(texts)", hits="sum(hits)")

    def entropy_sql(positives: str, total: str) -> str:
        summands = (
            f"coalesce(({count}) * ln(try_divide({total}, {count})), 0)"
            for count in (positives, f"({total}) - ({positives})")
        )
        return f"({' + '.join(summands)})"

    conditional_entropy = f"{entropy_sql('hits', 'texts')} + {entropy_sql(f'{num_toxic} - hits', f'{num_examples} - texts')}"
    g_statistic = f"greatest(2 * ({entropy_sql(str(num_toxic), str(num_examples))} - ({conditional_entropy})), 0)"
    scored = counts.selectExpr(
        "term",
        f"float({g_statistic} / ({g_statistic} + {_EVIDENCE_HALF_SATURATION})) AS telling",
    )
    # Pack the relevance and the term into one bigint so that Spark can take the max without a sort-based aggregation.
    best_term_sql = f"max(shiftleft(bigint(telling * {2**22}), {_TERM_BITS}) | term)"
    packed = (
        summarize(scored, [f"term % {num_slots} AS slot"], best=best_term_sql)
        .drop("slot")
        .toArrow()["best"]
        .to_numpy()
    )
    table = TermTable(np.full(num_slots, -1), np.zeros(num_slots, np.float32))
    best_terms = packed & (2**_TERM_BITS - 1)
    table.owner[best_terms % num_slots], table.telling[best_terms % num_slots] = (
        best_terms,
        (packed >> _TERM_BITS) / 2**22,
    )
    return table


def _build_sparse_features(
    examples: DataFrame, terms: TermTable, blocks: int
) -> DataFrame:
    """Compute each example's `slots` and `values`, checkpointed as one sorted file per `block`."""
    broadcast_terms = examples.sparkSession.sparkContext.broadcast(
        (terms.owner, terms.telling)
    )

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            slots, values, offsets = TermTable(*broadcast_terms.value).features(
                batch["text"]
            )
            feature_columns = {
                "slots": to_list_array(slots, offsets),
                "values": to_list_array(values, offsets),
            }
            yield pa.record_batch(
                {"block": batch["block"], "toxic": batch["toxic"]} | feature_columns
            )

    partitioned = examples.withColumn(
        "block", pmod(F.hash("doc_id"), blocks)
    ).repartitionById(blocks, "block")
    ordered = partitioned.sortWithinPartitions("doc_id")
    return checkpoint_rows(
        ordered.mapInArrow(
            featurize, "block int, toxic boolean, slots array<int>, values array<float>"
        )
    )


def _iter_minibatches(
    features: DataFrame, config: TrainingConfig
) -> Iterator[tuple[float, pa.RecordBatch]]:
    """Yield the training progress, as a fraction, and the minibatch for each step. Every example appears at least once."""
    blocks = sorted(
        summarize(
            features, ["block"], size="count(*)", terms="sum(size(slots))"
        ).collect()
    )
    block_sizes = [block[:2] for block in blocks]
    num_examples = sum(block.size for block in blocks)
    batch_size = max(
        1,
        min(
            _BATCH_ROWS,
            _BATCH_TERMS * num_examples // (1 + sum(block.terms for block in blocks)),
        ),
    )
    steps = [
        max(
            ceil(config.steps / _VISITS_PER_BLOCK * size / num_examples),
            ceil(size / batch_size),
        )
        for _, size in block_sizes
    ]

    @lru_cache(maxsize=1)
    def load_block(block: int) -> pa.RecordBatch:
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(
            features.where(col("block") == block).toArrow().to_batches()
        )

    rng, completed_steps = np.random.default_rng(0), 0
    for (block, size), block_steps in _VISITS_PER_BLOCK * list(zip(block_sizes, steps)):
        shuffled_indices = np.concatenate(
            [
                rng.permutation(size)
                for _ in range(ceil(block_steps * batch_size / size))
            ]
        )
        for batch_indices in shuffled_indices[: block_steps * batch_size].reshape(
            block_steps, batch_size
        ):
            yield completed_steps / (_VISITS_PER_BLOCK * sum(steps)), load_block(
                block
            ).take(batch_indices)
            completed_steps += 1


def _run_proximal_descent(
    batches: Iterable[tuple[float, pa.RecordBatch]],
    active_mask: np.ndarray,
    num_examples: int,
    num_toxic: int,
    config: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize the regularized log loss by adaptive proximal gradient descent. Return the bias, weights and factors.

    Regularization is lazy: a step updates only the slots in its minibatch, and applies the penalties accumulated
    since their last update.
    """
    bias = np.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9))
    bias_grad_sq_sum = 0.0
    # One row per slot: the linear weight followed by the factors.
    params = np.zeros((config.slots, 1 + config.rank), np.float32)
    params[active_mask, 1:] = 0.05 * np.random.default_rng(0).standard_normal(
        (active_mask.sum(), config.rank), np.float32
    )
    decays = np.float32([config.weight_decay] + [config.factor_decay] * config.rank)
    grad_sq_sums, (update_counts, last_step) = np.zeros_like(params), np.zeros(
        (2, config.slots), np.float32
    )
    for step, (progress, batch) in enumerate(batches, 1):
        offsets = batch["slots"].offsets.to_numpy()
        row_indices = batch["slots"].value_parent_indices().to_numpy()
        slot_indices, batch_slots = pd.factorize(batch["slots"].flatten().to_numpy())
        values = batch["values"].flatten().to_numpy()
        interaction_values = _scale_interaction_values(values, offsets)
        batch_params = params.take(batch_slots, axis=0)
        vectors = (
            batch_params[:, 1:].take(slot_indices, axis=0) * interaction_values[:, None]
        )
        margins, factor_sums = _compute_margins(
            batch_params[slot_indices, 0] * values, vectors, offsets
        )
        error = (
            sigmoid(bias + margins) - batch["toxic"].to_numpy(zero_copy_only=False)
        ) / len(batch)

        scaled_error = error[row_indices] * interaction_values
        gradient = np.empty_like(batch_params)
        gradient[:, 0] = np.bincount(slot_indices, error[row_indices] * values)
        for column, factor_sum in enumerate(factor_sums.T, 1):
            gradient[:, column] = np.bincount(
                slot_indices, scaled_error * factor_sum[row_indices]
            )
        gradient[:, 1:] -= (
            np.bincount(slot_indices, scaled_error * interaction_values).astype(
                np.float32
            )[:, None]
            * batch_params[:, 1:]
        )

        learning_rate = config.learning_rate * (1 - progress)
        bias_grad_sq_sum += error.sum() ** 2
        bias -= learning_rate * error.sum() / (np.sqrt(bias_grad_sq_sum / step) + 1e-8)
        grad_sq_sums[batch_slots] = batch_grad_sq_sums = (
            grad_sq_sums.take(batch_slots, axis=0) + gradient**2
        )
        update_counts[batch_slots] += 1
        elapsed_steps, last_step[batch_slots] = step - last_step[batch_slots], step
        inv_step_size = (
            np.sqrt(batch_grad_sq_sums / update_counts[batch_slots, None]) + 1e-8
        ) / learning_rate
        updated = inv_step_size * batch_params - gradient
        l1_threshold = elapsed_steps * config.weight_cost / num_examples
        updated[:, 0] -= np.clip(updated[:, 0], -l1_threshold, l1_threshold)
        updated /= inv_step_size + elapsed_steps[:, None] * decays
        # Flush tiny values to zero. Unused factors would otherwise decay into subnormal floats, which are much slower.
        params[batch_slots] = updated * (np.abs(updated) > 1e-9)
    return float(bias), params[:, 0].copy(), params[:, 1:].astype(np.float16)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicate rows and null ids.

    Texts are scored without truncation, and scoring one takes tens of times its size in task memory.
    """
    return texts(docs).select(
        "doc_id", model.score(docs.sparkSession, col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(model.score(docs.sparkSession, sanitize_text()) < threshold)
