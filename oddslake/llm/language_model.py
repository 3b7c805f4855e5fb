"""Score each document's likelihood under a byte-level context-tree language model trained on the corpus.

A word unigram model provides a baseline that ignores spelling and word order.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from oddslake.llm.batches import flatten_bytes, hash_spans, find_true_runs
from oddslake.llm.context_tree import compute_ngram_log_probs, grams
from oddslake.llm.corpus import texts
from oddslake.llm.keyed_sums import count_keys, sum_values


def _extract_word_keys(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.ascii_lower(batch))
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return hash_spans(data, starts, ends - starts).view(np.int64), np.searchsorted(
        starts, offsets
    )


def _extract_ngram_keys(depth: int, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return grams(pc.ascii_lower(batch), depth)


def score_texts(
    docs: DataFrame,
    learn_from: Column | None = None,
    depth: int = 4,
    max_broadcast_keys: int = 1 << 18,
) -> DataFrame:
    """Train on the rows where `learn_from` is true (all rows by default) and score the full text of every row.

    Both models lowercase ASCII letters and predict an end-of-text (EOS) token. The result has `doc_id`, `trained`, and:

    * `score`: the log10 probability of the text, with each byte conditioned on up to `depth` preceding bytes.
    * `bits_per_byte`: the same score as a code length per byte, counting EOS as one byte.
    * `n_tokens`: the number of words, split on ASCII whitespace, plus one for EOS.
    * `n_known`: the number of those tokens in the training vocabulary.
    * `train_tokens`: the total number of training tokens.
    * `base_score`: the unigram log10 probability of the tokens, with add-0.5 smoothing.

    Null text is treated as empty and scored on EOS alone. Rows where `learn_from` is null are excluded from training.
    Duplicate rows are counted and preserved, and null ids are kept. Words are identified by a 64-bit hash.
    `max_broadcast_keys` limits the broadcast size for each model and does not affect the result.
    A task needs memory of some tens of times the size of one text.
    """
    is_train = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    corpus = texts(docs, is_train.alias("trained"))
    extractors = {
        "word": _extract_word_keys,
        "gram": partial(_extract_ngram_keys, depth),
    }
    counts = count_keys(corpus, extractors)
    vocab = counts["word"].filter("trained > 0")
    n_train_docs = corpus.filter("trained").count()
    vocab_size, n_train_words = vocab.selectExpr(
        "count(*)", "coalesce(sum(trained), 0)"
    ).first()
    lookup_tables = {
        "word": vocab.selectExpr("key", "seen", "log10(2 * trained + 1) AS value"),
        "gram": compute_ngram_log_probs(counts["gram"], depth),
    }
    oov_log_prob = -math.log10(
        2 * (n_train_words + n_train_docs) + vocab_size + (n_train_docs > 0) + 1
    )
    return sum_values(corpus, extractors, lookup_tables, max_broadcast_keys).selectExpr(
        "doc_id",
        "trained",
        "word_keys + 1 AS n_tokens",
        f"word_found + {int(n_train_docs > 0)} AS n_known",
        f"{n_train_words + n_train_docs}L AS train_tokens",
        f"word_sum + log10({2 * n_train_docs + 1}) + (word_keys + 1) * {oov_log_prob!r}D AS base_score",
        "gram_sum / ln(10) AS score",
        "-gram_sum / ln(2) / gram_keys AS bits_per_byte",
    )
