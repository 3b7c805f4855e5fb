"""Exact token totals, quantiles and truncation losses for a corpus, computed from one histogram of document lengths.

The texts are tokenized once. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is
small, and all other statistics are derived from its suffix sums without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit

from oddslake.llm.corpus import checkpoint_rows, sanitize_text
from oddslake.llm.pieces import PieceCodec
from oddslake.operators.keyed import union_by_name, summarize

# Cumulative sums run within buckets of this width, then across buckets. 32-bit lengths give at most 2 ** 16 buckets.
_LENGTH_BUCKET_WIDTH = 1 << 16


def length_histogram(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return the number of `documents` for each distinct `n_tokens`.

    Every row is counted regardless of its id, including duplicates. Null or empty text has 0 tokens. Each text is
    tokenized whole, which takes tens of times its size in task memory.
    """
    lengths = docs.select(codec.count(sanitize_text()).alias("n_tokens"))
    return checkpoint_rows(summarize(lengths, ["n_tokens"], documents="count(*)"))


def compute_truncation_stats(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics to a histogram, treating each `n_tokens` as a context limit.

    `longer_documents` counts the documents that would be truncated, `truncated_tokens` is how many of `total_tokens`
    would remain, and `cumulative_share` is the fraction of `total_documents` that would fit. Between consecutive
    rows, raising the limit by one token retains `longer_documents` more tokens.
    """
    metrics = ("documents", "tokens")
    bucketed = histogram.selectExpr(
        "n_tokens",
        "documents",
        "n_tokens * documents AS tokens",
        f"n_tokens DIV {_LENGTH_BUCKET_WIDTH} AS band",
    )
    higher_buckets_window = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = summarize(
        bucketed, ["band"], documents="sum(documents)", tokens="sum(tokens)"
    ).select(
        "band",
        *(
            coalesce(F.sum(metric).over(higher_buckets_window), lit(0)).alias(
                f"later_{metric}"
            )
            for metric in metrics
        ),
        *(
            F.sum(metric).over(Window.partitionBy()).alias(f"total_{metric}")
            for metric in metrics
        ),
    )
    suffix_sum_exprs = (
        f"later_{metric} + sum({metric}) OVER (PARTITION BY band ORDER BY n_tokens DESC) - {metric} AS longer_{metric}"
        for metric in metrics
    )
    with_suffix_sums = bucketed.join(bucket_totals, "band").selectExpr(
        "*", *suffix_sum_exprs
    )
    return with_suffix_sums.selectExpr(
        "n_tokens",
        "documents",
        "longer_documents",
        "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
        "try_divide(total_documents - longer_documents, total_documents) AS cumulative_share",
        "total_documents",
        "total_tokens",
    )


def truncation_stats_at_limits(
    histogram: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return `compute_truncation_stats` for each distinct `context_limit`, even if no document has that length."""
    limits_df = histogram.sparkSession.createDataFrame(
        [(limit, 0) for limit in limits], "n_tokens long, documents long"
    )
    stats = compute_truncation_stats(
        summarize(
            union_by_name([histogram, limits_df]),
            ["n_tokens"],
            documents="sum(documents)",
        )
    )
    return (
        stats.filter(col("n_tokens").isin(*limits))
        .drop("documents")
        .withColumnRenamed("n_tokens", "context_limit")
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` that fits at least each `share` of the documents. Empty input gives no rows."""
    decimal_quantiles = array(
        *(lit(Decimal(str(quantile))).cast("decimal(13, 12)") for quantile in quantiles)
    )
    candidates = compute_truncation_stats(histogram).withColumn(
        "share", explode(decimal_quantiles)
    )
    candidates = candidates.filter(
        "total_documents - longer_documents >= share * total_documents"
    )
    return summarize(candidates, ["double(share) AS share"], n_tokens="min(n_tokens)")
