"""Named queries over the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from oddslake.llm import (
    decontamination,
    extraction,
    language_id,
    language_model,
    pieces,
    pii,
    repeats,
    simhash,
    token_counts,
    toxicity,
)
from oddslake.llm.corpus import read_table
from oddslake.llm.piece_model import PieceModel
from oddslake.llm.pii_spans import HIGH_CONFIDENCE_PATTERNS, PII_KINDS


def _in_fold(fold: int) -> Column:
    """Return a predicate for membership in one of five deterministic folds, assigned by the CRC32 of `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word n-gram with a benchmark item, allowing up to two substituted words."""
    return decontamination.detect_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing duplicate substrings of 200+ bytes, and a hash of the remaining text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (20%)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with byte-level and word-level language models trained without the `held_out` fold (20%)."""
    scores = language_model.score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~_in_fold(1)
    )
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence PII as counts by kind and a hash, plus all its spans as kind:start:end."""

    def format_spans_sql(spans_col: str) -> str:
        spans_by_kind = " || ".join(
            f"filter({spans_col}, span -> span.kind = '{kind}')" for kind in PII_KINDS
        )
        return f"array_join(transform({spans_by_kind}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    detections = pii.personal_data(docs, pii.fit_default_model(docs))
    return detections.selectExpr(
        "*", "filter(spans, span -> span.certain) AS certain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in HIGH_CONFIDENCE_PATTERNS
        ),
        f"sha2({format_spans_sql('certain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, whether they match the reference encoder, and whether they round-trip."""
    codec = pieces.PieceCodec(spark, PieceModel.load(model_path))
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), codec)


def token_length_histogram(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the document count for each token length, with truncation stats for a context limit of that length."""
    codec = pieces.PieceCodec(spark, PieceModel.load(model_path))
    return token_counts.compute_truncation_stats(
        token_counts.length_histogram(read_table(spark, data_dir, "documents"), codec)
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents and the page's context."""
    model = language_id.fit(read_table(spark, data_dir, "documents"))
    return language_id.identify_languages(read_table(spark, data_dir, "pages"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main content as plain text, with boilerplate removed, and its length in code points."""
    return extraction.extract_main_text(
        read_table(spark, data_dir, "pages")
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
