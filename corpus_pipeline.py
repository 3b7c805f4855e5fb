"""Preprocess documents into training tokens: drop toxic, duplicate and contaminated rows, redact PII, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve their input columns, including extra ones. Empty
input produces empty output, null text is treated as empty, and text is never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from oddslake.llm import decontamination, pieces, pii, simhash, toxicity
from oddslake.llm.corpus import read_table, checkpoint_rows
from oddslake.session import STARTUP_SETTINGS, spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the labelled documents in `sf_dir`. Does not deduplicate."""
    model = toxicity.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Each row is evaluated independently."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Keeps all rows; null text stays null."""
    redacted_df = pii.redact(docs, pii.fit_default_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and SentencePiece token ids, validated by round-trip decoding."""
    return pieces.encode_documents(docs, pieces.PieceCodec(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing to Parquet after each stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, spread(docs, "doc_id"), sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder that holds the three tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    run(session, arguments.input).write.parquet(arguments.output)
