"""Spark helpers shared by the operators: reading tables, building document keys and checkpointing large steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from oddslake.session import configure, spread
from oddslake.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and use small Arrow batches, unless a batch size is already configured.

    Several copies of each batch and its result are held off-heap, and the allocators retain their peak memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2 << 20))
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning by its first column if it is too small to use all cores."""
    df = configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")
    return spread(df, df.columns[0])


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, so other input columns cannot collide with internal names."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Return the join key for a document. Unlike `doc_id` alone, it also handles null and duplicate ids.

    The fields are nullable to match the schema after a write. Otherwise, a join with a checkpointed key would be
    partitioned by a cast of the key, and a later step on the same key would need another shuffle.
    """
    return struct(col("doc_id"), xxhash64(sanitize_text())).cast(DOCUMENT_KEY_TYPE)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's `key` and a `row` struct of all its columns, which `select("row.*")` restores."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def checkpoint_rows(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and immediately clean up its upstream shuffle files.

    The returned DataFrame has no lineage, so those files are never needed again.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def let(result: str, **values: str) -> str:
    """Build a SQL expression that evaluates each named value once per row, in order, and then evaluates `result`.

    A plain alias would be inlined into the lambdas that use it and recomputed for every array element.
    """
    for name, value in reversed(values.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def quote_identifier(column: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + column.replace("`", "``") + "`"
