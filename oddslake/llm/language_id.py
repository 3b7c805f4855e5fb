"""Language identification for web pages, applying Bayes' rule to their text, markup and URL.

    P(language | page)  is proportional to  P(text | language) * P(declared | language) * P(language | host)

* The text model counts hashed byte trigrams in labelled documents.
* The reliability of a declared language is estimated from its agreement with the text model across the crawl.
* The host prior is the language distribution of the host's other pages, smoothed hierarchically towards its domain,
  its domain suffix and the whole crawl. Hosts with little data therefore back off to their suffix, and each page is
  left out of its own prior.

The text likelihood dominates for long pages, while the declared language and host prior decide for short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from oddslake.llm.addresses import extract_host
from oddslake.llm.batches import (
    chunk_batches,
    iter_chunk_slices,
    to_list_array,
    flatten_bytes,
    segment_sums,
)
from oddslake.llm.corpus import let, checkpoint_rows, sanitize_text
from oddslake.operators.keyed import join_lookup, summarize

# The text model has 2**BUCKET_BITS hash buckets per language, which take 256 KB.
BUCKET_BITS = 16

_NGRAM_BYTES = 3
_LETTER_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# As in a browser, an unclosed script, style or comment runs to the end of the page.
# For an unclosed nav or footer, only the start tag is stripped.
_HIDDEN_HTML_PATTERN = (
    r"(?is)<(?:(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    r"|(nav|footer)(?=[\s>])(?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>|[^<>]*+>)|&#?\w{1,10};"
)
_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)


def _trigram_buckets(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each trigram centred on a letter, and each text's offset into the buckets."""
    data, offsets = flatten_bytes(pc.utf8_lower(batch))
    letters = np.insert(
        np.frombuffer(data.tobytes().translate(_LETTER_TABLE), np.uint8), offsets, 0x20
    ).astype(np.uint32)
    positions = np.flatnonzero(letters[1:-1] != 0x20)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[positions]
    return trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS, np.searchsorted(
        positions, offsets + np.arange(len(offsets))
    )


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of the trigram buckets, with one row for each of the sorted `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return the text's log likelihood under each language. Trigrams overlap, so each is weighted by 1/3."""
        broadcast_log_probs = spark.sparkContext.broadcast(
            self.log_probabilities / _NGRAM_BYTES
        )

        def score_chunk(chunk: pa.Array) -> pa.Array:
            buckets, offsets = _trigram_buckets(chunk)
            sums = np.array(
                [
                    segment_sums(log_probs.take(buckets), offsets)
                    for log_probs in broadcast_log_probs.value
                ]
            )
            return to_list_array(sums.T.ravel(), np.arange(len(chunk) + 1) * len(sums))

        @arrow_udf("array<double>")
        def log_likelihoods_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.concat_arrays(
                    [
                        score_chunk(batch[row_slice])
                        for row_slice in iter_chunk_slices(batch)
                    ]
                )

        return log_likelihoods_udf(text)


def fit(docs: DataFrame, max_languages: int = 256) -> TextModel:
    """Fit a text model on the full `text` of every row labelled with a `lang`.

    With no labelled rows, all text is classified as "und" (undetermined). The model is broadcast, so more than
    `max_languages` languages raise a ValueError.
    """
    labelled_docs = docs.select(
        lower(trim("lang")).alias("lang"), sanitize_text().alias("text")
    ).filter("lang != ''")
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(max_languages + 1)
    ) or ["und"]
    if len(languages) > max_languages:
        raise ValueError(f"The text model holds at most {max_languages} languages.")

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for batch in chunk_batches(batches):
            buckets, offsets = _trigram_buckets(batch["text"])
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            batch_counts = np.bincount(
                np.repeat(lang_indices << BUCKET_BITS, np.diff(offsets)) + buckets
            )
            counts[: len(batch_counts)] += batch_counts
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    totals = summarize(
        labelled_docs.mapInArrow(count_trigrams, "cell long, grams long"),
        ["cell"],
        grams="sum(grams)",
    ).toArrow()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    # Interpolate with a uniform distribution so that a trigram unseen in training favours no language.
    probs = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return TextModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the most likely `lang` and its `confidence` for each row of `page_id`, `url` and `html`.

    The result also has the underlying signals: `text_lang` (from visible text alone), `declared_lang` and `host`. A
    missing signal is null, and the prediction uses the others. Ties are broken alphabetically. Duplicate rows are
    counted and preserved, and null ids are kept. `smoothing` is the parent level's weight in each prior, as a
    pseudo-count of pages. A task needs memory of some tens of times the size of one page.
    """
    n_languages = len(model.languages)
    lang_codes = array(*map(lit, model.languages))
    features = checkpoint_rows(_extract_language_features(pages, model))
    vote_aggs = {
        "votes": f"array({', '.join(f'sum(votes[{i}])' for i in range(n_languages))})"
    }
    hosts = checkpoint_rows(
        summarize(features, ["host"], **vote_aggs).selectExpr("*", *_host_part_exprs())
    )
    votes_by_declared = summarize(features, ["declared"], **vote_aggs).collect()
    confusion_matrix = np.zeros((n_languages + 1, n_languages))
    for row in votes_by_declared:
        confusion_matrix[row.declared] = row.votes
    host_stats = hosts.withColumnRenamed("votes", "host_votes").filter("host != ''")
    for level in ("domain", "suffix"):
        host_stats = join_lookup(
            host_stats,
            summarize(hosts, [level], **{f"{level}_votes": vote_aggs["votes"]}),
            level,
        )

    prior = f"array_repeat({1 / n_languages}D, {n_languages})"
    for level in (
        _array_literal(confusion_matrix.sum(axis=0)),
        "suffix_votes",
        "domain_votes",
        "host_votes",
    ):
        leave_one_out_votes = f"zip_with(coalesce({level}, votes), votes, (total, own) -> greatest(total - own, 0D))"
        prior = _normalize_sql(
            f"zip_with({leave_one_out_votes}, {prior}, (others, above) -> others + {smoothing}D * above)"
        )
    declared_likelihood = f"array({', '.join(map(_array_literal, _declaration_likelihoods(confusion_matrix[1:], smoothing)))})[declared]"
    posterior = _softmax_sql(
        f"transform({prior}, (p, i) -> ln(p) + ln({declared_likelihood}[i]) + likelihoods[i])"
    )

    def argmax_language(column: str) -> Column:
        return element_at(
            lang_codes, expr(f"int(array_position({column}, array_max({column})))")
        )

    return (
        join_lookup(features, host_stats, "host", "left")
        .withColumn("posterior", expr(posterior))
        .select(
            "page_id",
            argmax_language("posterior").alias("lang"),
            array_max("posterior").alias("confidence"),
            when(array_max("votes") > 0, argmax_language("likelihoods")).alias(
                "text_lang"
            ),
            nullif("declared_lang", lit("")).alias("declared_lang"),
            nullif("host", lit("")).alias("host"),
        )
    )


def _extract_language_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host, 1-based `declared` language index, text log `likelihoods` and their softmax, `votes`."""
    spark, html = pages.sparkSession, col("html")
    declared_lang = lower(regexp_extract(html, _DECLARED_LANG_PATTERN, 1))
    features = pages.select(
        "page_id", "url", sanitize_text("html").alias("html")
    ).select(
        "page_id",
        extract_host("url").alias("host"),
        declared_lang.alias("declared_lang"),
        model.log_likelihoods(
            spark, regexp_replace(html, _HIDDEN_HTML_PATTERN, " ")
        ).alias("likelihoods"),
    )
    declared_index = array_position(
        array(*map(lit, model.languages)), col("declared_lang")
    )
    votes = (
        f"IF(array_min(likelihoods) < 0, {_softmax_sql('likelihoods')}, likelihoods)"
    )
    return features.withColumns(
        {"declared": declared_index.cast("int"), "votes": expr(votes)}
    )


def _host_part_exprs() -> list[str]:
    """Return SQL expressions for a host's `suffix` and `domain`, allowing for two-label suffixes such as co.uk."""
    n_labels = r"IF(host RLIKE r'\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$', 2, 1)"
    return [
        f"substring_index(host, '.', -{n_labels}) AS suffix",
        f"substring_index(host, '.', -{n_labels} - 1) AS domain",
    ]


def _declaration_likelihoods(votes: np.ndarray, smoothing: float) -> np.ndarray:
    """Estimate P(declared | language), prepending a row of ones for pages that declare no known language.

    The smoothing prior assumes that 80% of declarations are correct and the rest are uniformly random.
    """
    counts = votes + smoothing * (0.8 * np.eye(len(votes)) + 0.2 / len(votes))
    return np.vstack([np.ones(len(votes)), counts / counts.sum(axis=0)])


def _array_literal(values: np.ndarray) -> str:
    return f"from_json('{values.tolist()}', 'array<double>')"


def _normalize_sql(weights: str) -> str:
    return let(
        "transform(parts, part -> part / whole)",
        parts=weights,
        whole="aggregate(parts, 0D, (a, b) -> a + b)",
    )


def _softmax_sql(logits: str) -> str:
    return let(
        _normalize_sql("transform(logs, x -> exp(x - best))"),
        logs=logits,
        best="array_max(logs)",
    )
