"""PII detection and redaction in pure Spark SQL, without a shuffle.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always redacted.
Looser patterns then generate many more candidate spans, including keys and passwords, which may overlap. Boosted
trees score each candidate by its format and context words, and a candidate is accepted if its calibrated probability
reaches the threshold for its kind.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, when

from oddslake.llm import boosting
from oddslake.llm.corpus import let, quote_identifier, texts
from oddslake.llm.pii_examples import inject_synthetic_examples
from oddslake.llm.pii_spans import (
    FEATURES,
    PII_KINDS,
    SPAN_FIELDS,
    candidate_spans_sql,
    high_confidence_spans_sql,
    bind_text_vars,
    prefix_scan_sql,
)
from oddslake.operators.keyed import summarize


@dataclass(frozen=True)
class SpanModel:
    """A PII span classifier: boosted `trees`, Platt scaling parameters `scale` and `shift`, and per-kind thresholds."""

    trees: list[boosting.Tree]
    scale: float
    shift: float
    thresholds: dict[str, float]

    def spans(self, text_col: str) -> Column:
        """Return the PII spans in the named column, sorted by start, with added `certain` and `probability` fields.

        High-confidence spans are always included. A candidate span is dropped if another span fully contains it.
        """
        return expr(bind_text_vars(quote_identifier(text_col), self._spans_sql()))

    def redacted(self, text_col: str) -> Column:
        """Replace each PII span in the named column with a placeholder such as [EMAIL]. Nulls are preserved."""
        segments_sql = let(
            """transform(spans, (span, i) -> IF(span.end_byte <= reach[i], '',
                string(substr(bytes, reach[i] + 1, span.start_byte - reach[i])) || '[' || upper(span.kind) || ']'))
            || array(string(substr(bytes, reach[size(spans)] + 1)))""",
            spans=self._spans_sql(),
            bytes="binary(body)",
            reach=_running_max_end("spans.end_byte"),
        )
        return when(
            col(quote_identifier(text_col)).isNotNull(),
            array_join(
                expr(bind_text_vars(quote_identifier(text_col), segments_sql)), ""
            ),
        )

    def _spans_sql(self) -> str:
        margin = f"{self.scale!r}D * ({boosting.margin_sql(self.trees, 'candidate.features')}) + {self.shift!r}D"
        candidate_prob = f"1 / (1 + exp(-({margin})))"
        scored = f"transform({candidate_spans_sql()}, candidate -> (candidate.span AS span, {candidate_prob} AS chance))"
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        accepted = f"filter({scored}, scored -> scored.chance >= CASE scored.span.kind {threshold_cases} END)"

        def with_sort_keys(span: str, certain: str, probability: str) -> str:
            fields = ", ".join(f"{span}.{name} AS {name}" for name in SPAN_FIELDS)
            sort_keys = f"{span}.start AS start, -{span}.end AS shortness, NOT {certain} AS doubt, -{probability} AS rank"
            return f"({sort_keys}, ({fields}, {certain} AS certain, {probability} AS probability) AS span)"

        return let(
            "filter(ordered, (span, i) -> span.certain OR span.end > covered[i])",
            ordered=f"""sort_array(
                transform({high_confidence_spans_sql()}, span -> {with_sort_keys("span", "true", "1D")})
                || transform({accepted}, scored -> {with_sort_keys("scored.span", "false", "scored.chance")})).span""",
            covered=_running_max_end("ordered.end"),
        )


def _running_max_end(ends: str) -> str:
    """Return SQL for the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan_sql(f"array(0) || {ends}", "greatest({}, {})")


def fit(
    labelled_df: DataFrame,
    max_examples: int = 200_000,
    num_trees: int = 24,
    depth: int = 4,
    min_precision: float = 0.98,
) -> SpanModel:
    """Train a model on rows of `text` and ground-truth `spans`, each with a `kind`, a `start` and an `end`.

    At most `max_examples` candidates are sampled by hash. Candidates from a quarter of the texts are held out to
    calibrate the trees and to select each kind's threshold: the lowest from 0.5 up that achieves `min_precision`.
    """
    overlap = "span.kind = candidate.span.kind AND span.start < candidate.span.end AND candidate.span.start < span.end"
    # explode_outer prevents Spark from evaluating the patterns a second time to filter out rows without candidates.
    candidates = labelled_df.selectExpr(
        "text",
        "spans",
        f"explode_outer({bind_text_vars('text', candidate_spans_sql())}) AS candidate",
    )
    examples = candidates.filter("candidate IS NOT NULL").selectExpr(
        "candidate.features",
        f"coalesce(exists(spans, span -> {overlap}), false) AS personal",
        "xxhash64(text) % 4 = 0 AS held_out",
        "xxhash64(text, candidate.span) AS draw",
    )
    sample = examples.orderBy("draw").limit(max_examples)
    groups = summarize(
        sample,
        ["features", "held_out"],
        positives="count_if(personal)",
        examples="count(*)",
    )
    groups = sorted(groups.collect())
    features = np.array([group.features for group in groups], int).reshape(
        -1, len(FEATURES)
    )
    held_out, positives, counts = (
        np.array([group[1:] for group in groups], int).reshape(-1, 3).T
    )
    held_out = held_out == 1
    trees = boosting.fit_trees(
        features[~held_out],
        positives[~held_out],
        counts[~held_out],
        num_trees,
        depth,
        0.5,
    )
    features, positives, counts = (
        features[held_out],
        positives[held_out],
        counts[held_out],
    )
    margins = boosting.predict_margins(trees, features)
    scale, shift = boosting.fit_platt_scaling(margins, positives, counts)
    probs = boosting.sigmoid(scale * margins + shift)
    kind_masks = {
        kind: features[:, list(FEATURES).index(f"is_{kind}")] == 1 for kind in PII_KINDS
    }
    thresholds = {
        kind: _select_threshold(
            probs[mask], positives[mask], counts[mask], min_precision
        )
        for kind, mask in kind_masks.items()
    }
    return SpanModel(trees, scale, shift, thresholds)


def _select_threshold(
    probs: np.ndarray, positives: np.ndarray, counts: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 up that achieves `min_precision`, or an unreachable one if none does."""
    for percent in range(50, 100):
        accepted = probs >= percent / 100
        if (
            accepted.any()
            and positives[accepted].sum() >= min_precision * counts[accepted].sum()
        ):
            return percent / 100
    return 2.0


def fit_default_model(docs: DataFrame) -> SpanModel:
    """Train a model for a corpus without labelled spans by injecting synthetic values into its passages."""
    return fit(inject_synthetic_examples(docs))


def personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` of each full text, none if null. Duplicate rows and null ids are kept."""
    return texts(docs).select("doc_id", model.spans("text").alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in the `text` column. Null texts and all other columns are unchanged."""
    return docs.withColumn("text", model.redacted("text"))
