"""A baseline model of expected request latency.

The expected latency is the median for the request's endpoint class, multiplied by a factor for its condition: the
time of day, or a degraded exchange (retries, rate limiting or server errors). Medians minimize the absolute error
in log space and are robust to bursts of slow responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.text import endpoint_class
from oddslake.operators.keyed import join_lookup, union_by_name, summarize
from oddslake.operators.requests import deduplicate_requests

SLOW_FACTOR = 3

# Shrinkage prior: a condition with this many requests gets half its measured effect, so rare ones stay near 1.
_PRIOR_REQUESTS = 200
_CONDITION_SQL = """IF(retry_count > 0 OR status_code = 429 OR status_code >= 500, 'troubled',
    concat('from ', hour(ts) DIV 8 * 8, ':00'))"""


def extract_latency_features(records: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have a URL and a latency, with the model's two features."""
    return deduplicate_requests(
        records.filter("url <> '' AND latency_ms > 0"),
        "ts",
        f"{endpoint_class('url')} AS endpoint_class",
        f"{_CONDITION_SQL} AS condition",
        "latency_ms",
    )


def _median_sql(value: str) -> str:
    """Return SQL for the exact lower median. It keeps a count per distinct value, so use integers or rounded values."""
    return f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})"


def fit(training: DataFrame) -> DataFrame:
    """Fit a table of factors: one per endpoint class, one per condition, and a null-keyed fallback for unseen classes."""
    class_medians = summarize(
        training, ["endpoint_class"], factor=_median_sql("latency_ms")
    )
    overall_median = summarize(
        training, [], factor=f"coalesce({_median_sql('latency_ms')}, 1)"
    )
    median_log_ratio = _median_sql("round(ln(latency_ms / factor), 2)")
    condition_factors = summarize(
        join_lookup(training, class_medians, "endpoint_class"),
        ["condition"],
        factor=f"exp({median_log_ratio} * count(*) / (count(*) + {_PRIOR_REQUESTS}))",
    )
    return union_by_name([class_medians, condition_factors, overall_median])


def predict(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add `expected_ms`, and `is_slow` for requests that took more than `SLOW_FACTOR` times the expected latency."""
    class_medians = model.selectExpr("endpoint_class", "factor AS class_ms")
    condition_factors = model.selectExpr("condition", "factor")
    overall_median = (
        model.filter("endpoint_class IS NULL AND condition IS NULL")
        .select("factor")
        .scalar()
    )
    joined = requests.join(class_medians, "endpoint_class", "left").join(
        condition_factors, "condition", "left"
    )
    predictions = joined.withColumn("overall_ms", overall_median).selectExpr(
        *requests.columns,
        "coalesce(class_ms, overall_ms) * coalesce(factor, 1) AS expected_ms",
    )
    return predictions.selectExpr(
        "*", f"latency_ms > {SLOW_FACTOR} * expected_ms AS is_slow"
    )
