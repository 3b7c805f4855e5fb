"""Detect intervals in which a market's feed deviates from its own baseline, which suggests a fault.

The message rate baseline is estimated from the feed, including redeliveries, using quartiles for robustness to a few
faulty windows. A spike suggests a message storm, and silence in a normally active open market suggests an outage.
The spread and mid-price range baselines are estimated from the stored books. An outlying or negative spread suggests
lost deltas, and a wide range suggests bad prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.times import ceil_to, floor_to
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.stored_books import with_best_bids

WINDOW_SECONDS = 900
ANOMALY_THRESHOLD = 4.0

# Minimum standard deviation for each measure, so that a market with zero historical variance is not flagged for a
# single tick.
MEASURES = {"spread": 0.01, "move": 0.01}
_MIN_LOG_RATE_DEVIATION = 0.5

# Traffic is bursty and quiet markets idle for hours, so silence beyond this many seconds is scored against the
# market's typical gap length rather than its message rate.
_BURST_SECONDS = 900

# Weight of the pooled prior, in windows. A market's own history dominates once it has more windows than this.
_PRIOR_WINDOWS = 20


def _window_start_sql(ts_column: str, window_seconds: int) -> str:
    return f"{floor_to(f'unix_seconds({ts_column})', window_seconds)} AS from_s"


def compute_window_measures(
    books: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the measures for each market and window in which its book changed. `from_s` is in epoch seconds."""
    return summarize(
        with_best_bids(books).selectExpr(
            "*", "CAST(1 + yes_bid - no_bid AS DOUBLE) / 2 AS mid"
        ),
        ["market_id", _window_start_sql("ingest_ts", window_seconds)],
        spread="CAST(avg(1 - yes_bid - no_bid) AS DOUBLE)",
        move="max(mid) - min(mid)",
    )


def fit_baseline(history: DataFrame) -> DataFrame:
    """Return the per-market count, sum and sum of squares of each measure from `compute_window_measures`."""
    moments = {
        f"{measure}_{power}": f"sum(pow({measure}, {power}))"
        for measure in MEASURES
        for power in (0, 1, 2)
    }
    return summarize(history, ["market_id"], **moments)


def score(windows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return a `score` per window and `symptom`: the absolute z-score against the market's baseline."""
    pooled = summarize(
        baselines, [], **{moment: f"sum({moment})" for moment in baselines.columns[1:]}
    ).first()

    def smoothed_moment_sql(measure: str, power: int) -> str:
        """Build SQL for a measure's per-market mean (power 1) or mean square (2), shrunk towards the pooled value."""
        if not pooled[f"{measure}_0"]:
            return "CAST(NULL AS DOUBLE)"
        prior = _PRIOR_WINDOWS * pooled[f"{measure}_{power}"] / pooled[f"{measure}_0"]
        return f"((coalesce({measure}_{power}, 0) + {prior}D) / (coalesce({measure}_0, 0) + {_PRIOR_WINDOWS}))"

    def z_score_sql(measure: str) -> str:
        variance = f"greatest({smoothed_moment_sql(measure, 2)} - pow({smoothed_moment_sql(measure, 1)}, 2), {MEASURES[measure] ** 2}D)"
        return f"'{measure}', abs({measure} - {smoothed_moment_sql(measure, 1)}) / sqrt({variance})"

    scores = f"stack({len(MEASURES)}, {', '.join(map(z_score_sql, MEASURES))}) AS (symptom, score)"
    return windows.join(baselines, "market_id", "left").selectExpr(
        "market_id", "from_s", scores
    )


def count_messages_per_window(
    messages: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the `messages` per market and non-empty window, whether or not they changed the book."""
    return summarize(
        messages,
        ["market_id", _window_start_sql("ingest_ts", window_seconds)],
        messages="count(*)",
    )


def score_traffic(
    counts: DataFrame, markets: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Score the `rate` of each window from `count_messages_per_window`, and each run of empty windows as an `outage`.

    An outage ends at `to_s`. Empty windows count from a market's first message to the feed's last, while the market is
    open. A market that sends a later message is treated as open, regardless of its close time in the catalog. The
    outage score is the z-score equivalent of the probability of going silent at the market's typical rate and then
    staying silent for that many typical gaps. Both estimates exclude the silence being scored, so the score grows
    without bound with its duration.
    """
    market_hours = markets.selectExpr(
        "id AS market_id",
        f"{ceil_to('unix_seconds(open_time)', window_seconds)} AS open_s",
        f"{floor_to('unix_seconds(close_time)', window_seconds)} AS close_s",
    )
    counts_with_hours = counts.join(market_hours, "market_id").withColumn(
        "last_s", counts.selectExpr("max(from_s)").scalar()
    )
    silent_from = f"greatest(from_s + {window_seconds}, open_s)"
    silent_to = "coalesce(lead(from_s) OVER (PARTITION BY market_id ORDER BY from_s), least(close_s, last_s))"

    def leave_one_out_gap_sum(power: int) -> str:
        """Build SQL for the sum of a power of the gaps between a market's active windows, excluding this row's silence."""
        gap = f"pow({window_seconds} + silent_s, {power})"
        return f"(sum({gap}) OVER (PARTITION BY market_id) - {gap} + {window_seconds**power})"

    window_stats = counts_with_hours.selectExpr(
        "*",
        f"{silent_from} AS silent_from",
        f"IF(open_s <= close_s, greatest({silent_to} - {silent_from}, 0), 0) AS silent_s",
    ).selectExpr(
        "*",
        "percentile(ln(messages), array(0.25, 0.5, 0.75)) OVER (PARTITION BY market_id) AS usual",
        "count(*) OVER (PARTITION BY market_id) AS speaking_windows",
        f"{leave_one_out_gap_sum(1)} AS other_s",
        # Weight gaps by their length, so that a busy day does not make every overnight gap look anomalous.
        f"{leave_one_out_gap_sum(2)} / {leave_one_out_gap_sum(1)} AS usual_pause_s",
    )
    poisson_noise = "exp(-least(usual[1], ln(messages)) / 2)"
    robust_stddev = f"greatest((usual[2] - usual[0]) / 1.349, {poisson_noise}, {_MIN_LOG_RATE_DEVIATION})"
    rates = window_stats.selectExpr(
        "market_id",
        "from_s",
        "'rate' AS symptom",
        f"abs(ln(messages) - usual[1]) / {robust_stddev} AS score",
    )
    # Do not extrapolate a rate for longer than it was observed.
    onset_surprisal = f"exp(usual[1]) * speaking_windows / other_s * least(silent_s, other_s, {_BURST_SECONDS})"
    # A long silence scores lower when the typical gap was estimated from fewer windows.
    duration_surprisal = f"speaking_windows * log1p(greatest(silent_s - {_BURST_SECONDS}, 0) / usual_pause_s / speaking_windows)"
    outages = window_stats.filter("silent_s > 0").selectExpr(
        "market_id",
        "silent_from AS from_s",
        "silent_from + silent_s AS to_s",
        "'outage' AS symptom",
        f"sqrt(2 * ({onset_surprisal} + {duration_surprisal})) AS score",
    )
    return union_by_name([rates, outages])


def merge_anomalous_windows(
    scored: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Merge adjacent windows that score above the threshold into intervals, labelled with the top-scoring symptom."""
    windows = summarize(
        scored.filter(f"score > {threshold}"),
        ["market_id", "from_s"],
        to_s=f"coalesce(max(to_s), from_s + {window_seconds})",
        worst="max((score, symptom))",
    )
    # Gaps and islands: end time minus cumulative flagged duration is equal exactly within a run of adjacent windows.
    island_key = "to_s - sum(to_s - from_s) OVER (PARTITION BY market_id ORDER BY from_s) AS stretch"
    return summarize(
        windows.selectExpr("*", island_key),
        ["market_id", "stretch"],
        from_ts="timestamp_seconds(min(from_s))",
        to_ts="timestamp_seconds(max(to_s))",
        windows=f"sum(to_s - from_s) DIV {window_seconds}",
        symptom="max(worst).symptom",
        peak_score="max(worst).score",
    ).drop("stretch")
