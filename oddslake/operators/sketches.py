"""Approximate multi-week distinct counts from mergeable sketches, which remain usable after source rows expire."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.operators.keyed import summarize

# HyperLogLog sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14


def weekly_sketches(trades: DataFrame) -> DataFrame:
    """Return each week's exact row count and HyperLogLog sketches of its market ids and trade ids."""
    return summarize(
        trades,
        ["week_start"],
        trade_rows="count(*)",
        markets=f"hll_sketch_agg(market_id, {_REGISTER_BITS})",
        trade_ids=f"hll_sketch_agg(xxhash64(trade_id), {_REGISTER_BITS})",
    )


def estimate_trailing_distinct_counts(sketches: DataFrame, weeks: int = 4) -> DataFrame:
    """Estimate distinct markets and trade ids for each week and its trailing window of `weeks` calendar weeks."""
    windowed = sketches.selectExpr(
        "*",
        f"explode(sequence(week_start, date_add(week_start, {7 * (weeks - 1)}), INTERVAL 7 DAYS)) AS span_end",
    )
    week_filter = "FILTER (WHERE week_start = span_end)"
    estimates = summarize(
        windowed,
        ["span_end"],
        trade_rows=f"max(trade_rows) {week_filter}",
        **{
            f"{column}_week": f"max(hll_sketch_estimate({column})) {week_filter}"
            for column in ("markets", "trade_ids")
        },
        **{
            f"{column}_{weeks}_weeks": f"hll_sketch_estimate(hll_union_agg({column}))"
            for column in ("markets", "trade_ids")
        },
    )
    return estimates.filter("trade_rows IS NOT NULL").withColumnRenamed(
        "span_end", "week_start"
    )
