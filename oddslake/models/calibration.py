"""Calibrate closing prices to the probability of YES with a logistic regression on the price's log odds."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddslake.operators.keyed import summarize

_CLIPPED_PRICE = "CAST(least(greatest(closing_price, 0.01), 0.99) AS DOUBLE)"
_LOG_ODDS = f"ln({_CLIPPED_PRICE} / (1 - {_CLIPPED_PRICE}))"


class CalibrationModel(NamedTuple):
    """The fitted model. A perfectly calibrated market has an intercept of 0 and a slope of 1."""

    intercept: float
    slope: float


def fit(closing_prices: DataFrame) -> CalibrationModel:
    """Minimize the log loss over the output of `get_closing_prices`, plus half the squared L2 norm of the parameters.

    Spark aggregates the outcomes per price. There are at most 9,801 prices between 0.01 and 0.99, and those counts
    are sufficient statistics for Newton's method, so fitting takes one pass over any number of markets.
    """
    counts = summarize(
        closing_prices,
        [f"{_LOG_ODDS} AS x"],
        markets="count(*)",
        yes="count_if(settled_yes)",
    )
    log_odds, market_counts, yes_counts = (
        np.array(sorted(counts.collect()), dtype=float).reshape(-1, 3).T
    )
    design = np.column_stack([np.ones_like(log_odds), log_odds])

    def predict_proba(params: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -design @ params))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        return design.T @ (market_counts * predict_proba(params) - yes_counts) + params

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-13:
        probs = predict_proba(weights)
        gradient = compute_gradient(weights)
        step = np.linalg.solve(
            (design.T * (market_counts * probs * (1 - probs))) @ design + np.eye(2),
            gradient,
        )
        while np.abs(step).max() > 1e-13 and np.linalg.norm(
            compute_gradient(weights - step)
        ) >= np.linalg.norm(gradient):
            step /= 2
        weights -= step
    return CalibrationModel(*weights.tolist())


def score(closing_prices: DataFrame, model: CalibrationModel) -> DataFrame:
    """Add the model's `probability` of YES to rows that have a `closing_price`."""
    return closing_prices.selectExpr(
        "*",
        f"1 / (1 + exp(-({model.intercept}D) - ({model.slope}D) * {_LOG_ODDS})) AS probability",
    )


def compute_log_losses(scored: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of a baseline that uses the price as the probability."""

    def log_loss_sql(probability: str) -> str:
        return f"avg(-ln(IF(settled_yes, {probability}, 1 - {probability})))"

    return summarize(
        scored,
        [],
        later_markets="count(*)",
        model_log_loss=log_loss_sql("probability"),
        price_log_loss=log_loss_sql(_CLIPPED_PRICE),
    )
