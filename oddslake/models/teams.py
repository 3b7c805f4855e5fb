"""Team models built from head-to-head markets: connected components of comparable teams, and strength ratings."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame

from oddslake.operators.keyed import join_lookup, summarize
from oddslake.sources.scratch import stage

# Because of the prior, each rating's distance from its optimum is bounded by the largest gradient component. The
# per-game tolerance allows for rounding error when summing over very many games.
_GRADIENT_TOLERANCE = 1e-8
_TOLERANCE_PER_GAME = 1e-14
_LBFGS_HISTORY_SIZE = 12
# A fit normally takes a few dozen iterations. One that reaches this limit is not going to converge.
_MAX_ITERATIONS = 2000


def extract_matchups(markets: DataFrame) -> DataFrame:
    """Return the binary markets between two different teams, with team names trimmed and lowercased."""
    normalized = markets.filter("market_type = 'binary'").selectExpr(
        "id AS market_id",
        "lower(trim(yes_sub_title)) AS yes_team",
        "lower(trim(no_sub_title)) AS no_team",
    )
    return normalized.filter("yes_team <> '' AND no_team <> '' AND yes_team <> no_team")


def find_circuits(markets: DataFrame) -> DataFrame:
    """Return each team's circuit: its connected component in the matchup graph, labeled by the minimum team name."""
    pairs = extract_matchups(markets).selectExpr(
        "greatest(yes_team, no_team) AS team", "least(yes_team, no_team) AS other"
    )
    edges = stage(pairs.distinct())
    degrees = summarize(_symmetrize_edges(edges), ["team"], opponents="count(*)")
    components = _find_connected_components(edges)
    circuit_sizes = summarize(
        components, ["other AS circuit"], circuit_teams="count(*) + 1"
    )
    labeled = degrees.join(components, "team", "left").selectExpr(
        "team", "coalesce(other, team) AS circuit", "opponents"
    )
    return join_lookup(labeled, circuit_sizes, "circuit").select(
        "team", "circuit", "circuit_teams", "opponents"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(team, other), struct(other AS team, team AS other)))"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges, directed from the greater team to the smaller, until each points to its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and even a long chain needs only a logarithmic number of iterations.
    """
    while True:
        neighbors = _symmetrize_edges(edges)
        min_neighbors = summarize(neighbors, ["team"], least="least(min(other), team)")
        large_star = join_lookup(
            neighbors.filter("other > team"), min_neighbors, "team"
        ).selectExpr("other AS team", "least AS other")
        min_neighbors = summarize(large_star, ["team"], least="min(other)")
        small_star = join_lookup(large_star, min_neighbors, "team").selectExpr(
            "IF(other = least, team, other) AS team", "least AS other"
        )
        edges = stage(small_star.distinct())
        degrees = summarize(
            _symmetrize_edges(edges),
            ["team"],
            parents="count_if(other < team)",
            links="count(*)",
        )
        if degrees.filter("parents > 0 AND links > 1").isEmpty():
            return edges


def fit_strength_ratings(markets: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return each team's games, wins and Bradley-Terry strength, with a standard normal prior on log strength.

    Ratings are fitted with L-BFGS, preconditioned by the Hessian diagonal. Ratings, gradients and step history stay
    in a table with one row per team, and only their dot products are collected to the driver (Chen, Wang and Zhou,
    "Large-scale L-BFGS using MapReduce", 2014). The line search never evaluates the loss itself: small improvements
    to a large loss are lost to rounding, which would stop it early.

    All joins are shuffle joins. A broadcast would send one row per team through the driver on every iteration.
    """
    outcomes = settlements.filter("result IN ('yes', 'no')").selectExpr(
        "market_id", "result = 'yes' AS yes_won"
    )
    team_results = (
        extract_matchups(markets)
        .join(outcomes.hint("shuffle_hash"), "market_id")
        .selectExpr(
            "stack(2, yes_team, no_team, yes_won, no_team, yes_team, NOT yes_won) AS (team, other, won)"
        )
    )
    pair_stats = stage(
        summarize(
            team_results, ["team", "other"], played="count(*)", won="count_if(won)"
        )
    )
    team_stats = summarize(pair_stats, ["team"], games="sum(played)", wins="sum(won)")
    empty_history = (
        f"CAST(array() AS array<double>) AS {column}" for column in ("moves", "bends")
    )
    initial_values = (
        "0D AS rating",
        "games / 2 - wins AS slope",
        "1 + games / 4 AS curve",
    )
    state = stage(team_stats.selectExpr("*", *initial_values, *empty_history))
    step_dots, grad_diff_dots, converged = _compute_dot_products(state)
    step_sql = None if converged else _lbfgs_step_sql(step_dots, grad_diff_dots)
    for _ in range(_MAX_ITERATIONS):
        if converged:
            return state.selectExpr("team", "games", "wins", "exp(rating) AS strength")
        trial_state = stage(_apply_step(state, pair_stats, step_sql))
        step_dots, grad_diff_dots, converged = _compute_dot_products(trial_state)
        curvature, directional_derivative = step_dots[-1, -2:]
        if converged:
            state = trial_state
        elif directional_derivative <= 0.9 * (curvature - directional_derivative):
            state = trial_state
            step_sql = _lbfgs_step_sql(step_dots, grad_diff_dots)
        else:
            step_sql = f"({step_sql}) / 2"
    raise ArithmeticError(
        f"The ratings have not settled after {_MAX_ITERATIONS} passes."
    )


def _apply_step(state: DataFrame, pair_stats: DataFrame, step_sql: str) -> DataFrame:
    """Update the ratings, recompute the gradient (`slope`) and Hessian diagonal (`curve`), and extend the history."""
    updated = state.selectExpr("*", f"{step_sql} AS move").selectExpr(
        "* EXCEPT (rating)", "rating + move AS rating"
    )
    ratings = updated.select("team", "rating").hint("shuffle_hash")
    with_opponent_rating = join_lookup(
        pair_stats, ratings.toDF("other", "theirs"), "other"
    )
    win_probabilities = join_lookup(with_opponent_rating, ratings, "team").selectExpr(
        "team", "played", "won", "1 / (1 + exp(theirs - rating)) AS chance"
    )
    derivatives = summarize(
        win_probabilities,
        ["team"],
        pull="sum(played * chance - won)",
        bend="sum(played * chance * (1 - chance))",
    )

    def append_history_sql(column: str, value: str) -> str:
        length = f"least(size({column}) + 1, {_LBFGS_HISTORY_SIZE})"
        return f"slice({column} || array({value}), -{length}, {length}) AS {column}"

    return updated.join(derivatives.hint("shuffle_hash"), "team").selectExpr(
        *("team", "games", "wins", "rating"),
        "pull + rating AS slope",
        "bend + 1 AS curve",
        append_history_sql("moves", "move"),
        append_history_sql("bends", "pull + rating - slope"),
    )


def _compute_dot_products(state: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the two dot product matrices that L-BFGS needs, and whether the gradient is within tolerance.

    The first matrix has a row per past step (`moves`). The second has a row per gradient difference (`bends`) divided
    by the Hessian diagonal. Both have a column per gradient difference and a final column for the current gradient.
    """
    row_vectors = "moves || transform(bends, bend -> bend / curve)"
    products = f"flatten(transform({row_vectors}, a -> transform(bends || array(slope), b -> a * b)))"
    exceeds_tolerance = (
        f"double(abs(slope) > {_GRADIENT_TOLERANCE}D + {_TOLERANCE_PER_GAME}D * games)"
    )
    cells = state.selectExpr(
        f"posexplode(array({exceeds_tolerance}) || {products}) AS (cell, value)"
    )
    sums = np.array(
        [
            total
            for _, total in sorted(
                summarize(cells, ["cell"], total="sum(value)").collect()
            )
        ]
    )
    history_size = int(np.sqrt(len(sums) // 2))
    return *sums[1:].reshape(2, history_size, history_size + 1), not sums[:1].any()


def _lbfgs_step_sql(step_dots: np.ndarray, grad_diff_dots: np.ndarray) -> str:
    """Run the L-BFGS two-loop recursion on the weights of the history vectors and return the next step as SQL."""
    history_size = len(step_dots)
    step_weights = np.zeros(history_size)
    grad_weights = np.append(np.zeros(history_size), -1)
    for i in reversed(range(history_size)):
        grad_weights[i] = -step_dots[i] @ grad_weights / step_dots[i, i]
    for i in range(history_size):
        direction_dot = (
            grad_diff_dots[i] @ grad_weights + step_dots[:, i] @ step_weights
        )
        step_weights[i] = -grad_weights[i] - direction_dot / step_dots[i, i]

    def weighted_sum_sql(vectors: str, weights: np.ndarray) -> str:
        terms = f"zip_with({vectors}, from_json('{json.dumps(weights.tolist())}', 'array<double>'), (v, w) -> v * w)"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"

    return f"{weighted_sum_sql('moves', step_weights)} + {weighted_sum_sql('bends || array(slope)', grad_weights)} / curve"
