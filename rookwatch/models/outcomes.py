"""Model the effect of rating gap and first-move advantage on games between humans."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.results import BLACK_WON, ELO_SCALE, WHITE_WON, is_bot
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import slow_games


def fit_outcome_model(
    games: DataFrame, limits: Limits = DEFAULT_LIMITS, most_steps: int = 500
) -> DataFrame:
    """Fit a logistic regression of White winning per base time, with a unit ridge penalty.

    `white_odds` is White's odds at equal ratings, and `odds_per_400` is the odds ratio for a
    400-point lead. Spark first aggregates game and win counts per integer rating gap. These
    sufficient statistics take a few thousand rows regardless of the number of games. Raises an
    error if a fit has not converged after `most_steps` iterations.
    """

    def fit_group(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("gap")
        design = np.column_stack([np.ones(len(counts)), counts["gap"] / ELO_SCALE])
        num_games = counts["games"].to_numpy(float)
        num_wins = counts["wins"].to_numpy(float)

        def compute_derivatives(
            coefficients: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            win_prob = np.exp(-np.logaddexp(0, -design @ coefficients))
            gradient = design.T @ (num_wins - num_games * win_prob) - coefficients
            return gradient, (
                design.T * (num_games * win_prob * (1 - win_prob))
            ) @ design + np.eye(2)

        # Newton's method with backtracking: halve the step until it no longer overshoots the
        # maximum along the search direction.
        coefficients = np.zeros(2)
        for _ in range(most_steps):
            gradient, neg_hessian = compute_derivatives(coefficients)
            step = np.linalg.solve(neg_hessian, gradient)
            while compute_derivatives(coefficients + step)[0] @ step < 0:
                step /= 2
            if np.abs(step).max() < 1e-12:
                break
            coefficients += step
        else:
            raise ArithmeticError(f"the fit still changes after {most_steps} steps")
        row = (
            counts["base_seconds"].iloc[0],
            counts["games"].sum(),
            *np.exp(coefficients),
        )
        return pd.DataFrame([row])

    rating_gap = F.col("white_elo").cast("bigint") - F.col("black_elo")
    is_human_game = ~is_bot(F.col("white_title")) & ~is_bot(F.col("black_title"))
    return (
        slow_games(games, limits)
        .where(
            F.col("result").isin(WHITE_WON, BLACK_WON)
            & rating_gap.isNotNull()
            & is_human_game
        )
        .groupBy("base_seconds", rating_gap.alias("gap"))
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("result") == WHITE_WON).alias("wins"),
        )
        .groupBy("base_seconds")
        .applyInPandas(
            fit_group,
            "base_seconds int, games bigint, white_odds double, odds_per_400 double",
        )
    )
