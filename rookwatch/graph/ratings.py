"""Player strength metrics based on game results rather than the site's ratings."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.results import ELO_SCALE, LOSS, WIN, expected_points, points
from rookwatch.functions.times import MICROS_PER_DAY, period_number
from rookwatch.graph.fixed_point import solve_fixed_point
from rookwatch.graph.tiles import Arrays, Terms, TiledLinks, update_blocks
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize, write_and_reload

# Fallback for players with no recorded rating.
DEFAULT_ELO = 1500
_MAX_PLAUSIBLE_ELO = 4000

# Propagating scores several times per solver mixing step barely increases the total step count.
_STEPS_PER_UPDATE = 3


def compute_win_pagerank(
    sides: DataFrame, damping: float = 0.85, tolerance: float = 3e-8
) -> DataFrame:
    """Compute PageRank over decisive games, with edges directed from loser to winner.

    Undefeated players are dangling nodes whose score is redistributed uniformly. This only scales
    the solution, so the iteration omits it and the final scores are normalized to sum to 1.
    """
    result_code = F.col("result_code")
    decisive_sides = _filter_valid_sides(sides).filter(result_code.isin(WIN, LOSS))
    players = Lookup(
        decisive_sides.groupBy("player").agg(
            F.count_if(result_code == WIN).alias("wins"),
            F.count_if(result_code == LOSS).alias("losses"),
        )
    )
    loss_counts = (
        decisive_sides.filter(result_code == LOSS).groupBy("player", "opponent").count()
    )
    weighted_edges = players.join(loss_counts, spread_by="opponent").select(
        "player",
        "opponent",
        (damping * F.col("count") / F.col("losses")).alias("share"),
    )

    def compute_contributions(edges: Arrays) -> Terms:
        return [np.zeros_like(edges["share"])], [edges["share"] * edges["value"]]

    def compute_scores(block: Arrays, totals: np.ndarray) -> Arrays:
        return {"value": 1 + totals[0]}

    def update(block: Arrays, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return compute_scores(block, totals)["value"], tolerance * block["value"]

    with TiledLinks(weighted_edges, players) as links:
        weight = (1 / (1 + F.col("wins"))).alias("weight")
        initial_blocks = links.pack(
            players.table.select("player", F.lit(1.0).alias("value"), weight)
        )

        def propagate_scores(blocks: DataFrame) -> DataFrame:
            blocks = blocks.select(*initial_blocks.columns)
            for _ in range(_STEPS_PER_UPDATE - 1):
                blocks = materialize(
                    update_blocks(
                        blocks,
                        links.sums(blocks, compute_contributions),
                        compute_scores,
                    )
                )
            return links.sums(blocks, compute_contributions)

        solution = links.unpack(
            solve_fixed_point(initial_blocks, propagate_scores, update)
        )
    score = F.col("value") / solution.agg(F.sum("value")).scalar()
    return solution.select("player", "wins", "losses", score.alias("score"))


def fit_player_strengths(
    sides: DataFrame, floor: float = 400.0, tolerance: float = 3e-4
) -> DataFrame:
    """Fit a Bradley-Terry model to all results and return each player's Elo-scale `strength`.

    As a prior, each player gets one virtual win and one virtual loss against their `listed_elo`,
    which keeps the estimate finite for players who won or lost every game. Uses the update from
    Newman (JMLR, 2023) with half the step size, so that synchronous updates converge. `tolerance`
    bounds the error in rating points.
    """
    valid_sides = _filter_valid_sides(sides)
    listed_elo = F.coalesce(F.avg("elo"), F.lit(DEFAULT_ELO)).alias("listed_elo")
    players = Lookup(
        valid_sides.groupBy("player").agg(F.count("*").alias("games"), listed_elo)
    )

    # Clamp the initial rating: an extreme outlier would take thousands of iterations to converge.
    clamped_elo = F.least(F.greatest("listed_elo", F.lit(0)), F.lit(_MAX_PLAUSIBLE_ELO))
    initial_values = players.table.withColumns(
        {"value": clamped_elo, "weight": F.col("games") + 2}
    )

    pairs = _aggregate_head_to_head(
        valid_sides.filter(F.col("player") < F.col("opponent"))
    )
    with TiledLinks(pairs, players) as links:
        compute_sums = partial(links.sums, terms=_compute_upset_terms)
        update = partial(_update_strengths, tolerance)
        solution = links.unpack(
            solve_fixed_point(
                links.pack(initial_values.drop("games")), compute_sums, update
            )
        )
    strength = F.greatest("value", F.lit(floor))
    return solution.select("player", "games", "listed_elo", strength.alias("strength"))


def replay_ratings(
    sides: DataFrame,
    excluded: DataFrame,
    k_factor: float = 20.0,
    daily_game_cap: int = 10,
) -> DataFrame:
    """Recompute the ratings day by day as if the `excluded` players had never played.

    All games on a UTC date use the start-of-day ratings, so each date is one parallel step. A
    player's total weight for a day is capped at that of `daily_game_cap` games.
    """
    dated_sides = _filter_valid_sides(sides).filter(F.col("started_at").isNotNull())
    dated_sides = dated_sides.select(
        "player", "opponent", "game_id", "started_at", "elo", "result_code"
    )
    eligible_sides = Lookup(excluded).join_both_ends(dated_sides, "left_anti")
    rated_sort_key = F.when(F.col("elo").isNotNull(), F.struct("started_at", "game_id"))
    start_elo = F.coalesce(F.min_by("elo", rated_sort_key), F.lit(DEFAULT_ELO))
    players = write_and_reload(
        eligible_sides.groupBy("player").agg(
            F.count("*").alias("games"), start_elo.alias("start_elo")
        )
    )
    daily_pairs = _aggregate_head_to_head(
        eligible_sides.withColumn("day", period_number("started_at", MICROS_PER_DAY)),
        "day",
    )
    daily_pairs = write_and_reload(daily_pairs.hint("rebalance", "day"), "day")
    days = daily_pairs.agg(F.sort_array(F.collect_set("day"))).first()[0]

    expected = F.col("meetings") * expected_points(
        F.col("rating"), F.col("opponent_rating")
    )
    effective_k = k_factor * F.least(F.lit(1.0), daily_game_cap / F.sum("meetings"))
    residual = (F.col("points") - expected).alias("surplus")
    next_rating = (
        F.max("rating") + F.zeroifnull(effective_k * F.sum("surplus"))
    ).alias("rating")
    initial_ratings = players.select(
        "player", F.col("start_elo").cast("double").alias("rating")
    )
    num_joins = 2 * len(days)
    ratings = Lookup(initial_ratings, joins=num_joins)
    for day in days:
        rated_pairs = ratings.join_both_ends(daily_pairs.filter(F.col("day") == day))
        results = rated_pairs.select("player", "meetings", residual)
        combined = ratings.table.unionByName(results, allowMissingColumns=True)
        ratings = Lookup(combined.groupBy("player").agg(next_rating), joins=num_joins)
    return players.join(
        ratings.table.withColumnRenamed("rating", "final_elo"), "player"
    )


def _expected_points_array(
    rating: np.ndarray, opponent_rating: np.ndarray
) -> np.ndarray:
    """Compute `expected_points` on NumPy arrays."""
    with np.errstate(over="ignore"):
        return 1 / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE))


def _compute_upset_terms(pairs: Arrays) -> Terms:
    """Return both players' points won and lost, weighted by the opposite result's probability."""
    rating = pairs["value"]
    opponent_rating = pairs["opponent_value"]
    weighted_wins = pairs["points"] * _expected_points_array(opponent_rating, rating)
    weighted_losses = (pairs["meetings"] - pairs["points"]) * _expected_points_array(
        rating, opponent_rating
    )
    return (weighted_wins, weighted_losses), (weighted_losses, weighted_wins)


def _update_strengths(
    tolerance: float, block: Arrays, upsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return new strengths and convergence thresholds from weighted wins and losses (`upsets`)."""
    strength = block["value"]
    listed_elo = block["listed_elo"]
    prior_wins = _expected_points_array(listed_elo, strength)
    prior_losses = _expected_points_array(strength, listed_elo)
    wins = upsets[0] + prior_wins
    losses = upsets[1] + prior_losses
    with np.errstate(divide="ignore", invalid="ignore"):
        # Far from the listed rating a prior underflows to 0, so compute its logarithm directly.
        log_wins = np.where(
            wins > 0, np.log10(wins), (listed_elo - strength) / ELO_SCALE
        )
        log_losses = np.where(
            losses > 0, np.log10(losses), (strength - listed_elo) / ELO_SCALE
        )
        # Only the prior anchors a connected component, so the threshold scales with the prior's
        # weight. Changes below 1e-10 are lost in floating-point noise.
        prior_weight = np.where(
            wins * losses > 0,
            prior_wins * prior_losses * (wins + losses) / (2 * wins * losses),
            0,
        )
    return strength + ELO_SCALE / 2 * (log_wins - log_losses), np.maximum(
        tolerance * prior_weight, 1e-10
    )


def _filter_valid_sides(sides: DataFrame) -> DataFrame:
    """Keep the sides of finished games between two distinct, non-null players."""
    return sides.filter(
        F.col("result_code").isNotNull() & (F.col("player") != F.col("opponent"))
    )


def _aggregate_head_to_head(sides: DataFrame, *keys: str) -> DataFrame:
    return sides.groupBy(*keys, "player", "opponent").agg(
        F.count("*").alias("meetings"),
        F.sum(points(F.col("result_code"))).alias("points"),
    )
