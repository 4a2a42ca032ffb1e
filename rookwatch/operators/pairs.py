"""Pairwise player analysis. Only pairs that played each other are generated."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.results import DRAWN, LOSS, loser_name
from rookwatch.operators.cohorts import exclude_cohort
from rookwatch.operators.games import filter_named_sides
from rookwatch.operators.players import count_games_per_player
from rookwatch.plans.joins import Lookup


def head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate results for each pair of opponents; `player_a` is the name that sorts first."""
    white, black = F.col("white"), F.col("black")
    player_a = F.least(white, black)
    player_b = F.greatest(white, black)
    loser = loser_name(F.col("result"), white, black)
    return (
        games.filter(white != black)
        .groupBy(player_a.alias("player_a"), player_b.alias("player_b"))
        .agg(
            F.count("*").alias("games"),
            F.count_if(loser == player_b).alias("a_wins"),
            F.count_if(loser == player_a).alias("b_wins"),
            F.count_if(F.col("result") == DRAWN).alias("draws"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )


def find_boosting_pairs(
    sides: DataFrame,
    bots: DataFrame,
    min_games: int = 5,
    min_win_percent: int = 90,
    min_feeder_share: float = 0.5,
) -> DataFrame:
    """Find human pairs where the `feeder` mostly plays the `winner` and nearly always loses."""
    game_count = F.col("games")
    one_sided_pairs = (
        sides.filter(F.col("player") != F.col("opponent"))
        .groupBy("player", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("result_code") == LOSS).alias("wins"),
            F.sum("opponent_rating_diff").alias("elo_gain"),
        )
        .filter(
            (game_count >= min_games)
            & (100 * F.col("wins") >= min_win_percent * game_count)
        )
    )
    feeder_game_counts = count_games_per_player(sides).toDF("feeder", "feeder_games")
    # Only a feeder's top opponents can reach the minimum share, so each task keeps just those.
    frequency_window = Window.partitionBy("feeder").orderBy(F.desc("games"), "winner")
    return (
        Lookup(bots)
        .join_both_ends(one_sided_pairs, "left_anti")
        .withColumnsRenamed({"opponent": "winner", "player": "feeder"})
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= math.ceil(1 / min_feeder_share))
        .join(feeder_game_counts, "feeder")
        .withColumn("feeder_share", game_count / F.col("feeder_games"))
        .filter(F.col("feeder_share") >= min_feeder_share)
        .select("winner", "feeder", "games", "wins", "feeder_share", "elo_gain")
    )


def rating_refunds(
    sides: DataFrame, bots: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """Sum the rating points each non-offending human lost in defeats by confirmed players."""
    offenders = Lookup(confirmed)
    losses = filter_named_sides(sides).filter(F.col("result_code") == LOSS)
    refunds = (
        offenders.join(losses, "left_semi", on="opponent")
        .groupBy("player")
        .agg(
            F.count("*").alias("losses"),
            F.count_distinct("opponent").alias("offenders"),
            (-F.sum(F.least("rating_diff", F.lit(0)))).alias("refund"),
        )
    )
    return exclude_cohort(refunds, bots.unionByName(offenders.table))
