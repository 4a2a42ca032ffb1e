"""Move accuracy based on engine evaluations. Low evaluation loss can indicate outside assistance.

Each table keeps the exact sums `moves`, `total_loss` and `flawless_moves` alongside its averages,
so any group of rows can be re-aggregated. Losses are in centipawns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.evaluations import (
    parse_evaluations,
    losses,
    may_have_evaluations,
)
from rookwatch.operators.cohorts import OTHER
from rookwatch.operators.games import explode_sides, filter_named_sides
from rookwatch.plans.columns import with_column_no_pushdown

_SUM_COLUMNS = ("moves", "total_loss", "flawless_moves")


def game_accuracy(games: DataFrame) -> DataFrame:
    """Compute accuracy for each named side with an evaluated move. Requires no shuffle."""
    movetext = F.col("movetext")
    move_losses = F.col("losses")
    analysed_games = games.filter(may_have_evaluations(movetext))
    sides = explode_sides(
        with_column_no_pushdown(
            analysed_games, "evaluated", parse_evaluations(movetext)
        ),
        "evaluated",
    )
    sides_with_losses = with_column_no_pushdown(
        filter_named_sides(sides), "losses", losses(F.col("evaluated"), F.col("seat"))
    )
    total_loss = F.aggregate(
        move_losses, F.lit(0).cast("long"), lambda acc, loss: acc + loss
    )
    return _with_averages(
        sides_with_losses.filter(F.size(move_losses) > 0).select(
            "game_id",
            "side",
            "player",
            F.size(move_losses).cast("long").alias("moves"),
            total_loss.alias("total_loss"),
            F.size(F.filter(move_losses, lambda loss: loss == 0))
            .cast("long")
            .alias("flawless_moves"),
        )
    )


def player_accuracy(per_game: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate accuracy per player and add their `cohort`, defaulting to `other`."""
    per_player = _aggregate_accuracy(per_game, "player", rows_as="games")
    return per_player.join(labels, "player", "left").fillna(OTHER, "cohort")


def cohort_accuracy(per_player: DataFrame) -> DataFrame:
    """Aggregate accuracy per cohort, weighting each player by their move count."""
    return _aggregate_accuracy(per_player, "cohort", rows_as="players")


def _aggregate_accuracy(df: DataFrame, group_key: str, rows_as: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return _with_averages(df.groupBy(group_key).agg(F.count("*").alias(rows_as), *sums))


def _with_averages(totals: DataFrame) -> DataFrame:
    moves, total_loss, flawless_moves = map(F.col, _SUM_COLUMNS)
    averages = {
        "mean_loss": total_loss / moves,
        "flawless_share": flawless_moves / moves,
    }
    return totals.withColumns(averages)
