"""Filter games and reshape them into sides: one row per game and colour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.results import is_bot, result_for_side, result_code
from rookwatch.limits import DEFAULT_LIMITS, Limits

# A side's index here is its `seat`, which sorts White before Black.
SIDES = ("White", "Black")


def is_slow(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether the base time is long enough to consult an engine, or null if untimed."""
    return F.col("base_seconds") > limits.slow_above


def slow_games(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Filter to the slow games used for screening."""
    return games.filter(is_slow(limits))


def timed_games(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Filter to games at the base time used for move time comparisons, with any increment."""
    return games.filter(F.col("base_seconds") == limits.timed_base)


def select_by_seat(white_column: str, black_column: str) -> Column:
    """Select `white_column` or `black_column` based on the row's `seat`."""
    return F.expr(f"if(seat = 0, `{white_column}`, `{black_column}`)")


def select_side(games: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    """Return each game from the perspective of `White` or `Black`, keeping `extra_columns`."""
    return _project_side_columns(
        games.withColumn("seat", F.lit(SIDES.index(side))), extra_columns
    )


def explode_sides(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each game into two rows, one per player, in a single scan."""
    return _project_side_columns(
        games.withColumn("seat", F.explode(F.lit([0, 1]))), extra_columns
    )


def filter_named_sides(sides: DataFrame) -> DataFrame:
    """Filter to sides with a non-null player."""
    return sides.filter(F.col("player").isNotNull())


def filter_human_sides(sides: DataFrame) -> DataFrame:
    """Filter to named sides without the bot title, including those played against bots."""
    return filter_named_sides(sides).filter(~F.col("is_bot"))


def _project_side_columns(
    games_with_seat: DataFrame, extra_columns: tuple[str, ...]
) -> DataFrame:
    is_white = F.col("seat") == 0
    return games_with_seat.select(
        "game_id",
        "seat",
        F.when(is_white, SIDES[0]).otherwise(SIDES[1]).alias("side"),
        select_by_seat("white", "black").alias("player"),
        select_by_seat("black", "white").alias("opponent"),
        result_for_side(F.col("result"), is_white).alias("result"),
        result_code(F.col("result"), is_white).alias("result_code"),
        is_bot(select_by_seat("white_title", "black_title")).alias("is_bot"),
        select_by_seat("white_elo", "black_elo").alias("elo"),
        select_by_seat("black_elo", "white_elo").alias("opponent_elo"),
        select_by_seat("white_rating_diff", "black_rating_diff").alias("rating_diff"),
        select_by_seat("black_rating_diff", "white_rating_diff").alias(
            "opponent_rating_diff"
        ),
        "base_seconds",
        "started_at",
        *extra_columns,
    )
