"""Data quality rules that detect stored games that would distort the screening."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.clocks import has_clock_readings
from rookwatch.functions.results import BLACK_WON, RESULTS, RULES_INFRACTION, WHITE_WON


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true for games that violate the rule."""
    result = F.coalesce("result", F.lit(""))
    white_diff = F.col("white_rating_diff")
    black_diff = F.col("black_rating_diff")
    return {
        "missing_player": F.col("white").isNull() | F.col("black").isNull(),
        "self_play": F.col("white") == F.col("black"),
        "bad_result": ~result.isin(*RESULTS),
        "missing_rating": F.col("white_elo").isNull() | F.col("black_elo").isNull(),
        "missing_base": F.col("base_seconds").isNull(),
        "change_against_result": (
            ((result == WHITE_WON) & ((white_diff < 0) | (black_diff > 0)))
            | ((result == BLACK_WON) & ((black_diff < 0) | (white_diff > 0)))
        ),
        "infraction_without_loser": (
            (F.col("termination") == RULES_INFRACTION)
            & ~result.isin(WHITE_WON, BLACK_WON)
        ),
        "no_clocks": F.col("base_seconds").isNotNull()
        & ~has_clock_readings(F.col("movetext")),
    }


def with_problems(games: DataFrame) -> DataFrame:
    """Add a `problems` array with the names of the validation rules each game violates."""
    violations = [
        F.when(condition, name) for name, condition in build_validation_rules().items()
    ]
    return games.withColumn("problems", F.array_compact(F.array(*violations)))
