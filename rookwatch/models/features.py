"""Game-level and player-level feature engineering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions import clocks
from rookwatch.functions.results import expected_points, points
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import filter_named_sides
from rookwatch.operators.move_times import extract_side_clocks
from rookwatch.operators.pace import INSTANT_SECONDS
from rookwatch.operators.players import filter_active_players

CLOCK_FEATURES = (
    "log_mean",
    "log_stddev",
    "log_variation",
    "log_longest",
    "instant_share",
)
_MIN_MOVES = 5


def build_side_features(games: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute `surplus` (actual minus expected points) and clock features for each named side.

    `CLOCK_FEATURES` summarize the side's thinking times, and `moves` is their count. `log_pace` is
    the log ratio of mean thinking time to available time. Both `CLOCK_FEATURES` and `log_pace` are
    null if there are too few moves.
    """
    increment = F.zeroifnull("increment_seconds").cast("bigint")
    times = F.col("times")
    mean = F.col("mean")
    stddev = F.col("stddev")
    features = {
        "log_mean": F.log1p(mean),
        "log_stddev": F.log1p(stddev),
        "log_variation": F.log(0.05 + stddev / (mean + 0.01)),
        "log_longest": F.log1p(F.array_max(times)),
        "instant_share": F.size(F.filter(times, lambda t: t <= INSTANT_SECONDS))
        / F.size(times),
        "log_pace": F.log1p(mean) - F.log1p(F.col("base_seconds") + 40 * increment),
    }
    surplus = points(F.col("result_code")) - expected_points(
        F.col("elo"), F.col("opponent_elo")
    )
    has_enough_moves = F.col("moves") >= _MIN_MOVES
    return (
        filter_named_sides(
            extract_side_clocks(games, "increment_seconds", *passthrough_cols)
        )
        .withColumns(
            {"moves": F.greatest(F.size("clocks") - 1, F.lit(0)), "surplus": surplus}
        )
        .withColumn("times", clocks.thinking_times(F.col("clocks"), increment))
        .withColumn("mean", clocks.mean(times))
        .withColumn("stddev", clocks.stddev(times, mean))
        .withColumns(
            {
                name: F.when(has_enough_moves, feature)
                for name, feature in features.items()
            }
        )
        .drop("clocks", "times", "mean", "stddev")
    )


def build_style_features(
    stats: DataFrame, profiles: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return result and pace features for each active player who has a pace profile."""
    gain_per_game = (F.col("elo_gain") / F.col("games_played")).alias("gain_per_game")
    results = filter_active_players(stats, limits).select(
        "player", "win_rate", "avg_elo", gain_per_game
    )
    return results.join(profiles.select("player", "mean", "variation"), "player")
