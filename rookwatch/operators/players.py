"""Per-player metrics, bot accounts, rating bands and rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.numbers import rounded_ratio
from rookwatch.functions.results import BOT_TITLE, WIN
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import (
    explode_sides,
    filter_human_sides,
    filter_named_sides,
    slow_games,
)
from rookwatch.plans.blocks import (
    with_global_row_number,
    with_range_blocks,
    running,
    total,
)

BANDS = ("beginner", "intermediate", "advanced")

# Totals are exact integers, so they can be summed across days, batches or months, and retracted,
# before any rounding is applied.
TOTALS = {
    "games_played": "count(*)",
    "wins": f"count_if(result_code = {WIN})",
    "elo_sum": "sum(zeroifnull(elo))",
    "elo_count": "count(elo)",
    "opponent_elo_sum": "sum(zeroifnull(opponent_elo))",
    "opponent_elo_count": "count(opponent_elo)",
    "gain_sum": "sum(zeroifnull(rating_diff))",
    "gain_count": "count(rating_diff)",
}


def player_totals(sides: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate `TOTALS` over the human sides, grouped by player and any additional `keys`."""
    agg_exprs = [F.expr(f"{aggregate} AS {name}") for name, aggregate in TOTALS.items()]
    return filter_human_sides(sides).groupBy("player", *keys).agg(*agg_exprs)


def compute_stats_from_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive metrics from totals. A mean or sum with no non-null inputs is null."""

    def ratio(numerator: str, denominator: str) -> Column:
        return rounded_ratio(F.col(numerator), F.col(denominator))

    return totals.select(
        "player",
        *extra_cols,
        "games_played",
        ratio("wins", "games_played").alias("win_rate"),
        ratio("elo_sum", "elo_count").alias("avg_elo"),
        ratio("opponent_elo_sum", "opponent_elo_count").alias("avg_opponent_elo"),
        F.when(F.col("gain_count") > 0, F.col("gain_sum")).alias("elo_gain"),
    )


def player_stats(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute each human's game count, win rate, mean ratings and rating gain in slow games."""
    return compute_stats_from_totals(
        player_totals(explode_sides(slow_games(games, limits)))
    )


def find_bot_accounts(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the players that have the bot title in at least one slow game."""
    has_bot = (F.col("white_title") == BOT_TITLE) | (F.col("black_title") == BOT_TITLE)
    sides = filter_named_sides(explode_sides(slow_games(games, limits).filter(has_bot)))
    return sides.filter("is_bot").select("player").distinct()


def count_games_per_player(sides: DataFrame) -> DataFrame:
    """Count the `games` of each named player, including bots."""
    return filter_named_sides(sides).groupBy("player").agg(F.count("*").alias("games"))


def is_active(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether a player has enough games for their metrics to be meaningful."""
    return F.col("games_played") > limits.active_above


def filter_active_players(
    stats: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Filter `stats` to active players."""
    return stats.filter(is_active(limits))


def with_band(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add the rating `band`, which is null for players with no recorded rating."""
    beginner, intermediate, advanced = BANDS
    rating = F.col("avg_elo")
    return stats.withColumn(
        "band",
        F.when(rating <= limits.beginner_up_to, beginner)
        .when(rating <= limits.intermediate_up_to, intermediate)
        .when(rating.isNotNull(), advanced),
    )


def sort_by_win_rate(stats: DataFrame) -> DataFrame:
    """Sort by win rate descending, then by name, and add the row number as `place`."""
    return with_global_row_number(stats, F.desc("win_rate"), "player")


def rank_by_win_rate(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Rank players by win rate, both overall (`place`) and within their band (`band_place`)."""
    players = with_band(stats, limits).select(
        "player",
        "games_played",
        "win_rate",
        "avg_elo",
        "band",
        is_active(limits).alias("active"),
    )
    order_by = "negated_rate", "player"
    blocks = with_range_blocks(
        players.withColumn("negated_rate", -F.col("win_rate")), *order_by
    )
    in_band = {band: F.col("band") == band for band in BANDS}
    band_counts = {band: total(F.when(cond, 1)) for band, cond in in_band.items()}
    band_rank = F.coalesce(
        *(F.when(cond, F.col(band)) for band, cond in in_band.items())
    )
    ranked = running(blocks, [], order_by, place=total(F.lit(1)), **band_counts)
    return ranked.select(*players.columns, "place", band_rank.alias("band_place"))
