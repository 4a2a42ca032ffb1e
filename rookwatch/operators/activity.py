"""Player activity metrics: distinct player counts and the most active accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.times import utc_date
from rookwatch.operators.players import count_games_per_player

# Sketches of 2^14 registers have a relative standard error below 1%.
_HLL_LG_CONFIG_K = 14


def estimate_daily_players(games: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct players for each UTC date.

    Games are scanned once to build one HyperLogLog sketch per date. The daily sketches are then
    merged for longer periods.
    """
    # Hash the usernames because the sketch ignores empty strings.
    player_hash = F.when(F.col("player").isNotNull(), F.xxhash64("player"))
    daily_sketches = (
        games.filter(F.col("started_at").isNotNull())
        .select(
            utc_date("started_at").alias("game_date"),
            F.posexplode(F.array("white", "black")).alias("seat", "player"),
        )
        .groupBy("game_date")
        .agg(
            F.count_if(F.col("seat") == 0).alias("games"),
            F.hll_sketch_agg(player_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy(F.unix_date("game_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "game_date",
        "games",
        F.hll_sketch_estimate("sketch").alias("day_players"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("week_players"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("players_to_date"),
    )


def frequent_players(sides: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the accounts with at least `min_share` of all named sides, using exact counts."""
    game_counts = count_games_per_player(sides).withColumn(
        "total_sides", sides.agg(F.count("player")).scalar()
    )
    return game_counts.filter(F.try_divide("games", "total_sides") >= min_share)
