"""Player-level queries: metrics, histories, rating bands and rankings."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import activity, cohorts, histories, players
from rookwatch.operators.games import explode_sides
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import ALL_SIDES_SQL, HUMAN_GAMES_SQL, PLAYER_GAMES_SQL


def build_ratio_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression for a ratio of integers, rounded half up to two decimal places."""
    return f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) / 100"


BAND_SQL = """CASE WHEN avg_elo <= 1100 THEN 'beginner' WHEN avg_elo <= 1900 THEN 'intermediate'
    WHEN avg_elo > 1900 THEN 'advanced' END"""
_HISTORY_ARRAYS_SQL = """
    list(game_id ORDER BY game_id, side DESC) AS game_ids,
    list(opponent ORDER BY game_id, side DESC) AS opponents,
    list(result_code ORDER BY game_id, side DESC) AS results"""


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute result and rating metrics per human player."""
    return players.player_stats(Dataset(spark, data_dir).games)


PLAYER_STATS_SQL = f"""
SELECT player, count(*) AS games_played,
       {build_ratio_sql("count(*) FILTER (result_code = 1)", "count(*)")} AS win_rate,
       {build_ratio_sql("sum(elo)", "count(elo)")} AS avg_elo,
       {build_ratio_sql("sum(opponent_elo)", "count(opponent_elo)")} AS avg_opponent_elo,
       CAST(sum(rating_diff) AS BIGINT) AS elo_gain
FROM ({HUMAN_GAMES_SQL}) GROUP BY player"""


def bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that played a slow game under the bot title."""
    return Dataset(spark, data_dir).bots


BOT_ACCOUNTS_SQL = f"""
SELECT DISTINCT player FROM ({PLAYER_GAMES_SQL}) WHERE is_bot AND player IS NOT NULL"""


def player_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each player's game IDs, opponents and results into parallel arrays."""
    return histories.player_histories(Dataset(spark, data_dir).sides)


PLAYER_HISTORIES_SQL = f"""
SELECT player, {_HISTORY_ARRAYS_SQL} FROM ({PLAYER_GAMES_SQL}) WHERE player IS NOT NULL GROUP BY player"""


def history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split player histories into pages of 100 games to keep row size bounded."""
    return histories.history_pages(Dataset(spark, data_dir).sides, page_size=100)


HISTORY_PAGES_SQL = f"""
SELECT player, page, {_HISTORY_ARRAYS_SQL}
FROM (
    SELECT *, (row_number() OVER (PARTITION BY player ORDER BY game_id, side DESC) - 1) // 100
                  AS page
    FROM ({PLAYER_GAMES_SQL}) WHERE player IS NOT NULL)
GROUP BY player, page"""


def history_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the paginated histories into one row per player and game."""
    return histories.explode_histories(history_pages(spark, data_dir))


HISTORY_GAMES_SQL = (
    f"SELECT player, game_id FROM ({PLAYER_GAMES_SQL}) WHERE player IS NOT NULL"
)


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each player's rating band to the player metrics."""
    return players.with_band(player_stats(spark, data_dir))


RATING_BANDS_SQL = f"SELECT *, {BAND_SQL} AS band FROM ({PLAYER_STATS_SQL})"


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for players with more than ten slow games."""
    return players.filter_active_players(player_stats(spark, data_dir))


ACTIVE_PLAYERS_SQL = f"SELECT * FROM ({PLAYER_STATS_SQL}) WHERE games_played > 10"


def players_by_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all human players by win rate, overall and within their rating band."""
    return players.rank_by_win_rate(player_stats(spark, data_dir))


PLAYERS_BY_WIN_RATE_SQL = f"""
SELECT player, games_played, win_rate, avg_elo, band, games_played > 10 AS active,
       row_number() OVER (ORDER BY win_rate DESC, player) AS place,
       CASE WHEN band IS NOT NULL
            THEN row_number() OVER (PARTITION BY band ORDER BY win_rate DESC, player)
       END AS band_place
FROM ({RATING_BANDS_SQL})"""


def cohort_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the players on each manually maintained watchlist."""
    return cohorts.get_watchlist_stats(
        Dataset(spark, data_dir).watchlist, player_stats(spark, data_dir)
    )


COHORT_FROM_NAMES_SQL = f"""
SELECT DISTINCT list_name, stats.*
FROM watchlist JOIN ({PLAYER_STATS_SQL}) stats
  ON lower(trim(watchlist.player, ' ')) = lower(stats.player) AND stats.player <> ''"""


def frequent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.2% of all game sides, across all time controls."""
    return activity.frequent_players(explode_sides(Dataset(spark, data_dir).games))


FREQUENT_PLAYERS_SQL = f"""
SELECT player, count(*) AS games, CAST(sum(count(*)) OVER () AS BIGINT) AS total_sides
FROM ({ALL_SIDES_SQL}) WHERE player IS NOT NULL GROUP BY player
QUALIFY 500 * games >= total_sides"""


def approx_daily_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct player counts."""
    return activity.estimate_daily_players(Dataset(spark, data_dir).games)
