"""Queries that replay the stored tables through a streaming job and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookwatch.jobs.incremental import read_player_stats
from rookwatch.plans.lineage import new_work_dir
from rookwatch.queries.accounts import ACCOUNT_REPLIES_SQL
from rookwatch.queries.archives import PGN_GAMES_SQL
from rookwatch.queries.clocks import OWN_SIDE_MOVE_TIMES_SQL
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import HUMAN_GAMES_SQL
from rookwatch.queries.players import PLAYER_STATS_SQL, build_ratio_sql
from rookwatch.queries.screening import INFRACTIONS_SQL, STEADY_GAIN_SQL
from rookwatch.streaming import infractions, ingest, players, watchlist
from rookwatch.streaming.runner import ReplaySource, replay


def stream_pgn_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archive files through the ingest job and return the slow games table."""
    work_dir = new_work_dir(spark, "ingest-stream")
    replay(
        ingest.start_ingest,
        work_dir,
        ReplaySource(Dataset(spark, data_dir).deliveries, "received_at"),
    )
    games = ingest.get_slow_game_table(spark, work_dir).read()
    metadata_columns = "white", "black", "winner", "base_seconds", "eco", "termination"
    return games.select(
        "game_id", "started_at", *metadata_columns, "movetext", "stored_at"
    )


STREAM_PGN_INGEST_SQL = f"""
SELECT game_id, started_at, white, black, winner, base_seconds, eco, termination, movetext,
       stored_at
FROM ({PGN_GAMES_SQL}) WHERE base_seconds > 300"""


def stream_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all games and return the final player metrics."""
    work_dir = new_work_dir(spark, "stats-stream")
    replay(players.start_player_stats, work_dir, _games_without_moves(spark, data_dir))
    return read_player_stats(spark, work_dir)


STREAM_PLAYER_STATS_SQL = PLAYER_STATS_SQL


def stream_infraction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of rules infractions in windows of 24 hours that begin every 6 hours."""
    work_dir = new_work_dir(spark, "window-stream")
    games_source = ReplaySource(Dataset(spark, data_dir).games, "stored_at")
    replay(infractions.start_infraction_windows, work_dir, games_source)
    return infractions.get_window_table(spark, work_dir).read()


STREAM_INFRACTION_WINDOWS_SQL = """
SELECT to_timestamp(21600 * slot) AS window_start, to_timestamp(21600 * (slot + 4)) AS window_end,
       count(*) AS games, count(*) FILTER (termination = 'Rules infraction') AS infractions,
       infractions / count(*) AS infraction_rate
FROM (
    SELECT termination, floor(epoch(started_at) / 21600) - unnest([0, 1, 2, 3]) AS slot
    FROM games WHERE base_seconds > 300 AND started_at >= stored_at - INTERVAL 48 HOURS)
GROUP BY slot"""


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all games and return each human player's sessions."""
    work_dir = new_work_dir(spark, "session-stream")
    replay(players.start_play_sessions, work_dir, _games_without_moves(spark, data_dir))
    return players.get_session_table(spark, work_dir).read()


STREAM_PLAY_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY player ORDER BY started_at)
                           + INTERVAL 60 MINUTES AS opens
    FROM ({HUMAN_GAMES_SQL}) WHERE started_at IS NOT NULL),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player ORDER BY started_at) AS number
    FROM pauses)
SELECT player, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS games,
       count(*) FILTER (result_code = 1) AS wins, CAST(sum(rating_diff) AS BIGINT) AS elo_gain
FROM sessions GROUP BY player, number"""


def stream_gain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per player, emitted when running totals first meet the flagging rule."""
    work_dir = new_work_dir(spark, "alert-stream")
    replay(players.start_gain_alerts, work_dir, _games_without_moves(spark, data_dir))
    return players.get_alert_table(spark, work_dir).read()


STREAM_GAIN_ALERTS_SQL = f"""
WITH totals AS (
    SELECT player, game_id, stored_at, count(*) OVER so_far AS games_played,
           count(*) FILTER (result_code = 1) OVER so_far AS wins,
           CAST(sum(rating_diff) OVER so_far AS BIGINT) AS elo_gain
    FROM ({HUMAN_GAMES_SQL}) JOIN games USING (game_id)
    WINDOW so_far AS (PARTITION BY player ORDER BY stored_at, game_id, side DESC))
SELECT player, game_id, stored_at, games_played, {build_ratio_sql("wins", "games_played")} AS win_rate,
       elo_gain
FROM totals WHERE games_played > 10 AND win_rate >= 0.6 AND {STEADY_GAIN_SQL}
QUALIFY row_number() OVER (PARTITION BY player ORDER BY games_played) = 1"""


def stream_confirmed_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join infractions to replies reporting a ToS violation by the loser within two weeks."""
    work_dir = new_work_dir(spark, "match-stream")
    sources = _games_without_moves(spark, data_dir), ReplaySource(
        Dataset(spark, data_dir).replies, "fetched_at"
    )
    replay(infractions.start_confirmed_infractions, work_dir, *sources)
    return infractions.get_match_table(spark, work_dir).read().drop("account")


STREAM_CONFIRMED_INFRACTIONS_SQL = f"""
SELECT game_id, player, started_at, count(DISTINCT reply_id) AS replies,
       min(fetched_at) AS first_marked_at
FROM ({INFRACTIONS_SQL}) LEFT JOIN (SELECT * FROM ({ACCOUNT_REPLIES_SQL}) WHERE tos_violation)
  ON lower(username) = lower(player)
 AND fetched_at BETWEEN started_at AND started_at + INTERVAL 336 HOURS
WHERE started_at IS NOT NULL GROUP BY 1, 2, 3"""


def stream_watchlist_move_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute move-time statistics for each 600-second game of a watchlisted player."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark, "watchlist-stream")
    start_job = partial(
        watchlist.start_watchlist_move_times, watchlist=dataset.watchlist
    )
    replay(start_job, work_dir, ReplaySource(dataset.games, "stored_at"))
    return watchlist.get_watched_sides_table(spark, work_dir).read_log()


STREAM_WATCHLIST_MOVE_TIMES_SQL = f"""
SELECT game_id, side, sides.player, list_sort(list(DISTINCT list_name)) AS lists, mean, stddev
FROM ({OWN_SIDE_MOVE_TIMES_SQL}) sides JOIN games USING (game_id)
JOIN watchlist ON lower(trim(watchlist.player, ' ')) = lower(sides.player) AND sides.player <> ''
WHERE added_at IS NULL OR added_at <= stored_at GROUP BY ALL"""


def _games_without_moves(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(Dataset(spark, data_dir).games.drop("movetext"), "stored_at")
