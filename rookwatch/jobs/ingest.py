"""Jobs that ingest raw PGN archives into a study's base tables."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import explode_sides, slow_games
from rookwatch.operators.histories import history_pages, player_histories
from rookwatch.operators.players import find_bot_accounts, player_stats
from rookwatch.operators.records import parse_columns, parse_games
from rookwatch.sources.archives import read_game_records
from rookwatch.sources.store import write_table, write_tables


def build_games_and_histories(
    spark: SparkSession,
    archives: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    page_size: int | None = None,
) -> None:
    """Write the slow `games` and player `histories` from the PGN files under `archives`."""
    store_histories(store_games(spark, archives, output, limits), output, page_size)


def build_bots_and_player_stats(
    spark: SparkSession, archives: str, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write `bots` and `player_stats` from the PGN files under `archives`."""
    store_players(parse_columns(read_game_records(spark, archives)), output, limits)


def store_games(
    spark: SparkSession, archives: str, output: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Parse the archives, write the slow games to `games`, and return the written table."""
    games = slow_games(parse_games(read_game_records(spark, archives)), limits)
    return write_table(games, output, "games")


def history_table_name(page_size: int | None) -> str:
    """Return the name of the history table keyed by player, or by player and `page` if paginated."""
    return "histories" if page_size is None else "history_pages"


def store_histories(
    games: DataFrame, output: str, page_size: int | None = None
) -> None:
    """Write `history_pages` if `page_size` is set, otherwise `histories`."""
    sides = explode_sides(games)
    histories = (
        player_histories(sides)
        if page_size is None
        else history_pages(sides, page_size)
    )
    write_table(histories, output, history_table_name(page_size))


def store_players(
    games: DataFrame, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write the `bots` and `player_stats` tables."""
    bots = find_bot_accounts(games, limits)
    stats = player_stats(games, limits)
    write_tables(games.sparkSession, output, bots=bots, player_stats=stats)
