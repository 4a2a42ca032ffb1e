"""Export stored games as Portable Game Notation (PGN) records for use in chess tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.results import RESULTS, UNFINISHED
from rookwatch.functions.times import period_number, utc_date
from rookwatch.operators.games import explode_sides, filter_named_sides
from rookwatch.plans.joins import Lookup

_MICROS_PER_SECOND = 1_000_000


def filter_games_by_players(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return the games that any of `players` played as either colour, without duplicates.

    The movetext of other games is dropped before any shuffle, and is never shuffled by player.
    """
    player_lookup = Lookup(players.select("player").distinct())
    candidate_games = player_lookup.prefilter(games, F.col("white"), F.col("black"))
    if player_lookup.is_small:
        return candidate_games
    matched = player_lookup.join(
        filter_named_sides(explode_sides(candidate_games)).select("game_id", "player")
    )
    return candidate_games.join(matched.select("game_id").distinct(), "game_id").select(
        *games.columns
    )


def format_pgn_records(games: DataFrame) -> DataFrame:
    """Return each `game_id` with its PGN `record`: tag lines, a blank line and one line of moves.

    Null tags are omitted, but every record starts with `Event`. Line breaks are replaced with
    spaces. Values are not escaped because this library's readers parse them verbatim.
    """
    tags = (
        F.concat(
            F.lit(f'[{name} "'), _replace_line_breaks(value.cast("string")), F.lit('"]')
        )
        for name, value in _build_tag_columns().items()
    )
    result_token = F.when(F.col("result").isin(*RESULTS), F.col("result")).otherwise(
        UNFINISHED
    )
    moves = F.when(F.col("movetext") != "", _replace_line_breaks(F.col("movetext")))
    record = F.concat_ws("\n", *tags, F.lit(""), F.concat_ws(" ", moves, result_token))
    return games.select("game_id", record.alias("record"))


def _build_tag_columns() -> dict[str, Column]:
    increment = F.coalesce(F.concat(F.lit("+"), "increment_seconds"), F.lit(""))
    date, time = _format_utc_start()
    return {
        "Event": F.coalesce("event", F.lit("?")),
        "GameId": F.col("game_id"),
        "White": F.col("white"),
        "Black": F.col("black"),
        "Result": F.col("result"),
        "UTCDate": date,
        "UTCTime": time,
        "WhiteElo": F.col("white_elo"),
        "BlackElo": F.col("black_elo"),
        "WhiteRatingDiff": _format_signed(F.col("white_rating_diff")),
        "BlackRatingDiff": _format_signed(F.col("black_rating_diff")),
        "WhiteTitle": F.col("white_title"),
        "BlackTitle": F.col("black_title"),
        "ECO": F.col("eco"),
        "TimeControl": F.concat("base_seconds", increment),
        "Termination": F.col("termination"),
    }


def _format_utc_start() -> list[Column]:
    """Format the UTC start date and time without `date_format`, which uses the session time zone."""
    start_date = utc_date("started_at")
    time_parts = (
        F.pmod(period_number("started_at", unit_seconds * _MICROS_PER_SECOND), modulus)
        for unit_seconds, modulus in ((3600, 24), (60, 60), (1, 60))
    )
    date = F.format_string(
        "%04d.%02d.%02d", F.year(start_date), F.month(start_date), F.day(start_date)
    )
    time = F.format_string("%02d:%02d:%02d", *time_parts)
    return [F.when(F.col("started_at").isNotNull(), text) for text in (date, time)]


def _format_signed(value: Column) -> Column:
    return F.concat(F.when(value >= 0, "+").otherwise(""), value)


def _replace_line_breaks(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
