"""Build an opening book of common move sequences and find where each game leaves it.

Book moves are memorized, so their speed and quality say little about a player.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.results import BLACK_WON, DRAWN, WHITE_WON
from rookwatch.operators.openings import with_moves
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import write_and_reload

_INITIAL_DEPTH = 8
_OUTCOMES = {"white_wins": WHITE_WON, "black_wins": BLACK_WON, "draws": DRAWN}


class OpeningBook(NamedTuple):
    """Common lines with outcome counts (`lines`) and each game's `book_half_moves` (`exits`)."""

    lines: DataFrame
    exits: DataFrame


def opening_book(games: DataFrame, common_above: int = 10) -> OpeningBook:
    """Find opening lines of any length that occur in more than `common_above` games.

    Most move prefixes are unique to one game. To avoid counting them all, the depth doubles on each
    iteration and only games still in the book are carried forward. A line's `share` is its game
    count divided by that of its parent line (one half-move shorter). Games without moves exit at 0.
    """
    game_moves = write_and_reload(
        with_moves(games).select(
            "game_id",
            "result",
            F.size("moves").alias("length"),
            F.array_join("moves", " ").alias("moves"),
        )
    )
    line_dfs = []
    depth_dfs = [game_moves.select("game_id", F.lit(0).alias("half_moves"))]
    # The empty line at depth 0 counts all games with at least one move.
    remaining = game_moves.filter(F.col("length") > 0)
    min_depth = 0
    max_depth = _INITIAL_DEPTH
    while True:
        prefixes = _explode_line_prefixes(remaining, min_depth, max_depth)
        common_lines = Lookup(
            _count_outcomes(prefixes).filter(F.col("games") > common_above), "line"
        )
        in_book = common_lines.join(
            common_lines.prefilter(prefixes, F.col("line")).select("game_id", "line")
        )
        book_depths = write_and_reload(
            in_book.groupBy("game_id").agg(F.max("half_moves").alias("half_moves"))
        )
        line_dfs.append(common_lines.table)
        depth_dfs.append(book_depths)
        still_in_book = book_depths.filter(F.col("half_moves") == max_depth)
        if still_in_book.isEmpty():
            break
        longer_games = remaining.filter(F.col("length") > max_depth)
        remaining = write_and_reload(
            longer_games.join(still_in_book, "game_id", "left_semi")
        )
        min_depth = max_depth + 1
        max_depth = 2 * max_depth

    depths_by_game = reduce(DataFrame.unionByName, depth_dfs).groupBy("game_id")
    return OpeningBook(
        _with_shares(reduce(DataFrame.unionByName, line_dfs)),
        depths_by_game.agg(F.max("half_moves").alias("book_half_moves")),
    )


def _explode_line_prefixes(
    game_moves: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Emit one `line` prefix per game and depth. Games must have at least `min_depth` half-moves."""
    depths = F.sequence(F.lit(min_depth), F.least("length", F.lit(max_depth)))
    return (
        game_moves.withColumn("half_moves", F.explode(depths))
        .withColumn("line", _line_prefix("moves", F.col("half_moves")))
        .select("game_id", "result", "line", "half_moves")
    )


def _count_outcomes(prefixes: DataFrame) -> DataFrame:
    outcome_counts = (
        F.count_if(F.col("result") == result).alias(name)
        for name, result in _OUTCOMES.items()
    )
    return prefixes.groupBy("line", "half_moves").agg(
        F.count("*").alias("games"), *outcome_counts
    )


def _with_shares(lines: DataFrame) -> DataFrame:
    parents = lines.select(
        F.col("line").alias("parent"), F.col("games").alias("parent_games")
    )
    return (
        lines.filter(F.col("half_moves") > 0)
        .withColumn("parent", _line_prefix("line", F.col("half_moves") - 1))
        .join(parents, "parent")
        .select(*lines.columns, (F.col("games") / F.col("parent_games")).alias("share"))
    )


def _line_prefix(line_column: str, half_moves: Column) -> Column:
    return F.call_function(
        "substring_index", F.col(line_column), F.lit(" "), half_moves
    )
