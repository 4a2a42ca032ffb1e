"""Column expressions for game results, player titles and Elo expected scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The result tokens of Portable Game Notation.
WHITE_WON = "1-0"
BLACK_WON = "0-1"
DRAWN = "1/2-1/2"
UNFINISHED = "*"
RESULTS = (WHITE_WON, BLACK_WON, DRAWN, UNFINISHED)

# Result codes, from one player's perspective.
LOSS, WIN, DRAW = 0, 1, 2

# The title of a declared engine account, and the termination reason for games stopped by the site.
BOT_TITLE = "BOT"
RULES_INFRACTION = "Rules infraction"

# The rating difference that corresponds to 10:1 odds.
ELO_SCALE = 400


def winner(result: Column) -> Column:
    """Return `White`, `Black` or `Tie`; null for an unfinished game or an unknown result."""
    return (
        F.when(result == WHITE_WON, "White")
        .when(result == BLACK_WON, "Black")
        .when(result == DRAWN, "Tie")
    )


def loser_name(result: Column, white: Column, black: Column) -> Column:
    """Return the losing player's name; null unless the game was decisive."""
    return F.when(result == WHITE_WON, black).when(result == BLACK_WON, white)


def result_for_side(result: Column, is_white: Column) -> Column:
    """Return the result from the given side's perspective, so that `1-0` means a win."""
    swapped = F.when(result == WHITE_WON, BLACK_WON).when(
        result == BLACK_WON, WHITE_WON
    )
    return F.when(is_white, result).otherwise(swapped.otherwise(result))


def result_code(result: Column, is_white: Column) -> Column:
    """Return `WIN`, `LOSS` or `DRAW` for the given side; null for any other result."""
    return (
        F.when(result == WHITE_WON, F.when(is_white, WIN).otherwise(LOSS))
        .when(result == BLACK_WON, F.when(is_white, LOSS).otherwise(WIN))
        .when(result == DRAWN, DRAW)
    )


def points(code: Column) -> Column:
    """Return 1 for a win, 0.5 for a draw and 0 for a loss."""
    return F.when(code == WIN, 1.0).when(code == DRAW, 0.5).when(code == LOSS, 0.0)


def expected_points(rating: Column, opponent_rating: Column) -> Column:
    """Return the Elo expected score for one game."""
    return 1 / (1 + F.pow(10.0, (opponent_rating.cast("double") - rating) / ELO_SCALE))


def is_bot(title: Column) -> Column:
    """Return whether the title marks an engine account; never null."""
    return title.eqNullSafe(BOT_TITLE)
