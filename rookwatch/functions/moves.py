"""Column expressions for parsing moves from PGN movetext."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skip whitespace, comments and tokens that do not start with a letter, then capture the next token
# without its trailing `!` and `?`. Skipped text is never backtracked over, so it is scanned once.
_NEXT_MOVE_PATTERN = r"(?>\s+|\{[^}]*\}?|[^A-Za-z][^\s{]*)*+([^\s{]*[^\s{!?])"
_COMMENTS_PATTERN = r"(?>\s*+\{[^}]*\}?)*+"


def moves(movetext: Column) -> Column:
    """Extract both sides' moves in order, without move numbers, comments or annotation marks."""
    return F.regexp_extract_all(
        F.coalesce(movetext, F.lit("")), F.lit(rf"\G{_NEXT_MOVE_PATTERN}"), 1
    )


def extract_move_comments(movetext: Column) -> Column:
    """Extract the comments that follow each of the `moves`, separated only by whitespace."""
    pattern = rf"\G{_NEXT_MOVE_PATTERN}[!?]*+({_COMMENTS_PATTERN})"
    return F.regexp_extract_all(F.coalesce(movetext, F.lit("")), F.lit(pattern), 2)


def white_opening_line(movetext: Column, num_moves: int) -> Column:
    """Return White's first `num_moves` moves joined by spaces; empty if White made fewer."""
    num_plies = 2 * num_moves - 1
    replacement = " ".join(f"${group}" for group in range(1, num_plies + 1, 2))
    pattern = r"\A" + f"(?>{_NEXT_MOVE_PATTERN})" * num_plies
    return F.regexp_replace(
        F.regexp_extract(movetext, pattern, 0), pattern, replacement
    )
