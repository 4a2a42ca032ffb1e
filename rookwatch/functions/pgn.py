"""Column expressions for parsing Portable Game Notation (PGN).

A record is a block of `[Name "value"]` tag lines that starts with `Event`, followed by moves that
end with the result.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookwatch.functions.numbers import integer_or_null
from rookwatch.functions.results import RESULTS

# The trailing space prevents `[EventDate` from matching as the start of a record.
RECORD_PREFIX = "[Event "

# Treat only a line feed as a line terminator, not U+0085 or U+2028 inside a value.
_MULTILINE_FLAGS = "(?dm)"
_TAG_VALUE_PATTERN = r' "(.*)"\][ \t]*$'


def tag(record: Column, name: str) -> Column:
    """Extract the raw value of the record's first `name` tag; null if missing or empty."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"not a tag name: {name!r}")
    # A literal line feed lets the regex engine skip ahead, whereas `^` is tried at every character.
    line_start = "^" if name == "Event" else r"\n"
    value = F.regexp_extract(
        record, rf"{_MULTILINE_FLAGS}{line_start}\[{name}{_TAG_VALUE_PATTERN}", 1
    )
    return F.nullif(value, F.lit(""))


def game_id(record: Column, id_tag: str = "GameId") -> Column:
    """Return the site's game ID, falling back to a content hash; stable across files and runs."""
    return F.coalesce(tag(record, id_tag), F.md5(record))


def body(record: Column) -> Column:
    """Strip the leading tag lines and blank lines from a record."""
    return F.regexp_replace(
        record, rf"{_MULTILINE_FLAGS}\A(?:\[\w+{_TAG_VALUE_PATTERN}\n*)*+", ""
    )


def words(record_body: Column) -> Column:
    """Remove tag lines and normalize whitespace, including line breaks, to single spaces.

    Most bodies are already a single normalized line. Checking for that is several times faster
    than rewriting them, provided that `record_body` is a precomputed column.
    """
    needs_cleanup = (
        record_body.contains("\n")
        | record_body.contains("\t")
        | record_body.contains("  ")
    )
    without_tags = F.regexp_replace(
        record_body, rf"{_MULTILINE_FLAGS}^\[\w+{_TAG_VALUE_PATTERN}", ""
    )
    normalized = F.regexp_replace(without_tags, r"[ \t\n]{2,}|[\t\n]", " ")
    return F.trim(F.when(needs_cleanup, normalized).otherwise(record_body))


def closing(normalized_body: Column) -> Column:
    """Extract the trailing result token; null if the record is truncated."""
    last_token = F.substring_index(normalized_body, " ", -1)
    return F.when(last_token.isin(*RESULTS), last_token)


def movetext(normalized_body: Column) -> Column:
    """Strip the trailing result token from a normalized record body."""
    # Slice by bytes to avoid counting the characters of the entire string.
    num_bytes = F.octet_length(normalized_body) - F.zeroifnull(
        F.octet_length(closing(normalized_body)) + 1
    )
    return F.substr(normalized_body.cast("binary"), F.lit(1), num_bytes).cast("string")


def has_moves(moves: Column) -> Column:
    """Return whether the movetext contains a move number, meaning that the game was played."""
    return moves.contains("1. ")


def base_seconds(time_control: Column) -> Column:
    """Parse the base time of a `base+increment` time control; null for `-` or `40/7200`."""
    return integer_or_null(F.substring_index(time_control, "+", 1))


def increment_seconds(time_control: Column) -> Column:
    """Parse the per-move increment; null if the time control does not specify one."""
    return integer_or_null(F.regexp_extract(time_control, r"(?s)\+(.*)", 1))


def started_at(utc_date: Column, utc_time: Column) -> Column:
    """Parse a UTC timestamp from e.g. `2025.04.01` and `18:05:09`; null unless both are valid."""
    pattern = r"\A(?!0000)\d{4}\.\d\d\.\d\dT\d\d:\d\d:\d\dZ\z"
    text = F.regexp_extract(
        F.concat(utc_date, F.lit("T"), utc_time, F.lit("Z")), pattern, 0
    )
    return F.replace(text, F.lit("."), F.lit("-")).try_cast("timestamp")
