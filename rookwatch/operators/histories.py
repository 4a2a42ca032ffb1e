"""Collect each player's games into parallel arrays of game ids, opponents and result codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.numbers import integer_divide
from rookwatch.operators.games import filter_named_sides
from rookwatch.plans.blocks import BLOCK_COLUMN, with_range_blocks, running, total

# Maps each history array to its source column in the sides table.
_ARRAY_COLUMNS = {
    "game_ids": "game_id",
    "opponents": "opponent",
    "results": "result_code",
}
_SORT_KEYS = ("game_id", "seat")


def player_histories(sides: DataFrame) -> DataFrame:
    """Return one row per player, with arrays sorted by game id, then White before Black.

    Histories are chunked by the first character of the game id, so long ones are sorted and
    collected in parallel and only concatenated at the end. Spark fails on rows over 2 GB, which is
    about 30 million games. Use `history_pages` for such players.
    """
    chunks = _collect_histories(
        _select_history_entries(sides).withColumn(
            BLOCK_COLUMN, F.substring("game_id", 1, 1)
        ),
        BLOCK_COLUMN,
    )
    return (
        chunks.groupBy("player")
        .agg(_collect_sorted_structs(BLOCK_COLUMN, *_ARRAY_COLUMNS).alias("pieces"))
        .select(
            "player",
            *(F.flatten(f"pieces.{name}").alias(name) for name in _ARRAY_COLUMNS),
        )
    )


def history_pages(sides: DataFrame, page_size: int) -> DataFrame:
    """Paginate histories into rows of at most `page_size` entries, with a zero-based `page`."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    blocked = with_range_blocks(_select_history_entries(sides), "player", *_SORT_KEYS)
    numbered = running(blocked, ["player"], _SORT_KEYS, number=total(F.lit(1)))
    return _collect_histories(
        numbered.withColumn("page", integer_divide(F.col("number") - 1, page_size)),
        "page",
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode full or paginated histories into one row per `player` and `game_id`."""
    return histories.select("player", F.explode("game_ids").alias("game_id"))


def _select_history_entries(sides: DataFrame) -> DataFrame:
    return filter_named_sides(sides).select("player", "seat", *_ARRAY_COLUMNS.values())


def _collect_histories(entries: DataFrame, chunk_key: str) -> DataFrame:
    # Collect one array of structs so null opponents and results keep their positions.
    return (
        entries.groupBy("player", chunk_key)
        .agg(
            _collect_sorted_structs(*_SORT_KEYS, "opponent", "result_code").alias(
                "entries"
            )
        )
        .select(
            "player",
            chunk_key,
            *(F.col(f"entries.{c}").alias(name) for name, c in _ARRAY_COLUMNS.items()),
        )
    )


def _collect_sorted_structs(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))
