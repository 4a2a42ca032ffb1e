"""Extract clock readings and move times per game and side.

Movetext is by far the widest column, so it is always reduced to numbers before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions import clocks
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.cohorts import (
    BOT,
    CONFIRMED,
    OTHER,
    exclude_cohort,
    exclude_cohort_sides,
    with_cohort,
)
from rookwatch.operators.games import (
    explode_sides,
    select_by_seat,
    filter_named_sides,
    timed_games,
)
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import write_and_reload
from rookwatch.session import unsorted_writes

STAT_COLUMNS = ("white_mean", "white_stddev", "black_mean", "black_stddev")


def with_clocks(games: DataFrame) -> DataFrame:
    """Add `clocks`: both sides' clock readings in seconds, in movetext order."""
    return games.withColumn(
        "clocks", clocks.seconds(clocks.readings(F.col("movetext")))
    )


def extract_side_clocks(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per side with that side's `clocks`, parsing the movetext once per game."""
    sides = explode_sides(with_clocks(games), "clocks", *extra_columns)
    return sides.withColumn(
        "clocks", clocks.clocks_for_side(F.col("clocks"), F.col("seat"))
    )


def explode_move_times(sides: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the output of `extract_side_clocks` into one row per `move_number`, starting at 2.

    Each row has `clock_before`, the `clock` after the move, and their absolute difference as `move_time`.
    """
    index = F.col("index")
    clock_before = F.col("clock_before")
    clock_after = F.col("clock")
    # An inner explode would add a filter that parses the movetext a second time.
    return (
        sides.select(
            *extra_columns,
            "clocks",
            F.posexplode_outer("clocks").alias("index", "clock"),
        )
        .filter(index > 0)
        .withColumns(
            {"move_number": index + 1, "clock_before": F.get("clocks", index - 1)}
        )
        .withColumn("move_time", F.abs(clock_after - clock_before))
        .drop("clocks", "index")
    )


def with_move_times(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add `move_times` and their `mean` and `stddev`, computed from one side's `clocks`.

    All four column names start with `prefix`. Filter on the clocks rather than the added columns,
    which Spark would recompute for the filter.
    """
    times_column = f"{prefix}move_times"
    mean_column = f"{prefix}mean"
    return (
        df.withColumn(times_column, clocks.move_times(F.col(f"{prefix}clocks")))
        .withColumn(mean_column, clocks.mean(F.col(times_column)))
        .withColumn(
            f"{prefix}stddev", clocks.stddev(F.col(times_column), F.col(mean_column))
        )
    )


def with_move_time_stats(games: DataFrame) -> DataFrame:
    """Add the `STAT_COLUMNS` and the move time counts `white_moves` and `black_moves`."""
    games = with_clocks(games)
    for seat, prefix in enumerate(("white_", "black_")):
        games = games.withColumn(
            f"{prefix}clocks", clocks.clocks_for_side(F.col("clocks"), seat)
        )
        games = with_move_times(games, prefix)
        games = games.withColumn(f"{prefix}moves", F.size(f"{prefix}move_times"))
    return games


def game_move_time_stats(games: DataFrame) -> DataFrame:
    """Compute each side's move time mean and stddev, or 0 if it has fewer than two move times."""
    return with_move_time_stats(games).select("game_id", *STAT_COLUMNS)


def compute_side_move_time_stats(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the `mean`, `stddev` and count (`moves`) of move times for each named side."""
    stat_columns = *STAT_COLUMNS, "white_moves", "black_moves"
    sides = explode_sides(with_move_time_stats(games), *stat_columns, *extra_columns)
    side_stats = [
        select_by_seat(f"white_{c}", f"black_{c}").alias(c)
        for c in ("mean", "stddev", "moves")
    ]
    return filter_named_sides(sides).select(
        "player", "game_id", "side", *side_stats, *extra_columns
    )


def bot_move_times(
    games: DataFrame, bots: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return both colours' move time statistics for each bot's timed games."""
    bot_lookup = Lookup(bots)
    candidate_games = bot_lookup.prefilter(
        timed_games(games, limits), F.col("white"), F.col("black")
    )
    sides = explode_sides(with_move_time_stats(candidate_games), *STAT_COLUMNS)
    projected = filter_named_sides(sides).select(
        "player", "game_id", "side", "base_seconds", *STAT_COLUMNS
    )
    return bot_lookup.join(projected, "left_semi")


def confirmed_move_times(
    games: DataFrame,
    bots: DataFrame,
    confirmed: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each confirmed human's move time statistics per timed game."""
    confirmed_lookup = Lookup(exclude_cohort(confirmed, bots))
    candidate_games = confirmed_lookup.prefilter(
        timed_games(games, limits), F.col("white"), F.col("black")
    )
    return confirmed_lookup.join(
        compute_side_move_time_stats(candidate_games).drop("moves"), "left_semi"
    )


def other_move_times(
    games: DataFrame,
    bots: DataFrame,
    confirmed: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return move time statistics per timed game for all other humans (the control group)."""
    sides = compute_side_move_time_stats(timed_games(games, limits)).drop("moves")
    return exclude_cohort_sides(sides, bots.unionByName(confirmed).distinct())


def split_move_times_by_cohort(
    games: DataFrame, labels: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> dict[str, DataFrame]:
    """Return move time statistics keyed by cohort, computed in one pass over the movetext.

    The output is written partitioned by cohort, so each of the three results scans only its own rows.
    """
    keys = "player", "game_id", "side"
    sides = explode_sides(
        with_move_time_stats(timed_games(games, limits)), *STAT_COLUMNS
    )
    labelled = with_cohort(
        sides.select(*keys, "seat", "base_seconds", *STAT_COLUMNS), labels
    )
    side_stats = [
        select_by_seat(f"white_{c}", f"black_{c}").alias(c) for c in ("mean", "stddev")
    ]
    columns_by_cohort = {
        BOT: ["base_seconds", *STAT_COLUMNS],
        CONFIRMED: side_stats,
        OTHER: side_stats,
    }
    with unsorted_writes(games.sparkSession, folders=len(columns_by_cohort)):
        partitioned = write_and_reload(labelled, "cohort")
    return {
        cohort: partitioned.filter(F.col("cohort") == cohort).select(*keys, *columns)
        for cohort, columns in columns_by_cohort.items()
    }
