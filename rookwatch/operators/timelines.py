"""Time-series analysis of each player's games, ordered by start time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions import clocks
from rookwatch.functions.results import WIN, expected_points, points
from rookwatch.functions.times import utc_date
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import (
    explode_sides,
    filter_human_sides,
    filter_named_sides,
    slow_games,
)
from rookwatch.operators.move_times import with_clocks
from rookwatch.plans.blocks import (
    RunningAggregate,
    Span,
    greatest,
    with_range_blocks,
    running,
    total,
)
from rookwatch.plans.columns import with_column_no_pushdown
from rookwatch.plans.lineage import materialize

PLAY_ORDER = ("started_at", "game_id", "seat")


def compute_running_measures(
    sides: DataFrame, *extra_cols: str, **aggs: RunningAggregate
) -> DataFrame:
    """Compute running aggregates per player over sides that have a start time.

    High-volume players are split across tasks to avoid skew.
    """
    dated = filter_named_sides(sides).filter(F.col("started_at").isNotNull())
    blocks = with_range_blocks(
        dated.select("player", *PLAY_ORDER, *extra_cols), "player", *PLAY_ORDER
    )
    return running(blocks, ["player"], PLAY_ORDER, **aggs)


def find_rating_discontinuities(sides: DataFrame) -> DataFrame:
    """Find sides whose rating is inconsistent with the player's previous game.

    These indicate gaps in the game log.
    """
    elo_after = (F.col("elo").cast("bigint") + F.col("rating_diff")).alias("elo_after")
    previous_game = greatest(F.struct(*PLAY_ORDER, elo_after), Span.BEFORE)
    expected_elo = F.col("previous.elo_after")
    return (
        compute_running_measures(
            sides, "side", "elo", "rating_diff", previous=previous_game
        )
        .filter(F.col("elo") != expected_elo)
        .select(
            "game_id",
            "side",
            "player",
            F.col("previous.game_id").alias("previous_game_id"),
            expected_elo.alias("expected_elo"),
            "elo",
            (F.col("elo") - expected_elo).alias("gap"),
        )
    )


def compute_win_streaks(sides: DataFrame) -> DataFrame:
    """Return each human's longest win streak (the earliest if tied) and number of streaks."""
    outcomes = filter_human_sides(sides).withColumn(
        "won", F.col("result_code").eqNullSafe(WIN)
    )
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    non_win_count = total((~F.col("won")).cast("int"))
    sort_key = F.struct(*PLAY_ORDER)
    streaks = (
        compute_running_measures(outcomes, "won", "rating_diff", streak=non_win_count)
        .filter("won")
        .groupBy("player", "streak")
        .agg(
            F.count("*").alias("wins"),
            F.min(sort_key)["game_id"].alias("first_game_id"),
            F.max(sort_key)["game_id"].alias("last_game_id"),
            F.sum("rating_diff").alias("elo_gain"),
        )
    )
    longest_streak = F.max_by(
        F.struct("wins", "first_game_id", "last_game_id", "elo_gain"),
        F.struct("wins", -F.col("streak")),
    )
    return (
        streaks.groupBy("player")
        .agg(longest_streak.alias("longest"), F.count("*").alias("streaks"))
        .select("player", "longest.*", "streaks")
    )


def compute_rating_swings(
    sides: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each active human's largest rating fall and rise.

    A large `rebound` (a fall that is later recovered) is a sign of deliberate losses.
    """
    rated = filter_human_sides(sides).filter(F.col("elo").isNotNull())
    elo = F.col("elo").cast("bigint")
    fall = F.col("peak_before") - elo
    rise = F.col("peak_after") - elo
    return (
        compute_running_measures(
            rated,
            "elo",
            peak_before=greatest(elo),
            peak_after=greatest(elo, Span.ONWARD),
        )
        .groupBy("player")
        .agg(
            F.count("*").alias("games"),
            F.max(fall).alias("max_fall"),
            F.max(rise).alias("max_rise"),
            F.max(F.least(fall, rise)).alias("rebound"),
        )
        .filter(F.col("games") > limits.active_above)
    )


def find_overlapping_games(
    games: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find humans who started a slow game while another of theirs was still in progress.

    Overlaps suggest account sharing or relaying a strong opponent's moves to a second board. End
    times are derived from clock data, and games without it are excluded. A running sum over start
    and end events counts concurrent games without a self-join.
    """
    dated = with_clocks(
        slow_games(games, limits).filter(F.col("started_at").isNotNull())
    )
    duration = clocks.game_duration(F.col("clocks"), F.zeroifnull("increment_seconds"))
    timed_games = with_column_no_pushdown(dated, "seconds", duration).filter(
        F.col("seconds") > 0
    )
    is_start = F.col("change") == 1
    elapsed = F.when(is_start, 0).otherwise(F.col("seconds") * 1e6)
    events = (
        filter_human_sides(explode_sides(timed_games, "seconds"))
        .withColumn("change", F.explode(F.lit([1, -1])))
        .select(
            "player",
            (F.unix_micros("started_at") + elapsed).alias("at"),
            "change",
            "game_id",
        )
    )
    # Computing block boundaries rescans the events, so materialize to avoid re-parsing movetext.
    blocks = with_range_blocks(materialize(events), *events.columns)
    return (
        running(blocks, ["player"], ["at", "change"], in_progress=total("change"))
        .filter(is_start)
        .groupBy("player")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("in_progress") > 1).alias("overlapping_starts"),
            F.max("in_progress").alias("most_at_once"),
        )
        .filter(F.col("most_at_once") > 1)
    )


def daily_ratings(sides: DataFrame) -> DataFrame:
    """Compute each player's open, close, low and high rating for each UTC date played."""
    rating_diff = F.zeroifnull("rating_diff").cast("bigint")
    sort_key = F.struct(*PLAY_ORDER)
    daily_stats = (
        sides.dropna(subset=["player", "started_at", "elo"])
        .groupBy("player", utc_date("started_at").alias("game_date"))
        .agg(
            F.count("*").alias("games"),
            F.min_by("elo", sort_key).alias("open_elo"),
            F.max_by(F.col("elo") + rating_diff, sort_key).alias("close_elo"),
            F.min("elo").alias("low_elo"),
            F.max("elo").alias("high_elo"),
            F.sum(rating_diff).alias("elo_gain"),
        )
    )
    # With at most one row per player and date, window size is bounded by the number of days.
    cumulative_window = Window.partitionBy("player").orderBy("game_date")
    return daily_stats.withColumn(
        "running_gain", F.sum("elo_gain").over(cumulative_window)
    )


def compute_score_over_expectation(
    sides: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare each active human's actual score with their Elo-expected score using a z-score."""
    win_prob = F.col("chance")
    residual = F.col("score") - F.col("expected")
    variance = F.col("variance")
    return (
        filter_human_sides(sides)
        .dropna(subset=["result_code", "elo", "opponent_elo"])
        .withColumn("chance", expected_points(F.col("elo"), F.col("opponent_elo")))
        .groupBy("player")
        .agg(
            F.count("*").alias("games"),
            F.sum(points(F.col("result_code"))).alias("score"),
            F.sum(win_prob).alias("expected"),
            F.sum(win_prob * (1 - win_prob)).alias("variance"),
        )
        .filter(F.col("games") > limits.active_above)
        .withColumn("z", F.when(variance >= 1e-9, residual / F.sqrt(variance)))
        .drop("variance")
    )
