"""Build case files for suspects and recompute event standings without confirmed offenders."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.results import points
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators import pace, timelines
from rookwatch.operators.games import explode_sides, filter_named_sides, slow_games
from rookwatch.operators.screening import find_infraction_players
from rookwatch.plans.blocks import with_global_row_number
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize

# Maps each case file signal to the SQL predicate that triggers it.
SIGNALS = {
    "flagged": "by_stats",
    "repeated_infractions": "infractions >= 2",
    "above_expectation": "z >= 3",
    "long_streak": "longest_streak >= 10",
    "even_pace": "variation < 0.5 AND moves >= 100",
}


def build_case_files(
    games: DataFrame, suspects: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each suspect's evidence, triggered `SIGNALS` and `place` in the review queue.

    Suspects are ranked by signal count, then by score over expectation, both descending. Games are
    filtered to those of the suspects before sorting or parsing clocks.
    """
    suspect_lookup = Lookup(suspects)
    candidate_games = suspect_lookup.prefilter(
        slow_games(games, limits), F.col("white"), F.col("black")
    )
    sides = materialize(
        suspect_lookup.join(
            filter_named_sides(explode_sides(slow_games(games, limits))), "left_semi"
        )
    )
    evidence_dfs = (
        find_infraction_players(games, limits),
        timelines.compute_score_over_expectation(sides, limits).select("player", "z"),
        timelines.compute_win_streaks(sides).select(
            "player", F.col("wins").alias("longest_streak")
        ),
        pace.build_pace_profiles(candidate_games, limits).select(
            "player", "moves", "variation"
        ),
    )
    cases = reduce(
        lambda acc, df: acc.join(df, "player", "left"),
        evidence_dfs,
        suspect_lookup.table,
    )
    signals = F.array_compact(
        F.array(
            *(F.when(F.expr(predicate), name) for name, predicate in SIGNALS.items())
        )
    )
    cases = cases.fillna(0, ["infractions", "longest_streak", "moves"]).withColumn(
        "signals", signals
    )
    # Floating-point sums depend on task order, so round z to keep the ranking deterministic.
    return with_global_row_number(
        cases, F.size("signals").desc(), F.round("z", 6).desc(), "player"
    )


def compute_corrected_standings(
    games: DataFrame, confirmed: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top `places` players per event after confirmed players forfeit their games.

    `restored` is the portion of `points` gained from those forfeits. Ties are broken by fewer
    games, then by name. Each task keeps only its local top rows per event.
    """
    offenders = Lookup(confirmed.withColumn("forfeits", F.lit(True)))
    finished_sides = filter_named_sides(explode_sides(games, "event")).dropna(
        subset=["event", "result_code"]
    )
    earned_points = points(F.col("result_code"))
    corrected_points = F.when(F.col("forfeits"), 1.0).otherwise(earned_points)
    rank_window = Window.partitionBy("event").orderBy(
        F.desc("points"), "games", "player"
    )
    return (
        offenders.join(
            offenders.join(finished_sides, "left_anti"), "left", on="opponent"
        )
        .groupBy("event", "player")
        .agg(
            F.count("*").alias("games"),
            F.sum(corrected_points).alias("points"),
            F.sum(corrected_points - earned_points).alias("restored"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
