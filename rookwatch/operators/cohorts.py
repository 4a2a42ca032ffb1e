"""Label, filter and compare player cohorts: bots, confirmed players, others and watchlists."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookwatch.functions.numbers import to_hundredths
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import filter_named_sides
from rookwatch.operators.players import filter_active_players
from rookwatch.plans.blocks import running, total, with_fixed_width_blocks
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize
from rookwatch.plans.summaries import grid, unpivot_metrics, summarise
from rookwatch.schemas import PLAYER_NAMES_SCHEMA

BOT = "bot"
CONFIRMED = "confirmed"
OTHER = "other"
COMPARED_METRICS = ("win_rate", "avg_elo", "elo_gain")


def create_cohort(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a deduplicated cohort from a possibly empty list of player names."""
    return spark.createDataFrame(
        [(name,) for name in dict.fromkeys(names)], PLAYER_NAMES_SCHEMA
    )


def filter_to_cohort(players: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter a per-player table to members of the cohort."""
    return players.join(cohort, "player", "left_semi")


def exclude_cohort(players: DataFrame, cohort: DataFrame) -> DataFrame:
    """Remove members of the cohort from a per-player table."""
    return players.join(cohort, "player", "left_anti")


def filter_cohort_sides(sides: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the sides played by cohort members, using a skew-tolerant join."""
    return (
        Lookup(cohort.select("player"))
        .join(filter_named_sides(sides), "left_semi")
        .select(*sides.columns)
    )


def exclude_cohort_sides(sides: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the sides whose player is non-null and not in the cohort."""
    return (
        Lookup(cohort.select("player"))
        .join(filter_named_sides(sides), "left_anti")
        .select(*sides.columns)
    )


def normalize_watchlist(watchlist: DataFrame) -> DataFrame:
    """Add the trimmed, lowercased player name as `account` and drop blank names."""
    return watchlist.withColumn("account", F.lower(F.trim("player"))).filter(
        F.col("account") != ""
    )


def get_watchlist_stats(watchlist: DataFrame, stats: DataFrame) -> DataFrame:
    """Return player metrics for the members of each watchlist."""
    members = normalize_watchlist(watchlist).select("list_name", "account").distinct()
    return members.join(stats, F.col("account") == F.lower("player")).drop("account")


def build_cohort_labels(bots: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Label bots and confirmed players with their `cohort`. The bot label takes precedence."""
    humans = exclude_cohort(confirmed, bots).select(
        "player", F.lit(CONFIRMED).alias("cohort")
    )
    return bots.select("player", F.lit(BOT).alias("cohort")).unionByName(humans)


def with_cohort(
    df: DataFrame, labels: DataFrame, spread_by: str = "game_id"
) -> DataFrame:
    """Drop rows with a null player and add `cohort`, which defaults to `other`."""
    return (
        Lookup(labels)
        .join(filter_named_sides(df), "left", spread_by=spread_by)
        .fillna(OTHER, "cohort")
    )


def build_comparison_table(
    stats: DataFrame, confirmed: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return active players with their `cohort` (confirmed or other) and `COMPARED_METRICS`."""
    labels = confirmed.select("player", F.lit(CONFIRMED).alias("cohort"))
    labelled = (
        filter_active_players(stats, limits)
        .join(labels, "player", "left")
        .fillna(OTHER, "cohort")
    )
    return labelled.select("player", "cohort", *COMPARED_METRICS)


def when_cohort(cohort: str, value: str | Column) -> Column:
    """Return `value` for rows in `cohort` and null otherwise, for conditional aggregation."""
    return F.when(
        F.col("cohort") == cohort, F.col(value) if isinstance(value, str) else value
    )


def count_cohort_players(comparison: DataFrame) -> DataFrame:
    """Count `players` in the confirmed and other cohorts, returning 0 for an empty cohort."""
    cohorts = grid(comparison.sparkSession, cohort=(CONFIRMED, OTHER))
    return (
        comparison.unionByName(cohorts, allowMissingColumns=True)
        .groupBy("cohort")
        .agg(F.count("player").alias("players"))
    )


def cohort_summary(comparison: DataFrame) -> DataFrame:
    """Compute exact quartiles, mean and stddev per cohort and metric, including empty cohorts."""
    groups = grid(
        comparison.sparkSession, cohort=(CONFIRMED, OTHER), metric=COMPARED_METRICS
    )
    values = unpivot_metrics(comparison, ["cohort"], COMPARED_METRICS)
    return (
        summarise(values, groups, (25, 50, 75))
        .withColumnRenamed("size", "players")
        .drop("max")
    )


def match_controls(comparison: DataFrame, num_controls: int = 3) -> DataFrame:
    """Match each confirmed player to the nearest controls by rating, breaking ties by name.

    Only the first `num_controls` names per rating can be selected, and only from the nearest
    `num_controls` ratings that have controls on either side. This bounds the number of candidates
    per distinct case rating, regardless of rating gaps or how many players share a rating.
    """
    rated = comparison.filter(F.col("avg_elo").isNotNull())
    rated = materialize(rated.withColumn("rating", to_hundredths(F.col("avg_elo"))))
    name_window = Window.partitionBy("rating", "cohort").orderBy("player")
    control = when_cohort(OTHER, F.struct("rating", "player", "win_rate"))
    ratings = (
        rated.withColumn("position", F.row_number().over(name_window))
        .filter(F.col("position") <= num_controls)
        .groupBy("rating")
        .agg(
            F.collect_list(control).alias("controls"),
            F.max(F.col("cohort") == CONFIRMED).alias("has_cases"),
        )
    )
    has_controls = F.size("controls") > 0
    blocked = with_fixed_width_blocks(materialize(ratings), "rating", 10_000)
    levels = running(blocked, [], ["rating"], level=total(has_controls.cast("int")))

    nearby_levels = F.sequence(
        F.col("level") - num_controls + 1, F.col("level") + num_controls
    )
    candidate = F.struct(
        F.abs(F.col("control.rating") - F.col("rating")).alias("gap"),
        "control.player",
        "control.win_rate",
    )
    nearest_controls = (
        levels.filter("has_cases")
        .select("rating", F.explode(nearby_levels).alias("level"))
        .join(levels.select("level", F.explode("controls").alias("control")), "level")
        .groupBy("rating")
        .agg(
            F.slice(F.sort_array(F.collect_list(candidate)), 1, num_controls).alias(
                "nearest"
            )
        )
    )
    cases = rated.filter(F.col("cohort") == CONFIRMED)
    return (
        Lookup(nearest_controls, "rating")
        .join(cases, spread_by="player")
        .select("player", "win_rate", F.posexplode("nearest").alias("index", "control"))
        .select(
            "player",
            (F.col("index") + 1).alias("place"),
            F.col("control.player").alias("control"),
            (F.col("control.gap") / 100).alias("elo_gap"),
            "win_rate",
            F.col("control.win_rate").alias("control_win_rate"),
        )
    )


def verdicts(
    stats: DataFrame,
    bots: DataFrame,
    suspects: DataFrame,
    confirmed: DataFrame,
    move_time_stats: DataFrame,
) -> DataFrame:
    """Assign each player in a study a verdict: `bot`, `confirmed`, `suspect` or `clear`."""
    pace = move_time_stats.groupBy("player").agg(
        F.count("*").alias("timed_games"), F.avg("stddev").alias("avg_move_stddev")
    )
    return (
        stats.join(build_cohort_labels(bots, confirmed), "player", "full")
        .join(
            suspects.select("player", F.lit("suspect").alias("screened")),
            "player",
            "left",
        )
        .join(pace, "player", "left")
        .select(
            "player",
            F.coalesce("cohort", "screened", F.lit("clear")).alias("verdict"),
            "games_played",
            "win_rate",
            "elo_gain",
            F.zeroifnull("timed_games").alias("timed_games"),
            "avg_move_stddev",
        )
    )
