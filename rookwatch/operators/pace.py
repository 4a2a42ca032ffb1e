"""Aggregate move time statistics across games, by player and by cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions import clocks
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.cohorts import BOT, CONFIRMED, OTHER, exclude_cohort
from rookwatch.operators.games import filter_named_sides, slow_games, timed_games
from rookwatch.operators.move_times import (
    compute_side_move_time_stats,
    extract_side_clocks,
    explode_move_times,
)
from rookwatch.operators.players import with_band
from rookwatch.operators.screening import meets_flagging_rule, win_rate_limit
from rookwatch.operators.significance import run_pooled_t_test
from rookwatch.plans.blocks import Span, with_range_blocks, running, total
from rookwatch.plans.joins import Lookup
from rookwatch.plans.summaries import (
    with_cumulative_counts,
    histogram_stddev,
    grid,
    unpivot_metrics,
    histogram_percentile,
)

INSTANT_SECONDS = 1


def build_pace_profiles(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate each player's move times across timed games into one profile.

    Moves are pre-aggregated by player and whole second before the shuffle, so even the most active
    account is reduced to one row per distinct move time.
    """
    histogram = (
        explode_move_times(
            filter_named_sides(extract_side_clocks(timed_games(games, limits))),
            "player",
        )
        .groupBy("player", F.col("move_time").alias("value"))
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("move_number") == 2).alias("games"),
        )
    )
    instant_count = F.sum(
        F.when(F.col("value") <= INSTANT_SECONDS, F.col("copies")).otherwise(0)
    )
    move_count = F.sum("copies")
    mean = F.max("mean")
    stddev = histogram_stddev()
    return (
        with_cumulative_counts(histogram, ["player"])
        .groupBy("player")
        .agg(
            F.sum("games").alias("games"),
            move_count.alias("moves"),
            mean.alias("mean"),
            stddev.alias("stddev"),
            histogram_percentile(50).alias("p50"),
            F.try_divide(stddev, mean).alias("variation"),
            (instant_count / move_count).alias("instant_share"),
        )
    )


def steady_pace_suspects(
    profiles: DataFrame,
    stats: DataFrame,
    bots: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    min_moves: int = 100,
    percentile: int = 5,
) -> DataFrame:
    """Find the human players with the lowest move time variation in their rating band.

    A player relaying engine moves takes about as long on easy moves as on hard ones.
    `flagged` indicates whether the results-based screening also flags the player.
    """
    is_flagged = meets_flagging_rule(win_rate_limit(stats, limits), limits)
    player_bands = with_band(stats, limits).select(
        "player", "band", is_flagged.eqNullSafe(True).alias("flagged")
    )
    eligible_profiles = profiles.filter(
        (F.col("moves") >= min_moves) & F.col("variation").isNotNull()
    )
    humans = exclude_cohort(
        eligible_profiles.select("player", "moves", "variation"), bots
    )
    blocked = with_range_blocks(
        humans.join(player_bands.filter(F.col("band").isNotNull()), "player"),
        "band",
        "variation",
        "player",
    )
    one = F.lit(1)
    band_thresholds = (
        running(
            blocked,
            ["band"],
            ["variation"],
            at_or_below=total(one),
            n=total(one, Span.WHOLE),
        )
        .withColumnRenamed("variation", "value")
        .groupBy("band")
        .agg(histogram_percentile(percentile).alias("variation_limit"))
    )
    # Safe to broadcast: there is one threshold for each of the three bands.
    return (
        blocked.join(F.broadcast(band_thresholds), "band")
        .filter(F.col("variation") <= F.col("variation_limit"))
        .select("player", "band", "moves", "variation", "variation_limit", "flagged")
    )


def think_time_by_move(
    games: DataFrame, labels: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute thinking time statistics per cohort and move number, adjusted for the increment."""
    eligible_games = timed_games(games, limits).filter(
        F.col("increment_seconds").isNotNull()
    )
    sides = extract_side_clocks(eligible_games, "increment_seconds")
    keys = ["cohort", "move_number"]
    think_time = clocks.thinking_time(
        *map(F.col, ("clock_before", "clock", "increment_seconds"))
    )
    return (
        with_cumulative_counts(
            _build_cohort_histogram(sides, labels, "move_number", think_time), keys
        )
        .groupBy(*keys)
        .agg(
            F.max("n").alias("moves"),
            F.max("mean").alias("mean"),
            histogram_stddev().alias("stddev"),
            (F.sum("clock_sum") / F.max("n")).alias("mean_clock"),
        )
    )


def compute_move_time_quantiles(
    games: DataFrame,
    labels: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute percentiles of individual move times per cohort and base time over all slow games.

    Move times are whole seconds, so an exact histogram is as compact as a quantile sketch.
    """
    sides = extract_side_clocks(slow_games(games, limits))
    keys = ["cohort", "base_seconds"]
    return (
        with_cumulative_counts(
            _build_cohort_histogram(sides, labels, "base_seconds", F.col("move_time")),
            keys,
        )
        .groupBy(*keys)
        .agg(
            F.max("n").alias("moves"),
            *(histogram_percentile(p).alias(f"p{p}") for p in percentiles),
        )
    )


def run_move_time_t_test(
    games: DataFrame, labels: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Test whether confirmed players differ from other humans in move time mean and stddev.

    Metrics are averaged per player first, because games by the same player are not
    independent observations.
    """
    metrics = ("mean", "stddev")
    per_player = (
        compute_side_move_time_stats(timed_games(games, limits))
        .filter(F.col("moves") > 1)
        .groupBy("player")
        .agg(*(F.avg(metric).alias(metric) for metric in metrics))
    )
    labelled = per_player.join(labels, "player", "left").fillna(OTHER, "cohort")
    groups = grid(games.sparkSession, cohort=(CONFIRMED, OTHER), metric=metrics)
    # Rounding errors from merging partial moments can give identical values a nonzero stddev.
    has_variance = F.min("value") < F.max("value")
    return run_pooled_t_test(
        unpivot_metrics(labelled.filter(F.col("cohort") != BOT), ["cohort"], metrics)
        .unionByName(groups, allowMissingColumns=True)
        .groupBy("cohort", "metric")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.when(has_variance, F.stddev_samp("value")).otherwise(0.0).alias("stddev"),
        )
    )


def _build_cohort_histogram(
    sides: DataFrame, labels: DataFrame, key: str, value: Column
) -> DataFrame:
    """Aggregate moves by `cohort`, `key` and `value` into a count (`copies`) and a `clock_sum`.

    Only partial sums are shuffled. If the labels are too large to broadcast, they are joined to
    per-player sums, with all players known to have no label grouped under a null key.
    """
    label_lookup = Lookup(labels)
    sides = filter_named_sides(sides)
    move_columns = {
        "value": value,
        "copies": F.lit(1),
        "clock_sum": F.col("clock").cast("double"),
    }
    sums = [F.sum(name).alias(name) for name in ("copies", "clock_sum")]

    def explode_moves(df: DataFrame) -> DataFrame:
        return explode_move_times(df, *df.drop("clocks").columns).withColumns(
            move_columns
        )

    if label_lookup.is_small:
        labelled = explode_moves(label_lookup.join(sides, "left"))
    else:
        probed, may_match = label_lookup.probe(sides, F.col("player"))
        moves = explode_moves(
            probed.withColumn("player", F.when(may_match, F.col("player")))
        )
        per_player = moves.groupBy("player", key, "value").agg(*sums)
        labelled = per_player.join(label_lookup.table, "player", "left")
    return labelled.fillna(OTHER, "cohort").groupBy("cohort", key, "value").agg(*sums)
