"""Finding suspects: players with unusual results, and losers by a rules infraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.results import RULES_INFRACTION, loser_name
from rookwatch.functions.times import utc_date
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators import players
from rookwatch.operators.games import explode_sides, filter_named_sides, slow_games
from rookwatch.plans.lineage import materialize
from rookwatch.plans.summaries import (
    with_cumulative_counts,
    grid,
    unpivot_metrics,
    histogram_percentile,
    summarise,
)

BAND_METRICS = ("win_rate", "elo_gain")


def band_summary(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute the exact median, upper quartile, max, mean and stddev per band and metric."""
    return summarise(
        _unpivot_band_metrics(stats, limits), _build_band_grid(stats), percents=(50, 75)
    ).drop("size")


def approx_band_summary(
    stats: DataFrame, limits: Limits = DEFAULT_LIMITS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the band percentiles in a single pass using mergeable sketches.

    The rank error of each percentile is at most the band size divided by `accuracy`.
    """
    quartiles = F.percentile_approx("value", [0.5, 0.75], accuracy)
    return (
        _unpivot_band_metrics(stats, limits)
        .unionByName(_build_band_grid(stats), allowMissingColumns=True)
        .groupBy("band", "metric")
        .agg(
            F.count("value").alias("n"),
            quartiles[0].alias("p50"),
            quartiles[1].alias("p75"),
            F.max("value").alias("max"),
        )
    )


def compute_win_rate_thresholds(
    stats: DataFrame, percentiles: Sequence[int], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the advanced band's win rate at each percentile `pct`; empty if the band is empty."""
    by_win_rate = _filter_advanced_band(stats, limits).groupBy(
        F.col("win_rate").alias("value")
    )
    histogram = by_win_rate.agg(F.count("*").alias("copies"))
    return (
        with_cumulative_counts(
            histogram.withColumn("pct", F.explode(F.lit(list(percentiles)))), ["pct"]
        )
        .groupBy("pct")
        .agg(histogram_percentile(F.col("pct")).alias("win_rate_limit"))
    )


def win_rate_limit(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return the flagging threshold as a scalar subquery; null if the advanced band is empty."""
    return (
        compute_win_rate_thresholds(stats, [limits.win_rate_percentile], limits)
        .drop("pct")
        .scalar()
    )


def compute_screening_thresholds(
    stats: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row with the advanced band's size, win-rate threshold and gain threshold.

    The gain threshold is the same percentile of rating gain plus one standard deviation. It is
    reported but not used for flagging.
    """
    percentile = limits.win_rate_percentile
    values = unpivot_metrics(_filter_advanced_band(stats, limits), [], BAND_METRICS)
    summary = summarise(
        values, grid(stats.sparkSession, metric=BAND_METRICS), [percentile]
    )

    def get_metric_value(metric: str, value: Column) -> Column:
        return F.max(F.when(F.col("metric") == metric, value))

    return summary.agg(
        get_metric_value("win_rate", F.col("n")).alias("players"),
        get_metric_value("win_rate", F.col(f"p{percentile}")).alias("win_rate_limit"),
        get_metric_value("elo_gain", F.col(f"p{percentile}") + F.col("stddev")).alias(
            "elo_gain_limit"
        ),
    )


def has_steady_gain(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether the rating gain per game is strictly between the configured bounds."""
    gain = F.col("elo_gain")
    games = F.col("games_played")
    return (gain > limits.gain_above * games) & (gain < limits.gain_below * games)


def meets_flagging_rule(
    min_win_rate: Column | float, limits: Limits = DEFAULT_LIMITS
) -> Column:
    """Return whether a player is active, reaches `min_win_rate` and gains rating steadily."""
    has_high_win_rate = F.col("win_rate") >= min_win_rate
    return players.is_active(limits) & has_high_win_rate & has_steady_gain(limits)


def high_win_rate(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the players in any band who reach the advanced band's win-rate threshold."""
    return stats.filter(F.col("win_rate") >= win_rate_limit(stats, limits))


def flagged_players(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return players who meet the flagging rule. `stats` is read twice, so materialize it first."""
    return stats.filter(meets_flagging_rule(win_rate_limit(stats, limits), limits))


def infractions(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The slow games ended by a rules infraction, with their loser as `player`.

    Drawn and unfinished games blame nobody and are left out.
    """
    loser = loser_name(F.col("result"), F.col("white"), F.col("black"))
    infraction_games = slow_games(games, limits).filter(
        F.col("termination") == RULES_INFRACTION
    )
    return filter_named_sides(
        infraction_games.select("game_id", loser.alias("player"), "started_at")
    )


def find_infraction_players(
    games: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Everyone who lost a slow game by a rules infraction, with the number of such games."""
    return (
        infractions(games, limits)
        .groupBy("player")
        .agg(F.count("*").alias("infractions"))
    )


def suspects(
    flagged: DataFrame, games: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Combine flagged players and infraction losers into one row per player, with reason flags."""
    by_stats = flagged.select("player", F.lit(True).alias("flagged"))
    by_infraction = infractions(games, limits).select(
        "player", F.lit(False).alias("flagged")
    )
    return (
        by_stats.unionByName(by_infraction)
        .groupBy("player")
        .agg(
            F.max("flagged").alias("by_stats"),
            (~F.min("flagged")).alias("by_infraction"),
        )
    )


def flag_rolling_windows(
    games: DataFrame, stats: DataFrame, limits: Limits = DEFAULT_LIMITS, days: int = 14
) -> DataFrame:
    """Return the rolling windows of length `days` in which a player meets the flagging rule.

    Each window ends on a date the player played. The input is pre-aggregated to one row per player
    and date, so window size is bounded by the number of days rather than the number of games.
    """
    dated_sides = explode_sides(
        slow_games(games, limits).filter(F.col("started_at").isNotNull())
    )
    daily_totals = players.player_totals(
        dated_sides, utc_date("started_at").alias("end_date")
    )
    window = (
        Window.partitionBy("player")
        .orderBy(F.unix_date("end_date"))
        .rangeBetween(1 - days, 0)
    )
    totals = daily_totals.withColumns(
        {name: F.sum(name).over(window) for name in players.TOTALS}
    )
    return (
        players.compute_stats_from_totals(totals, "end_date")
        .filter(meets_flagging_rule(win_rate_limit(stats, limits), limits))
        .select("player", "end_date", "games_played", "win_rate", "elo_gain")
    )


def aggregate_name_variants(
    games: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute combined metrics for accounts whose name has multiple case variants (`spellings`).

    Changing the case of a name splits the player's metrics, which may let them evade the flagging
    rule. `flagged` applies the rule to the whole account.
    """
    totals = materialize(
        players.player_totals(explode_sides(slow_games(games, limits)))
    )
    sum_exprs = [F.sum(name).alias(name) for name in players.TOTALS]
    account_totals = (
        totals.groupBy(F.lower("player").alias("player"))
        .agg(F.count("*").alias("spellings"), *sum_exprs)
        .filter(F.col("spellings") > 1)
    )
    is_flagged = meets_flagging_rule(
        win_rate_limit(players.compute_stats_from_totals(totals), limits), limits
    )
    return (
        players.compute_stats_from_totals(account_totals, "spellings")
        .withColumn("flagged", is_flagged.eqNullSafe(True))
        .withColumnRenamed("player", "account")
    )


def suspect_changes(
    old_games: DataFrame, new_games: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Screen two periods independently and return each suspect's `trend` between them.

    The trend is `repeat`, `new`, `cleared` (still playing but no longer a suspect) or `absent`.
    Rows in `new_games` that update a game from `old_games` are ignored.
    """

    def screen(games: DataFrame, period: str) -> tuple[DataFrame, DataFrame]:
        stats = materialize(players.player_stats(games, limits))
        period_suspects = suspects(flagged_players(stats, limits), games, limits)
        win_rates = stats.select(
            "player", F.col("win_rate").alias(f"{period}_win_rate")
        )
        return period_suspects.select("player", F.lit(True).alias(period)), win_rates

    added_games = slow_games(new_games, limits).drop("movetext", "event", "eco")
    added_games = materialize(
        added_games.join(old_games.select("game_id"), "game_id", "left_anti")
    )
    (old, old_rates), (new, new_rates) = screen(old_games, "old"), screen(
        added_games, "new"
    )
    trend = (
        F.when(F.col("old") & F.col("new"), "repeat")
        .when(F.col("new"), "new")
        .when(F.col("games") > 0, "cleared")
        .otherwise("absent")
    )
    return (
        old.join(new, "player", "full")
        .join(
            players.count_games_per_player(explode_sides(added_games)), "player", "left"
        )
        .join(old_rates, "player", "left")
        .join(new_rates, "player", "left")
        .select("player", trend.alias("trend"), "old_win_rate", "new_win_rate")
    )


def _filter_advanced_band(stats: DataFrame, limits: Limits) -> DataFrame:
    return stats.filter(F.col("avg_elo") > limits.intermediate_up_to)


def _unpivot_band_metrics(stats: DataFrame, limits: Limits) -> DataFrame:
    rated_players = players.with_band(
        stats.filter(F.col("avg_elo").isNotNull()), limits
    )
    return unpivot_metrics(rated_players, ["band"], BAND_METRICS)


def _build_band_grid(stats: DataFrame) -> DataFrame:
    return grid(stats.sparkSession, band=players.BANDS, metric=BAND_METRICS)
