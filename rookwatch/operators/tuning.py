"""Evaluate the screening rules against the site's terms-of-service violation marks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.numbers import integer_divide
from rookwatch.functions.times import MICROS_PER_DAY
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators import screening
from rookwatch.operators.accounts import parse_account_records, with_marks
from rookwatch.operators.players import is_active
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize
from rookwatch.plans.summaries import grid


def screening_funnel(
    stats: DataFrame,
    games: DataFrame,
    marks: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the total, looked-up and marked player counts and the hit rate per screening stage.

    `marks` comes from `accounts.aggregate_account_marks`. All six stages are counted in one pass.
    """
    all_players = stats.withColumn(
        "limit", screening.win_rate_limit(stats, limits)
    ).join(screening.find_infraction_players(games, limits), "player", "full")
    is_flagged = screening.meets_flagging_rule(F.col("limit"), limits)
    has_infraction = F.col("infractions").isNotNull()
    stage_conditions = {
        "human": F.col("games_played").isNotNull(),
        "active": is_active(limits),
        "high_win_rate": is_active(limits) & (F.col("win_rate") >= F.col("limit")),
        "flagged": is_flagged,
        "infraction": has_infraction,
        "suspect": is_flagged | has_infraction,
    }
    stage_counts = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(condition).alias("players"),
            F.count_if(condition & F.col("marked").isNotNull()).alias("looked_up"),
            F.count_if(condition & F.col("marked")).alias("marked"),
        )
        for stage, condition in stage_conditions.items()
    ]
    return (
        with_marks(all_players, marks)
        .agg(F.array(*stage_counts).alias("stages"))
        .select(F.inline("stages"))
        .withColumn("hit_rate", F.try_divide("marked", "looked_up"))
    )


def sweep_thresholds(
    stats: DataFrame,
    marks: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    games_above: Sequence[int] = (5, 10, 20),
    percents: Sequence[int] = (50, 75, 90),
    gain_lows: Sequence[int] = (2, 4, 6),
    gain_highs: Sequence[int] = (10, 20),
) -> DataFrame:
    """Compute the flagging rule's hit rate and recall for every combination of thresholds.

    Each player is exploded only over the thresholds they pass, and most players pass none.
    """
    param_grid = {"games_above": games_above, "pct": percents}
    param_grid |= {"gain_low": gain_lows, "gain_high": gain_highs}
    labelled = materialize(with_marks(stats, marks))
    win_rate_thresholds = screening.compute_win_rate_thresholds(
        labelled, percents, limits
    )
    threshold_by_pct = win_rate_thresholds.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    win_rate_threshold = F.try_element_at(threshold_by_pct, "pct")
    games = F.col("games_played")
    gain = F.col("elo_gain")

    def explode_thresholds(param: str, predicate) -> Column:
        return F.explode(F.filter(F.lit(list(param_grid[param])), predicate))

    counts = (
        labelled.withColumn(
            "gain_low", explode_thresholds("gain_low", lambda low: gain > low * games)
        )
        .withColumn(
            "gain_high",
            explode_thresholds("gain_high", lambda high: gain < high * games),
        )
        .withColumn(
            "games_above",
            explode_thresholds("games_above", lambda cutoff: games > cutoff),
        )
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .filter(F.col("win_rate") >= win_rate_threshold)
        .groupBy(*param_grid)
        .agg(
            F.count("*").alias("flagged"),
            F.count("marked").alias("looked_up"),
            F.count_if("marked").alias("marked"),
        )
    )
    total_marked = labelled.agg(F.count_if("marked")).scalar()
    return (
        grid(stats.sparkSession, **param_grid)
        .withColumn("win_rate_limit", win_rate_threshold)
        .join(counts, list(param_grid), "left")
        .fillna(0, ["flagged", "looked_up", "marked"])
        .withColumn("hit_rate", F.try_divide("marked", "looked_up"))
        .withColumn("recall", F.try_divide("marked", total_marked))
    )


def estimate_time_to_mark(
    games: DataFrame, replies: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate the time in whole `days` from an account's first infraction to its first seen mark.

    `marked_share` is the Kaplan-Meier estimate, which shows how long lookups are worth repeating.
    An account never seen as marked is right-censored: it counts as at risk (`waiting`) only until
    its last lookup.
    """
    dated_infractions = screening.infractions(games, limits).filter(
        F.col("started_at").isNotNull()
    )
    first_infractions = dated_infractions.groupBy(
        F.lower("player").alias("account")
    ).agg(F.min("started_at").alias("since"))
    days = integer_divide(
        F.unix_micros("fetched_at") - F.unix_micros("since"), MICROS_PER_DAY
    )
    days_to_mark = F.min(F.when(F.col("tos_violation"), days))
    daily_counts = (
        Lookup(first_infractions, "account")
        .join(parse_account_records(replies), spread_by="reply_id")
        .filter(F.col("fetched_at") >= F.col("since"))
        .groupBy("account")
        .agg(
            F.coalesce(days_to_mark, F.max(days)).alias("days"),
            days_to_mark.alias("marked"),
        )
        .groupBy("days")
        .agg(F.count("*").alias("ended"), F.count("marked").alias("marked"))
    )
    # Unpartitioned windows are safe here: with one row per day, the date range bounds their size.
    at_risk = F.sum("ended").over(Window.orderBy(F.desc("days")))
    survival = F.product(1 - F.col("marked") / F.col("waiting")).over(
        Window.orderBy("days")
    )
    risk_table = daily_counts.select("days", at_risk.alias("waiting"), "marked")
    return risk_table.withColumn("marked_share", 1 - survival)
