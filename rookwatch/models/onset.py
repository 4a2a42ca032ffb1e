"""Change point detection on each player's results and clock usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.models.features import build_side_features
from rookwatch.operators.games import slow_games
from rookwatch.operators.timelines import PLAY_ORDER, compute_running_measures
from rookwatch.plans.blocks import Span, total
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize

# Points above expectation, variability of thinking times, and fraction of the clock used per move.
SIGNALS = ("surplus", "log_variation", "log_pace")


def detect_change_points(
    games: DataFrame,
    players: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    min_games: int = 3,
) -> DataFrame:
    """Find the first slow game after the most likely change point for each of `players`.

    Each signal is modelled as normally distributed, with separate means before and after the
    change and a game-to-game variance estimated from all the players. Running sums give the
    likelihood ratio of every split with at least `min_games` on each side in one pass. `evidence`
    is twice the log-likelihood ratio at the best split, and `changed` indicates whether it exceeds
    the Bayesian information criterion (BIC) penalty. The onset is null for players with too few
    games.
    """
    cohort = Lookup(players.select("player"))
    candidate_games = cohort.prefilter(
        slow_games(games, limits), F.col("white"), F.col("black")
    )
    sides = build_side_features(candidate_games.filter(F.col("started_at").isNotNull()))
    sides = materialize(cohort.join(sides.select("player", *PLAY_ORDER, *SIGNALS)))

    terms = {"games": F.lit(1)}
    for signal in SIGNALS:
        terms[f"{signal}_sum"] = F.zeroifnull(signal)
        terms[f"{signal}_n"] = F.col(signal).isNotNull().cast("int")
    sums = {f"{name}_so_far": total(term, Span.BEFORE) for name, term in terms.items()}
    sums |= {name: total(term, Span.WHOLE) for name, term in terms.items()}

    evidence, means = F.lit(0.0), []
    for signal, variance in _compute_signal_variances(sides).items():
        n = F.col(f"{signal}_n")
        n_before = F.col(f"{signal}_n_so_far")
        sum_before = F.col(f"{signal}_sum_so_far")
        mean_before = F.try_divide(sum_before, n_before)
        mean_after = F.try_divide(F.col(f"{signal}_sum") - sum_before, n - n_before)
        explained_sum_sq = (
            F.try_divide(n_before, n)
            * (n - n_before)
            * F.pow(mean_after - mean_before, 2)
        )
        evidence += F.zeroifnull(explained_sum_sq / variance)
        means += [
            mean_before.alias(f"{signal}_before"),
            mean_after.alias(f"{signal}_after"),
        ]

    games_before = F.col("games_so_far")
    split = F.struct(
        evidence.alias("evidence"),
        F.col("game_id").alias("onset_game_id"),
        F.col("started_at").alias("onset_at"),
        games_before.alias("games_before"),
        *means,
    )
    is_valid_split = F.least(games_before, F.col("games") - games_before) >= min_games
    best_splits = (
        compute_running_measures(sides, *SIGNALS, **sums)
        .groupBy("player")
        .agg(
            F.max("games").alias("games"),
            F.max(F.when(is_valid_split, split)).alias("best"),
        )
    )
    # BIC penalty: a change point adds one mean per signal, plus a location that counts twice.
    has_changed = F.col("evidence") > (len(SIGNALS) + 2) * F.log("games")
    return (
        cohort.table.join(best_splits, "player", "left")
        .select("player", F.zeroifnull("games").alias("games"), "best.*")
        .withColumn("changed", has_changed.eqNullSafe(True))
    )


def _compute_signal_variances(sides: DataFrame) -> dict[str, float]:
    """Return each signal's mean within-player variance, clamped to stay above zero."""

    def clamp_mean_variance(signal: str) -> Column:
        return F.greatest(F.avg(signal), F.lit(1e-6)).alias(signal)

    player_variances = sides.groupBy("player").agg(
        *(F.var_samp(s).alias(s) for s in SIGNALS)
    )
    return player_variances.agg(*map(clamp_mean_variance, SIGNALS)).first().asDict()
