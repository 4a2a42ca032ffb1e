"""Out-of-fold classifiers: each player is scored by a model that was not trained on them."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.results import LOSS, RULES_INFRACTION
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.models.features import CLOCK_FEATURES, build_side_features
from rookwatch.operators.accounts import with_marks
from rookwatch.operators.games import filter_human_sides, slow_games, timed_games
from rookwatch.operators.players import filter_active_players
from rookwatch.plans.concurrency import run_concurrently
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize, materialize_with_metrics


def score_violations(
    games: DataFrame,
    marks: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    num_folds: int = 5,
) -> DataFrame:
    """Predict each active player's probability of being `marked` from results and clock usage.

    Players who were never looked up are unlabelled but still scored.
    """
    is_loss = F.col("result_code").eqNullSafe(LOSS)
    is_infraction_loss = is_loss & F.col("termination").eqNullSafe(RULES_INFRACTION)
    variation = F.exp("log_variation")
    features = {
        "surplus": F.avg("surplus"),
        "gain_per_game": F.avg("rating_diff"),
        "any_infraction": F.max(is_infraction_loss.cast("double")),
        "infraction_share": F.avg(is_infraction_loss.cast("double")),
        "log_variation": F.avg("log_variation"),
        "even_share": F.avg((variation < 0.7).cast("double")),
        "very_even_share": F.avg((variation < 0.5).cast("double")),
    }
    players = (
        filter_human_sides(
            build_side_features(slow_games(games, limits), "termination")
        )
        .groupBy("player")
        .agg(
            F.count("*").alias("games_played"),
            *(f.alias(name) for name, f in features.items())
        )
    )
    labelled = with_marks(filter_active_players(players, limits), marks)
    players, feature_means = materialize_with_metrics(
        labelled, **{name: F.avg(name) for name in features}
    )
    players = players.fillna(
        {name: round(mean or 0.0, 6) for name, mean in feature_means.items()}
    )
    score = fit_out_of_fold_score(
        players, list(features), "marked", F.lower("player"), num_folds, penalty=0.02
    )
    return players.select("player", "marked", score.alias("score"))


def score_bot_timing(
    games: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    num_folds: int = 5,
    min_moves: int = 10,
) -> DataFrame:
    """Predict the probability that each side of a timed game is a bot, from clock features only.

    A high score without the bot title suggests an undeclared engine. Accounts are weighted equally
    in training so that the model does not overfit to the most active bot.
    """
    sides = build_side_features(timed_games(games, limits)).filter(
        F.col("moves") >= min_moves
    )
    columns = "game_id", "side", "player", "is_bot"
    sides = materialize(sides.select(*columns, *CLOCK_FEATURES).fillna(0))
    weights = Lookup(sides.groupBy("player").agg((1 / F.count("*")).alias("weight")))
    weighted_sides = weights.join(sides)
    score = fit_out_of_fold_score(
        weighted_sides,
        CLOCK_FEATURES,
        "is_bot",
        F.col("player"),
        num_folds,
        penalty=0.001,
    )
    return sides.select(*columns, score.alias("score"))


def fit_out_of_fold_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    group_key: Column,
    num_folds: int,
    penalty: float,
) -> Column:
    """Fit one logistic regression per fold and return an expression for the out-of-fold score.

    Rows with the same `group_key` share a fold, and each fold is scored by a model trained on the
    other folds. Rows with a null label are excluded from training. An optional `weight` column
    provides sample weights.
    """
    spark = examples.sparkSession
    fold = F.pmod(F.xxhash64(group_key), F.lit(num_folds)).cast("int")
    training, folds_by_class = materialize_with_metrics(
        examples.filter(F.col(label_col).isNotNull()).select(
            fold.alias("fold"),
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col(label_col).cast("double").alias("label"),
            (
                F.col("weight")
                if "weight" in examples.columns
                else F.lit(1.0).alias("weight")
            ),
        ),
        positive=F.collect_set(F.when(F.col("label") == 1, F.col("fold"))),
        negative=F.collect_set(F.when(F.col("label") == 0, F.col("fold"))),
    )

    def fit_fold(held_out_fold: int) -> list[float]:
        has_positive, has_negative = (
            bool(set(folds_by_class[name]) - {held_out_fold})
            for name in ("positive", "negative")
        )
        if not (has_positive and has_negative):
            # Fitting needs both classes. Use an intercept that favours the observed class, if any.
            return [3.0 * (has_positive - has_negative)] + [0.0] * len(feature_cols)
        estimator = LogisticRegression(regParam=penalty, weightCol="weight", tol=1e-7)
        model = estimator.fit(training.filter(F.col("fold") != held_out_fold))
        # Round to remove floating-point noise caused by task completion order.
        return [
            round(float(value), 6) for value in (model.intercept, *model.coefficients)
        ]

    coefficients = F.get(
        F.lit(run_concurrently(spark, fit_fold, range(num_folds))), fold
    )
    log_odds = sum(
        (coefficients[i] * F.col(name) for i, name in enumerate(feature_cols, 1)),
        coefficients[0],
    )
    return 1 / (1 + F.exp(-log_odds))
