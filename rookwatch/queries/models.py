"""Queries that fit models to game data."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.models import classifiers, onset, outcomes, styles
from rookwatch.models.features import build_style_features
from rookwatch.operators.pace import build_pace_profiles
from rookwatch.queries.dataset import Dataset


def violation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active player's probability of being marked for a violation by the site."""
    data = Dataset(spark, folder)
    return classifiers.score_violations(data.games, data.marks)


def bot_timing_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of bot play for each side of every 600-second game."""
    return classifiers.score_bot_timing(Dataset(spark, folder).games)


def outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how first-move advantage and rating difference affect outcomes, per base time."""
    return outcomes.fit_outcome_model(Dataset(spark, folder).games)


def player_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group active players into five clusters by playing style."""
    return styles.cluster_players(_load_style_features(Dataset(spark, folder)))


def player_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each active player's anomaly score from their style features."""
    data = Dataset(spark, folder)
    return styles.compute_anomaly_scores(_load_style_features(data), data.confirmed)


def cheating_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the most likely change point in each confirmed player's game history."""
    data = Dataset(spark, folder)
    return onset.detect_change_points(data.games, data.confirmed)


def _load_style_features(data: Dataset) -> DataFrame:
    return build_style_features(data.stats, build_pace_profiles(data.games))
