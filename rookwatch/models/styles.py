"""Playing style clustering and anomaly scoring."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.plans.lineage import materialize_with_metrics
from rookwatch.session import get_shuffle_partitions

CLUSTER_FEATURES = ("win_rate", "avg_elo", "gain_per_game", "mean", "variation")
ANOMALY_FEATURES = ("win_rate", "gain_per_game", "mean", "variation")
_MIN_PLAYERS_PER_TASK = 500


def cluster_players(
    styles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the output of `build_style_features` using k-means on standardized features.

    `distance` is the Euclidean distance from the player to their cluster's centroid.
    """
    complete_styles, metrics = materialize_with_metrics(
        styles.dropna(subset=list(CLUSTER_FEATURES)),
        players=F.count("*"),
        means=F.array(*map(F.avg, CLUSTER_FEATURES)),
        deviations=F.array(
            *(F.when(F.min(c) < F.max(c), F.stddev_pop(c)) for c in CLUSTER_FEATURES)
        ),
    )
    if not metrics["players"]:
        return complete_styles.select(
            "player", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(
            CLUSTER_FEATURES, metrics["means"], metrics["deviations"]
        )
    }
    points = complete_styles.withColumns(z_scores)
    points = points.withColumn("features", array_to_vector(F.array(*CLUSTER_FEATURES)))

    # Initial centroids are sampled by row position, so the row order must be deterministic.
    num_partitions = math.ceil(metrics["players"] / _MIN_PLAYERS_PER_TASK)
    num_partitions = min(num_partitions, get_shuffle_partitions(styles.sparkSession))
    sorted_points = points.repartition(num_partitions, "player").sortWithinPartitions(
        "player"
    )
    # The block solver fails if there are fewer distinct points than clusters.
    estimator = KMeans(k=num_clusters, seed=seed, solver="row", maxIter=100, tol=5e-3)
    assignments = (
        estimator.setPredictionCol("cluster").fit(sorted_points).transform(points)
    )

    # One row per cluster, so this is small enough to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        *(F.avg(c).alias(f"centre_{c}") for c in CLUSTER_FEATURES)
    )
    distance = _euclidean_norm(
        [F.col(c) - F.col(f"centre_{c}") for c in CLUSTER_FEATURES]
    )
    joined = assignments.join(F.broadcast(centroids), "cluster")
    return joined.select("player", "cluster", F.round(distance, 10).alias("distance"))


def compute_anomaly_scores(
    styles: DataFrame, confirmed: DataFrame, ridge: float = 1e-6
) -> DataFrame:
    """Compute each player's Mahalanobis distance from the distribution of unconfirmed players.

    `styles` is the output of `build_style_features`. All scores are null if fewer than two players
    are unconfirmed.
    """
    players = (
        styles.dropna(subset=list(ANOMALY_FEATURES))
        .join(confirmed.withColumn("confirmed", F.lit(True)), "player", "left")
        .fillna(False, "confirmed")
    )
    baseline_cols = [
        F.when(~F.col("confirmed"), F.col(name)) for name in ANOMALY_FEATURES
    ]
    players, metrics = materialize_with_metrics(
        players,
        players=F.count_if(~F.col("confirmed")),
        means=F.array(*map(F.avg, baseline_cols)),
        covariances=F.array(
            *(F.covar_samp(a, b) for a in baseline_cols for b in baseline_cols)
        ),
    )
    score = F.lit(None).cast("double")
    if metrics["players"] > 1:
        covariance = np.reshape(
            metrics["covariances"], (len(baseline_cols), len(baseline_cols))
        )
        cholesky_factor = np.linalg.cholesky(
            covariance + ridge * np.eye(len(baseline_cols))
        )
        whitening = np.linalg.inv(cholesky_factor).tolist()
        centred = [
            F.col(name) - mean for name, mean in zip(ANOMALY_FEATURES, metrics["means"])
        ]
        score = _euclidean_norm(
            [sum(x * weight for x, weight in zip(centred, row)) for row in whitening]
        )
    return players.select("player", "confirmed", score.alias("score"))


def _euclidean_norm(coordinates: Sequence[Column]) -> Column:
    return F.sqrt(sum(coordinate * coordinate for coordinate in coordinates))
