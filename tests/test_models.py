"""Tests for fitted models: held-out accuracy, optimality and parity with brute-force references."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookwatch.models import classifiers, onset, outcomes, styles
from rookwatch.operators.cohorts import create_cohort
from rookwatch.queries import models as queries
from rookwatch.queries.accounts import ACCOUNT_MARKS_SQL, CONFIRMED_SQL
from rookwatch.queries.clocks import PLAYER_PACE_PROFILES_SQL
from rookwatch.queries.players import ACTIVE_PLAYERS_SQL
from tests.brute_force import group_by, read_games, get_slow_game_sides
from tests.compare import assert_same_rows, collect_by_key, collect_dicts, run_sql
from tests.rows import at, make_clock_movetext, frame, game, make_games_df

STYLES_SCHEMA = "player string, " + ", ".join(
    f"{name} double" for name in styles.CLUSTER_FEATURES
)


@pytest.fixture(params=["larger_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_auc(rows: list[dict], label_col: str) -> float:
    positives, negatives = (
        np.array([r["score"] for r in rows if r[label_col] is value])
        for value in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def load_style_vectors(
    folder: str, features: tuple[str, ...]
) -> dict[str, list[float]]:
    sql = f"""
        SELECT *, elo_gain / games_played AS gain_per_game
        FROM ({ACTIVE_PLAYERS_SQL}) JOIN ({PLAYER_PACE_PROFILES_SQL}) USING (player)"""
    vectors = {
        row["player"]: [row[name] for name in features] for row in run_sql(folder, sql)
    }
    return {player: vector for player, vector in vectors.items() if None not in vector}


def test_violation_classifier_scores_every_active_player(spark, odd_folder):
    scored_df = queries.violation_classifier(spark, odd_folder)
    labels_sql = f"""
        SELECT player, marked
        FROM ({ACTIVE_PLAYERS_SQL}) LEFT JOIN ({ACCOUNT_MARKS_SQL}) ON account = lower(player)"""
    assert_same_rows(scored_df.drop("score"), run_sql(odd_folder, labels_sql))
    assert all(0 <= row["score"] <= 1 for row in collect_dicts(scored_df))


def test_violation_classifier_is_accurate_and_deterministic(spark, larger_folder):
    first, second = (
        collect_by_key(queries.violation_classifier(spark, larger_folder))
        for _ in range(2)
    )
    assert first == second
    assert compute_auc(list(first.values()), "marked") > 0.77


def test_bot_classifier_scores_every_side_with_at_least_ten_move_times(
    spark, odd_folder
):
    scored_rows = collect_dicts(queries.bot_timing_classifier(spark, odd_folder))
    expected = [
        (side.game["game_id"], side.player, side.title == "BOT")
        for side in get_slow_game_sides(read_games(odd_folder))
        if side.game["base_seconds"] == 600 and side.player is not None
        if len(side.move_times) >= 10
    ]
    actual = [(row["game_id"], row["player"], row["is_bot"]) for row in scored_rows]
    assert sorted(actual) == sorted(expected)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert_same_rows(queries.bot_timing_classifier(spark, odd_folder), scored_rows)


def test_bot_classifier_is_accurate(spark, larger_folder):
    scored_rows = collect_dicts(queries.bot_timing_classifier(spark, larger_folder))
    assert compute_auc(scored_rows, "is_bot") > 0.9


def test_out_of_fold_score_has_no_label_leakage(spark):
    def compute_scores(flipped_index: int | None) -> dict:
        rows = [
            (f"p{n}", float(n), (n > 20) != (n == flipped_index)) for n in range(40)
        ]
        examples_df = frame(spark, rows, "player string, x double, label boolean")
        score = classifiers.fit_out_of_fold_score(
            examples_df, ["x"], "label", F.col("player"), 4, 0.01
        )
        return collect_by_key(examples_df.select("player", score.alias("score")))

    before = compute_scores(None)
    after = compute_scores(3)
    assert before["p3"] == after["p3"]
    assert before != after


def assert_optimal(fits: dict[int, dict], games: list[dict]) -> None:
    """Assert that the gradient of the penalised log-likelihood is zero at each fit."""
    eligible_games = [
        row
        for row in games
        if (row["base_seconds"] or 0) > 300
        and row["result"] in ("1-0", "0-1")
        and None not in (row["white_elo"], row["black_elo"])
        and "BOT" not in (row.get("white_title"), row.get("black_title"))
    ]
    groups = group_by(eligible_games, lambda row: row["base_seconds"])
    assert {base: fit["games"] for base, fit in fits.items()} == {
        b: len(g) for b, g in groups.items()
    }
    for base, rows in groups.items():
        coefficients = np.log([fits[base]["white_odds"], fits[base]["odds_per_400"]])
        design_matrix = np.array(
            [[1, (row["white_elo"] - row["black_elo"]) / 400] for row in rows]
        )
        white_won = np.array([row["result"] == "1-0" for row in rows])
        gradient = (
            design_matrix.T
            @ (white_won - (1 + np.tanh(design_matrix @ coefficients / 2)) / 2)
            - coefficients
        )
        assert gradient == pytest.approx([0, 0], abs=1e-7)


def test_outcome_model_is_optimal(spark, folder):
    assert_optimal(
        collect_by_key(queries.outcome_model(spark, folder), "base_seconds"),
        read_games(folder),
    )


def test_outcome_model_handles_single_game_and_extreme_rating_gaps(spark):
    games = [game(None, None, base_seconds=900), game("ann", "bob", "0-1")]
    games += [game("ann", "bob", white_elo=2_000_000) for _ in range(50)]
    assert_optimal(
        collect_by_key(
            outcomes.fit_outcome_model(make_games_df(spark, games)), "base_seconds"
        ),
        games,
    )


def test_outcome_model_raises_when_not_converged(spark):
    with pytest.raises(Exception, match="still changes after 1 steps"):
        outcomes.fit_outcome_model(
            make_games_df(spark, [game("ann", "bob")]), most_steps=1
        ).collect()


def test_clusters_are_compact_and_converged(spark, folder):
    vectors = load_style_vectors(folder, styles.CLUSTER_FEATURES)
    actual = collect_by_key(queries.player_clusters(spark, folder))
    assert actual.keys() == vectors.keys()

    points = np.array(list(vectors.values()))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids, assignments = np.unique(
        [actual[player]["cluster"] for player in vectors], return_inverse=True
    )
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert cluster_ids.tolist() == [0, 1, 2, 3, 4]
    assert [actual[player]["distance"] for player in vectors] == pytest.approx(
        assigned_distances, abs=1e-8
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (assigned_distances**2).sum() <= 0.6 * (points**2).sum()


def test_clusters_are_deterministic(spark, sample_folder):
    first, second = (
        collect_by_key(queries.player_clusters(spark, sample_folder)) for _ in range(2)
    )
    assert first == second


def test_players_with_identical_features_form_one_cluster(spark):
    rows = [(name, 0.1, 1500.0, 0.1, 7.0, 0.3) for name in "abc"]
    rows.append(("d", 0.5, None, 1.0, 7.0, 0.3))
    assert_same_rows(
        styles.cluster_players(frame(spark, rows, STYLES_SCHEMA)),
        [{"player": name, "cluster": 0, "distance": 0.0} for name in "abc"],
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, folder):
    vectors = load_style_vectors(folder, styles.ANOMALY_FEATURES)
    confirmed = collect_by_key(run_sql(folder, CONFIRMED_SQL))
    baseline = np.array(
        [vector for player, vector in vectors.items() if player not in confirmed]
    )
    precision_matrix = np.linalg.inv(np.cov(baseline.T) + 1e-6 * np.eye(4))
    deviations = {
        player: vector - baseline.mean(axis=0) for player, vector in vectors.items()
    }
    assert_same_rows(
        queries.player_anomaly_scores(spark, folder),
        [
            {
                "player": player,
                "confirmed": player in confirmed,
                "score": math.sqrt(x @ precision_matrix @ x),
            }
            for player, x in deviations.items()
        ],
    )


def test_anomaly_scores_are_null_with_one_unconfirmed_player(spark):
    rows = [("ann", 0.1, 1500.0, 0.1, 7.0, 0.3), ("bob", 0.5, None, 1.0, 9.0, 0.4)]
    scored_df = styles.compute_anomaly_scores(
        frame(spark, rows, STYLES_SCHEMA), create_cohort(spark, ["ann"])
    )
    assert [row["score"] for row in collect_dicts(scored_df)] == [None, None]


def generate_player_history(
    rng: Random, player: str, num_honest: int, num_assisted: int
) -> list[dict]:
    """Generate honest games (variable move times, 50% wins), then steady-paced assisted wins."""
    games = []
    for i in range(num_honest + num_assisted):
        is_assisted = i >= num_honest
        move_times = [
            rng.randint(7, 9) if is_assisted else int(rng.expovariate(1 / 8))
            for _ in range(30)
        ]
        movetext = make_clock_movetext(
            np.repeat(600 - np.cumsum(move_times), 2).tolist()
        )
        result = "1-0" if is_assisted else rng.choice(["1-0", "0-1"])
        games.append(
            game(player, "rival", result, started_at=at(hours=i), movetext=movetext)
        )
    return games


def test_detected_onset_matches_injected_change_point(spark, either_size):
    rng = Random(5)
    segment_lengths = {
        "early": (5, 20),
        "late": (25, 6),
        "honest": (30, 0),
        "brief": (2, 2),
    }
    games = {
        player: generate_player_history(rng, player, *lengths)
        for player, lengths in segment_lengths.items()
    }
    edge_case_games = [
        game("late", None, "*", started_at=at(hours=-1), movetext=None, white_elo=None),
        game("early", "rival", started_at=None),
    ]
    games_df = make_games_df(spark, sum(games.values(), edge_case_games))
    actual = collect_by_key(
        onset.detect_change_points(
            games_df, create_cohort(spark, [*segment_lengths, "absent"])
        )
    )

    for player in ("early", "late"):
        assert (
            actual[player]["onset_game_id"]
            == games[player][segment_lengths[player][0]]["game_id"]
        )
        assert (
            actual[player]["log_variation_after"]
            < actual[player]["log_variation_before"]
        )
    assert {player for player, row in actual.items() if row["changed"]} == {
        "early",
        "late",
    }
    assert (actual["brief"]["games"], actual["brief"]["onset_game_id"]) == (4, None)
    assert (actual["absent"]["games"], actual["absent"]["onset_game_id"]) == (0, None)


def test_each_confirmed_player_has_onset_in_own_games(spark, odd_folder):
    actual = collect_by_key(queries.cheating_onset(spark, odd_folder))
    assert actual.keys() == collect_by_key(run_sql(odd_folder, CONFIRMED_SQL)).keys()
    player_game_keys = {
        (side.player, side.game["game_id"])
        for side in get_slow_game_sides(read_games(odd_folder))
    }
    assert {
        (player, row["onset_game_id"]) for player, row in actual.items()
    } <= player_game_keys
