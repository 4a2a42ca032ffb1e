"""Validate the statistical tests against closed-form results and brute-force pair counts."""

import math
from itertools import product
from random import Random

import pytest

from rookwatch.operators.cohorts import match_controls
from rookwatch.operators.significance import (
    run_mann_whitney_test,
    run_cohort_t_test,
    compute_bootstrap_sums,
)
from tests.compare import collect_by_key
from tests.rows import frame

SUMMARY_SCHEMA = "metric string, cohort string, n bigint, mean double, stddev double"
COHORT_STATS_SCHEMA = (
    "player string, cohort string, win_rate double, avg_elo double, elo_gain bigint"
)


def run_t_test(spark, other: tuple, confirmed: tuple):
    summary = frame(
        spark, [("m", "other", *other), ("m", "confirmed", *confirmed)], SUMMARY_SCHEMA
    )
    return run_cohort_t_test(summary).first()


def test_t_test_matches_closed_form_for_two_degrees_of_freedom(spark):
    result = run_t_test(spark, (2, 0.0, 1.0), (2, 1.0, 1.0))
    two_sided_p = 1 - 1 / math.sqrt(3)
    assert (result.dof, result.t, result.significant) == (2, -1, False)
    assert (result.p_value, result.p_less) == pytest.approx(
        (two_sided_p, two_sided_p / 2)
    )


@pytest.mark.parametrize("players", [10**7, 10**10])
@pytest.mark.parametrize("t", [0, 1e-4, 1, 5])
def test_t_test_matches_normal_approximation_for_large_samples(spark, players, t):
    result = run_t_test(
        spark, (players, t * math.sqrt(2 / players), 1.0), (players, 0.0, 1.0)
    )
    two_sided_p = math.erfc(t / math.sqrt(2))
    assert (result.p_value, result.p_less) == pytest.approx(
        (two_sided_p, 1 - two_sided_p / 2), rel=2e-5
    )
    assert result.significant == (t == 5)


def test_tiny_p_value_underflows_to_zero(spark):
    result = run_t_test(spark, (10**6, 0.0, 1.0), (10**6, 1.0, 1.0))
    assert (result.p_value, result.p_less, result.significant) == (0, 0, True)


@pytest.mark.parametrize("confirmed", [(0, None, None), (1, 2.0, None), (5, 2.0, 0.0)])
def test_t_test_returns_nulls_for_zero_or_undefined_variance(spark, confirmed):
    assert tuple(run_t_test(spark, (9, 1.0, 0.0), confirmed)) == (
        "m",
        9,
        confirmed[0],
        *[None] * 5,
    )


def make_tied_players() -> tuple[list[tuple], list[tuple]]:
    rng = Random(6)
    ratings = [None, 100.0, 1499.9, 1500.0, 1500.0, 1500.0, 1500.1, 1500.2]
    rows = [
        (f"p{i}", cohort, 0.5, rng.choice([*ratings, 2000.0 + 10 * i]), None)
        for i, cohort in enumerate(["confirmed"] * 30 + ["other"] * 25)
    ]
    return rows[:30], rows[30:]


def test_mann_whitney_u_matches_pairwise_count(spark):
    cases, controls = make_tied_players()
    actual = collect_by_key(
        run_mann_whitney_test(frame(spark, cases + controls, COHORT_STATS_SCHEMA)),
        "metric",
    )
    pairs = [(a[3], b[3]) for a, b in product(cases, controls) if a[3] and b[3]]
    u = sum((a > b) + (a == b) / 2 for a, b in pairs)
    assert (actual["avg_elo"]["u"], actual["avg_elo"]["superiority"]) == (
        u,
        u / len(pairs),
    )
    assert list(actual["win_rate"].values())[1:] == [25, 30, 375, 0.5, None]
    assert list(actual["elo_gain"].values())[1:] == [0, 0, 0, None, None]


@pytest.mark.parametrize("available", [0, 2, 25])
def test_matched_controls_are_nearest_neighbors_by_rating(
    spark, either_size, available
):
    cases, controls = make_tied_players()
    controls = controls[:available]
    expected = {
        (player, rank): (name, gap)
        for player, _, _, rating, _ in cases
        if rating
        for rank, (gap, name) in enumerate(
            sorted((round(abs(c[3] - rating), 2), c[0]) for c in controls if c[3])[:3],
            1,
        )
    }
    actual = match_controls(
        frame(spark, cases + controls, COHORT_STATS_SCHEMA)
    ).collect()
    assert {
        (row.player, row.place): (row.control, row.elo_gap) for row in actual
    } == expected


def test_bootstrap_draws_full_size_resamples_for_two_player_cohort(spark):
    players = frame(
        spark,
        [("a", "other", None, 1000.0), ("b", "other", None, 2000.0)],
        COHORT_STATS_SCHEMA,
    )
    sums = (
        compute_bootstrap_sums(players, 1000, seed=0)
        .filter("resample > 0")
        .groupBy("resample")
    )
    resamples = [(n, total) for _, n, total in sums.sum("n", "hundredths").collect()]
    assert len(resamples) == 1000
    counts = [resamples.count((2, 100 * total)) for total in (2000, 3000, 4000)]
    assert sum(counts) == 1000 and counts == pytest.approx([250, 500, 250], abs=50)
