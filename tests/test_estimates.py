"""Tests that sketch-based and bootstrap estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookwatch.operators import activity, screening
from rookwatch.operators.cohorts import COMPARED_METRICS
from rookwatch.operators.significance import cohort_bootstrap
from rookwatch.queries import cohorts, players
from rookwatch.queries.screening import BAND_VALUES_SQL, approx_band_summary
from tests.brute_force import group_by, read_games
from tests.compare import collect_by_key, collect_dicts, run_sql
from tests.rows import at, frame, game, make_games_df

COHORT_STATS_SCHEMA = (
    "player string, cohort string, win_rate double, avg_elo double, elo_gain bigint"
)


@pytest.fixture(params=["larger_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_percentiles(row: dict, sorted_values: list[float]) -> None:
    assert (row["n"], row["max"]) == (len(sorted_values), sorted_values[-1])
    for column, quantile in (("p50", 0.5), ("p75", 0.75)):
        min_rank = bisect_left(sorted_values, row[column]) + 1
        max_rank = bisect_right(sorted_values, row[column])
        tolerance = 0.001 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_band_percentiles(spark, folder):
    non_null_rows = [
        row for row in run_sql(folder, BAND_VALUES_SQL) if row["value"] is not None
    ]
    groups = group_by(non_null_rows, lambda row: (row["band"], row["metric"]))
    summary = collect_dicts(approx_band_summary(spark, folder))
    assert len(summary) == 6
    for row in summary:
        assert_near_percentiles(
            row, sorted(r["value"] for r in groups[row["band"], row["metric"]])
        )


def test_band_percentiles_when_input_exceeds_sketch_capacity(spark):
    stats_df = spark.range(200_000, numPartitions=7).selectExpr(
        "2000D AS avg_elo", "0.5D AS win_rate", "id * id % 99991 AS elo_gain"
    )
    elo_gain_df = screening.approx_band_summary(stats_df).filter(
        F.col("metric") == "elo_gain"
    )
    bands = collect_by_key(elo_gain_df, "band")
    assert_near_percentiles(
        bands["advanced"], sorted(n * n % 99991 for n in range(200_000))
    )
    assert (bands["beginner"]["n"], bands["beginner"]["p50"]) == (0, None)


def test_daily_players(spark, folder):
    dated_games = [row for row in read_games(folder) if row["started_at"]]
    games_by_day = group_by(dated_games, lambda row: row["started_at"].date())
    players_by_day = {
        day: {g[c] for g in rows for c in ("white", "black")} - {None}
        for day, rows in games_by_day.items()
    }
    actual = collect_by_key(players.approx_daily_players(spark, folder), "game_date")
    assert {day: row["games"] for day, row in actual.items()} == {
        d: len(g) for d, g in games_by_day.items()
    }
    for day, row in actual.items():
        for column, window_days in (
            ("day_players", 1),
            ("week_players", 7),
            ("players_to_date", math.inf),
        ):
            exact = set().union(
                *(
                    players_by_day[other]
                    for other in games_by_day
                    if 0 <= (day - other).days < window_days
                )
            )
            assert row[column] == pytest.approx(len(exact), rel=0.03)


def test_daily_players_uses_seven_day_window_and_ignores_null_players(spark):
    games = [game(f"p{day}", None, started_at=at(days=day)) for day in (1, 7, 8)]
    games.append(game(None, None))
    daily_df = activity.estimate_daily_players(make_games_df(spark, games)).orderBy(
        "game_date"
    )
    counts = [tuple(row)[2:] for row in daily_df.collect()]
    assert counts == [(0, 0, 0), (1, 1, 1), (1, 2, 2), (1, 2, 3)]


def test_bootstrap_matches_numpy_resampling(spark, larger_folder):
    cohort_rows = run_sql(larger_folder, cohorts.COMPARISON_COLUMNS_SQL)
    actual = collect_by_key(cohorts.cohort_bootstrap(spark, larger_folder), "metric")
    rng = np.random.default_rng(1)
    for metric in COMPARED_METRICS:
        other, confirmed = samples = [
            np.array(
                [
                    r[metric]
                    for r in cohort_rows
                    if r["cohort"] == cohort and r[metric] is not None
                ]
            )
            for cohort in ("other", "confirmed")
        ]
        std_error = math.sqrt(sum(values.var() / len(values) for values in samples))
        means = [
            rng.choice(values, (10_000, len(values))).mean(axis=1) for values in samples
        ]
        interval = np.percentile(means[0] - means[1], [2.5, 97.5])
        row = actual[metric]
        assert row["difference"] == pytest.approx(other.mean() - confirmed.mean())
        assert row["std_error"] == pytest.approx(std_error, rel=0.1)
        assert [row["low"], row["high"]] == pytest.approx(
            interval, abs=0.35 * std_error
        )


def test_bootstrap_is_partition_independent_and_requires_two_values_per_cohort(spark):
    rows = [(f"o{n}", "other", n / 100, 1500.0 + n, n) for n in range(40)]
    rows += [
        ("c0", "confirmed", 0.5, 1500.0, None),
        ("c1", "confirmed", 0.7, None, None),
    ]
    stats_df = frame(spark, rows, COHORT_STATS_SCHEMA)
    actual = collect_by_key(cohort_bootstrap(stats_df), "metric")
    assert actual == collect_by_key(cohort_bootstrap(stats_df.repartition(7)), "metric")
    assert (
        actual["win_rate"]["low"]
        < actual["win_rate"]["difference"]
        < actual["win_rate"]["high"]
    )
    for metric in ("avg_elo", "elo_gain"):
        assert list(actual[metric].values()) == [metric, None, None, None, None]
