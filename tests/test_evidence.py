"""Tests for player- and pair-level evidence, using small inputs with hand-computed results."""

import pytest

from rookwatch.operators import cases, pairs, screening, timelines, tuning
from rookwatch.operators.cohorts import create_cohort
from rookwatch.operators.games import explode_sides
from tests.compare import collect_by_key, collect_sorted_tuples
from tests.rows import (
    at,
    make_clock_movetext,
    frame,
    game,
    make_games_df,
    make_replies_df,
    make_reply,
)


def make_sides_df(spark, games):
    return explode_sides(make_games_df(spark, games))


def make_hourly_games(player: str, **columns: list) -> list[dict]:
    """Build games for one player at hourly intervals, with sequential IDs starting at 0."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [
        game(player, None, game_id=str(hour), started_at=at(hours=hour), **row)
        for hour, row in enumerate(rows)
    ]


def test_longest_win_streak_breaks_ties_by_earliest_start(spark, either_size):
    games = make_hourly_games(
        "ann", result=["1-0", "*", "1-0", "1-0", "1/2-1/2", "1-0", "1-0", "0-1"]
    )
    assert collect_sorted_tuples(
        timelines.compute_win_streaks(make_sides_df(spark, games))
    ) == [("ann", 2, "2", "3", 16, 3)]


def test_rating_discontinuity_compares_only_with_previous_game(spark, either_size):
    games = make_hourly_games("ann", white_elo=[1500, 1508, None, 1700, 1705])
    discontinuities_df = timelines.find_rating_discontinuities(
        make_sides_df(spark, games)
    )
    assert collect_sorted_tuples(discontinuities_df) == [
        ("4", "White", "ann", "3", 1708, 1705, -3)
    ]


def test_rating_rebound_measures_recovery_after_drop(spark, either_size):
    games = make_hourly_games(
        "ann", white_elo=[1000, 1500, 1400, 1300, 1450, *[1100] * 6]
    )
    assert collect_sorted_tuples(
        timelines.compute_rating_swings(make_sides_df(spark, games))
    ) == [("ann", 11, 400, 500, 150)]


def test_back_to_back_games_do_not_overlap(spark, either_size):
    one_minute_movetext = make_clock_movetext([600, 600, 580, 560])
    start_offsets = {"ann": [0, 60, 120], "bob": [0, 0, 59, 200]}
    games = [
        game(player, None, started_at=at(seconds=offset), movetext=one_minute_movetext)
        for player, offsets in start_offsets.items()
        for offset in offsets
    ]
    games.append(game("ann", None, started_at=at(seconds=30), movetext=None))
    assert collect_sorted_tuples(
        timelines.find_overlapping_games(make_games_df(spark, games))
    ) == [("bob", 4, 2, 3)]


def test_boosting_pairs_include_feeder_split_evenly_between_two_winners(
    spark, either_size
):
    games = [game(winner, "feeder") for winner in ("ann", "bob") for _ in range(5)]
    games += [game(winner, "busy") for winner in ["ann"] * 5 + ["robo"] * 6]
    pairs_df = pairs.find_boosting_pairs(
        make_sides_df(spark, games), create_cohort(spark, ["robo"])
    )
    assert collect_sorted_tuples(pairs_df) == [
        (winner, "feeder", 5, 5, 0.5, 40) for winner in ("ann", "bob")
    ]


def test_name_variants_meet_screening_rule_when_aggregated(spark):
    games = [game(name, None) for name in ("ann", "ANN") for _ in range(6)]
    games.append(game("master", None, white_elo=2000))
    aggregated_df = screening.aggregate_name_variants(make_games_df(spark, games))
    assert collect_sorted_tuples(aggregated_df) == [
        ("ann", 2, 12, 1.0, 1500.0, 1500.0, 96, True)
    ]


def test_time_to_mark_censors_unmarked_accounts_at_last_lookup(spark):
    games = [game("ann", loser, termination="Rules infraction") for loser in "ABCDE"]
    replies = [
        make_reply(at(days=-1), e=True),
        make_reply(at(days=1.5), a=True, b=False, c=False),
        make_reply(at(days=4), a=True, c=True, d=False),
    ]
    curve_df = tuning.estimate_time_to_mark(
        make_games_df(spark, games), make_replies_df(spark, replies)
    )
    assert collect_sorted_tuples(curve_df) == [(1, 4, 1, 0.25), (4, 2, 1, 0.625)]


def test_corrected_standings_restore_points_and_exclude_offender(spark):
    results = [
        ("cheat", "ann", "1-0"),
        ("cheat", "bob", "1/2-1/2"),
        ("bob", "cyd", "1-0"),
    ]
    games_df = make_games_df(spark, [game(*result, event="Cup") for result in results])
    standings_df = cases.compute_corrected_standings(
        games_df, create_cohort(spark, ["cheat"]), places=2
    )
    assert collect_sorted_tuples(standings_df) == [
        ("Cup", "ann", 1, 1.0, 1.0, 2),
        ("Cup", "bob", 2, 2.0, 0.5, 1),
    ]


def test_case_files_are_ranked_by_signal_count(spark):
    games = [
        game("zed", None, movetext=make_clock_movetext(range(600, 500, -4)))
        for _ in range(16)
    ]
    games.append(game("other", "ann", termination="Rules infraction"))
    suspect_rows = [("ann", False), ("zed", True)]
    suspects_df = frame(spark, suspect_rows, "player string, by_stats boolean")
    case_files = collect_by_key(
        cases.build_case_files(make_games_df(spark, games), suspects_df)
    )
    assert case_files["zed"]["z"] == pytest.approx(4)
    assert {
        player: (row["place"], row["signals"]) for player, row in case_files.items()
    } == {
        "zed": (1, ["flagged", "above_expectation", "long_streak", "even_pace"]),
        "ann": (2, []),
    }
