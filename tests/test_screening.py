"""Boundary tests for player metrics, histories and screening rules."""

import pytest
from pyspark.sql import functions as F

from rookwatch import Limits, schemas
from rookwatch.functions.numbers import rounded_ratio
from rookwatch.operators import histories, players, reports, screening
from rookwatch.operators.games import explode_sides
from rookwatch.queries.reports import elo_curve
from rookwatch.queries.screening import flagged_players
from tests.compare import collect_by_key, collect_sorted_tuples
from tests.rows import at, frame, game, make_games_df


def make_player_stats_df(spark, *rows):
    return frame(spark, rows, schemas.PLAYER_STATS_SCHEMA)


def test_ratios_are_rounded_half_up_exactly(spark):
    expected = {
        (23, 40): 0.58,
        (-23, 40): -0.58,
        (1, 200): 0.01,
        (1, 201): 0.0,
        (0, 0): None,
    }
    input_df = frame(spark, expected, "a bigint, b bigint")
    actual_df = input_df.withColumn("ratio", rounded_ratio(F.col("a"), F.col("b")))
    assert {(a, b): ratio for a, b, ratio in actual_df.collect()} == expected


def test_metrics_match_hand_computed_values(spark):
    games = make_games_df(
        spark,
        [
            game("ann", "bob", "1-0", black_elo=1480),
            game(
                "bob",
                "ann",
                "1/2-1/2",
                white_elo=1472,
                black_elo=1508,
                black_rating_diff=None,
            ),
            game("bob", None, "*", white_elo=None),
            game(
                "robo", "cyd", white_title="BOT", black_elo=None, black_rating_diff=None
            ),
            game("ann", "fast", base_seconds=300, black_title="BOT"),
            game("ann", "untimed", base_seconds=None),
        ],
    )
    assert collect_sorted_tuples(players.player_stats(games)) == [
        ("ann", 2, 0.5, 1504.0, 1476.0, 8),
        ("bob", 3, 0.0, 1476.0, 1502.67, -8),
        ("cyd", 1, 0.0, None, 1500.0, None),
    ]
    assert collect_sorted_tuples(players.find_bot_accounts(games)) == [("robo",)]
    assert collect_sorted_tuples(
        players.find_bot_accounts(games, Limits(slow_above=299))
    ) == [("fast",), ("robo",)]


def test_histories_preserve_null_positions(spark, either_size):
    games = [
        game("ann", "ann", "0-1", game_id="b"),
        game(None, "ann", "1/2-1/2", game_id="a"),
        game("ann", "Ann", "*", game_id="C"),
    ]
    sides = explode_sides(make_games_df(spark, games))
    assert collect_sorted_tuples(histories.player_histories(sides)) == [
        ("Ann", ["C"], ["ann"], [None]),
        ("ann", ["C", "a", "b", "b"], ["Ann", None, "ann", "ann"], [None, 2, 0, 1]),
    ]
    assert collect_sorted_tuples(
        histories.history_pages(sides, 3).select("player", "page", "game_ids")
    ) == [
        ("Ann", 0, ["C"]),
        ("ann", 0, ["C", "a", "b"]),
        ("ann", 1, ["b"]),
    ]


def test_band_upper_bound_is_inclusive(spark):
    expected = {1100.0: "beginner", 1100.01: "intermediate", 1900.0: "intermediate"}
    expected |= {1900.01: "advanced", None: None}
    banded_df = players.with_band(
        make_player_stats_df(spark, *({"avg_elo": rating} for rating in expected))
    )
    assert dict(banded_df.select("avg_elo", "band").collect()) == expected


CANDIDATES = [
    ("at the win rate limit", 11, 0.6, 900.0, None, 67),
    ("without a band", 11, 0.9, None, None, 109),
    ("below the win rate limit", 11, 0.59, 900.0, None, 80),
    ("with ten games", 10, 0.9, 900.0, None, 80),
    ("at the lower gain limit", 11, 0.9, 900.0, None, 66),
    ("at the upper gain limit", 11, 0.9, 900.0, None, 110),
    ("with an unknown gain", 11, 0.9, 900.0, None, None),
]
ADVANCED_PLAYERS = [
    (f"master {rate}", 1, rate, 2000.0, None, 0) for rate in (0.1, 0.5, 0.6, 1.0)
]


def test_flags_only_players_meeting_all_thresholds(spark):
    stats = make_player_stats_df(spark, *CANDIDATES, *ADVANCED_PLAYERS)
    assert collect_sorted_tuples(screening.compute_screening_thresholds(stats)) == [
        (4, 0.6, 0.0)
    ]
    assert set(collect_by_key(screening.flagged_players(stats))) == {
        row[0] for row in CANDIDATES[:2]
    }
    relaxed_limits = Limits(
        win_rate_percentile=50, active_above=9, gain_above=5, gain_below=11
    )
    assert set(collect_by_key(screening.flagged_players(stats, relaxed_limits))) == {
        r[0] for r in CANDIDATES[:-1]
    }


def test_nobody_is_flagged_without_advanced_players(spark):
    stats = make_player_stats_df(spark, *CANDIDATES)
    assert collect_sorted_tuples(screening.compute_screening_thresholds(stats)) == [
        (0, None, None)
    ]
    assert screening.flagged_players(stats).isEmpty()


def test_band_summary_includes_empty_and_single_player_bands(spark):
    summary = screening.band_summary(
        make_player_stats_df(spark, ("ann", 1, 0.1, 900.0, None, None))
    )
    rows = {tuple(row[:2]): tuple(row[2:]) for row in summary.collect()}
    assert rows.pop(("beginner", "win_rate")) == (1, 0.1, 0.1, 0.1, 0.1, None)
    assert list(rows.values()) == [(0, None, None, None, None, None)] * 5


def test_infraction_is_attributed_only_to_loser(spark):
    results = ["1-0", "0-1", "1/2-1/2", "*", None]
    games = [
        game(f"w{n}", f"b{n}", r, termination="Rules infraction")
        for n, r in enumerate(results)
    ]
    games.append(game("ann", "bob", termination="rules infraction"))
    assert collect_sorted_tuples(
        screening.find_infraction_players(make_games_df(spark, games))
    ) == [("b0", 1), ("w1", 1)]


def test_rolling_window_spans_fourteen_calendar_days(spark):
    def make_player_games(player, last_day):
        return [
            game(player, None, started_at=at(days=day)) for day in [0] * 10 + [last_day]
        ]

    games = make_games_df(
        spark, make_player_games("within", 13.99) + make_player_games("beyond", 14)
    )
    flags = screening.flag_rolling_windows(
        games, make_player_stats_df(spark, *ADVANCED_PLAYERS)
    )
    assert collect_sorted_tuples(flags) == [("within", at(days=13).date(), 11, 1.0, 88)]


def test_ranked_results_are_sorted(spark, larger_folder, either_size):
    flagged = flagged_players(spark, larger_folder).collect()
    assert flagged == sorted(flagged, key=lambda row: (-row.win_rate, row.player))
    assert [row.place for row in flagged] == list(range(1, len(flagged) + 1))
    curve = elo_curve(spark, larger_folder).collect()
    assert curve == sorted(curve)


def test_truncates_numbers_toward_zero_and_preserves_strings(spark):
    stats = make_player_stats_df(spark, ("1.5", 3, 0.99, 1499.99, -0.5, None))
    truncated_df = reports.truncate_numbers(reports.fill_missing(stats))
    assert collect_sorted_tuples(truncated_df) == [("1.5", 3, 0, 1499, 0, 0)]


@pytest.mark.parametrize(
    "setting",
    [
        {"beginner_up_to": 2000},
        {"win_rate_percentile": 0},
        {"lookup_batch_size": 0},
        {"significance_level": 1},
    ],
)
def test_rejects_invalid_limits(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Limits(**setting)
