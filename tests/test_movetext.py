"""Clock and move parsing tests, using hand-computed values and brute force on fuzzed movetext."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from rookwatch.operators import move_times, openings, pace
from tests import brute_force
from tests.compare import assert_same_rows, collect_by_key, collect_dicts
from tests.rows import make_clock_movetext, frame, game, make_games_df


def generate_fuzzed_games(tokens: list[str], token_limit: int) -> list[dict]:
    rng = Random(2)
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(500)
    ]
    return [
        game(f"p{i}", "bob", movetext=text) for i, text in enumerate([None, *texts])
    ]


def parse_reference_moves(movetext: str | None) -> list[str]:
    tokens = re.split(r"\s", re.sub(r"\{[^}]*\}?", " ", movetext or ""), flags=re.ASCII)
    return [token.rstrip("!?") for token in tokens if re.match("[A-Za-z]", token)]


@pytest.mark.parametrize(
    ("readings", "expected"),
    [
        ([600, 600, 595, 598, 585, 594, 570], [10, 5, 3, 2**0.5]),
        ([600, 600, 603, 590, 596], [5, 8**0.5, 0, 0]),
        ([90_000, 600, 89_999, 597, 89_998, 594], [1, 0, 3, 0]),
        ([], [0, 0, 0, 0]),
    ],
)
def test_move_time_stats_match_hand_computed_values(spark, readings, expected):
    games_df = make_games_df(
        spark, [game("ann", "bob", movetext=make_clock_movetext(readings))]
    )
    assert list(move_times.game_move_time_stats(games_df).first()[1:]) == expected


def test_oversized_clock_readings_keep_their_position(spark):
    movetext = (
        f"%clk {'0' * 30}:09:00 %clk {'9' * 30}:0:0 %clk 0:08:50 %clk 0:0:{2**63 - 2}"
    )
    games_df = make_games_df(spark, [game("ann", "bob", movetext=movetext)])
    white, black = collect_dicts(
        move_times.with_move_times(move_times.extract_side_clocks(games_df))
    )
    assert (white["clocks"], white["move_times"]) == ([540, 530], [10])
    assert (black["clocks"], black["move_times"]) == ([2**63 - 1, 2**63 - 2], [1])


def test_move_times_match_brute_force_on_fuzzed_movetext(spark):
    games = generate_fuzzed_games(
        ["%clk 0:01:07", "%clk 26:5:61.9 ", "%clk ", "0:", "1:09 ", "é", "] "], 30
    )
    expected = []
    for row in games:
        for seat in (0, 1):
            times = brute_force.move_times(row["movetext"], seat)
            stats = dict(zip(("mean", "stddev"), brute_force.mean_and_stddev(times)))
            expected.append(
                {"game_id": row["game_id"], "seat": seat, "move_times": times} | stats
            )
    actual_df = move_times.with_move_times(
        move_times.extract_side_clocks(make_games_df(spark, games))
    )
    assert_same_rows(actual_df.select(*expected[0]), expected)


def test_pace_profile_aggregates_across_both_colours(spark):
    games = [
        game("ann", None, movetext=make_clock_movetext([600, 600, 599, 500, 590])),
        game("bob", "ann", movetext=make_clock_movetext([600, 600, 600, 595])),
        game("ann", "cyd", movetext=make_clock_movetext([600, 600])),
        game(
            "ann",
            "cyd",
            movetext=make_clock_movetext([900, 900, 1, 1]),
            base_seconds=900,
        ),
    ]
    profiles_df = pace.build_pace_profiles(make_games_df(spark, games)).orderBy(
        "player"
    )
    assert [tuple(row) for row in profiles_df.collect()] == [
        ("ann", 2, 3, 5.0, 4.0, 5, 0.8, 1 / 3),
        ("bob", 1, 1, 0.0, None, 0, None, 1.0),
    ]


def test_moves_and_opening_lines_match_reference_on_fuzzed_movetext(spark):
    games = generate_fuzzed_games(
        ["e4 ", "Nf3", " ", " ", "1.", "{", "}", "}", "!", "?", "\n", "\xa0", "é"], 400
    )
    games_df = make_games_df(spark, games)
    expected_moves = {
        row["white"]: parse_reference_moves(row["movetext"]) for row in games
    }
    assert {
        row["white"]: row["moves"]
        for row in collect_dicts(openings.with_moves(games_df))
    } == expected_moves
    expected_lines = {
        player: " ".join(moves[:11:2])
        for player, moves in expected_moves.items()
        if len(moves) >= 11
    }
    assert {
        p: row["line"]
        for p, row in collect_by_key(openings.build_repertoires(games_df)).items()
    } == expected_lines
    assert 50 < len(expected_lines) < 450


def test_long_movetext_is_parsed_without_truncation(spark):
    text = (
        "{ "
        + "remark " * 50_000
        + "} "
        + "1. " * 50_000
        + make_clock_movetext([9, 9, 7, 8, 3], ["d4"])
    )
    games_df = make_games_df(spark, [game("ann", "bob", movetext=text)])
    assert openings.with_moves(games_df).first()["moves"] == ["d4"] * 5
    assert (
        openings.build_repertoires(games_df, line_length=3).first()["line"]
        == "d4 d4 d4"
    )
    assert move_times.game_move_time_stats(games_df).first()["white_mean"] == 3


@pytest.mark.parametrize("least_similarity", [0.2, 0.5, 1.0])
def test_similar_repertoires_match_all_pairs_jaccard(
    spark, either_size, least_similarity
):
    rng = Random(4)
    zipf_weights = [1 / rank for rank in range(1, 41)]
    repertoires = {
        f"p{i:03d}": set(
            rng.choices(range(40), zipf_weights, k=rng.choice([2, 4, 6, 60]))
        )
        for i in range(150)
    }
    expected = [
        {
            "player_a": a,
            "player_b": b,
            "shared_lines": len(x & y),
            "similarity": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(repertoires.items(), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) / len(x | y) >= least_similarity
    ]
    repertoires_df = frame(
        spark,
        [(p, str(n)) for p, lines in repertoires.items() for n in lines],
        "player string, line string",
    )
    assert expected
    assert_same_rows(
        openings.find_similar_repertoires(repertoires_df, least_similarity), expected
    )


def test_widely_shared_openings_generate_few_candidate_pairs(spark):
    rng = Random(8)
    repertoire_rows = [
        (f"p{n}", str(line)) for n in range(2000) for line in rng.sample(range(500), 8)
    ]
    shared_lines = openings.find_shared_lines(
        frame(spark, repertoire_rows, "player string, line string"), 3
    )
    assert (
        openings.generate_candidate_pairs(shared_lines, Fraction(1, 2), 3).count()
        < 4000
    )
