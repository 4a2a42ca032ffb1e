"""Edge-case tests for report queries, using synthetic games and hand-computed expected rows."""

import hashlib
import math
from collections.abc import Callable, Iterable
from datetime import date
from itertools import accumulate

import pytest

from rookwatch.queries.catalog import discover_queries
from tests.compare import collect_dicts
from tests.rows import (
    at,
    make_clock_movetext,
    make_pgn_file,
    game,
    record,
    make_reply,
    write_data_folder,
)

INFRACTION = "Rules infraction"


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a query on the given tables and returns its sorted rows."""

    def run_query(name: str, games: list[dict], **tables: list[dict]) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_data_folder(tmp_path / name, games=games, **tables)
        )
        return sorted(tuple(row.values()) for row in collect_dicts(result_df))

    return run_query


def make_infraction_games(*names: str) -> list[dict]:
    """Build one game per player, which that player loses by a rules infraction."""
    return [
        game(None, name, termination=INFRACTION, base_seconds=900) for name in names
    ]


def make_player_games(
    name: str, wins: int, num_games: int, rating_diff: int = 0, elo: int | None = 1500
) -> list[dict]:
    results = ["1-0"] * wins + ["0-1"] * (num_games - wins)
    return [
        game(name, None, result, white_elo=elo, white_rating_diff=rating_diff)
        for result in results
    ]


def make_game_with_move_times(name: str, move_times: Iterable[int], **columns) -> dict:
    """Build a game in which White's clock decreases by the given move times."""
    readings = [
        reading
        for elapsed in accumulate(move_times, initial=0)
        for reading in (600 - elapsed, 600)
    ]
    return game(name, None, movetext=make_clock_movetext(readings), **columns)


def test_head_to_head(run):
    games = [
        game("a", "B", "1-0", started_at=at(days=1)),
        game("B", "a", "1-0", started_at=None),
        game("B", "a", "0-1", started_at=at(days=3), base_seconds=301),
        game("a", "B", "1/2-1/2"),
        game("a", "B", "*"),
        game("a", "B", base_seconds=300),
        game("a", "a"),
        game("a", None),
    ]
    assert run("head_to_head", games) == [("B", "a", 5, 1, 2, 1, at(), at(days=3))]


def test_rating_refunds(run):
    games = make_infraction_games("x", "y", "z") + [
        game("x", "ann"),
        game("x", "ann", black_rating_diff=None),
        game("ann", "y", "0-1", white_rating_diff=3),
        game("x", "ann", "1/2-1/2", black_rating_diff=-2),
        game("z", "ann"),
        game("x", "y"),
        game("x", "robo", black_title="BOT"),
    ]
    replies = [make_reply(X=True, y=True, z=False)]
    assert run("rating_refunds", games, lookup_replies=replies) == [("ann", 3, 2, 8)]


def test_daily_ratings(run):
    games = [
        game("ann", None, white_elo=1500),
        game("ann", None, white_elo=1490, white_rating_diff=None),
        game(
            "ann",
            None,
            white_elo=1520,
            white_rating_diff=-5,
            started_at=at(days=1, seconds=-1),
        ),
        game("ann", None, white_elo=1515, started_at=at(days=1)),
        game("ann", None, white_elo=None, started_at=at(days=2)),
    ]
    assert run("daily_ratings", games) == [
        ("ann", date(2025, 3, 1), 3, 1500, 1515, 1490, 1520, 3, 3),
        ("ann", date(2025, 3, 2), 1, 1515, 1523, 1515, 1515, 8, 11),
    ]


def test_opening_results(run):
    results = {"A00": "1-0", "A01": "1/2-1/2", "F00": "1-0", None: "0-1"}
    games = [game("ann", None, result, eco=eco) for eco, result in results.items()]
    assert run("opening_results", games) == [
        ("other", "A", 2, 1, 1, 0.5, 0.5),
        ("other", "A00", 1, 1, 0, 1, 0.25),
        ("other", "A01", 1, 0, 1, 0, 0.25),
        ("other", "all", 4, 2, 1, 0.5, 1),
        ("other", "unknown", 2, 1, 0, 0.5, 0.5),
    ]


def test_think_time_by_move(run):
    games = [
        make_game_with_move_times("ann", [10, -5], increment_seconds=2),
        make_game_with_move_times("bob", [2]),
    ]
    games += [
        make_game_with_move_times("cyd", [50], base_seconds=601),
        make_game_with_move_times("cyd", [50], increment_seconds=None),
    ]
    assert run("think_time_by_move", games) == [
        ("other", 2, 2, 7, pytest.approx(math.sqrt(50)), 594),
        ("other", 3, 1, 0, None, 595),
    ]


def test_steady_pace_suspects(run):
    games = [
        make_game_with_move_times("even", [2] * 100),
        make_game_with_move_times("twin", [3] * 100),
        make_game_with_move_times("short", [2] * 99),
    ]
    games += [
        make_game_with_move_times("robo", [2] * 100, white_title="BOT"),
        make_game_with_move_times("uneven", [1, 3] * 50),
    ]
    games.append(make_game_with_move_times("novice", [1, 3] * 50, white_elo=1100))
    variation = pytest.approx(math.sqrt(100 / 99) / 2)
    assert run("steady_pace_suspects", games) == [
        ("even", "intermediate", 100, 0, 0, False),
        ("novice", "beginner", 100, variation, variation, False),
        ("twin", "intermediate", 100, 0, 0, False),
    ]


def test_lookup_gaps(run):
    games = make_infraction_games("fresh", "marked", "Stale", "unknown")
    before = at(microseconds=-1)
    replies = [
        make_reply(before, stale=False, marked=True, fresh=False),
        make_reply(at(), fresh=False),
    ]
    replies.append(make_reply(at(), '[{"username": "unknown"}'))
    assert run("lookup_gaps", games, lookup_replies=replies) == [
        ("Stale", "stale", before, at()),
        ("unknown", "unanswered", None, at()),
    ]


def test_screening_funnel_and_threshold_sweep(run):
    games = [
        row
        for wins in (1, 2, 3, 4)
        for row in make_player_games(f"master{wins}", wins, 4, elo=1901)
    ]
    games += (
        make_player_games("edge", 9, 12, 7)
        + make_player_games("low", 8, 12, 7)
        + make_infraction_games("x")
    )
    games += make_player_games("ten", 10, 10, 7) + make_player_games("six", 12, 12, 6)
    replies = [make_reply(edge=True, ten=True, six=False, x=False)] * 2
    assert run("screening_funnel", games, lookup_replies=replies) == [
        ("active", 3, 2, 1, 0.5),
        ("flagged", 1, 1, 1, 1),
        ("high_win_rate", 2, 2, 1, 0.5),
        ("human", 9, 4, 2, 0.5),
        ("infraction", 1, 1, 0, 0),
        ("suspect", 2, 2, 1, 0.5),
    ]
    sweep = run("screening_threshold_sweep", games, lookup_replies=replies)
    assert len(sweep) == 54
    assert set(sweep) > {
        (10, 75, 6, 10, 0.75, 1, 1, 1, 1, 0.5),
        (5, 75, 6, 10, 0.75, 2, 2, 2, 1, 1),
        (10, 50, 4, 10, 0.5, 3, 2, 1, 0.5, 0.5),
        (10, 90, 4, 20, 1, 1, 1, 0, 0, 0),
        (20, 50, 2, 20, 0.5, 0, 0, 0, None, 0),
    }


def test_suspect_changes(run):
    games = make_infraction_games("again", "cleared", "corrected", "quick")
    archive = make_pgn_file(
        record(GameId="one", White=None, Black="again", Termination=INFRACTION),
        record(GameId="two", White=None, Black="novel", Termination=INFRACTION),
        record(GameId="slow", White="cleared", Black=None, TimeControl="301+0"),
        record(GameId="fast", White="quick", Black=None, TimeControl="300+9"),
        record(GameId=games[2]["game_id"], White="corrected", Black=None),
    )
    assert run("suspect_changes", games, pgn_files=[archive]) == [
        ("again", "repeat", 0, 0),
        ("cleared", "cleared", 0, 1),
        ("corrected", "absent", 0, None),
        ("novel", "new", None, 0),
        ("quick", "absent", 0, None),
    ]


def test_termination_counts(run):
    counts = {
        "Normal": 1,
        "Time forfeit": 2,
        "Abandoned": 3,
        INFRACTION: 4,
        "Unterminated": 5,
    }
    counts |= {"rules infraction": 2, "Normal ": 2, None: 2}
    games = [
        game("a", "b", termination=name) for name, n in counts.items() for _ in range(n)
    ]
    games += [game("a", "b", base_seconds=base) for base in (300, 301, None)]
    assert run("termination_counts", games) == [
        (301, 1, 0, 0, 0, 0, 0),
        (600, 1, 2, 3, 4, 5, 6),
    ]


def test_top_infraction_controls(run):
    games = [game("a", "b", base_seconds=base) for base in range(300, 313)]
    for base in (300, 311, 312, 312):
        games.append(game("a", "b", "*", base_seconds=base, termination=INFRACTION))
    zero_infraction_rows = [(base, 0, base - 298) for base in range(301, 309)]
    assert run("top_infraction_controls", games) == [
        *zero_infraction_rows,
        (311, 1, 2),
        (312, 2, 1),
    ]


def test_preview(run):
    games = [game("a", None, game_id=game_id, white_title="BOT") for game_id in "bB"]
    games += [game("Z", "Z", game_id=game_id, white_title="BOT") for game_id in "cC"]
    assert [row[:4] for row in run("preview", games)] == [
        (1, "Z", "C", "White"),
        (2, "Z", "C", "Black"),
        (3, "Z", "c", "White"),
        (4, "Z", "c", "Black"),
        (5, "a", "B", "White"),
    ]


def test_players_by_win_rate(run):
    games = make_player_games("a", 5, 10, elo=1101) + make_player_games(
        "B", 1, 2, elo=1900
    )
    games += make_player_games("c", 11, 11, elo=1100) + make_player_games(
        "d", 0, 1, elo=1901
    )
    games += make_player_games("e", 2, 3, elo=None)
    assert run("players_by_win_rate", games) == [
        ("B", 2, 0.5, 1900, "intermediate", False, 3, 1),
        ("a", 10, 0.5, 1101, "intermediate", False, 4, 2),
        ("c", 11, 1, 1100, "beginner", True, 1, 1),
        ("d", 1, 0, 1901, "advanced", False, 5, 1),
        ("e", 3, 0.67, None, None, False, 2, None),
    ]


def test_cohort_from_names(run):
    entries = [
        ("one", " ANN "),
        ("one", "ann"),
        ("two", "ann\t"),
        ("two", " "),
        ("two", None),
    ]
    watchlist = [
        {"list_name": list_name, "player": player} for list_name, player in entries
    ]
    assert run(
        "cohort_from_names", [game("Ann", "ann"), game("", "bob")], watchlist=watchlist
    ) == [
        ("one", "Ann", 1, 1, 1500, 1500, 8),
        ("one", "ann", 1, 0, 1500, 1500, -8),
    ]


def test_move_time_ttest(run):
    games = make_infraction_games("x", "y") + [
        make_game_with_move_times("a", [90]),
        make_game_with_move_times("c", [90]),
    ]
    games += [
        make_game_with_move_times(name, [move_time] * 2)
        for name, move_time in zip("abbxy", (1, 2, 4, 5, 7))
    ]
    t_statistic = pytest.approx(-math.sqrt(8))
    p_value = pytest.approx(1 - math.sqrt(0.8))
    assert run(
        "move_time_ttest", games, lookup_replies=[make_reply(x=True, y=True)]
    ) == [
        ("mean", 2, 2, 2, 6, 2, t_statistic, p_value),
        ("stddev", 2, 2, 0, 0, None, None, None),
    ]


def test_frequent_players(run):
    games = [game("hub", "hub", base_seconds=60) for _ in range(997)]
    games += [
        game("edge", "edge"),
        game("edge", None),
        game("edge", "hub"),
        game("rare", None),
    ]
    assert run("frequent_players", games) == [("edge", 4, 2000), ("hub", 1995, 2000)]


def test_approx_move_time_quantiles(run):
    games = [
        make_game_with_move_times("ann", range(1, 6)),
        make_game_with_move_times("bob", range(6, 11)),
    ]
    games.append(make_game_with_move_times("ann", [99], base_seconds=300))
    games.append(
        make_game_with_move_times("robo", [-7], white_title="BOT", base_seconds=301)
    )
    assert run("approx_move_time_quantiles", games) == [
        ("bot", 301, 1, 7, 7, 7, 7),
        ("other", 600, 10, 1, 5, 9, 10),
    ]


def test_repeated_move_sequences(run):
    games = [
        game("a", "b", game_id="x", movetext=make_clock_movetext([600] * 16)),
        game("A", None, game_id="Y", movetext="e4?! " * 16 + "{ d4", base_seconds=60),
        game("a", "b", movetext="E4 " * 16),
        *(game("a", "b", movetext="e4 " * 15) for _ in range(2)),
    ]
    digest = hashlib.md5(" ".join(["e4"] * 16).encode()).hexdigest()
    assert run("repeated_move_sequences", games) == [(digest, 16, 2, 3, "Y")]


def test_game_checks(run):
    overrides_by_check = {
        "bad_result": {"result": "1-1"},
        "change_against_result": {"black_rating_diff": 1},
        "infraction_without_loser": {"termination": INFRACTION, "result": "*"},
        "missing_base": {"base_seconds": None, "movetext": None},
        "missing_player": {"white": None, "black": None},
        "missing_rating": {"black_elo": None},
        "no_clocks": {"movetext": "1. e4 { [%clk 10:00] }"},
        "self_play": {"black": "a"},
    }
    games = [
        game("a", "A", game_id=name) | overrides
        for name, overrides in overrides_by_check.items()
    ]
    games.append(
        game("a", "A", white_rating_diff=0, black_rating_diff=0, termination=INFRACTION)
    )
    assert run("game_checks", games) == [(name, name) for name in overrides_by_check]
