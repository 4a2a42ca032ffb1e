"""Pure Python reference implementations of the base tables, used by the brute-force checks."""

import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow.parquet as pq

_POINTS_BY_RESULT = {"1-0": (1, 0), "0-1": (0, 1), "1/2-1/2": (0.5, 0.5)}


class Side(NamedTuple):
    player: str | None
    opponent: str | None
    points: float | None
    elo: int | None
    title: str | None
    move_times: list[int]
    game: dict


def read_games(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/games.parquet").to_pylist()


def move_times(movetext: str | None, seat: int) -> list[int]:
    clocks = re.findall(r"%clk ([0-9]+):([0-9]+):([0-9]+)", movetext or "")
    clock_seconds = [
        3600 * int(h) + 60 * int(m) + int(s) for h, m, s in clocks[seat::2]
    ]
    return [abs(after - before) for before, after in pairwise(clock_seconds)]


def mean_and_stddev(times: list[int]) -> tuple[float, float]:
    return (
        (statistics.fmean(times), statistics.stdev(times))
        if len(times) > 1
        else (0.0, 0.0)
    )


def get_slow_game_sides(games: Iterable[dict]) -> list[Side]:
    sides = []
    for game in games:
        if (game["base_seconds"] or 0) <= 300:
            continue
        points = _POINTS_BY_RESULT.get(game["result"], (None, None))
        for seat, (side, opponent_side) in enumerate(
            [("white", "black"), ("black", "white")]
        ):
            elo_and_title = game[f"{side}_elo"], game.get(f"{side}_title")
            times = move_times(game["movetext"], seat)
            sides.append(
                Side(
                    game[side],
                    game[opponent_side],
                    points[seat],
                    *elo_and_title,
                    times,
                    game,
                )
            )
    return sides


def filter_valid_sides(sides: Iterable[Side]) -> list[Side]:
    """Return the sides of finished games between two distinct, non-null players."""
    return [
        s
        for s in sides
        if None not in (s.player, s.opponent, s.points) and s.player != s.opponent
    ]


def group_by(items: Iterable, key: Callable[[Any], Any]) -> dict[Any, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def expected_score(rating: float, opponent_rating: float) -> float:
    return 1 / (1 + 10 ** ((opponent_rating - rating) / 400))
