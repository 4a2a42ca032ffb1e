"""A small edge-case dataset with a skewed player key, ties, nulls and malformed text in every table.

All data is synthetic, including the corrupt records and replies.
"""

import json
from random import Random

from tests.rows import at, make_clock_movetext, make_pgn_file, game, record, make_reply

HUMANS = [
    "ann",
    "Ann",
    "bob",
    "cyd",
    "dee",
    "Ève",
    "Ёж",
    "😀",
    "ｚed",
    " pad",
    "",
    "1500",
    "fay",
    "gus",
]
STRONG_PLAYERS = ["ace", "Top", "whale"]
BOTS = ["robo", "tin"]
PLAYERS = HUMANS + STRONG_PLAYERS + BOTS
OPENING_LINES = [
    [first, "e5", second, "Nc6"]
    for first in ("e4", "d4!", "c4?!")
    for second in ("Nf3", "O-O")
]

EDGE_CASE_MOVETEXTS = [
    None,
    "",
    "1. e4 e5 2. Nf3",
    "1. e4 { [%clk 25:00:00] } 1... e5 { [%clk 0:9:5.5] } 2. d4 { [%eval 1] [%clk 100:61:999] }",
    "1. e4 { %clk 1:2 %clk  0:01:00 %clk ０:00:01 %clk 0:00:07 } { never closed e5 "
    + "Nf3 " * 20,
    "1.e4{a}e5}\t$1 !? ?d4 Éa " + "a3\nh6!! " * 9,
]
EDGE_CASE_RECORDS = [
    record("1-0", GameId="moveless", Event="Game 1. of 3"),
    record("1. e4 e5 2. Nf3", GameId="cut"),
    record(
        '1. e4\ne5  2.\tNf3 { [%clk\n0:01:00] }\n[Late "tag"]\n[not a tag]\n*',
        GameId="wrapped",
    ),
    record(
        " 1. e4 { é\u2028\x85 } 0-1 ",
        GameId="",
        Event='a \\"quoted\\" \u2028 cup',
        EventDate="?",
    ),
    record(GameId="first").replace(
        "\n\n", '\n[GameId "second"]\n[WhiteElo "7"] \t\n [BlackElo "8"]\n'
    ),
    record(
        GameId="numbers", WhiteElo="1500?", BlackElo="1234567890", WhiteRatingDiff="+0"
    ),
    record(
        GameId="leap", UTCDate="2025.02.29", UTCTime="10:00:00", TimeControl="40/7200"
    ),
    record(
        GameId="midnight", UTCDate="2025.04.01", UTCTime="24:00:00", TimeControl="600"
    ),
    record(GameId="nameless", White="", Black=None, Result="*", TimeControl="900+x"),
    '[Event "cut in a tag"]\n[Whi',
    "[Event [Event 1. e4",
]
EDGE_CASE_REPLY_BODIES = [
    None,
    "",
    "[]",
    "<html>Bad gateway</html>",
    '{"username": "ann", "tosViolation": true}',
    '[{"username": "bob", "tosViolation": true}, {"username": "cy',
    '[{"username": "bob", "tosViolation": true}] and more',
    '[1, null, "dee", [], {"username": 1500}, {"username": "fay", "tosViolation": "true"}]',
    ' [\n {"profile": {"tosViolation": true}, "username": "\\u00c8VE"}, {"username": "ève"}\n]\n',
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the four input tables, keyed by table name."""
    rng = Random(seed)
    games = [_generate_game(rng) for _ in range(500)]
    # Simulate rating boosting: two players who only play each other, always with the same winner.
    blunder_movetext = (
        "1. e4 { [%eval 0.2] [%clk 0:10:00] } 1... e4 { [%eval #3] [%clk 0:10:00] }"
    )
    games += [
        game("booster", "feeder", started_at=at(hours=n), movetext=blunder_movetext)
        for n in range(6)
    ]
    return {
        "games": games,
        "pgn_files": _generate_pgn_files(rng, games),
        "lookup_replies": _generate_replies(rng),
        "watchlist": _generate_watchlist(rng),
    }


def _maybe_inject_edge_case(
    rng: Random, default: object, *edge_cases: object
) -> object:
    return default if rng.random() < 0.9 else rng.choice([None, *edge_cases])


def _generate_game(rng: Random) -> dict:
    white, black = (
        _maybe_inject_edge_case(rng, rng.choice(PLAYERS + ["whale"] * 8))
        for _ in range(2)
    )
    advantage = 2 * ((white in STRONG_PLAYERS) - (black in STRONG_PLAYERS))
    result = rng.choices(
        ["1-0", "0-1", "1/2-1/2"], [3 + advantage * 1.4, 3 - advantage * 1.4, 0.3]
    )[0]
    started_at = at(
        days=rng.choice([0, 1, 2, 13, 14, 20]), minutes=30 * rng.randrange(48)
    )
    columns = {
        "game_id": "".join(rng.choices("abAB019", k=12)),
        "event": {1: None, 2: "Cup"}.get(started_at.day, "Lobby"),
        "started_at": _maybe_inject_edge_case(rng, started_at, at(days=-25_000)),
        "stored_at": started_at
        + rng.choice([0, 0, 0, 48, 49, 200]) * (at(hours=1) - at()),
        "base_seconds": _maybe_inject_edge_case(
            rng, rng.choice([600, 600, 600, 900]), 300, 301, 0
        ),
        "increment_seconds": _maybe_inject_edge_case(rng, 0, 5),
        "eco": _maybe_inject_edge_case(
            rng, rng.choice(["A00", "B12", "E99"]), "?", "F00", "a00", "A00\n"
        ),
        "termination": _maybe_inject_edge_case(
            rng, "Normal", "Rules infraction", "rules infraction"
        ),
    }
    for side, name, won in (
        ("white", white, result == "1-0"),
        ("black", black, result == "0-1"),
    ):
        rating = 800 + 100 * PLAYERS.index(name or "") % 1500
        columns[f"{side}_elo"] = (
            None if name == "gus" else _maybe_inject_edge_case(rng, rating, rating + 15)
        )
        rating_diff = 14 if won else -6
        columns[f"{side}_rating_diff"] = (
            None if name == "fay" else _maybe_inject_edge_case(rng, rating_diff)
        )
        columns[f"{side}_title"] = _maybe_inject_edge_case(
            rng, "BOT" if name in BOTS else None, "bot", "GM"
        )
    clock_times = [
        max(600 - 4 * ply - rng.randrange(12), 0) for ply in range(rng.randrange(50))
    ]
    columns["movetext"] = _maybe_inject_edge_case(
        rng,
        make_clock_movetext(clock_times, rng.choice(OPENING_LINES)),
        *EDGE_CASE_MOVETEXTS,
    )
    if rng.random() < 0.04:
        columns["termination"] = "Rules infraction"
    return game(
        white, black, _maybe_inject_edge_case(rng, result, "*", "1-1"), **columns
    )


def _to_pgn_record(row: dict, termination_marker: str) -> str:
    started_at = row["started_at"]
    tags = {
        f"{side.title()}{tag_suffix}": row[f"{side}{column_suffix}"]
        for side in ("white", "black")
        for tag_suffix, column_suffix in (
            ("", ""),
            ("Elo", "_elo"),
            ("RatingDiff", "_rating_diff"),
            ("Title", "_title"),
        )
    }
    return record(
        f"{row['movetext'] or ''} {termination_marker}",
        GameId=row["game_id"],
        Result=row["result"],
        UTCDate=f"{started_at:%Y.%m.%d}" if started_at else "????.??.??",
        UTCTime=started_at and f"{started_at:%H:%M:%S}",
        TimeControl=f"{row['base_seconds']}+{row['increment_seconds']}",
        Termination=row["termination"],
        **tags,
    )


def _generate_pgn_files(rng: Random, stored_games: list[dict]) -> list[dict]:
    new_games = [_generate_game(rng) for _ in range(200)]
    updated_games = [
        _generate_game(rng) | {"game_id": row["game_id"]}
        for row in stored_games[:20] + new_games[:40] * 2
    ]
    records = [
        _to_pgn_record(row, _maybe_inject_edge_case(rng, "1-0", "*") or "")
        for row in new_games + updated_games
    ]
    records += EDGE_CASE_RECORDS * 2 + records[:30]
    rng.shuffle(records)
    formatters = [
        lambda text: text,
        lambda text: "\ufeff" + text.replace("\n", "\r\n"),
        lambda text: '"a leading remark"]\n1. e4 1-0\n' + text,
        lambda text: text.replace("\n\n[Event ", "\n[Event ").rstrip(),
    ]
    files = [
        make_pgn_file(*records[n::12], received_at=at(days=31 + n % 5))
        for n in range(12)
    ]
    files = [
        row | {"content": formatters[n % 4](row["content"])}
        for n, row in enumerate(files)
    ]
    return files + [
        make_pgn_file(content=text) for text in (None, "", "no games", "\n[Event ")
    ]


def _generate_replies(rng: Random) -> list[dict]:
    rows = [make_reply(at(days=3), body) for body in EDGE_CASE_REPLY_BODIES]
    for _ in range(40):
        accounts = [
            {
                "username": rng.choice([name, name.upper()]),
                "tosViolation": _maybe_inject_edge_case(
                    rng, len(name) % 2 == 1 and rng.random() < 0.2
                ),
            }
            for name in rng.choices(PLAYERS[:-1], k=5)
        ]
        rows.append(make_reply(at(days=rng.randrange(0, 30, 2)), json.dumps(accounts)))
    return rows + rows[::7]


def _generate_watchlist(rng: Random) -> list[dict]:
    names = [
        None,
        "  ",
        "nobody",
        "\tbob",
        *PLAYERS,
        *(f" {name.upper()} " for name in PLAYERS),
    ]
    return [
        {
            "player": name,
            "list_name": rng.choice(["reported", "Reported", "appeals"]),
            "added_at": _maybe_inject_edge_case(rng, at(days=rng.randrange(20))),
        }
        for name in rng.choices(names, k=30)
    ]
