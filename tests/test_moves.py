"""Tests for the opening book, move accuracy and PGN export. All games are synthetic."""

from collections import Counter
from random import Random

import pytest

from rookwatch import cli
from rookwatch.functions.evaluations import parse_evaluations
from rookwatch.jobs import moves
from rookwatch.operators.book import opening_book
from rookwatch.operators.cohorts import create_cohort
from rookwatch.operators.exports import format_pgn_records, filter_games_by_players
from rookwatch.operators.records import parse_games
from rookwatch.sources.archives import read_archives, verify_archives, write_archives
from rookwatch.sources.store import read_table, write_tables
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.rows import at, frame, game, make_games_df, write_data_folder


def evaluated(*evaluations: str | None) -> str:
    """Build a movetext with one half-move per evaluation; None leaves the move unannotated."""
    return " ".join(
        "e4" if value is None else f"e4 {{ [%eval {value}] }}" for value in evaluations
    )


def test_opening_book_matches_brute_force_prefix_counts(spark, either_size):
    rng = Random(5)
    main_line = [f"m{i}" for i in range(40)]
    sequences = [
        main_line[: rng.randrange(41)] + rng.choices("ab", k=3) for _ in range(60)
    ]
    sequences += [main_line[:8], main_line[:16], main_line, ["M0"]] * 3 + [[], ["rare"]]
    games = [game("ann", None, movetext=" { note } ".join(seq)) for seq in sequences]
    counts = Counter(
        tuple(seq[:k]) for seq in sequences if seq for k in range(len(seq) + 1)
    )
    common_lines = {line: count for line, count in counts.items() if count > 2 and line}

    book = opening_book(make_games_df(spark, games), common_above=2)
    assert collect_sorted_tuples(book.lines) == sorted(
        (" ".join(line), len(line), n, n, 0, 0, n / counts[line[:-1]])
        for line, n in common_lines.items()
    )
    assert collect_sorted_tuples(book.exits) == [
        (
            row["game_id"],
            sum(tuple(seq[: k + 1]) in common_lines for k in range(len(seq))),
        )
        for row, seq in zip(games, sequences)
    ]


def test_book_line_requires_over_ten_slow_games_and_rerun_overwrites_output(
    spark, tmp_path
):
    results = ["1-0"] * 4 + ["0-1"] * 3 + ["1/2-1/2", "*", None]
    games = [game("ann", "bob", result, movetext="1. e4! e5") for result in results]
    games += [game("ann", "bob", movetext=text) for text in ("1. e4 c5", "1. d4", None)]
    games.append(game("ann", "bob", movetext="1. e4 e5", base_seconds=300))
    input_dir = write_data_folder(tmp_path / "data", games=games)
    output_dir = str(tmp_path / "output")
    command = ["build-opening-book", "--inputs", input_dir, "--output", output_dir]

    cli.main(command)
    assert collect_sorted_tuples(read_table(spark, output_dir, "opening_book")) == [
        ("e4", 1, 11, 5, 3, 1, 11 / 12)
    ]
    assert [
        n for _, n in collect_sorted_tuples(read_table(spark, output_dir, "book_exits"))
    ] == [1] * 11 + [0, 0]
    cli.main([*command, "--common-above", "11"])
    assert collect_sorted_tuples(read_table(spark, output_dir, "opening_book")) == []
    assert [
        n for _, n in collect_sorted_tuples(read_table(spark, output_dir, "book_exits"))
    ] == [0] * 13


def test_parse_evaluations(spark):
    cases = {
        evaluated("0.29", "-1.5", "+2", "10.01", "-" + "9" * 400): [
            29,
            -150,
            200,
            1000,
            -1000,
        ],
        evaluated("#3", "#-0", "#+1", "#"): [1000, -1000, None, None],
        evaluated("0.123", "1.", ".5", "1e2", "٣", "0.2,18", " 1", None): [None] * 8,
        "{ [%eval 9] } e4?! { [%eval x] }\n{ [%eval 1] [%eval 2] } e5{[%eval 3]": [
            100,
            300,
        ],
        "1. e4 [%eval 1] e5 2. { [%eval 2] } d4": [None] * 3,
        "": [],
        None: [],
    }
    df = frame(spark, [(text,) for text in cases], "movetext string")
    assert (
        dict(df.select("movetext", parse_evaluations(df["movetext"])).collect())
        == cases
    )


def test_accuracy_averages_are_weighted_by_move_count(spark, tmp_path):
    games = [
        game(
            "ann",
            "bob",
            game_id="a",
            movetext=evaluated("0.2", "0.5", "0.1", "0", "0.3"),
        ),
        game("ann", None, game_id="b", movetext=evaluated("1", None, "1", "2", "#-2")),
        game("cyd", "robo", game_id="c", movetext=evaluated("0", "0", "0")),
        game("ann", "dee", movetext=evaluated("1", "?")),
        game("ann", "dee", movetext=evaluated("1", "2", "0"), base_seconds=300),
    ]
    folder = write_data_folder(tmp_path, games=games)
    bots = create_cohort(spark, ["robo"])
    confirmed = create_cohort(spark, ["bob", "robo"])
    write_tables(spark, folder, bots=bots, confirmed=confirmed)
    moves.move_accuracy_report(spark, folder, folder)

    def read_rows(table_name: str) -> list[tuple]:
        return collect_sorted_tuples(
            read_table(spark, folder, table_name).drop("total_loss", "flawless_moves")
        )

    assert read_rows("game_accuracy") == [
        ("a", "Black", "bob", 2, 15, 0.5),
        ("a", "White", "ann", 2, 20, 0.5),
        ("b", "White", "ann", 1, 1200, 0),
        ("c", "Black", "robo", 1, 0, 1),
        ("c", "White", "cyd", 1, 0, 1),
    ]
    assert read_rows("player_accuracy") == [
        ("ann", "other", 2, 3, 1240 / 3, 1 / 3),
        ("bob", "confirmed", 1, 2, 15, 0.5),
        ("cyd", "other", 1, 1, 0, 1),
        ("robo", "bot", 1, 1, 0, 1),
    ]
    assert read_rows("cohort_accuracy") == [
        ("bot", 1, 1, 0, 1),
        ("confirmed", 1, 2, 15, 0.5),
        ("other", 2, 4, 310, 0.5),
    ]


def test_format_pgn_records(spark):
    edge_case_fields = {
        "game_id": "b",
        "event": 'a "cup"\r\n',
        "white": "",
        "result": "1-1",
        "movetext": "a\nb",
    }
    numeric_fields = {
        "white_rating_diff": 0,
        "black_rating_diff": -3,
        "base_seconds": 600,
    }
    games = [
        {"game_id": "a", "increment_seconds": 5, "movetext": ""},
        edge_case_fields | numeric_fields | {"started_at": at(seconds=-0.25)},
    ]
    assert collect_sorted_tuples(format_pgn_records(make_games_df(spark, games))) == [
        ("a", '[Event "?"]\n[GameId "a"]\n\n*'),
        (
            "b",
            '[Event "a "cup"  "]\n[GameId "b"]\n[White ""]\n[Result "1-1"]\n'
            '[UTCDate "2025.02.28"]\n[UTCTime "23:59:59"]\n'
            '[WhiteRatingDiff "+0"]\n[BlackRatingDiff "-3"]\n[TimeControl "600"]\n\na b *',
        ),
    ]


def test_player_filter_does_not_duplicate_games_when_both_players_match(
    spark, either_size
):
    matching_games = [game("ann", "bob"), game("ann", "ann"), game(None, "bob")]
    games_df = make_games_df(
        spark, [*matching_games, game("Ann", "cyd"), game(None, None)]
    )
    assert_same_rows(
        filter_games_by_players(games_df, create_cohort(spark, ["ann", "bob"])),
        make_games_df(spark, matching_games),
    )


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    suspect_games = [
        game("Ève", "bob", event="Cup", eco="B12", started_at=at(hours=n))
        for n in range(3)
    ]
    folder = write_data_folder(tmp_path, games=[*suspect_games, game("ann", "bob")])
    for suspect in ("ann", "Ève"):
        write_tables(spark, folder, suspects=create_cohort(spark, [suspect]))
        moves.export_suspect_games(spark, folder, folder)
    parsed_df = parse_games(read_archives(spark, f"{folder}/suspect_archives"))
    expected_df = make_games_df(spark, suspect_games).drop("stored_at")
    assert_same_rows(parsed_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "damage",
    [lambda text: "", lambda text: text * 2, lambda text: text[:-9]],
    ids=["lost", "repeated", "cut"],
)
def test_verify_archives_detects_corrupted_export(spark, tmp_path, damage):
    records_df = format_pgn_records(
        make_games_df(spark, [game("ann", "bob") for _ in range(5)])
    )
    intact_dir = tmp_path / "intact"
    corrupted_dir = tmp_path / "damaged"
    write_archives(records_df.coalesce(1), str(intact_dir), per_file=2)
    verify_archives(records_df, str(intact_dir))
    part_files = sorted(intact_dir.glob("part-*"))
    assert len(part_files) == 3

    corrupted_dir.mkdir()
    for file in part_files:
        text = file.read_text()
        (corrupted_dir / file.name).write_text(
            damage(text) if file == part_files[0] else text
        )
    with pytest.raises(OSError, match="missing, repeated or unknown"):
        verify_archives(records_df, str(corrupted_dir))
