"""Tests for parsing PGN records into games. The corrupted records are synthetic."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rookwatch import schemas
from rookwatch.functions import pgn
from rookwatch.functions.numbers import integer_or_null
from rookwatch.operators import records
from rookwatch.plans.joins import Lookup
from rookwatch.queries.dataset import Dataset
from rookwatch.sources.archives import split_pgn_files
from tests.compare import collect_by_key, collect_dicts
from tests.rows import at, make_pgn_file, frame, record


def make_records_df(spark, *pgn_files):
    return split_pgn_files(frame(spark, pgn_files, schemas.PGN_FILES_SCHEMA))


def apply_column_function(spark, function, inputs) -> dict:
    df = frame(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def test_parses_record_into_typed_row(spark):
    text = record(
        "1. d4 { [%clk 0:10:00] }\n1... d5 1/2-1/2",
        GameId="g1",
        Result="1/2-1/2",
        UTCDate="2025.04.01",
        UTCTime="18:05:09",
        WhiteElo="1472",
        BlackElo="?",
        WhiteRatingDiff="+8",
        BlackRatingDiff="-7",
        BlackTitle="BOT",
        ECO="D30",
        TimeControl="600+5",
        Termination="Normal",
    )
    parsed_df = records.parse_games(
        make_records_df(spark, make_pgn_file(text, received_at=at(days=32)))
    )
    assert collect_dicts(parsed_df) == [
        {
            "game_id": "g1",
            "event": "Lobby",
            "started_at": datetime(2025, 4, 1, 18, 5, 9, tzinfo=UTC),
            "white": "ann",
            "black": "bob",
            "result": "1/2-1/2",
            "white_elo": 1472,
            "black_elo": None,
            "white_rating_diff": 8,
            "black_rating_diff": -7,
            "white_title": None,
            "black_title": "BOT",
            "base_seconds": 600,
            "increment_seconds": 5,
            "eco": "D30",
            "termination": "Normal",
            "movetext": "1. d4 { [%clk 0:10:00] } 1... d5",
            "stored_at": at(days=32),
            "winner": "Tie",
        }
    ]


def test_tag_returns_first_full_line_match(spark):
    expected = {
        '\n[White "ann"]\n[White "bob"]': "ann",
        '\n[White ""]\n[White "bob"]': None,
        '\n[White "a \\"b\\"] c\u2028"] \t\n': 'a \\"b\\"] c\u2028',
        '\n[White "ann"] x\n[White "bob"]': "bob",
        '\n[white "ann"]\n [White "ann"]\n[White  "ann"]\n[WhiteElo "1"]': None,
    }
    assert (
        apply_column_function(spark, lambda text: pgn.tag(text, "White"), expected)
        == expected
    )


def test_tag_rejects_regex_as_name(spark):
    with pytest.raises(ValueError, match="tag name"):
        pgn.tag(F.col("record"), "White|Black")


def test_invalid_integers_parse_to_null(spark):
    expected = {"+8": 8, "-007": -7, "999999999": 999_999_999}
    expected |= dict.fromkeys(
        ["?", "1500?", "-", "", " 1", "1\n", "1.0", "1000000000", "１", None]
    )
    assert apply_column_function(spark, integer_or_null, expected) == expected


def test_parses_time_controls(spark):
    expected = {
        "600+5": [600, 5],
        "600": [600, None],
        "x+3": [None, 3],
        "1+2+3": [1, None],
    }
    expected |= dict.fromkeys(["-", "40/7200", None], [None, None])

    def parse_time_control(text):
        return F.array(pgn.base_seconds(text), pgn.increment_seconds(text))

    assert apply_column_function(spark, parse_time_control, expected) == expected


@pytest.mark.parametrize(
    ("moves", "expected"),
    [
        ("1. e4 { é } 1/2-1/2", ("1. e4 { é }", "1/2-1/2", True)),
        ('1.\ne4  e5\t2. d4\n[Note "late"]\n*', ("1. e4 e5 2. d4", "*", True)),
        ("1. e4 1-", ("1. e4 1-", None, True)),
        ("1. 1-0", ("1.", "1-0", False)),
        ("0-1", ("", "0-1", False)),
        ("", ("", None, False)),
    ],
)
def test_extracts_movetext_and_termination_marker(spark, moves, expected):
    parsed_df = records.with_movetext(
        make_records_df(spark, make_pgn_file(record(moves, Event="Game 1. of 3")))
    )
    assert (
        tuple(parsed_df.select("movetext", "closing", "has_moves").first()) == expected
    )


def test_game_id_uses_configured_tag_or_falls_back_to_record_hash(spark):
    text = record(Site="page/7")
    duplicates_df = make_records_df(spark, make_pgn_file(text), make_pgn_file(text))
    assert list(collect_by_key(records.parse_games(duplicates_df), "game_id")) == [
        hashlib.md5(text.encode()).hexdigest()
    ]
    assert list(
        collect_by_key(records.parse_games(duplicates_df, id_tag="Site"), "game_id")
    ) == ["page/7"]


def test_keeps_latest_complete_record_and_reports_rejection_reasons(spark):
    original, corrected, truncated, empty = (
        record(moves, GameId="g1")
        for moves in ("1. e4 1-0", "1. d4 0-1", "1. f4", "1-0")
    )
    versions = [original, corrected, corrected, truncated, empty, empty]
    raw_df = make_records_df(
        spark,
        *(
            make_pgn_file(text, received_at=at(days=n))
            for n, text in enumerate(versions)
        ),
    )
    (latest,) = collect_dicts(records.parse_games(raw_df))
    assert (latest["movetext"], latest["stored_at"]) == ("1. d4", at(days=2))

    rejected = collect_by_key(records.rejected_records(raw_df), "record")
    assert {
        text: (row["reason"], row["dropped"]) for text, row in rejected.items()
    } == {
        original: ("superseded", 1),
        corrected: ("repeat", 1),
        truncated: ("cut_off", 1),
        empty: ("no_moves", 2),
    }
    assert rejected[corrected]["first_received_at"] == at(days=1)


def test_parsed_and_dropped_counts_sum_to_input_count(spark, odd_folder):
    raw_df = Dataset(spark, odd_folder).records
    dropped_count = records.rejected_records(raw_df).agg(F.sum("dropped")).first()[0]
    assert dropped_count + records.parse_games(raw_df).count() == raw_df.count()


def test_parse_columns_shuffles_record_text_only_for_ties(
    spark, either_size, monkeypatch
):
    untied = [record(GameId=f"g{i}") for i in range(50)]
    tied = [record(GameId="tied", White=name) for name in ("b", "c", "a")]
    raw_df = make_records_df(spark, make_pgn_file(*untied, *untied, *tied))
    expected = collect_dicts(records.parse_games(raw_df).select("game_id", "white"))
    best_records, shuffled = records.best_records, []

    def spy_best_records(df, id_tag):
        shuffled.extend(row.record for row in df.collect())
        return best_records(df, id_tag)

    monkeypatch.setattr(records, "best_records", spy_best_records)
    actual = collect_by_key(records.parse_columns(raw_df, ["white"]), "game_id")
    assert (
        actual == collect_by_key(expected, "game_id") and actual["tied"]["white"] == "c"
    )
    assert shuffled == tied


def test_ties_with_identical_selected_columns_are_not_rescanned(spark, monkeypatch):
    tied = [record(moves, GameId="tied") for moves in ("1. e4 1-0", "1. d4 1-0")]
    monkeypatch.delattr(records, "best_records")
    parsed_df = records.parse_columns(
        make_records_df(spark, make_pgn_file(*tied)), ["white"]
    )
    assert collect_dicts(parsed_df) == [{"game_id": "tied", "white": "ann"}]


def test_ties_differing_only_in_null_position_are_resolved_by_record_text(spark):
    lesser = record(GameId="tied", Event="A", White="ann", Black=None)
    greater = record(GameId="tied", Event="B", White=None, Black="ann")
    parsed_df = records.parse_columns(
        make_records_df(spark, make_pgn_file(lesser, greater)), ["white", "black"]
    )
    assert collect_dicts(parsed_df) == [
        {"game_id": "tied", "white": None, "black": "ann"}
    ]


def test_rejected_records_fetches_text_only_for_ties_and_rejects(
    spark, either_size, monkeypatch
):
    untied = [record(GameId=f"g{i}") for i in range(50)]
    candidates = [
        record("1. e4", GameId="g0"),
        *(record(GameId="tied", White=name) for name in "ab"),
    ]
    prefilter, fetched = Lookup.prefilter, []

    def spy_prefilter(lookup, df, key):
        filtered_df = prefilter(lookup, df, key)
        fetched.extend(row.record for row in filtered_df.collect())
        return filtered_df

    monkeypatch.setattr(Lookup, "prefilter", spy_prefilter)
    rejected_df = records.rejected_records(
        make_records_df(spark, make_pgn_file(*untied, *candidates))
    )
    reasons = {
        text: row["reason"]
        for text, row in collect_by_key(rejected_df, "record").items()
    }
    assert reasons == {candidates[0]: "cut_off", candidates[1]: "superseded"}
    assert fetched == candidates
