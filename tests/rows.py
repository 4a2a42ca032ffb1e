"""Factories for small test inputs. All names, games and replies are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rookwatch import schemas

INPUT_TABLES = ("games", "pgn_files", "lookup_replies", "watchlist")
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def game(
    white: str | None, black: str | None, result: str | None = "1-0", **overrides
) -> dict:
    """Build a row for a 600-second game between equally rated players, with a monotonically increasing ID."""
    rating_diff = {"1-0": 8, "0-1": -8}.get(result, 0)
    defaults = {
        "game_id": f"g{next(_id_counter):07d}",
        "started_at": START_TIME,
        "stored_at": overrides.get("started_at") or START_TIME,
        "white_elo": 1500,
        "black_elo": 1500,
        "white_rating_diff": rating_diff,
        "black_rating_diff": -rating_diff,
        "base_seconds": 600,
        "increment_seconds": 0,
        "termination": "Normal",
        "movetext": make_clock_movetext([600, 600]),
    }
    return defaults | {"white": white, "black": black, "result": result} | overrides


def make_clock_movetext(
    clock_times: Iterable[int], moves: Sequence[str] = ("e4",)
) -> str:
    """Build movetext with one ply per clock time, given in seconds remaining."""
    return " ".join(
        f"{ply // 2 + 1}{'...' if ply % 2 else '.'} {moves[ply % len(moves)]} "
        f"{{ [%clk {seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}] }}"
        for ply, seconds in enumerate(clock_times)
    )


def record(moves: str = "1. e4 e5 1-0", **tags: str | None) -> str:
    """Build a PGN record, omitting any tag set to None."""
    defaults = {
        "Event": "Lobby",
        "White": "ann",
        "Black": "bob",
        "Result": "1-0",
        "TimeControl": "600+0",
    }
    lines = [
        f'[{name} "{value}"]'
        for name, value in (defaults | tags).items()
        if value is not None
    ]
    return "\n".join([*lines, "", moves])


def make_pgn_file(*records: str, **overrides) -> dict:
    """Build a `pgn_files` row containing the given records."""
    defaults = {
        "file_id": next(_id_counter),
        "file_path": "games.pgn",
        "received_at": START_TIME,
    }
    return defaults | {"content": "\n\n".join(records) + "\n"} | overrides


def make_reply(
    fetched_at: datetime = START_TIME, body: str | None = None, **tos_flags: bool | None
) -> dict:
    """Build a lookup reply row with the given body, or with one account per entry in `tos_flags`."""
    accounts = [
        {"username": name, "tosViolation": flag} for name, flag in tos_flags.items()
    ]
    body = json.dumps(accounts) if tos_flags else body
    return {
        "reply_id": next(_id_counter),
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema. Missing columns are null."""
    column_types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(column_types))


def frame(spark: SparkSession, rows: Iterable[dict | tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_games_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, schemas.GAMES_SCHEMA)


def make_replies_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, schemas.LOOKUP_REPLIES_SCHEMA)


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = make_arrow_table(tables.get(name, []), schemas.TABLE_SCHEMAS[name])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
