"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from rookwatch.jobs import analysis, ingest, loads, moves, quarantine, streams, study
from rookwatch.limits import Limits
from rookwatch.queries.catalog import discover_queries
from rookwatch.session import create_session_builder
from rookwatch.sources.parquet import overwrite_table
from rookwatch.sources.store import get_table_path


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and write its result or show the first rows."""
    result_df = discover_queries()[name](spark, data)
    if output is None:
        result_df.show()
    else:
        overwrite_table(result_df, get_table_path(output, name))


JOBS = (
    study.run_study,
    ingest.build_games_and_histories,
    ingest.build_bots_and_player_stats,
    analysis.screen_players,
    analysis.confirm_suspects,
    analysis.compare_cohorts,
    analysis.significance_report,
    analysis.give_verdicts,
    moves.build_opening_book,
    moves.move_accuracy_report,
    moves.export_suspect_games,
    quarantine.check_archives,
    quarantine.check_games,
    loads.unpack_archives,
    loads.store_games_by_day,
    loads.load_games,
    loads.load_archives,
    loads.load_replies,
    loads.publish_loads,
    streams.stream_archives,
    streams.stream_player_stats,
    streams.stream_play_sessions,
    streams.stream_gain_alerts,
    streams.stream_infraction_windows,
    streams.stream_confirmed_infractions,
    streams.stream_watchlist_move_times,
    query,
)

# The argparse settings for each job parameter.
_OPTIONS = {
    "archives": {"help": "folder with PGN files, at any depth"},
    "inputs": {"nargs": "+", "help": "folders with stored tables, searched in order"},
    "lookups": {"help": "folder with the table lookup_replies"},
    "loads": {"help": "output folder of the load commands"},
    "game_inbox": {"help": "folder into which Parquet files of games arrive"},
    "reply_inbox": {"help": "folder into which Parquet files of lookup replies arrive"},
    "output": {"help": "folder for the results"},
    "page_size": {"type": int, "help": "keep the histories as pages of so many games"},
    "common_above": {
        "type": int,
        "help": "a book line has more games than this; default: 10",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {
        "help": "folder with the tables games, pgn_files, lookup_replies and watchlist"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in the active Spark session or a new one."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    limits = {
        field.name: options.pop(field.name)
        for field in fields(Limits)
        if field.name in options
    }
    if limits:
        try:
            options["limits"] = Limits(**limits)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rookwatch").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or create_session_builder(job.__name__).getOrCreate()
    )
    job(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rookwatch", description="Fair-play screening of chess games."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        name = job.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "limits":
            group = subparser.add_argument_group("limits", "see rookwatch.Limits")
            for field in fields(Limits):
                limit_kwargs = {
                    "default": field.default,
                    "help": f"default: {field.default}",
                }
                group.add_argument(
                    _to_flag(field.name), type=field.type, **limit_kwargs
                )
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            option_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            subparser.add_argument(_to_flag(name), **option_kwargs, **_OPTIONS[name])


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
