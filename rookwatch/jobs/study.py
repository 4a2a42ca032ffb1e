"""Resumable end-to-end pipeline for the fair-play study, from raw archives to player verdicts."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from rookwatch.jobs import analysis, ingest
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.sources import files
from rookwatch.sources.store import find_table_path, read_table, get_table_path

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage with its output tables and external dependencies (config and inputs)."""

    name: str
    run: Callable[[], object]
    tables: tuple[str, ...]
    depends_on: object = None


def run_study(
    spark: SparkSession,
    archives: str,
    lookups: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    page_size: int | None = None,
) -> list[str]:
    """Run or resume the study pipeline, from raw archives to a verdict per player.

    When a stage completes, each of its tables gets a success marker: an empty file named with a
    hash of the config and input files up to that stage. Overwriting a table removes its marker.
    The pipeline resumes from the first stage with a missing marker, so a partially written table
    is never used, and changes to limits, archives or replies rerun the dependent stages.

    Args:
        archives: Directory of PGN files.
        lookups: Directory containing the `lookup_replies` table.
        output: Directory for all output tables.
        page_size: If set, histories are paginated with this many games per page.

    Returns:
        The names of the stages that were run.
    """
    stages = _build_stages(spark, archives, lookups, output, limits, page_size)
    executed_stages = []
    for stage_number, stage in enumerate(stages, 1):
        marker_name = _success_marker_name(stages[:stage_number])
        marker_paths = [
            f"{get_table_path(output, table)}/{marker_name}" for table in stage.tables
        ]
        if not executed_stages and all(
            files.exists(spark, path) for path in marker_paths
        ):
            log.info("stage %s is finished already", stage.name)
            continue
        log.info("running stage %s", stage.name)
        stage.run()
        for path in marker_paths:
            files.write_text(spark, path, "")
        executed_stages.append(stage.name)
    return executed_stages


def _success_marker_name(stages: Sequence[Stage]) -> str:
    dependencies_json = json.dumps([stage.depends_on for stage in stages])
    return f"_STUDY_{hashlib.sha256(dependencies_json.encode()).hexdigest()[:16]}"


def _build_stages(
    spark: SparkSession,
    archives: str,
    lookups: str,
    output: str,
    limits: Limits,
    page_size: int | None,
) -> list[Stage]:
    replies_path = find_table_path(spark, lookups, "lookup_replies")
    history_table = ingest.history_table_name(page_size)
    read_games = partial(read_table, spark, output, "games")
    return [
        Stage(
            "games",
            partial(ingest.store_games, spark, archives, output, limits),
            ("games",),
            [archives, files.hash_file_listing(spark, archives), limits.slow_above],
        ),
        Stage(
            "histories",
            lambda: ingest.store_histories(read_games(), output, page_size),
            (history_table,),
            page_size,
        ),
        Stage(
            "players",
            lambda: ingest.store_players(read_games(), output, limits),
            ("bots", "player_stats"),
        ),
        Stage(
            "screening",
            partial(analysis.screen_players, spark, output, output, limits),
            ("band_summary", "flagged_players", "suspects"),
            asdict(limits),
        ),
        Stage(
            "confirmation",
            partial(
                analysis.confirm_suspects, spark, [output, lookups], output, limits
            ),
            ("lookup_batches", "confirmed"),
            [replies_path, files.hash_file_listing(spark, replies_path)],
        ),
        Stage(
            "comparison",
            partial(analysis.compare_cohorts, spark, output, output, limits, page_size),
            (
                f"bot_{history_table}",
                f"human_{history_table}",
                "bot_move_times",
                "confirmed_move_times",
                "other_move_times",
                "cohort_summary",
            ),
        ),
        Stage(
            "report",
            partial(analysis.significance_report, spark, output, output, limits),
            ("elo_distribution", "top_infraction_controls", "cohort_tests"),
        ),
        Stage(
            "verdicts",
            partial(analysis.give_verdicts, spark, output, output),
            ("verdicts",),
        ),
    ]
