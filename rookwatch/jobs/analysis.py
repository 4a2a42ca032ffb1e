"""Analysis jobs for a study. Each job overwrites its outputs, so reruns are idempotent.

`inputs` is a directory containing a job's input tables, or several directories searched in order.
"""

from pyspark.sql import SparkSession

from rookwatch.jobs.ingest import history_table_name
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators import accounts, cohorts, move_times, reports, screening
from rookwatch.operators.players import sort_by_win_rate
from rookwatch.operators.significance import run_cohort_t_test
from rookwatch.sources.store import Folders, read_tables, write_table, write_tables


def screen_players(
    spark: SparkSession, inputs: Folders, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write the `band_summary`, `flagged_players` and `suspects` tables."""
    games, stats = read_tables(spark, inputs, "games", "player_stats")
    flagged = sort_by_win_rate(screening.flagged_players(stats, limits))
    write_tables(
        spark,
        output,
        band_summary=screening.band_summary(stats, limits),
        flagged_players=flagged,
        suspects=screening.suspects(flagged, games, limits),
    )


def confirm_suspects(
    spark: SparkSession, inputs: Folders, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write `lookup_batches` for the account service and the suspects `confirmed` so far."""
    suspects, replies = read_tables(spark, inputs, "suspects", "lookup_replies")
    write_tables(
        spark,
        output,
        lookup_batches=accounts.lookup_batches(suspects, [limits.lookup_batch_size]),
        confirmed=accounts.filter_confirmed_suspects(suspects, replies),
    )


def compare_cohorts(
    spark: SparkSession,
    inputs: Folders,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    page_size: int | None = None,
) -> None:
    """Write the bot and human histories, per-cohort move times and `cohort_summary`.

    If the histories were written with a `page_size`, pass it here too; the output stays paginated.
    """
    history_table = history_table_name(page_size)
    games, histories, bots, stats, confirmed = read_tables(
        spark, inputs, "games", history_table, "bots", "player_stats", "confirmed"
    )
    times_by_cohort = move_times.split_move_times_by_cohort(
        games, cohorts.build_cohort_labels(bots, confirmed), limits
    )
    history_outputs = {
        f"bot_{history_table}": cohorts.filter_to_cohort(histories, bots),
        f"human_{history_table}": cohorts.exclude_cohort(histories, bots),
    }
    write_tables(
        spark,
        output,
        **history_outputs,
        bot_move_times=times_by_cohort[cohorts.BOT],
        confirmed_move_times=times_by_cohort[cohorts.CONFIRMED],
        other_move_times=times_by_cohort[cohorts.OTHER],
        cohort_summary=cohorts.cohort_summary(
            cohorts.build_comparison_table(stats, confirmed, limits)
        ),
    )


def significance_report(
    spark: SparkSession, inputs: Folders, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write the two chart tables and `cohort_tests`."""
    games, stats, summary = read_tables(
        spark, inputs, "games", "player_stats", "cohort_summary"
    )
    termination_counts = reports.termination_counts(games, limits)
    write_tables(
        spark,
        output,
        elo_distribution=reports.elo_distribution(stats),
        top_infraction_controls=reports.top_infraction_controls(termination_counts),
        cohort_tests=run_cohort_t_test(summary, limits),
    )


def give_verdicts(spark: SparkSession, inputs: Folders, output: str) -> None:
    """Write `verdicts`, the study's final classification of each player."""
    player_tables = read_tables(
        spark, inputs, "player_stats", "bots", "suspects", "confirmed"
    )
    confirmed_times, other_times = read_tables(
        spark, inputs, "confirmed_move_times", "other_move_times"
    )
    write_table(
        cohorts.verdicts(*player_tables, confirmed_times.unionByName(other_times)),
        output,
        "verdicts",
    )
